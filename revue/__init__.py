"""Spark-native analysis of product reviews.

The package cleans a raw review feed, labels sentiment against a lexicon,
reports term and label distributions, builds TF-IDF features and trains,
scores and evaluates classifiers. Every step is a DataFrame plan: scalar
steps are ``Column -> Column`` functions (``revue.functions``), table steps
are ``DataFrame -> DataFrame`` operators (``revue.operators``), whole jobs
live in ``revue.plans`` and streaming jobs in ``revue.streaming``.
"""

__version__ = "0.1.0"
