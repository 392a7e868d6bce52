"""Quality classifier that reads a document in the light of its site.

A logistic model turns telling words and the shape of a text into evidence for
or against it. Hosts and their paths get a posterior share of good documents from
the summed probabilities of all their documents: a path shrinks towards its
host, a host towards the whole corpus, the more so the fewer documents it has
(empirical Bayes). That share is the prior which the document's evidence
updates.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revue.session import cut_lineage, run_folder

# Bound on the labelled documents that the evidence model is fitted to.
FIT_ROWS = 20_000
MAX_FEATURES = 5_000
MIN_DOCUMENTS = 5
MIN_DEVIATION = 5.0
MAX_EVIDENCE = 12.0
PENALTY = 1e-4


def features_of(text: str | None) -> set[str]:
    """Words of a text in lower case, and marks for its shape that no word can equal."""
    text = text or ""
    words = text.split()
    found = {w.strip(string.punctuation) for w in set(text.lower().split())} - {""}
    n = max(len(words), 1)
    shape = {
        "upper": sum(map(str.isupper, words)) / n,
        "symbols": sum(map(text.count, "#*$%&|<>")) / n,
        "shouts": text.count("!") / n,
        "distinct": len(set(words)) / n,
        "letters": len(text) / n / 10,
    }
    found.update(f"{name}={min(int(10 * share), 10)}" for name, share in shape.items())
    found.add(f"length={len(words).bit_length()}")
    return found


@dataclass(frozen=True)
class Evidence:
    """Log-odds weight of each telling feature, and the share of good documents among the labelled ones."""

    weights: dict[str, float]
    good_share: float
    offset: float = 0.0

    def of(self, text: str | None) -> float:
        total = self.offset + sum(map(self.weights.__getitem__, features_of(text) & self.weights.keys()))
        return max(-MAX_EVIDENCE, min(MAX_EVIDENCE, total))


def fit_evidence(docs: DataFrame, labels: DataFrame, good: Column, key: str = "doc_id", text: str = "text", rows: int = FIT_ROWS) -> Evidence:
    """Fit the weights to at most ``rows`` labelled documents, picked by a hash of their key.

    A feature counts if it occurs in at least ``MIN_DOCUMENTS`` of them and its
    split between good and bad ones deviates from chance by ``MIN_DEVIATION``
    standard errors. Labels that are null teach nothing.
    """
    picked = labels.select(F.col(key).alias("key"), good.alias("good")).dropna().orderBy(F.xxhash64("key"), "key").limit(rows)
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(picked), "key").select("text", "good")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = {True: Counter(), False: Counter()}
            for value, kind in zip(batch["text"], batch["good"]):
                counts[bool(kind)].update(features_of(value))
                counts[bool(kind)][""] += 1
            yield pd.DataFrame([(f, counts[True][f], counts[False][f]) for f in counts[True].keys() | counts[False].keys()], columns=["feature", "good", "bad"])

    counted = labelled.mapInPandas(count, "feature string, good long, bad long").groupBy("feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    counted = cut_lineage(counted.filter(F.col("good") + F.col("bad") >= MIN_DOCUMENTS))
    total = counted.filter("feature = ''").first()
    if total is None or not total["good"] or not total["bad"]:
        return Evidence({}, (total["good"] + 1) / (total["good"] + total["bad"] + 2) if total else 0.5)
    good_share = total["good"] / (total["good"] + total["bad"])
    expected = (F.col("good") + F.col("bad")) * good_share
    deviation = F.abs(F.col("good") - expected) / F.sqrt(expected * (1 - good_share) + 0.25)
    telling = counted.filter((F.col("feature") != "") & (deviation >= MIN_DEVIATION)).orderBy(F.desc(deviation), "feature").limit(MAX_FEATURES)
    names = [r["feature"] for r in telling.collect()]
    if not names:
        return Evidence({}, good_share)

    @F.pandas_udf("array<string>")
    def present(texts: pd.Series) -> pd.Series:
        known = set(names)
        return pd.Series([list(features_of(t) & known) for t in texts], dtype=object)

    rows = cut_lineage(labelled.select(present("text").alias("present"), F.col("good").cast("double").alias("label")))
    vectors = CountVectorizerModel.from_vocabulary(names, inputCol="present", outputCol="features").setBinary(True).transform(rows)
    model = LogisticRegression(regParam=PENALTY, standardization=False, maxIter=60).fit(vectors)
    prior = math.log(good_share / (1 - good_share))
    return Evidence(dict(zip(names, model.coefficients.toArray().tolist())), good_share, model.intercept - prior)


def evidence_of(text: Column, evidence: Evidence) -> Column:
    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.fromiter(map(evidence.of, batch), dtype=float, count=len(batch)))

    return weigh.asNondeterministic()(text)  # keeps plans from weighing a text again for each use of the result


def _sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def _logit(p: Column | float) -> Column | float:
    return math.log(p / (1 - p)) if isinstance(p, float) else F.log(p / (1 - p))


def _strength(groups: DataFrame, expected: Column) -> float:
    """How many documents the level above weighs like, from how far the groups' shares lie apart (``n``, ``good``)."""
    share = F.col("good") / F.col("n")
    row = groups.agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"), F.sum(F.col("n") ** 2).alias("squares"),
        F.sum(F.col("n") * (share - expected) ** 2).alias("apart"), F.sum(F.col("n") * expected * (1 - expected)).alias("spread"),
    ).first()
    if not row["n"] or row["groups"] < 2 or not row["spread"]:
        return 100.0
    within = row["spread"] / row["n"]
    between = (row["apart"] - (row["groups"] - 1) * within) / max(row["n"] - row["squares"] / row["n"], 1)
    return min(max(within / between - 1, 1.0), 1e6) if between > 0 else 1e6


def site_priors(docs: DataFrame, evidence: Evidence, host: Column, path: Column, text: str = "text") -> DataFrame:
    """Share of good documents to expect on each path (``host``, ``path``, ``prior``), summed over all documents.

    Documents are summed per path in each task first, so a host with most of
    the corpus costs no more than another.
    """
    good = _sigmoid(evidence_of(F.col(text), evidence) + _logit(evidence.good_share))
    scored = docs.select(_site(host).alias("host"), _site(path).alias("path"), good.alias("p"))
    paths = cut_lineage(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("good")))
    hosts = cut_lineage(paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")))
    total = hosts.agg((F.sum("good") / F.sum("n")).alias("share")).first()["share"]
    overall = min(max(total if total is not None else 0.5, 1e-6), 1 - 1e-6)
    k = _strength(hosts, F.lit(overall))
    shares = hosts.select("host", ((F.col("good") + k * overall) / (F.col("n") + k)).alias("host_share"))
    joined = cut_lineage(paths.join(shares, "host"))
    k = _strength(joined, F.col("host_share"))
    priors = joined.select("host", "path", ((F.col("good") + k * F.col("host_share")) / (F.col("n") + k)).alias("prior"))
    # A written table brings its true size, so that a join with it sends the priors to the texts wherever they are small.
    folder = run_folder(docs.sparkSession, "site-priors")
    priors.write.parquet(folder)
    return docs.sparkSession.read.schema(priors.schema).parquet(folder)


def _site(name: Column) -> Column:
    return F.coalesce(name.cast("string"), F.lit(""))


def classify(docs: DataFrame, evidence: Evidence, priors: DataFrame, host: Column, path: Column, text: str = "text") -> DataFrame:
    """Rows as a struct ``doc`` with ``evidence``, ``prior`` and ``quality``, the probability that the document is good.

    A null text has the evidence of an empty one; a null host or path is a
    site of its own; a site without a prior takes the labelled share. Every
    row stays, repeated ones too.
    """
    rows = docs.select(F.struct("*").alias("doc"), _site(host).alias("host"), _site(path).alias("path"), evidence_of(F.col(text), evidence).alias("evidence"))
    prior = F.coalesce("prior", F.lit(evidence.good_share))
    bounded = F.least(F.greatest(prior, F.lit(1e-6)), F.lit(1 - 1e-6))
    return rows.join(priors, ["host", "path"], "left").select("doc", "evidence", prior.alias("prior"), _sigmoid(F.col("evidence") + _logit(bounded)).alias("quality"))
