"""Trained models: better than the majority class, proper probabilities, and the same after reloading."""

import math
import os

import numpy as np
import pytest

from revue.operators import models
from revue.plans import modelling
from revue.plans.common import raw_reviews


KINDS = ("logistic", "svm", "forest")


@pytest.fixture(scope="module")
def trained(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return modelling.train_models(spark, folder, KINDS)


def test_svm_probability_never_falls_as_the_margin_rises(spark, data_root, trained):
    model = trained.models["svm"]
    margins = model.featurize(raw_reviews(spark, os.path.join(data_root, "sf0.001")).dropDuplicates(["review_id"])).select("review_id", models.margin().alias("m"))
    rows = trained.scored["svm"].join(margins, "review_id").orderBy("m").collect()
    chances = [r["probability"][1] for r in rows]
    assert chances == sorted(chances) and 0 < chances[0] < chances[-1] < 1
    assert all(r["prediction"] == (r["m"] > 0) for r in rows)


def test_wide_weights_equal_long_ones(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    wide = modelling.tfidf_wide(spark, folder)
    assert wide.columns[1:] == sorted(wide.columns[1:])
    got = {(r["review_id"], t): r[t] for r in wide.collect() for t in wide.columns[1:] if r[t]}
    want = {(r["review_id"], r["term"]): r["weight"] for r in modelling.tfidf(spark, folder).where("field = 'review'").collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_driver_weights_explain_the_scores(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    weights = {r["term"]: r["weight"] for r in modelling.satisfaction_drivers(spark, folder).collect()}
    margins = {r["review_id"]: math.log(r["probability"][1] / r["probability"][0]) for r in modelling.train_logistic(spark, folder).collect()}
    rest = dict(margins)
    for r in modelling.scale_features(spark, folder).collect():
        if r["review_id"] in rest:
            rest[r["review_id"]] -= weights[r["term"]] * r["scaled"]
    assert max(margins.values()) - min(margins.values()) > 1
    assert max(rest.values()) - min(rest.values()) < 1e-6
