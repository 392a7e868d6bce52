"""Lemma extension, term selection and the split by delivery time on hand-made rows."""

from datetime import datetime, timedelta

from revue.operators.features import latest_split, select_terms
from revue.operators.lemmas import extend_lemmas


def test_regular_forms_reach_known_words(spark):
    def table(words):
        return spark.createDataFrame([(w,) for w in words], "word string")

    forms = ["batteries", "charging", "stopped", "string", "boxes", "glass", "tried", "need", "agreed", "used", "red", "as", "zzzs", "", "batteries", "was", "loves"]
    known = ["battery", "charge", "stop", "box", "boxe", "try", "use", "str", "nee", "agree", "glas", "love", "wa"]
    lemmas = spark.createDataFrame([("was", "be"), ("used", "utilize"), ("fine", "okay")], "form string, lemma string")
    got = {r["form"]: tuple(r)[1:] for r in extend_lemmas(table(forms), lemmas, table(known), table(["loves"])).collect()}
    assert got == {
        "was": ("be", False, None), "used": ("utilize", False, "use"), "fine": ("okay", False, None),
        "batteries": ("battery", True, "battery"), "charging": ("charge", True, "charge"), "stopped": ("stop", True, "stop"),
        "boxes": ("boxe", True, "boxe"), "tried": ("try", True, "try"),
    }


def test_terms_are_scored_by_chi_squared(spark):
    # "fits" is in three of four positive reviews and in one of four others.
    rows = [("fits fits", 1), ("fits well", 1), ("fits", 1), ("all", 1), ("fits", 0), ("all", 0), ("", 0), (None, 0), ("fits", None)]
    got = [tuple(r) for r in select_terms(spark.createDataFrame(rows, "cleaned_review string, sentiment_binary int"), 2).collect()]
    assert got == [(1, "fits", 4, 0.75, 2.0), (2, "well", 1, 1.0, 1.142857)]


def test_the_latest_deliveries_are_held_out(spark):
    start = datetime(2020, 1, 1)
    rows = [(i, start + timedelta(minutes=7 * (i // 3))) for i in range(101)]
    df = spark.createDataFrame(rows, "review_id long, ingested_at timestamp_ntz").repartition(5)
    held_out = {r["review_id"] for r in latest_split(df).where("split = 'test'").collect()}
    assert held_out == set(range(80, 101))
