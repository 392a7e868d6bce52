"""Jobs that read labels several times store them first, and cleaning looks for no more than its text can hold."""

import pytest
from pyspark.sql import functions as F

from revue.functions.lookup import Lookup
from revue.functions.text import expand_contractions
from revue.operators.resources import contraction_pattern, lookup_table
from revue.plans import modelling
from revue.session import stored


def test_stripped_text_is_searched_only_for_forms_that_it_can_hold(spark):
    forms = spark.createDataFrame([("dont", "do not"), ("don't", "do not"), ("w8", "wait")], "form string, expansion string")
    texts = spark.createDataFrame([("i dont know",), ("",), (None,)], "t string").withColumns(
        {"pattern": contraction_pattern(forms, stripped=True), "all": contraction_pattern(forms), "x": lookup_table(forms, "form", "expansion")})
    expanded = [expand_contractions(F.col("t"), Lookup(F.col("x")), F.col(p)).alias(p + "_") for p in ("pattern", "all")]
    rows = texts.select("pattern", *expanded).collect()
    assert "dont" in rows[0]["pattern"] and "don't" not in rows[0]["pattern"] and "w8" not in rows[0]["pattern"]
    assert {(r["pattern_"], r["all_"]) for r in rows} == {("i do not know",) * 2, ("",) * 2, (None,) * 2}


@pytest.mark.parametrize("job", [modelling.train_test_split, modelling.model_drift, modelling.select_feature_terms], ids=lambda job: job.__name__)
def test_labels_are_not_computed_again_for_their_filter(spark, data_root, capsys, monkeypatch, job):
    written = []
    monkeypatch.setattr(modelling, "stored", lambda df: written.append(df) or stored(df))
    job(spark, f"{data_root}/sf0.001")
    written[0].explain()
    plan = capsys.readouterr().out.splitlines()
    assert any("lower(" in line for line in plan) and not any(" Filter " in line and "lower(" in line for line in plan)
