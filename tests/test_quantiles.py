"""Exact quantiles against a plain computation."""

import random
import statistics

import pytest

from revue.operators.quality import QUARTILES, describe_numeric, exact_quantiles


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 30, 5000])
def test_quartiles_of_all_distinct_values(spark, n):
    rng = random.Random(n)
    values = rng.sample([i / 7 for i in range(-50_000, 50_000)], n)
    table = spark.createDataFrame([(v, None) for v in values] + [(None, None)] * 3, "x double, nothing double").repartition(5)
    found = exact_quantiles(table, ["x", "nothing"], QUARTILES)
    want = statistics.quantiles(values, n=4, method="inclusive") if n > 1 else values * 3
    assert found["x"] == pytest.approx(want) and found["nothing"] == [None] * 3


def test_quartiles_of_few_values(spark):
    values = [0.0] * 700 + [1.0] * 50 + [9.0] * 250
    table = spark.createDataFrame([(v, float(i)) for i, v in enumerate(values)], "rating double, num_helpful double")
    rows = {r["statistic"]: r["rating"] for r in describe_numeric(table).collect()}
    assert (rows["25%"], rows["50%"], rows["75%"], rows["count"]) == (0.0, 0.0, 3.0, 1000.0)
