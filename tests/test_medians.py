"""Exact medians and correlations of invented rows."""

import statistics
from collections import defaultdict

import numpy as np
import pytest

from solemetrics.ml.prepare import balanced_weights
from solemetrics.operators import aggregates as AG
from solemetrics.operators.medians import exact_medians


@pytest.mark.parametrize("buckets", [4096, 3])
def test_medians_equal_sorting(spark, buckets):
    random = np.random.default_rng(1)
    rows = [("hot", float(x)) for x in random.lognormal(10, 3, 900)] + [("hot", 5.0)] * 300
    rows += [("even", 1.0), ("even", 2.0), ("one", -7.5), ("wide", -1e308), ("wide", 1e308), ("wide", 3.0), ("none", None), (None, 4.0), (None, 8.0), ("nan", float("nan"))]
    if buckets == 3:
        rows = [r for r in rows if r[0] != "hot"] + [("few", float(x)) for x in range(12)]
    held = defaultdict(list)
    for k, v in rows:
        if v is not None and v == v:
            held[k].append(v)
    df = spark.createDataFrame(rows, "k string, v double")
    found = {r.k: (r.n, r.median) for r in exact_medians(df, ["k"], "v", buckets=buckets).collect()}
    assert found == {k: (len(v), pytest.approx(statistics.median(v))) for k, v in held.items()}


def test_missing_values_take_the_median(spark):
    df = spark.createDataFrame([(1.0,), (4.0,), (None,), (10.0,), (11.0,)], "size double")
    assert sorted(r["size"] for r in AG.impute_median(df, "size").collect()) == [1, 4, 7, 10, 11]
    assert AG.impute_median(df.filter("size is null"), "size").collect()[0]["size"] is None


def test_correlation_of_pairs(spark):
    rows = [(1.0, 2.0, 5.0, None), (2.0, 1.0, 5.0, 3.0), (3.0, 7.0, 5.0, None), (None, 9.0, 5.0, 1.0)]
    found = {(r.a, r.b): (r.n, r.r) for r in AG.correlation_matrix(spark.createDataFrame(rows, "x double, y double, same double, few double"), ["x", "y", "same", "few"]).collect()}
    assert found["x", "y"] == (3, pytest.approx(np.corrcoef([1, 2, 3], [2, 1, 7])[0, 1]))
    assert found["x", "x"] == (3, pytest.approx(1))
    assert found["x", "same"] == (3, None) and found["same", "same"] == (4, None) and found["x", "few"] == (1, None)


def test_unlabelled_rows_and_unused_colours(spark):
    found = balanced_weights(spark.createDataFrame([(0,), (0,), (0,), (1,), (None,)], "y int"), "y").collect()
    assert {r.label: round(r.weight, 4) for r in found} == {0: 0.6667, 1: 2.0}
    rates = AG.group_rate(spark.createDataFrame([(1, 0, 1), (1, 0, 0)], "color_red int, color_blue int, golden int"), ["color_red", "color_blue"], "golden").collect()
    assert {tuple(r) for r in rates} == {("red", 2, 0.5, True), ("blue", 0, None, False)}


def test_correlation_over_many_parts(spark):
    random = np.random.default_rng(5)
    x = random.normal(1000, 1, (5000, 3))
    x[:, 1] += 0.5 * x[:, 0]
    x[random.random(x.shape) < 0.2] = np.nan
    rows = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in r) for r in x], "a double, b double, c double")
    found = {(r.a, r.b): (r.n, r.r) for r in AG.correlation_matrix(rows.repartition(7), ["a", "b", "c"]).collect()}
    assert len(found) == 6
    for i, a in enumerate("abc"):
        for j, b in enumerate("abc"[i:], i):
            both = ~np.isnan(x[:, [i, j]]).any(1)
            assert found[a, b] == (both.sum(), pytest.approx(np.corrcoef(x[both][:, i], x[both][:, j])[0, 1], abs=1e-9))
