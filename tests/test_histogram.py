"""Equal-width histogram edge cases on small rows built here."""

import pytest

from solemetrics.operators.aggregates import histogram


def _h(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return sorted((r.bin, r.lo, r.hi, r.rows) for r in histogram(df, "x", 10).collect())


def test_bins_cover_min_to_max_and_last_holds_max(spark):
    got = _h(spark, [0.0, 1.0, 2.5, 9.99, 10.0, 10.0, None, float("inf"), float("nan")])
    assert [b for b, *_ in got] == list(range(10))
    assert got[0][1] == pytest.approx(0.0) and got[9][2] == pytest.approx(10.0)
    counts = {b: n for b, _, _, n in got}
    assert counts[0] == 1 and counts[1] == 1 and counts[2] == 1 and counts[9] == 3
    assert sum(counts.values()) == 6


def test_single_value_goes_to_bin_zero(spark):
    got = _h(spark, [3.0, 3.0, 3.0])
    assert {b: n for b, _, _, n in got} == {0: 3, **{b: 0 for b in range(1, 10)}}


def test_no_usable_values_gives_empty_bins(spark):
    got = _h(spark, [None, float("inf")])
    assert [n for *_, n in got] == [0] * 10


def test_values_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def values(batches):
        for rows in batches:
            seen.add(len(rows))
            yield rows.astype("float64")

    out = histogram(spark.range(100).mapInPandas(values, "id double"), "id", 10).collect()
    assert sum(r.rows for r in out) == 100
    assert seen.value == 100
