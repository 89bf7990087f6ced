"""Price reports and drift on hand-worked and invented rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from solemetrics.operators import cleaning as CL
from solemetrics.operators.drift import distribution_gaps
from solemetrics.plans import prices as P

TRADES = "source_file string, line_no long, product_id string, size double, price double, trade_date date"


def _trades(spark, *rows):
    """Rows of product, size, price and day, with every line captured twice."""
    lines = [("a", i, p, s, float(x), dt.date.fromisoformat(d)) for i, (p, s, x, d) in enumerate(rows)]
    return spark.createDataFrame(lines + lines, TRADES)


def test_index_follows_products_that_trade_in_both_months(spark):
    rows = [("7", None, 100, "2024-01-05"), ("8", None, 50, "2024-01-31"), ("7", None, 100, "2024-02-01"), ("7", None, 300, "2024-02-02"),
            ("8", None, 25, "2024-02-03"), ("new", None, 9999, "2024-02-04"), ("7", None, 80, "2024-04-01"), ("7", None, 0, "2024-05-01")]
    found = [tuple(r) for r in P.index_by_month(_trades(spark, *rows)).orderBy("month").collect()]
    assert found == [(dt.date(2024, 1, 1), 2, 2, 0, None, 100.0), (dt.date(2024, 2, 1), 4, 3, 2, pytest.approx(1.0), pytest.approx(100.0)),
                     (dt.date(2024, 3, 1), 0, 0, 0, None, pytest.approx(100.0)), (dt.date(2024, 4, 1), 1, 1, 0, None, pytest.approx(100.0))]
    assert P.index_by_month(_trades(spark, *rows).limit(0)).isEmpty()


def test_a_typing_error_stands_out(spark):
    rows = [("7", 240.0, x, "2024-01-05") for x in (200, 210, 220, 240, 2200)] + [("7", None, 5, "2024-02-01"), ("8", None, -1, "2024-01-01"), ("8", None, 1, "2024-01-01")]
    found = {r.line_no: (r.trades, r.median_price, r.spread, r.score, r.price_ratio) for r in P.price_distances(_trades(spark, *rows)).collect()}
    assert len(found) == 8
    assert found[4] == (5, 220, 20, 99, 10) and found[2] == (5, 220, 20, 0, 1)
    assert found[5] == (1, 5, 0, None, 1) and found[7] == (2, 0, 1, 1, None)


def test_sizes_are_compared_within_product_and_month(spark):
    rows = [("7", 240.0, 100, "2024-01-05"), ("7", 240.5, 300, "2024-01-06"), ("7", 280.0, 100, "2024-01-07"), ("7", 240.0, 1e17, "2024-02-07"),
            ("8", 240.0, 70, "2024-01-07"), ("7", None, 900, "2024-01-07"), ("7", 280.0, -5, "2024-01-07")]
    found = {r["size"]: tuple(r)[1:] for r in P.premium_by_size(_trades(spark, *rows)).collect()}
    assert found == {240.0: (1, 3, 0.6, 1, 0.5), 240.5: (1, 1, 0.2, 1, 3.0), 280.0: (0, 1, 0.2, 1, 0.5)}


def test_interest_two_months_ahead_of_trades(spark):
    """Volume repeats the interest of two months before; the premium falls as it rises."""
    level = [1, 3, 2, 5, 4, 6, 2, 1]
    months = [dt.date(2024, m, 1) for m in range(1, 9)]
    rows = [("7", None, 200 - 10 * level[i - 2], f"{months[i]}") for i in range(2, 8) for _ in range(level[i - 2])]
    products = spark.createDataFrame([("7", 100.0)], "product_id string, release_price double")
    interest = spark.createDataFrame([*[("lead", m, float(v)) for m, v in zip(months, level, strict=True)], ("flat", months[3], 1.0), ("flat", months[4], 1.0),
                                      ("mid", dt.date(2024, 5, 15), 1.0)], "series_id string, obs_date date, value double")
    found = {(r.series_id, r.lag): tuple(r)[2:] for r in P.interest_lead(_trades(spark, *rows), products, interest, max_lag=3).collect()}
    assert len(found) == 12
    assert found["lead", 2] == (6, pytest.approx(1), 6, pytest.approx(-1))
    assert found["lead", 0][0] == 6 and abs(found["lead", 0][1]) < 0.9
    assert found["flat", 0] == (2, None, 2, None) and found["mid", 1] == (0, None, 0, None)


def test_gaps_equal_a_plain_comparison(spark):
    random = np.random.default_rng(5)
    data = [(bool(r), float(round(x, 1)) if x < 2 else None, 1.0, None) for r, x in zip(random.random(600) < 0.3, random.normal(0, 1, 600), strict=True)]
    data = [(r, x + 0.5 * r if x is not None else None, c, n) for r, x, c, n in data] + [(True, float("nan"), 1.0, None)]
    found = {r.feature: r for r in distribution_gaps(spark.createDataFrame(data, "late boolean, x double, same double, none double"), ["x", "same", "none"], F.col("late")).collect()}
    old, new = (np.array([x for r, x, *_ in data if r == side and x is not None and x == x]).round(6) for side in (False, True))
    gap = max(abs((old <= v).mean() - (new <= v).mean()) for v in np.concatenate((old, new)))
    assert tuple(found["x"])[1:] == (len(old), len(new), pytest.approx(old.mean()), pytest.approx(new.mean()), pytest.approx(gap))
    assert found["same"].drift == 0 and tuple(found["none"])[1:] == (0, 0, None, None, None)


def test_many_log_lines_go_to_more_tasks(spark):
    """Lines are dealt out before repeats are dropped, to as many tasks as their number asks for."""
    trades = _trades(spark, ("7", 240.0, 100, "2024-01-05"), ("7", 240.0, 100, "2024-01-05"))
    once = CL.lines_once(trades, 40_000_000)
    assert once.rdd.getNumPartitions() == 41
    assert [r.line_no for r in once.orderBy("line_no").collect()] == [0, 1]
