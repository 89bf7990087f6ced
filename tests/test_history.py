import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from solemetrics.operators.history import trade_history


def _rows(spark, rows):
    schema = ("product_id string, trade_date date, collected_at timestamp, source_file string, "
              "line_no bigint, price double, release_price double")
    return spark.createDataFrame(rows, schema)


def _case(spark):
    ts = dt.datetime(2026, 1, 1)
    A, B = 100.0, 200.0
    rows = [
        ("A", dt.date(2024, 1, 2), ts, "f", 1, 100.0, A),
        ("A", dt.date(2024, 1, 2), ts, "f", 2, 120.0, A),
        ("A", dt.date(2024, 1, 5), ts, "f", 3, 140.0, A),
        ("A", dt.date(2024, 1, 10), ts, "f", 4, 160.0, A),
        ("A", dt.date(2024, 1, 11), ts, "f", 5, 80.0, A),
        ("B", dt.date(2024, 1, 3), ts, "f", 6, 300.0, B),
        ("B", dt.date(2024, 1, 4), ts, "f", 7, 200.0, B),
    ]
    return _rows(spark, rows)


EXPECTED = {  # line_no: F11, W1, velocity, early, W2, W3, W4, W5, W6, W7, W8
    1: (0, 1, 1, 1, None, 0, 0, 0, 0, 0, 1.0986),
    2: (0.2, 2, 2, 2, 14.1421, 0, 0, 0, 0, 0, 1.0986),
    3: (0.4, 3, 0.75, 0.75, 20, 0.1, 14.1421, 0.1, 3, 0, 1.3863),
    4: (0.6, 4, 0.4444, 0, 25.8199, 0.2, 20, 0.2, 5, 3, 1.6094),
    5: (-0.2, 5, 0.5, 0, 31.6228, 0.3, 25.8199, 0.3, 1, 8, 1.7918),
    6: (0.5, 1, 1, 1, None, 0, 0, 0, 0, 0, 0.6931),
    7: (0, 2, 1, 1, 70.7107, 0.5, 0, 0, 1, 0, 1.0986),
}
COLS = ["premium_ratio", "cum_trade_count_product", "trade_velocity", "early_trade_signal",
        "price_std_product", "hist_avg_premium", "rolling_price_std", "recent_avg_premium_5",
        "gap_days", "trade_interval_density", "trade_growth_7d"]


def test_hand_worked_windows(spark):
    out = {r["line_no"]: r for r in trade_history(_case(spark)).collect()}
    for line, exp in EXPECTED.items():
        got = out[line]
        for c, e in zip(COLS, exp):
            if e is None:
                assert got[c] is None, (line, c)
            else:
                assert got[c] == pytest.approx(e, abs=1e-4), (line, c, got[c])


def test_every_second_day_fills_frames(spark):
    ts = dt.datetime(2026, 1, 1)
    rows = [("P", dt.date(2024, 1, 1) + dt.timedelta(days=2 * i), ts, "f", i, 100.0 + i, 100.0)
            for i in range(15)]
    out = trade_history(_rows(spark, rows)).orderBy("line_no").collect()
    assert out[-1]["trade_interval_density"] == 6
    assert out[-1]["trade_growth_7d"] == pytest.approx(0.0)


def test_partitioning_does_not_change_results(spark):
    df = _case(spark)
    a = sorted(trade_history(df).select("line_no", *COLS).collect())
    b = sorted(trade_history(df.repartition(5)).select("line_no", *COLS).collect())
    assert a == b


def test_later_trade_does_not_change_earlier_history(spark):
    df = _case(spark)
    changed = df.withColumn("price", F.when(F.col("line_no") == 5, F.lit(999.0)).otherwise(F.col("price")))
    cols = ["hist_avg_premium", "rolling_price_std", "recent_avg_premium_5", "trade_interval_density"]
    a = {r["line_no"]: tuple(r[c] for c in cols) for r in trade_history(df).collect()}
    b = {r["line_no"]: tuple(r[c] for c in cols) for r in trade_history(changed).collect()}
    for line in (1, 2, 3, 4):
        assert a[line] == b[line]


def test_many_rows_on_one_day_cross_the_context(spark):
    ts = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(30):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=i // 10)
        rows.append(("H", d, ts + dt.timedelta(seconds=i), "f", i, 100.0 + (i * 7) % 13, 90.0))
    out = trade_history(_rows(spark, rows)).orderBy("line_no").collect()
    prices = [r["price"] for r in out]
    import statistics
    for i, r in enumerate(out):
        prev = prices[max(0, i - 7):i]
        exp = statistics.stdev(prev) if len(prev) >= 2 else 0.0
        assert r["rolling_price_std"] == pytest.approx(exp, abs=1e-9)
        assert r["cum_trade_count_product"] == i + 1
        full = prices[:i + 1]
        if len(full) >= 2:
            assert r["price_std_product"] == pytest.approx(statistics.stdev(full), abs=1e-6)


def test_trades_of_one_product_are_windowed_by_day(spark):
    """After a join by product, its trades must not stay together in one task."""
    trades = _case(spark).drop("release_price")
    prices = trades.groupBy("product_id").agg(F.min("price").alias("release_price"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = trade_history(trades.join(prices, "product_id"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    windows = plan.split("Window [row_number()")[1:]
    assert windows
    for below in windows:
        exchange = next(line for line in below.splitlines() if "Exchange" in line)
        assert "trade_date" in exchange, exchange


def test_many_trades_go_to_more_tasks(spark):
    """The number of tasks follows the trades, so that what one task holds does not grow with them."""
    plan = trade_history(_case(spark), rows=40_000_000)._jdf.queryExecution().executedPlan().toString()
    by_day, by_product = (f"hashpartitioning(product_id#{{}}{day}, 41)" for day in (", trade_date#{}", ""))
    exchanges = {re.sub(r"#\d+", "#{}", found) for found in re.findall(r"hashpartitioning\([^()]*\)", plan)}
    assert exchanges == {by_day, by_product}
    few, many = (sorted(trade_history(_case(spark), rows=n).select("line_no", *COLS).collect()) for n in (0, 40_000_000))
    assert few == many
