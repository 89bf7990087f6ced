"""Per-product trade history features, computed without one task per product.

A product's trades are ordered by (trade_date, collected_at, source_file,
line_no).  A plain ``Window.partitionBy("product_id")`` would put a hot
product's whole history in one task, so the history is cut into blocks of one
product and one trade day:

1. Inside a block, ordinary row windows give the position, running sums and
   the previous up-to-7 rows of the same day.
2. A daily table (one row per product and active day, made by a partial
   aggregate on the same partitioning) carries what earlier days contribute:
   row and value offsets, the previous active day, the last 7 rows before the
   day, and active-day volume frames.  Its windows are partitioned by product,
   but hold at most one row per calendar day, so they stay small whatever the
   trade volume.
3. The daily table is joined back on (product, day).  The trades are
   shuffled by (product, day) first, and the join reuses that partitioning.
   This shuffle is asked for by name: trades that come from a join by product
   lie together by product, which Spark would keep for the windows.

Expanding deviations use sums of ``price - release_price`` (a per-product
shift that keeps the sums well conditioned); rolling frames are evaluated on
small arrays with higher-order functions, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solemetrics.session import spread

ORDER = ["collected_at", "source_file", "line_no"]
CONTEXT_ROWS = 7


def _slice_last(arr, n: int):
    """The last ``n`` elements of an array (all of it when shorter)."""
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), n)


def _mean(arr):
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr)


def _sample_std(arr, m):
    """Sample deviation around the mean ``m``, a column, as it is read again for every element."""
    ss = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m))
    return F.sqrt(ss / (F.size(arr) - 1))


def trade_history(trades: DataFrame, key: str = "product_id", day: str = "trade_date",
                  order=tuple(ORDER), price: str = "price", base: str = "release_price",
                  growth_days: int = 7, rows: int = 0) -> DataFrame:
    """Add every history feature to trades that already carry ``base`` (release price).

    ``rows`` is about how many trades there are; more of them are dealt to more tasks.

    Added columns: cum_trade_count_product, first_trade_date, days_since_first_trade,
    trade_velocity, early_trade_signal, gap_days, trade_interval_density,
    premium_ratio, hist_avg_premium, recent_avg_premium_5, price_std_product,
    rolling_price_std, trade_growth_7d.
    """
    order = list(order)
    block = Window.partitionBy(key, day).orderBy(*order)
    whole_block = Window.partitionBy(key, day)

    upto = block.rowsBetween(Window.unboundedPreceding, 0)
    prem = F.try_divide(F.col(price) - F.col(base), F.col(base))
    dx = (F.col(price) - F.col(base)).cast("double")
    t = spread(trades, rows, key, day).withColumns({"premium_ratio": prem, "_dx": dx})
    t = t.withColumns({
        "_rn": F.row_number().over(block),
        "_day_n": F.count(F.lit(1)).over(whole_block),
        "_s1": F.sum("_dx").over(upto),
        "_s2": F.sum(F.col("_dx") * F.col("_dx")).over(upto),
        "_sp": F.sum("premium_ratio").over(block.rowsBetween(Window.unboundedPreceding, -1)),
        "_prev_in_day": F.collect_list(
            F.struct(F.col(price).cast("double").alias("p"), F.col("premium_ratio").alias("r"),
                     F.col(day).alias("d"))).over(block.rowsBetween(-CONTEXT_ROWS, -1)),
    })

    tail = F.when(F.col("_rn") > F.col("_day_n") - CONTEXT_ROWS,
                  F.struct(F.col("_rn").alias("rn"), F.col(price).cast("double").alias("p"),
                           F.col("premium_ratio").alias("r"), F.col(day).alias("d")))
    daily = t.groupBy(key, day).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_dx").alias("_d1"),
        F.sum(F.col("_dx") * F.col("_dx")).alias("_d2"),
        F.sum("premium_ratio").alias("_dp"),
        F.array_sort(F.collect_list(tail)).alias("_tail"))

    daily = spread(daily, rows, key)
    by_day = Window.partitionBy(key).orderBy(day)
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    tail_rows = F.transform("_tail", lambda s: F.struct(s["p"].alias("p"), s["r"].alias("r"), s["d"].alias("d")))
    daily = daily.select(
        key, day,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_d1").over(before), F.lit(0.0)).alias("_off_1"),
        F.coalesce(F.sum("_d2").over(before), F.lit(0.0)).alias("_off_2"),
        F.coalesce(F.sum("_dp").over(before), F.lit(0.0)).alias("_off_p"),
        F.min(day).over(Window.partitionBy(key)).alias("first_trade_date"),
        F.sum("_n").over(by_day.rowsBetween(-(growth_days - 1), 0)).alias("_recent"),
        F.coalesce(F.sum("_n").over(by_day.rowsBetween(-(2 * growth_days - 1), -growth_days)),
                   F.lit(0)).alias("_prevw"),
        _slice_last(F.flatten(F.collect_list(tail_rows).over(by_day.rowsBetween(-CONTEXT_ROWS, -1))), CONTEXT_ROWS).alias("_ctx"))

    j = t.join(daily, [key, day], "inner")
    pos = F.col("_off_n") + F.col("_rn")
    n = pos.cast("double")
    s1 = F.col("_off_1") + F.col("_s1")
    s2 = F.col("_off_2") + F.col("_s2")
    var = (s2 - s1 * s1 / n) / (n - 1)
    j = j.withColumn("_prev", _slice_last(
        F.concat(F.coalesce(F.col("_ctx"), F.array()), F.col("_prev_in_day")), CONTEXT_ROWS))
    j = j.withColumn("_prices", F.transform("_prev", lambda s: s["p"]))
    j = j.withColumn("_mean_price", F.when(F.size("_prices") >= 2, _mean("_prices")))
    prem5 = _slice_last(F.transform("_prev", lambda s: s["r"]), 5)
    dates4 = _slice_last(F.transform("_prev", lambda s: s["d"]), 4)
    dsft = F.datediff(F.col(day), F.col("first_trade_date"))
    velocity = n / (dsft + 1)
    out = j.withColumns({
        "cum_trade_count_product": pos.cast("bigint"),
        "days_since_first_trade": dsft.cast("int"),
        "trade_velocity": velocity,
        "early_trade_signal": F.when(dsft <= 7, velocity).otherwise(F.lit(0.0)),
        "gap_days": F.when(F.size("_prev") > 0, F.datediff(F.col(day), F.element_at("_prev", -1)["d"]))
                     .otherwise(F.lit(0)).cast("int"),
        "trade_interval_density": F.when(
            F.size(dates4) > 0, F.datediff(F.element_at(dates4, -1), F.element_at(dates4, 1)))
            .otherwise(F.lit(0)).cast("double"),
        "hist_avg_premium": F.when(
            pos > 1, (F.col("_off_p") + F.coalesce(F.col("_sp"), F.lit(0.0))) / (n - 1)).otherwise(F.lit(0.0)),
        "recent_avg_premium_5": F.when(F.size(prem5) >= 2, _mean(prem5)).otherwise(F.lit(0.0)),
        "price_std_product": F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))),
        "rolling_price_std": F.when(F.size("_prices") >= 2, _sample_std("_prices", F.col("_mean_price"))).otherwise(F.lit(0.0)),
        "trade_growth_7d": F.log1p(F.col("_recent").cast("double")) - F.log1p(F.col("_prevw").cast("double")),
    })
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def daily_trade_counts(trades: DataFrame, key: str = "product_id", day: str = "trade_date") -> DataFrame:
    """Trades per product and active day (partial aggregate; idle days have no row)."""
    return trades.groupBy(key, day).agg(F.count(F.lit(1)).alias("trades"))
