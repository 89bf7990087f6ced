"""Monthly search-interest series to daily series, and as-of lookups on them.

Many series are handled at once in a long table (series_id, day, value).  A
daily series holds one row per calendar day, so its size is fixed by the date
range, not by the trade volume; that bound is what makes it safe to broadcast
into the trade table for the lookup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_END_DATE = "2026-02-19"


def with_file_order(df: DataFrame, name: str = "_file_order") -> DataFrame:
    """Attach the row's position in its Parquet file (file name, row index) as a struct."""
    return df.withColumn(name, F.struct(F.col("_metadata.file_name"), F.col("_metadata.row_index")))


def clean_monthly(monthly: DataFrame, order_col: str | None = "_file_order",
                  series: str = "series_id", date: str = "month_start", value: str = "value") -> DataFrame:
    """Drop null values; of rows sharing a date keep the last in ``order_col`` order."""
    m = monthly.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    if order_col is None:
        m = m.withColumn("_o", F.lit(0))
        order_col = "_o"
    last = F.max_by(F.col(value), F.col(order_col)).alias("value")
    return m.groupBy(F.col(series).alias("series_id"), F.col(date).alias("obs_date")).agg(last)


def _segments(obs: DataFrame, end_date: str) -> DataFrame:
    w = Window.partitionBy("series_id").orderBy("obs_date")
    return (obs.withColumn("next_date", F.lead("obs_date").over(w))
               .withColumn("next_value", F.lead("value").over(w)))


def daily_series(monthly_clean: DataFrame, mode: str = "linear",
                 end_date: str = DEFAULT_END_DATE) -> DataFrame:
    """One row per series and day, from the first observation to max(last, end_date).

    ``linear`` interpolates in elapsed days (multiplying before dividing);
    ``step`` carries the latest observation forward.  Days after the last
    observation repeat it.
    """
    if mode not in ("linear", "step"):
        raise ValueError("mode must be 'linear' or 'step'")
    seg = _segments(monthly_clean, end_date)
    end = F.to_date(F.lit(end_date))
    seg_end = F.when(F.col("next_date").isNotNull(), F.date_sub("next_date", 1)) \
        .otherwise(F.greatest(F.col("obs_date"), end))
    days = seg.withColumn("day", F.explode(F.sequence(F.col("obs_date"), seg_end, F.expr("interval 1 day"))))
    if mode == "linear":
        k = F.datediff("day", "obs_date").cast("double")
        span = F.datediff("next_date", "obs_date").cast("double")
        v = F.when(F.col("next_date").isNull(), F.col("value")) \
            .otherwise(F.col("value") + (F.col("next_value") - F.col("value")) * k / span)
    else:
        v = F.col("value")
    return days.select("series_id", "day", v.cast("double").alias("value"))


def series_bounds(daily: DataFrame, series_id: str) -> tuple:
    """First and last day of one daily series (two dates of a calendar-sized table)."""
    row = daily.filter(F.col("series_id") == series_id).agg(F.min("day"), F.max("day")).first()
    return row[0], row[1]


def asof_lookup(df: DataFrame, date_col: str, daily: DataFrame, series_id: str,
                out_col: str = "google_trend", bounds: tuple | None = None) -> DataFrame:
    """Value of one daily series on each row's date, clamped to the series' range.

    A date before the series takes its first value, after it its last; the
    value is truncated toward zero; a null date gives null.  The date is clamped
    to the series' first and last day (plan constants), then equi-joined to the
    daily series, which is calendar-sized and therefore broadcast: the big side
    is never shuffled.
    """
    first_d, last_d = bounds or series_bounds(daily, series_id)
    one = daily.filter(F.col("series_id") == series_id).select(
        F.col("day").alias("_day"), F.col("value").alias("_v"))
    if first_d is None:
        return df.withColumn(out_col, F.lit(None).cast("bigint"))
    clamped = F.least(F.greatest(F.col(date_col), F.lit(first_d)), F.lit(last_d))
    j = df.withColumn("_clamped", clamped).join(F.broadcast(one), F.col("_clamped") == F.col("_day"), "left")
    return j.withColumn(out_col, F.when(F.col(date_col).isNotNull(), F.col("_v").cast("bigint"))) \
        .drop("_clamped", "_day", "_v")


def release_dates(ledger_typed: DataFrame) -> DataFrame:
    """Per product, the release date of its first ledger row (by collected_at) that has one."""
    return (ledger_typed.filter(F.col("product_id").isNotNull() & F.col("release_date").isNotNull())
            .groupBy("product_id")
            .agg(F.min(F.struct("collected_at", "release_date")).alias("_f"))
            .select("product_id", F.col("_f.release_date").alias("release_date")))
