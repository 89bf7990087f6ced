"""Ready-to-run jobs over a folder of stored tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(trade_log, product_ledger, trend_monthly, product_pages, ranking_pages,
wanted_ids) and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from solemetrics.operators import aggregates as AG
from solemetrics.operators import cleaning as CL
from solemetrics.operators import history as H
from solemetrics.operators import timeseries as TS
from solemetrics.plans import features as FT
from solemetrics.session import written
from solemetrics.sources.tables import Tables

HISTORY_KEYS = ["source_file", "line_no", "product_id"]


def _t(spark, folder) -> Tables:
    return Tables(spark, folder)


def _trend_monthly(spark, folder) -> DataFrame:
    return TS.with_file_order(_t(spark, folder).trend_monthly)


def _history(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    joined = FT.trades_with_products(CL.clean_trades(t.trade_log), CL.clean_products(t.product_ledger))
    return H.trade_history(joined, rows=t.trade_log.count())


def stored_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trades, typed once and stored, for jobs that read them more than once."""
    return written(clean_trades(spark, folder), "clean-trades")


# ---------------------------------------------------------------- cleaning

def clean_trades(spark: SparkSession, folder: str) -> DataFrame:
    return CL.clean_trades(_t(spark, folder).trade_log)


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    return CL.clean_products(_t(spark, folder).product_ledger)


def normalize_ids(spark: SparkSession, folder: str) -> DataFrame:
    return CL.normalized_ids(_t(spark, folder).trade_log)


def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    return CL.cleaned_prices(_t(spark, folder).trade_log)


def color_multi_hot(spark: SparkSession, folder: str) -> DataFrame:
    return CL.color_multi_hot(_t(spark, folder).product_ledger)


def golden_size_flag_query(spark: SparkSession, folder: str) -> DataFrame:
    return CL.with_golden_size(clean_trades(spark, folder)).select("source_file", "line_no", "size", "golden_size")


def dedup_trades(spark: SparkSession, folder: str) -> DataFrame:
    return CL.dedup_trades(clean_trades(spark, folder))


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    CL.conform_products(t.product_ledger)  # validates the product side too
    return CL.conform_trades(t.trade_log)


def merge_shards(spark: SparkSession, folder: str) -> DataFrame:
    return CL.merge_shards_table(_t(spark, folder).trade_log)


# ---------------------------------------------------------------- trends

def trend_daily_linear(spark: SparkSession, folder: str) -> DataFrame:
    return FT.daily_trend(_trend_monthly(spark, folder), "linear")


def trend_daily_step(spark: SparkSession, folder: str) -> DataFrame:
    return FT.daily_trend(_trend_monthly(spark, folder), "step")


def trend_asof_lookup(spark: SparkSession, folder: str, series_id: str = FT.DEFAULT_SERIES,
                      mode: str = "linear") -> DataFrame:
    daily = FT.daily_trend(_trend_monthly(spark, folder), mode)
    t = clean_trades(spark, folder).select("source_file", "line_no", "trade_date")
    return TS.asof_lookup(t, "trade_date", daily, series_id, "google_trend")


def trend_enriched_trades(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    daily = FT.daily_trend(_trend_monthly(spark, folder), "linear")
    return FT.trend_enriched_trades(CL.clean_trades(t.trade_log), t.product_ledger, daily)


# ---------------------------------------------------------------- products and aggregates

def _product_trades(spark, folder):
    t = _t(spark, folder)
    products = CL.clean_products(t.product_ledger)
    trades = CL.dedup_trades(CL.clean_trades(t.trade_log))
    return products, trades.join(products.select("product_id"), "product_id", "left_semi")


def product_features(spark: SparkSession, folder: str) -> DataFrame:
    products, trades = _product_trades(spark, folder)
    return AG.product_rollup(products, trades)


def size_price_pivot(spark: SparkSession, folder: str) -> DataFrame:
    _, trades = _product_trades(spark, folder)
    return AG.size_price_pivot(trades)


def daily_trade_counts(spark: SparkSession, folder: str) -> DataFrame:
    return H.daily_trade_counts(clean_trades(spark, folder))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return AG.table_profile(clean_trades(spark, folder))


def exact_median(spark: SparkSession, folder: str) -> DataFrame:
    return AG.exact_median(clean_trades(spark, folder))


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    t = clean_trades(spark, folder).select("source_file", "line_no", "size")
    return AG.impute_median(t, "size")


def predicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = CL.with_golden_size(clean_trades(spark, folder))
    return AG.predicate_counts(t, {
        "negative_price": F.col("price") < 0,
        "positive_golden": (F.col("price") > 0) & (F.col("golden_size") == 1),
        "null_size": F.col("size").isNull(),
    })


def group_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    joined = FT.trades_with_products(CL.clean_trades(t.trade_log), CL.clean_products(t.product_ledger))
    joined = CL.with_golden_size(joined)
    return AG.group_rate(joined, CL.COLOR_COLUMNS, "golden_size")


def ordered_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    t = clean_trades(spark, folder).select("product_id", "trade_date", "price", "source_file", "line_no")
    return AG.ordered_preview(t, ["product_id", "trade_date", "price", "source_file", "line_no"], n)


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Premium ratios of the joined trades (one per trade, as in premium_history) in ten bins.

    The ratio needs only the trade-product join, so no history window is planned.
    """
    t = _t(spark, folder)
    joined = FT.trades_with_products(CL.clean_trades(t.trade_log), CL.clean_products(t.product_ledger))
    ratio = F.try_divide(F.col("price") - F.col("release_price"), F.col("release_price"))
    return AG.histogram(joined.select(ratio.alias("premium_ratio")), "premium_ratio", 10)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    serving = FT.serving_features(trade_features(spark, folder))
    return AG.correlation_matrix(serving, FT.NUMERIC_INPUTS)


# ---------------------------------------------------------------- history windows

def trade_sequence_features(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).select(
        *HISTORY_KEYS, "trade_date", "cum_trade_count_product", "first_trade_date", "days_since_first_trade",
        "trade_velocity", "early_trade_signal", "gap_days", "trade_interval_density")


def premium_history(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).select(*HISTORY_KEYS, "premium_ratio", "hist_avg_premium",
                                          "recent_avg_premium_5")


def price_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).select(*HISTORY_KEYS, "price_std_product", "rolling_price_std")


def volume_growth(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).select(*HISTORY_KEYS, "trade_date", "trade_growth_7d")


# ---------------------------------------------------------------- feature tables

def trade_features(spark: SparkSession, folder: str, trades: DataFrame | None = None) -> DataFrame:
    """The feature table of ``trades``, which are the folder's ``stored_trades`` if not given."""
    trades = stored_trades(spark, folder) if trades is None else trades
    return FT.trade_feature_table(trades, _t(spark, folder).product_ledger, _trend_monthly(spark, folder))


def demand_features(spark: SparkSession, folder: str) -> DataFrame:
    return trade_features(spark, folder).select(
        "product_id", "trade_date", "current_price", "trend_retention", "adjusted_google_trend",
        "trend_x_trade", "wish_per_day", "adjusted_wish", "days_since_release", "log_release_price",
        "log_google_trend_release", "log_google_trend_n_day", "log_premium_ratio")


def quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    return trade_features(spark, folder).select("product_id", "trade_date", "current_price", "status")


def serving_features(spark: SparkSession, folder: str) -> DataFrame:
    return FT.serving_features(trade_features(spark, folder))


def trade_feature_output(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship table in its stored column order."""
    return trade_features(spark, folder).select(*FT.TRADE_FEATURE_COLUMNS)


# ---------------------------------------------------------------- shards and market summary

def shard_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each wanted trade-log shard, with a warning for every shard that is missing."""
    t = _t(spark, folder)
    wanted = t.shard_list.select("entry_id", F.regexp_extract("path", r"([^/\\\\]*)$", 1).alias("shard"))
    rows = t.trade_log.groupBy(F.col("source_file").alias("shard")).agg(F.count("*").alias("rows"))
    for missing in wanted.join(rows, "shard", "left_anti").select("shard").distinct().toLocalIterator():
        warnings.warn(f"trade-log shard {missing.shard!r} is missing", stacklevel=2)
    return wanted.join(rows, "shard").select("entry_id", "shard", "rows")


def monthly_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly opening, highest, lowest, closing and median price of each product.

    A day's price is the mean of its trades; ``close_ratio`` compares a month's close with that
    of the product's previous month with trades.
    """
    trade_log = _t(spark, folder).trade_log
    once = CL.lines_once(CL.clean_trades(trade_log).filter("price > 0 and trade_date is not null"), trade_log.count())
    day = once.groupBy("product_id", "trade_date").agg(F.avg("price").alias("mean"))
    month = F.trunc("trade_date", "month").alias("month")
    ends = day.groupBy("product_id", month).agg(
        F.min_by("mean", "trade_date").alias("open"), F.max_by("mean", "trade_date").alias("close"))
    price = F.col("price").cast("double")
    bars = once.groupBy("product_id", month).agg(
        F.count("*").alias("trades"), F.max(price).alias("high"), F.min(price).alias("low"),
        F.percentile(price, F.lit(0.5)).alias("median_price"))
    before = F.lag("close").over(Window.partitionBy("product_id").orderBy("month"))
    return bars.join(ends, ["product_id", "month"]).withColumn("close_ratio", F.col("close") / before).select(
        "product_id", "month", "trades", "open", "high", "low", "close", "median_price", "close_ratio")
