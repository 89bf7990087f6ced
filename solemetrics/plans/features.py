"""The trade feature pipeline: clean inputs, trend enrichment, history, demand, quality.

Everything is one lazy plan.  The trades are shuffled once for the history
blocks (by product and day); the product table joins by product id with its
strategy chosen from runtime sizes (AQE broadcasts it when small and falls
back to a skew-aware sort-merge join when it is not); the calendar-sized trend
series are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemetrics.functions.cleaning import golden_size_flag
from solemetrics.operators import cleaning as CL
from solemetrics.operators import history as H
from solemetrics.operators import timeseries as TS

AS_OF_DATE = "2026-02-19"
DEFAULT_SERIES = "sneakers"
LOG_PREMIUM_FLOOR = -0.99

# Model inputs in training order: eleven numeric ones, then the colour flags.
NUMERIC_INPUTS = ["log_release_price", "is_collaboration", "size", "golden_size",
                  "log_google_trend_release", "log_google_trend_n_day", "trend_retention",
                  "rolling_price_std", "trade_interval_density", "days_since_release",
                  "recent_avg_premium_5"]
MODEL_INPUTS = NUMERIC_INPUTS + CL.COLOR_COLUMNS

QUALITY_NULL_CHECKS = ["adjusted_wish", "google_trend_release", "google_trend_n_day",
                       "trend_retention", "adjusted_google_trend"]


def trades_with_products(clean_trades: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Inner join on product_id; on a name clash the trade's column wins."""
    keep = [c for c in clean_products.columns if c == "product_id" or c not in clean_trades.columns]
    return clean_trades.join(clean_products.select(*keep), "product_id", "inner")


def daily_trend(trend_monthly: DataFrame, mode: str = "linear", end_date: str = AS_OF_DATE) -> DataFrame:
    return TS.daily_series(TS.clean_monthly(trend_monthly), mode=mode, end_date=end_date)


def enrich_trends(trades: DataFrame, ledger: DataFrame, daily: DataFrame,
                  series_id: str = DEFAULT_SERIES, products: DataFrame | None = None) -> DataFrame:
    """Add google_trend_n_day (on trade_date) and google_trend_release (on the release date).

    The release date is that of the product's first ledger row by collected_at
    with a readable date; its trend is looked up once per product and joined by
    product_id, so products absent from the ledger keep null.  With clean
    ``products`` their fields are added too, as by ``trades_with_products``; the
    trades then meet both product tables in a single join.
    """
    bounds = TS.series_bounds(daily, series_id)
    rel = TS.release_dates(CL.typed_products(ledger))
    rel = TS.asof_lookup(rel, "release_date", daily, series_id, "google_trend_release", bounds) \
        .select("product_id", "google_trend_release")
    t = trades.drop("google_trend_n_day", "google_trend_release")
    t = TS.asof_lookup(t, "trade_date", daily, series_id, "google_trend_n_day", bounds)
    if products is None:
        return t.join(rel, "product_id", "left")
    return trades_with_products(t, products.join(rel, "product_id", "left"))


def trend_enriched_trades(clean_trades: DataFrame, ledger: DataFrame, daily: DataFrame,
                          series_id: str = DEFAULT_SERIES) -> DataFrame:
    e = enrich_trends(clean_trades, ledger, daily, series_id)
    return e.select("product_id", "trade_date", F.col("price").alias("current_price"), "size",
                    "google_trend_n_day", "google_trend_release")


def demand_columns(df: DataFrame, as_of: str = AS_OF_DATE) -> DataFrame:
    """Prorated wishes, trend ratios, trend-weighted velocity, release age and logs."""
    r = F.col("google_trend_release").cast("double")
    n = F.col("google_trend_n_day").cast("double")
    days_to_asof = F.datediff(F.to_date(F.lit(as_of)), F.col("first_trade_date"))
    wish_per_day = F.when(days_to_asof > 0, F.col("wish_count") / days_to_asof)
    prem = F.col("premium_ratio")
    floored = F.when(prem.isNull(), None).when(prem < LOG_PREMIUM_FLOOR, LOG_PREMIUM_FLOOR).otherwise(prem)
    adjusted = F.try_divide(r * n, r + n + 1)
    return df.withColumns({
        "trend_retention": F.try_divide(n, r + 1),
        "adjusted_google_trend": adjusted,
        "trend_x_trade": adjusted * F.col("trade_velocity"),
        "wish_per_day": wish_per_day,
        "adjusted_wish": wish_per_day * (F.col("days_since_first_trade") + 1),
        "days_since_release": F.datediff("trade_date", "release_date").cast("int"),
        "log_release_price": F.log1p("release_price"),
        "log_google_trend_release": F.log1p(r),
        "log_google_trend_n_day": F.log1p(n),
        "log_premium_ratio": F.log1p(floored),
    })


def quality_status(df: DataFrame) -> DataFrame:
    """Tag rows with their data problems, in a fixed order; a clean row gets '-'."""
    def bad(c):
        return F.col(c).isNull() | F.isnan(F.col(c).cast("double"))
    parts = [F.when(F.col("premium_ratio").isin(float("inf"), float("-inf")), F.lit("[premium_ratio=inf]"))]
    parts += [F.when(bad(c), F.lit(f"[{c}=NaN]")) for c in QUALITY_NULL_CHECKS]
    parts += [F.when(F.col("current_price") < 0, F.lit("[current_price<0]"))]
    s = F.concat_ws(" ", *parts)
    return df.withColumn("status", F.when(s == "", F.lit("-")).otherwise(s))


def trade_feature_table(trades: DataFrame, ledger: DataFrame, trend_monthly: DataFrame,
                        series_id: str = DEFAULT_SERIES, mode: str = "linear",
                        as_of: str = AS_OF_DATE) -> DataFrame:
    """The full per-trade feature table (the flagship stage job) of clean trades.

    ``trades`` are counted and then read twice, so they should be stored.
    """
    products = CL.clean_products(ledger)
    daily = daily_trend(trend_monthly, mode=mode, end_date=as_of)
    t = H.trade_history(enrich_trends(trades, ledger, daily, series_id, products), rows=trades.count())
    t = t.withColumns({"current_price": F.col("price"), "golden_size": golden_size_flag(F.col("size"))})
    t = demand_columns(t, as_of)
    return quality_status(t)


TRADE_FEATURE_COLUMNS = (
    ["source_file", "line_no", "product_id", "trade_date", "current_price", "size",
     "google_trend_n_day", "google_trend_release", "collected_at",
     "wish_count", "release_date", "release_price", "color", "is_collaboration"]
    + CL.COLOR_COLUMNS
    + ["cum_trade_count_product", "first_trade_date", "days_since_first_trade", "golden_size",
       "premium_ratio", "wish_per_day", "adjusted_wish", "trend_retention", "adjusted_google_trend",
       "trade_velocity", "trend_x_trade", "early_trade_signal", "price_std_product", "trade_growth_7d",
       "days_since_release", "hist_avg_premium", "recent_avg_premium_5", "rolling_price_std",
       "trade_interval_density", "gap_days", "log_release_price", "log_google_trend_release",
       "log_google_trend_n_day", "log_premium_ratio", "status"])


def serving_features(features: DataFrame, with_colors: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Model inputs for clean rows, in training order, then the columns in ``keep``; absent inputs become 0.

    ``recent_avg_premium_5`` falls back to ``hist_avg_premium`` where it is absent.
    """
    f = features.filter(F.col("status") == "-")
    cols = set(f.columns)

    def col_or_zero(c, typ):
        return (F.col(c) if c in cols else F.lit(0)).cast(typ).alias(c)

    recent = (F.coalesce(F.col("recent_avg_premium_5"), F.col("hist_avg_premium"))
              if "recent_avg_premium_5" in cols else F.col("hist_avg_premium"))
    types = {"is_collaboration": "int", "golden_size": "int", "days_since_release": "int"}
    out = [F.col("product_id"), F.col("trade_date")]
    for c in NUMERIC_INPUTS:
        if c == "recent_avg_premium_5":
            out.append(recent.cast("double").alias(c))
        else:
            out.append(col_or_zero(c, types.get(c, "double")))
    if with_colors:
        out += [col_or_zero(c, "int") for c in CL.COLOR_COLUMNS]
    return f.select(*out, *keep)
