"""Price reports over the trade log: a market index, unusual prices, sizes, and what search interest foretells.

Each report has a function over clean trades and one that takes a SparkSession and the folder of
stored tables. Lines that were captured twice are one trade. ``rows`` is
about how many trades there are, so that large tables are dealt to more tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solemetrics.functions.cleaning import golden_size_flag
from solemetrics.operators import cleaning as CL
from solemetrics.operators import timeseries as TS
from solemetrics.operators.medians import exact_medians
from solemetrics.plans import features as FT
from solemetrics.session import written
from solemetrics.sources.tables import Tables

LINE = ["source_file", "line_no"]
PRODUCT_MONTH = ["product_id", "month"]


def _month(day: str = "trade_date") -> Column:
    return F.trunc(day, "month").alias("month")


def index_by_month(trades: DataFrame, rows: int = 0) -> DataFrame:
    """One row per calendar month: how prices moved since the month before, and an index from 100.

    Only products that trade in both months count, each by its median price and with equal
    weight, so a change in what is traded does not move the index. Months without such products
    keep the last index; ``change`` is null there. Trades without a positive price are left out.
    """
    once = CL.lines_once(trades.filter("price > 0"), rows).select("product_id", _month(), "price")
    now = written(exact_medians(once, PRODUCT_MONTH, "price"), "month-prices")
    before = now.select("product_id", F.add_months("month", 1).alias("month"), F.col("median").alias("before"))
    months = now.join(before, PRODUCT_MONTH, "left").groupBy("month").agg(
        F.sum("n").alias("trades"), F.count("*").alias("products"), F.count("before").alias("matched"),
        F.exp(F.avg(F.ln("median") - F.ln("before"))).alias("change"))
    calendar = now.agg(F.min("month").alias("a"), F.max("month").alias("b")).select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    so_far = Window.orderBy("month")  # one row for each month
    index = F.lit(100.0) * F.exp(F.coalesce(F.sum(F.ln("change")).over(so_far), F.lit(0.0)))
    return calendar.join(months, "month", "left").fillna(0, ["trades", "products", "matched"]).withColumn("price_index", index)


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    """How resale prices move from month to month, whatever mix of products trades."""
    trade_log = Tables(spark, folder).trade_log
    return index_by_month(CL.clean_trades(trade_log), trade_log.count())


def price_distances(trades: DataFrame, rows: int = 0) -> DataFrame:
    """Per trade: its distance from the product's median price of the month, in median distances.

    ``score`` is null where at least half of the month's prices are equal to the median, and
    ``price_ratio`` where the median is 0.
    """
    once = written(CL.lines_once(trades, rows).select(*LINE, "product_id", "trade_date", "price", _month()), "month-trades")
    usual = exact_medians(once, PRODUCT_MONTH, "price", "median_price").withColumnRenamed("n", "trades")
    placed = written(once.join(usual, PRODUCT_MONTH).withColumn("distance", F.abs(F.col("price") - F.col("median_price"))), "price-distances")
    spread = exact_medians(placed, PRODUCT_MONTH, "distance", "spread").drop("n")
    return placed.join(spread, PRODUCT_MONTH).select(
        *LINE, "product_id", "trade_date", "price", "trades", "median_price", "spread",
        F.try_divide("distance", "spread").alias("score"), F.try_divide("price", "median_price").alias("price_ratio"))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Score every trade by how unusual its price is, to find typing errors and sham sales."""
    trade_log = Tables(spark, folder).trade_log
    return price_distances(CL.clean_trades(trade_log), trade_log.count())


def premium_by_size(trades: DataFrame, rows: int = 0) -> DataFrame:
    """Per size: its share of trades, and the median of price against the product's other sizes.

    A trade is compared with the mean price of the same product and month in all other sizes;
    without any it counts in ``trades`` only. Trades need a size and a positive price.
    """
    once = CL.lines_once(trades.filter("size is not null and price > 0"), rows)
    once = written(once.select("product_id", _month(), "size", "price"), "sized-trades")
    sizes = once.groupBy(*PRODUCT_MONTH, "size").agg(F.count("*").alias("n"), F.sum("price").alias("total"))
    order = Window.partitionBy(*PRODUCT_MONTH).orderBy("size")  # one row for each size
    sides = [order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)]
    # Adding both sides, not taking a size from the whole, keeps small sums exact beside huge ones.
    n, total = (sum((F.coalesce(F.sum(c).over(side), F.lit(0)) for side in sides), F.lit(0)) for c in ("n", "total"))
    others = sizes.select(*PRODUCT_MONTH, "size", F.try_divide(total, n).alias("others"))
    ratios = once.join(others, [*PRODUCT_MONTH, "size"]).select("size", (F.col("price") / F.col("others")).alias("ratio"))
    medians = exact_medians(ratios, ["size"], "ratio", "median_ratio").withColumnRenamed("n", "compared")
    counts = sizes.groupBy("size").agg(F.sum("n").alias("trades"))
    share = F.col("trades") / F.sum("trades").over(Window.partitionBy())
    return counts.withColumn("share", share).join(medians, "size", "left").select(
        "size", golden_size_flag(F.col("size")).alias("golden_size"), "trades", "share",
        F.coalesce("compared", F.lit(0)).alias("compared"), "median_ratio")


def size_premium(spark: SparkSession, folder: str) -> DataFrame:
    """How far each size sells above or below a product's other sizes, and how often."""
    trade_log = Tables(spark, folder).trade_log
    return premium_by_size(CL.clean_trades(trade_log), trade_log.count())


def _correlation(x: str, y: str) -> tuple[Column, Column]:
    """Number of pairs and their correlation; null with fewer than two pairs or a constant side."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    a, b = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
    varied = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.count(a), F.when(varied, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)))


def interest_lead(trades: DataFrame, products: DataFrame, interest: DataFrame, max_lag: int = 12, rows: int = 0) -> DataFrame:
    """Correlation of each search series with the trades and premiums of the months after it.

    ``interest`` has one value per ``series_id`` and ``obs_date``. A month is paired with the
    interest ``lag`` months earlier; pairs with a missing side are left out. Months without
    trades count as months with volume 0 between the first and the last trade.
    """
    once = written(CL.lines_once(trades, rows).select("product_id", _month(), "price"), "month-trades")
    sold = FT.trades_with_products(once, products.select("product_id", "release_price"))
    premium = F.try_divide(F.col("price") - F.col("release_price"), F.col("release_price")).alias("ratio")
    premiums = exact_medians(sold.select("month", premium), ["month"], "ratio", "premium").drop("n")
    calendar = once.agg(F.min("month").alias("a"), F.max("month").alias("b")).select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    months = calendar.join(once.groupBy("month").agg(F.count("*").alias("volume")), "month", "left").fillna(0, ["volume"]).join(premiums, "month", "left")
    lagged = interest.select("series_id", "obs_date", "value", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"))
    # Only values of a month's first day have a month to meet.
    later = F.when(F.dayofmonth("obs_date") == 1, F.add_months("obs_date", F.col("lag")))
    pairs = lagged.withColumn("month", later).join(months, "month", "left")
    (n_volume, r_volume), (n_premium, r_premium) = _correlation("value", "volume"), _correlation("value", "premium")
    return pairs.groupBy("series_id", "lag").agg(n_volume.alias("n_volume"), r_volume.alias("r_volume"), n_premium.alias("n_premium"), r_premium.alias("r_premium"))


def search_interest_lead(spark: SparkSession, folder: str, max_lag: int = 12) -> DataFrame:
    """Which search series run ahead of trading volume and resale premiums, and by how many months."""
    t = Tables(spark, folder)
    interest = TS.clean_monthly(TS.with_file_order(t.trend_monthly))
    return interest_lead(CL.clean_trades(t.trade_log), CL.clean_products(t.product_ledger), interest, max_lag, t.trade_log.count())
