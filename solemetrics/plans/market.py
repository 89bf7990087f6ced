"""Market reports: what prices did after a trade or a release, and checks of collected data.

Each function takes a SparkSession and the folder of stored tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solemetrics.functions.cleaning import normalize_id
from solemetrics.ml.models import linear_regression
from solemetrics.ml.prepare import fit_standardizer
from solemetrics.operators import cleaning as CL
from solemetrics.operators.medians import exact_medians
from solemetrics.plans import features as FT
from solemetrics.session import checkpoint_dir
from solemetrics.sources.tables import Tables

LINE = ["source_file", "line_no"]


def price_moves(trades: DataFrame, horizon_days: int = 30, rows: int = 0) -> DataFrame:
    """Per trade with a positive price: number and mean price of the product's trades dated 1 to
    ``horizon_days`` days later.

    Lines that were captured twice are one trade; ``rows`` is about how many there are. The window runs over one row per product and
    day with trades, so a product with very many trades stays small in it. ``is_complete`` tells
    whether the whole period lies within the data.
    """
    once = CL.lines_once(trades.filter("price > 0"), rows).select(*LINE, "product_id", "trade_date", "price")
    day = once.groupBy("product_id", "trade_date").agg(F.count("*").alias("n"), F.sum("price").alias("total"))
    after = Window.partitionBy("product_id").orderBy(F.unix_date("trade_date")).rangeBetween(1, horizon_days)
    later = day.select("product_id", "trade_date",
                       F.coalesce(F.sum("n").over(after), F.lit(0)).alias("later_trades"),
                       (F.sum("total").over(after) / F.sum("n").over(after)).alias("later_mean_price"))
    latest = once.agg(F.max("trade_date")).first()[0]
    return once.join(later, ["product_id", "trade_date"]).select(
        *LINE, "product_id", "trade_date", "price", "later_trades", "later_mean_price",
        (F.col("later_mean_price") / F.col("price")).alias("price_ratio"),
        (F.date_add("trade_date", horizon_days) <= F.lit(latest)).alias("is_complete"))


def later_price_change(spark: SparkSession, folder: str, horizon_days: int = 30) -> DataFrame:
    """How each product's price moved in the month after every trade."""
    trade_log = Tables(spark, folder).trade_log
    return price_moves(CL.clean_trades(trade_log), horizon_days, trade_log.count())


def premium_by_week(trades: DataFrame, products: DataFrame, rows: int = 0) -> DataFrame:
    """Median premium and share of trades above the release price per week since release.

    ``rows`` is about how many trades there are.
    """
    t = FT.trades_with_products(CL.lines_once(trades, rows), products)
    premium = F.try_divide(F.col("price") - F.col("release_price"), F.col("release_price"))
    week = F.floor(F.datediff("trade_date", "release_date") / 7).cast("int")
    t = t.select("is_collaboration", week.alias("week"), "product_id", premium.alias("premium"))
    weeks = t.groupBy("is_collaboration", "week").agg(
        F.count("*").alias("trades"),
        F.countDistinct("product_id").alias("products"),
        F.avg(F.when(F.col("premium") > 0, 1.0).otherwise(0.0)).alias("share_above"))
    medians = exact_medians(t, ["is_collaboration", "week"], "premium", "median_premium")
    same = weeks["is_collaboration"].eqNullSafe(medians["is_collaboration"]) & weeks["week"].eqNullSafe(medians["week"])
    return weeks.join(medians, same, "left").select(weeks["is_collaboration"], weeks["week"], "trades", "products", "median_premium", "share_above")


def release_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How the resale premium develops after release, for collaborations and other products."""
    t = Tables(spark, folder)
    return premium_by_week(CL.clean_trades(t.trade_log), CL.clean_products(t.product_ledger), t.trade_log.count())


def recorded_and_logged(ledger: DataFrame, trade_log: DataFrame) -> DataFrame:
    """Recorded and logged trades of every product found in either table, and which are more.

    Repeated ledger rows and lines captured twice count once; rows without an id are left out.
    """
    key = normalize_id(F.col("product_id")).alias("product_id")
    recorded = ledger.distinct().select(key, "trade_count").filter("product_id is not null").groupBy("product_id").agg(
        F.count("*").alias("attempts"), F.sum("trade_count").alias("recorded_trades"))
    logged = trade_log.select(key, *LINE).filter("product_id is not null").distinct().groupBy("product_id").agg(
        F.count("*").alias("logged_trades"))
    counts = ["attempts", "recorded_trades", "logged_trades"]
    both = recorded.join(logged, "product_id", "full_outer").fillna(0, counts)
    more = F.col("logged_trades") - F.col("recorded_trades")
    finding = F.when(F.col("attempts") == 0, "unrecorded").when(more < 0, "missing").when(more > 0, "surplus")
    return both.select("product_id", *counts, finding.otherwise("match").alias("finding"))


def collection_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose trades were lost between the collector and the trade log."""
    t = Tables(spark, folder)
    return recorded_and_logged(t.product_ledger, t.trade_log)


def compare_interaction(rows: DataFrame) -> DataFrame:
    """Held-out price error of a linear model on release price and wishes, and on their product.

    Lines whose number is divisible by 5 are held out. A missing size takes the median. Without
    training or held-out rows the error is null.
    """
    days = F.datediff("trade_date", "release_date").cast("double")
    median = rows.agg(F.percentile("size", F.lit(0.5))).first()[0]
    data = rows.select("price", F.col("release_price"), F.col("wish_count").cast("double").alias("wish_count"),
                       F.coalesce("size", F.lit(median), F.lit(0.0)).alias("size"), days.alias("days"),
                       (F.col("line_no") % 5 == 0).alias("held_out"))
    checkpoint_dir(rows.sparkSession)
    data = data.withColumn("release_x_wish", F.col("release_price") * F.col("wish_count")).checkpoint()
    train, test = data.filter("not held_out"), data.filter("held_out")
    sizes = data.agg(F.count_if(~F.col("held_out")).alias("n_train"), F.count_if("held_out").alias("n_test"))
    fits = not train.isEmpty()
    models = {"separate": ["release_price", "wish_count", "size", "days"], "interaction": ["release_x_wish", "size", "days"]}
    out = None
    for name, features in models.items():
        error = F.lit(None).cast("double")
        scored = test
        if fits:  # features of like scale keep the normal equations exact
            scale = fit_standardizer(train, features)
            scored = linear_regression(scale.transform(train), scale.transform(test), features, "price")
            error = F.round(F.sqrt(F.avg(F.pow(F.col("price") - F.col("pred"), 2))), 5)
        row = sizes.join(scored.agg(error.alias("rmse")) if fits else sizes.select(error.alias("rmse")))
        row = row.select(F.lit(name).alias("model"), "n_train", "n_test", "rmse")
        out = row if out is None else out.unionByName(row)
    return out


def interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Whether release price times wishes predicts trade prices better than the two apart."""
    t = Tables(spark, folder)
    trades, products = CL.clean_trades(t.trade_log), CL.clean_products(t.product_ledger)
    return compare_interaction(FT.trades_with_products(trades, products))
