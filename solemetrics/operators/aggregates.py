"""Aggregations over trades and products.

All of them are one-pass partial aggregates (map-side combine before the
shuffle), so a hot product is pre-aggregated in every task instead of being
sent whole to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solemetrics.functions.cleaning import GOLDEN_SIZES, is_golden_exact
from solemetrics.operators.medians import exact_medians
from solemetrics.session import written


def product_rollup(products: DataFrame, trades: DataFrame) -> DataFrame:
    """Per product: fields, trade counts and the two golden-size mean prices.

    ``trades`` are the de-duplicated trades with a price.  The unweighted mean is
    the mean of the per-size means of the golden sizes present, so the
    aggregation runs at (product, size) first and rolls up per product.
    """
    t = trades.filter(F.col("price").isNotNull())
    per_size = t.groupBy("product_id", "size").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_sum"))
    g = is_golden_exact(F.col("size"))
    per_product = per_size.groupBy("product_id").agg(
        F.sum("_n").alias("trade_count_total"),
        F.coalesce(F.sum(F.when(g, F.col("_n"))), F.lit(0)).alias("trade_count_golden"),
        F.avg(F.when(g, F.col("_sum") / F.col("_n"))).alias("golden_mean_unweighted"),
        F.try_divide(F.sum(F.when(g, F.col("_sum"))), F.sum(F.when(g, F.col("_n")))).alias("golden_mean_weighted"))
    out = products.select("product_id", "wish_count", "release_date", "release_price", "color",
                          "is_collaboration").join(per_product, "product_id", "left")
    return out.select("product_id", "wish_count", "release_date", "release_price", "color", "is_collaboration",
                      F.coalesce("trade_count_total", F.lit(0)).cast("bigint").alias("trade_count_total"),
                      F.coalesce("trade_count_golden", F.lit(0)).cast("bigint").alias("trade_count_golden"),
                      "golden_mean_unweighted", "golden_mean_weighted")


def size_price_pivot(trades: DataFrame, sizes=tuple(GOLDEN_SIZES)) -> DataFrame:
    """Mean price per product for each listed size, one column per size (s235 ...)."""
    t = trades.filter(F.col("price").isNotNull() & F.col("size").isin(*[float(s) for s in sizes]))
    aggs = [F.avg(F.when(F.col("size") == float(s), F.col("price"))).alias(f"s{s}") for s in sizes]
    return t.groupBy("product_id").agg(*aggs)


def table_profile(trades: DataFrame, price: str = "price") -> DataFrame:
    """Rows, exact distinct products, price range and mean: overall ('all') and per trade year."""
    with_year = trades.withColumn("year", F.date_format("trade_date", "yyyy"))
    agg = with_year.rollup("year").agg(
        F.grouping("year").alias("_g"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("product_id").alias("products"),
        F.min(price).alias("min_price"), F.max(price).alias("max_price"), F.avg(price).alias("mean_price"))
    return agg.select(F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("year")).alias("group"),
                      "rows", "products", "min_price", "max_price", "mean_price")


def exact_median(trades: DataFrame, key: str = "product_id", value: str = "price") -> DataFrame:
    """Exact median per key, nulls ignored; the mean of the two middle values for even counts."""
    return exact_medians(trades, [key], value, f"median_{value}")


def impute_median(df: DataFrame, col: str) -> DataFrame:
    """Replace nulls in ``col`` by the exact median of its non-null values over all rows."""
    row = exact_medians(df, [], col).first()
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(row["median"] if row else None)))


def predicate_counts(df: DataFrame, conditions: dict) -> DataFrame:
    """Rows meeting each named condition, all counted in one pass; null counts as false."""
    aggs = [F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in conditions.items()]
    one = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(n).alias("condition"), F.col(n).cast("bigint").alias("rows"))
                      for n in conditions])
    return one.select(F.explode(pairs).alias("_p")).select("_p.*")


def group_rate(df: DataFrame, flag_cols: list[str], outcome: str, prefix: str = "color_") -> DataFrame:
    """Mean outcome over rows with each 0/1 flag set; is_top marks the highest rate.

    Ties go to the alphabetically smallest group; a flag that no row has gets no rate.  One pass
    over the rows; the ranking runs over one row per flag.
    """
    aggs = []
    for c in flag_cols:
        aggs += [F.count_if(F.col(c) == 1).alias(f"{c}__n"),
                 F.sum(F.when(F.col(c) == 1, F.col(outcome))).alias(f"{c}__s")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c[len(prefix):] if c.startswith(prefix) else c).alias("color"),
                              F.col(f"{c}__n").cast("bigint").alias("n"),
                              F.try_divide(F.col(f"{c}__s").cast("double"), F.col(f"{c}__n")).alias("rate"))
                     for c in flag_cols])
    long = one.select(F.explode(rows).alias("_r")).select("_r.*")
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc("rate"), F.asc("color"))
    return long.withColumn("is_top", (F.row_number().over(w) == 1) & F.col("rate").isNotNull())


def histogram(values: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max; the last bin holds the max.

    Null and infinite values are left out.  Every bin appears, empty ones with 0;
    with a single distinct value the width is 0 and all rows fall in bin 0.
    """
    v = values.select(F.col(col).cast("double").alias("x")) \
        .filter(F.col("x").isNotNull() & ~F.isnan("x") & ~F.col("x").isin(float("inf"), float("-inf")))
    v = written(v, "histogram-values")  # read twice, computed once
    bounds = v.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    frame = v.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    if bounds["lo"] is None:
        return frame.select("bin", F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"),
                            F.lit(0).cast("bigint").alias("rows"))
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    width = (hi - lo) / bins
    idx = F.lit(0) if width == 0 else F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    counts = v.groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    w2 = (F.lit(hi) - F.lit(lo)) / bins
    frame = frame.select("bin", (F.lit(lo) + F.col("bin") * w2).alias("lo"),
                         F.when(F.col("bin") == bins - 1, F.lit(hi))
                          .otherwise(F.lit(lo) + (F.col("bin") + 1) * w2).alias("hi"))
    return frame.join(F.broadcast(counts), "bin", "left").select(
        "bin", "lo", "hi", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation for every pair a <= b (in ``cols`` order).

    Only rows where both values exist count for a pair; a constant column or fewer than two
    such rows gives null.  One pass: every batch of rows gives each pair's means and summed
    products around them, which are then put together.
    """
    pairs = [(a, b) for a in range(len(cols)) for b in range(a, len(cols))]
    missing = F.lit(float("nan"))
    x = df.select(F.array(*[F.coalesce(F.col(c).cast("double"), missing) for c in cols]).alias("x"))
    names = ["pair", "n", "mean_a", "mean_b", "aa", "bb", "ab", "low_a", "high_a", "low_b", "high_b"]

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.ascontiguousarray(batch.column("x").flatten().to_numpy().reshape(-1, len(cols)).T)
            known, rows = ~np.isnan(values), []
            for k, (i, j) in enumerate(pairs):
                both = known[i] & known[j]
                a, b = values[i][both], values[j][both]
                if len(a):
                    da, db = a - a.mean(), b - b.mean()
                    rows.append((k, len(a), a.mean(), b.mean(), da @ da, db @ db, da @ db, a.min(), a.max(), b.min(), b.max()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64()) for c in zip(*rows, strict=True)], names=names)

    whole = Window.partitionBy("pair")
    parts = x.mapInArrow(moments, ", ".join(f"{c} double" for c in names))
    for side in ("a", "b"):
        mean = F.sum(F.col("n") * F.col(f"mean_{side}")).over(whole) / F.sum("n").over(whole)
        parts = parts.withColumn(f"off_{side}", F.col(f"mean_{side}") - mean)

    def total(a, b):
        return F.sum(F.col(a + b) + F.col("n") * F.col(f"off_{a}") * F.col(f"off_{b}"))

    varied = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    r = F.try_divide(total("a", "b"), F.sqrt(total("a", "a")) * F.sqrt(total("b", "b")))
    found = parts.groupBy("pair").agg(F.sum("n").alias("n"), F.when(varied & ~F.isnan(r), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r))).alias("r"))
    every = df.sparkSession.createDataFrame([(k, cols[i], cols[j]) for k, (i, j) in enumerate(pairs)], "pair int, a string, b string")
    return every.join(F.broadcast(found), "pair", "left").select("a", "b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "r")


def ordered_preview(df: DataFrame, keys: list[str], n: int = 20) -> DataFrame:
    """First n rows by an ascending multi-key sort with nulls last (a distributed top-k)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)


def class_profile(df: DataFrame, label: str, value: str, digits: int = 3) -> DataFrame:
    """Row count and mean value per label, the mean rounded half-to-even."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"),
                                 F.bround(F.avg(value), digits).alias(f"mean_{value.split('_')[0]}"))


def ledger_status_summary(ledger: DataFrame, normalized_id) -> DataFrame:
    """Per status (null its own group): rows, distinct products, traded count, latest capture."""
    return ledger.groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(normalized_id).alias("products"),
        F.sum(F.coalesce(F.col("trade_count"), F.lit(0))).cast("bigint").alias("trades"),
        F.max("collected_at").alias("last_collected"))
