"""Exact medians of groups of any size.

Equal values of a group are counted first. The range of values that can hold the median is then
parted into buckets, of which only the counts are looked at, until a single value is left. So no
task ever holds all values of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solemetrics.session import written

BUCKETS = 4096


def exact_medians(df: DataFrame, by: list[str], value: str, out: str = "median", buckets: int = BUCKETS) -> DataFrame:
    """``by``, ``n`` and the median of the ``n`` numbers that each group has in ``value``.

    For an even count it is the mean of the two middle numbers. Nulls and NaN do not count, and
    groups without numbers are absent. Null keys form a group. Without ``by`` there is one group.
    """
    keys = [f"_k{i}" for i in range(len(by) or 1)]
    groups = [F.struct(F.col(c).alias("k")) for c in by] or [F.struct(F.lit(0).alias("k"))]  # a struct is never null
    v = F.col(value).cast("double")
    rows = df.filter(v.isNotNull() & ~F.isnan(v)).select(*[g.alias(k) for g, k in zip(groups, keys, strict=True)], v.alias("v"))
    counts = written(rows.groupBy(*keys, "v").agg(F.count("*").alias("n")), "value-counts")
    total = counts.groupBy(*keys).agg(F.sum("n").alias("total"), F.min("v").alias("low"), F.max("v").alias("high"))
    middle = F.explode(F.array_distinct(F.array(F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2))))
    # ``rank`` says which number of the whole group is wanted, ``left`` how many of the range come before it.
    ranges = written(total.withColumn("rank", middle).withColumn("left", F.col("rank")), "median-ranges")
    found = ranges.filter("low = high")
    while not (ranges := ranges.filter("low < high")).isEmpty():
        share = F.coalesce(F.try_divide(F.col("v") / 2 - F.col("low") / 2, F.col("high") / 2 - F.col("low") / 2), F.lit(0.0))
        bucket = F.when(F.col("v") == F.col("high"), buckets - 1).otherwise(F.least(F.floor(share * (buckets - 1)), F.lit(buckets - 2)))
        inside = counts.join(ranges, keys).filter(F.col("v").between(F.col("low"), F.col("high"))).withColumn("bucket", bucket.cast("int"))
        held = inside.groupBy(*keys, "rank", "total", "left", "bucket").agg(F.sum("n").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        before = F.coalesce(F.sum("n").over(Window.partitionBy(*keys, "rank").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        held = held.withColumn("before", before).filter((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("n")))
        ranges = written(held.select(*keys, "total", "low", "high", "rank", (F.col("left") - F.col("before")).alias("left")), "median-ranges")
        found = found.unionByName(ranges.filter("low = high"))
    medians = found.groupBy(*keys).agg(F.first("total").alias("n"), (F.sum(F.col("low") / F.lit(2.0)) * F.when(F.count("*") == 1, 2).otherwise(1)).alias(out))
    return medians.select(*[F.col(k)["k"].alias(c) for k, c in zip(keys, by, strict=False)], "n", out)
