"""How far the distributions of columns differ between two sets of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solemetrics.session import written


def distribution_gaps(rows: DataFrame, columns: list[str], recent: Column, digits: int = 6) -> DataFrame:
    """Per column: values and means of earlier and recent rows, and the largest gap of their shares.

    ``drift`` is the largest difference, over all numbers v, between the shares of both sides'
    values that are at most v. Values are rounded first; null and NaN do not count. A side
    without values has a null mean, and ``drift`` is then null.

    Equal values are counted first. Running counts are made within ranges of values, to which
    the counts of all lower ranges are added, so no task holds all values of a column.
    """
    spark = rows.sparkSession
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), digits).alias("value")) for c in columns]))
    values = rows.select(F.coalesce(recent, F.lit(False)).alias("recent"), named.alias("v")).select("recent", "v.*").filter("value is not null and not isnan(value)")
    counts = values.groupBy("feature", "value").agg(F.count_if(~F.col("recent")).alias("earlier"), F.count_if("recent").alias("recent"))
    counts = written(counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()), "value-counts")

    sides = ["earlier", "recent"]
    parts = counts.groupBy("feature", "part").agg(F.min("value").alias("low"), *[F.sum(s).alias(s) for s in sides])
    lower = Window.partitionBy("feature").orderBy("low").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    whole = Window.partitionBy("feature")
    parts = parts.select("feature", "part", *[F.coalesce(F.sum(s).over(lower), F.lit(0)).alias(f"{s}_lower") for s in sides], *[F.sum(s).over(whole).alias(f"n_{s}") for s in sides])
    within = Window.partitionBy("feature", "part").orderBy("value")
    shares = [F.try_divide(F.col(f"{s}_lower") + F.sum(s).over(within), F.col(f"n_{s}")) for s in sides]
    gaps = counts.join(parts, ["feature", "part"]).withColumn("gap", F.abs(shares[0] - shares[1]))
    found = gaps.groupBy("feature").agg(
        *[F.sum(s).alias(f"n_{s}") for s in sides],
        *[F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(s)).alias(f"mean_{s}") for s in sides],
        F.max("gap").alias("drift"))
    wanted = spark.createDataFrame([(c,) for c in columns], "feature string")
    return wanted.join(found, "feature", "left").fillna(0, ["n_earlier", "n_recent"])
