"""Model preparation: scaling, seeded hold-outs and class weights.

Fitted statistics are a handful of numbers per feature; they are computed by
one distributed aggregate and kept as plain values, like any MLlib model.
Splits are exact in size yet never sort the whole table: rows are hashed with
the seed, counted per hash bucket, and only the one bucket that straddles the
cut is ranked.
"""

from __future__ import annotations

import math
from functools import reduce
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 12


@dataclass
class Standardizer:
    """(x - mean) / population deviation per column; a zero deviation counts as 1."""
    cols: list[str]
    means: list[float]
    sds: list[float]
    suffix_map: dict | None = None

    def transform(self, df: DataFrame, out: list[str] | None = None) -> DataFrame:
        out = out or self.cols
        return df.withColumns({o: (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
                               for c, o, m, s in zip(self.cols, out, self.means, self.sds)})


def fit_standardizer(df: DataFrame, cols: list[str]) -> Standardizer:
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double"))]
    row = df.agg(*aggs).first()
    means = [float(row[2 * i]) if row[2 * i] is not None else 0.0 for i in range(len(cols))]
    sds = []
    for i in range(len(cols)):
        s = row[2 * i + 1]
        sds.append(1.0 if s is None or s == 0 or math.isnan(s) else float(s))
    return Standardizer(cols, means, sds)


def _hash(seed: int, key_cols: list[str]):
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])


def _join_same(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys``, in which a null equals a null."""
    other = right.withColumnsRenamed({k: f"_same_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [left[k].eqNullSafe(other[f"_same_{k}"]) for k in keys])
    return left.join(other, same).drop(*[f"_same_{k}" for k in keys])


def _exact_lowest(df: DataFrame, key_cols: list[str], seed: int, quota, group: list[str] | None = None,
                  out: str = "is_test") -> DataFrame:
    """Mark, per group, the ``quota`` rows with the lowest (hash, key); quota may be a column."""
    group = group or []
    h = df.withColumn("_h", _hash(seed, key_cols)).withColumn("_b", F.shiftright("_h", 64 - HASH_BUCKET_BITS))
    counts = h.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))).orderBy("_b") \
        .rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    if isinstance(quota, DataFrame):
        counts = _join_same(counts, quota, group)
    else:
        counts = counts.withColumn("_quota", F.lit(quota))
    counts = counts.withColumn("_state", F.when(F.col("_before") + F.col("_n") <= F.col("_quota"), F.lit(1))
                               .when(F.col("_before") >= F.col("_quota"), F.lit(0)).otherwise(F.lit(2)))
    j = _join_same(h, counts.select(*group, "_b", "_before", "_quota", "_state"), group + ["_b"])
    edge = j.filter(F.col("_state") == 2)
    rw = Window.partitionBy(*group, "_b").orderBy("_h", *key_cols)
    edge = edge.withColumn(out, F.row_number().over(rw) + F.col("_before") <= F.col("_quota"))
    rest = j.filter(F.col("_state") != 2).withColumn(out, F.col("_state") == 1)
    res = edge.unionByName(rest)
    return res.drop("_h", "_b", "_before", "_quota", "_state")


def split_random(df: DataFrame, key_cols: list[str], test_fraction: float = 0.2, seed: int = 25,
                 out: str = "is_test") -> DataFrame:
    """Exactly ceil(test_fraction * n) rows are test; membership depends on (seed, key) only."""
    quota = F.ceil(df.select(F.count(F.lit(1))).scalar() * F.lit(test_fraction))
    return _exact_lowest(df, key_cols, seed, quota, out=out)


def stratified_quotas(df: DataFrame, label: str, test_fraction: float = 0.2) -> DataFrame:
    """Test count per class by largest remainder, summing to ceil(test_fraction * n)."""
    c = df.groupBy(label).agg(F.count(F.lit(1)).alias("_cnt"))
    total = c.agg(F.sum("_cnt")).scalar()
    target = F.ceil(total * F.lit(test_fraction))
    exact = F.col("_cnt") * F.lit(test_fraction)
    c = c.withColumns({"_floor": F.floor(exact), "_rem": exact - F.floor(exact)})
    floors = c.agg(F.sum("_floor")).scalar()
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc("_rem"), F.asc(label))
    c = c.withColumn("_r", F.row_number().over(w))
    return c.select(label, (F.col("_floor") + F.when(F.col("_r") <= target - floors, 1).otherwise(0))
                    .cast("bigint").alias("_quota"))


def split_stratified(df: DataFrame, key_cols: list[str], label: str, test_fraction: float = 0.2,
                     seed: int = 212, out: str = "is_test") -> DataFrame:
    quotas = stratified_quotas(df, label, test_fraction)
    return _exact_lowest(df, key_cols, seed, quotas, group=[label], out=out)


def split_grouped(df: DataFrame, group_col: str, test_fraction: float = 0.2, seed: int = 42,
                  valid_fraction: float = 0.2) -> DataFrame:
    """Per distinct group: 'test' for a seeded fifth, then 'valid' for a fifth of the rest, else 'train'."""
    groups = df.select(group_col).filter(F.col(group_col).isNotNull()).distinct()
    g = split_random(groups, [group_col], test_fraction, seed, "_test")
    rest = g.filter(~F.col("_test")).select(group_col)
    v = split_random(rest, [group_col], valid_fraction, seed + 1, "_valid")
    parts = g.join(v, group_col, "left")
    return parts.select(group_col, F.when(F.col("_test"), "test").when(F.col("_valid"), "valid")
                        .otherwise("train").alias("part"))


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """weight = n / (classes * n_label) for each label present; rows without a label do not count."""
    df = df.filter(F.col(label).isNotNull())
    c = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_label"))
    n = df.select(F.count(F.lit(1))).scalar()
    k = c.select(F.count(F.lit(1))).scalar()
    return c.select(F.col(label).alias("label"), "n_label",
                    (n.cast("double") / (k * F.col("n_label"))).alias("weight"))
