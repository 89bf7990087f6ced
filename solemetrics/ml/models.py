"""Model fitting and model-side statistics on Spark.

Linear and logistic regression are MLlib estimators (distributed fits).  Silhouette,
centroid distances, variance inflation and greedy feature selection are
composed from DataFrame operations; only fitted parameters and small
matrices (features x features) reach the driver.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType


FEATURES = "_features"


def assemble(df: DataFrame, cols: list[str], out: str = FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep").transform(
        df.withColumns({c: F.col(c).cast("double") for c in cols}))


def known(cols: list[str]):
    """True where all of ``cols`` are numbers."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in cols])


# ---------------------------------------------------------------- regression

def linear_regression(train: DataFrame, score: DataFrame, features: list[str], label: str,
                      pred: str = "pred") -> DataFrame:
    """Least squares with a free intercept (normal equations aggregated on executors).

    Fits on complete rows; rows without all features get a null prediction.
    """
    lr = LinearRegression(featuresCol=FEATURES, labelCol=label, predictionCol=pred, solver="normal",
                          regParam=0.0, fitIntercept=True, standardization=False)
    model = lr.fit(assemble(train.filter(known([*features, label])), features))
    scored = model.transform(assemble(score, features)).drop(FEATURES)
    return scored.withColumn(pred, F.when(known(features), F.col(pred)))


def logistic_regression(train: DataFrame, score: DataFrame, features: list[str], label: str, c: float = 1.0,
                        max_iter: int = 2000) -> DataFrame:
    """Binary L2 logistic model minimising mean log loss + ||w||^2 / (2 C n); p = P(label = 1).

    Fits on complete rows; rows without all features get a null probability.
    """
    train = train.filter(known([*features, label]))
    n = train.count()
    lr = LogisticRegression(featuresCol=FEATURES, labelCol=label, regParam=1.0 / (c * n), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=1e-12)
    model = lr.fit(assemble(train, features))
    out = model.transform(assemble(score, features))
    return out.withColumn("p", F.when(known(features), vector_to_array("probability")[1])).drop(FEATURES, "rawPrediction", "probability",
                                                                         "prediction")


# ---------------------------------------------------------------- clustering

def silhouette_per_row(df: DataFrame, id_col: str, features: list[str], cluster: str,
                       block_rows: int = 2000) -> DataFrame:
    """Silhouette of every complete row, Euclidean: s = (b - a) / max(a, b), 0 for a singleton cluster.

    Points are packed into blocks. Every block meets every block, and a task adds up the
    distances of one block's rows to another block's clusters, so that it holds two blocks.
    The work grows with the square of the rows, as the measure asks for.
    """
    xs = [F.col(c).cast("double") for c in features]
    pts = df.filter(known([*features, cluster])).select(
        F.col(id_col).alias("id"), F.col(cluster).cast("long").alias("c"), F.array(*xs).alias("x"))
    blocks = pts.count() // block_rows + 1
    packed = pts.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")) \
        .agg(F.collect_list(F.struct("id", "c", "x")).alias("rows"))
    met = packed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    pairs = met.join(packed.select(F.col("block").alias("other"), F.col("rows").alias("with")), "other")
    out = StructType([StructField("id", pts.schema["id"].dataType), StructField("c", LongType()), StructField("to", LongType()),
                      StructField("far", DoubleType()), StructField("n", LongType())])
    arrow = to_arrow_schema(out)

    def add_up(batches):
        for batch in batches:
            for own, others in zip(batch.column("rows"), batch.column("with")):
                own, others = own.values, others.values
                x, y = (part.field("x").flatten().to_numpy().reshape(len(part), -1) for part in (own, others))
                c = others.field("c").to_numpy()
                for label in np.unique(c):
                    part, far = y[c == label], np.zeros(len(x))
                    for i in range(0, len(part), 256):
                        far += np.sqrt(sum((x[:, None, k] - part[None, i:i + 256, k]) ** 2 for k in range(x.shape[1]))).sum(1)
                    same = [pa.array(np.full(len(x), v)) for v in (label, len(part))]
                    yield pa.RecordBatch.from_arrays([own.field("id"), own.field("c"), same[0], pa.array(far), same[1]], schema=arrow)

    # All that a block meets comes to one task, which adds it up before the shuffle.
    found = pairs.repartition("block").select("rows", "with").mapInArrow(add_up, out)
    sums = found.groupBy("id", "c", "to").agg(F.sum("far").alias("far"), F.sum("n").alias("n"))
    own = F.col("c") == F.col("to")
    per = sums.groupBy("id").agg(
        F.max(F.when(own & (F.col("n") > 1), F.col("far") / (F.col("n") - 1))).alias("a"),
        F.min(F.when(~own, F.col("far") / F.col("n"))).alias("b"))
    s = F.when(F.greatest("a", "b") > 0, (F.col("b") - F.col("a")) / F.greatest("a", "b"))
    single = F.col("a").isNull() | F.col("b").isNull()
    return per.select(F.col("id").alias(id_col), F.when(single, 0.0).otherwise(F.coalesce(s, F.lit(0.0))).alias("s"))


def silhouette(df: DataFrame, id_col: str, features: list[str], cluster: str, **kw) -> DataFrame:
    """Number of clusters and mean silhouette over all complete rows."""
    per = silhouette_per_row(df, id_col, features, cluster, **kw)
    k = df.filter(known([*features, cluster])).select(F.countDistinct(cluster)).scalar()
    return per.agg(F.avg("s").alias("silhouette")).select(k.cast("int").alias("clusters"), "silhouette")


def ordered_tiers(df: DataFrame, cluster: str, value: str, is_train, out: str = "tier") -> DataFrame:
    """Renumber clusters 0..k-1 by rising mean ``value`` over training rows (ties by cluster)."""
    means = df.filter(is_train).groupBy(cluster).agg(F.avg(value).alias("_m"))
    w = Window.partitionBy(F.lit(0)).orderBy("_m", cluster)
    mapping = means.withColumn(out, (F.row_number().over(w) - 1).cast("int")).select(cluster, out)
    return df.join(F.broadcast(mapping), cluster, "left")


def centroid_separation(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Euclidean distances between label centres for every pair i < j; is_max marks the largest.

    Centres are a per-label aggregate; the pairs are generated from the
    (small) array of centres with higher-order functions, not by a join.
    """
    cents = df.groupBy(label).agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in features])
    arr = cents.agg(F.array_sort(F.collect_list(F.struct(F.col(label).alias("l"),
                                                         F.array(*features).alias("v")))).alias("cs"))
    pairs = arr.select(F.explode(F.flatten(F.transform(
        "cs", lambda a: F.transform(F.filter("cs", lambda b: b["l"] > a["l"]),
                                    lambda b: F.struct(a["l"].alias("i"), b["l"].alias("j"),
                                                       F.sqrt(F.aggregate(F.zip_with(a["v"], b["v"],
                                                                                     lambda x, y: (x - y) * (x - y)),
                                                                          F.lit(0.0), lambda s, x: s + x))
                                                       .alias("distance")))))).alias("p")).select("p.*")
    mx = pairs.agg(F.max("distance")).scalar()
    return pairs.select(F.col("i").cast("int"), F.col("j").cast("int"), "distance",
                        (F.col("distance") == mx).alias("is_max"))


# ---------------------------------------------------------------- collinearity and selection

def gram(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """(X'X, column sums, n) over complete rows in one aggregate pass."""
    x = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).na.drop()
    aggs = [F.count(F.lit(1))] + [F.sum(c) for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.sum(F.col(a) * F.col(b)))
    row = x.agg(*aggs).first()
    n = int(row[0])
    sums = np.array([row[1 + i] or 0.0 for i in range(len(cols))], dtype=float)
    g = np.zeros((len(cols), len(cols)))
    k = 1 + len(cols)
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            g[i, j] = g[j, i] = row[k] or 0.0
            k += 1
    return g, sums, n


def vif_from_gram(g: np.ndarray, sums: np.ndarray, n: int, target: int, others: list[int]) -> float:
    """1 / (1 - R2) of one column on others without intercept; R2 uses the centred total."""
    yy = g[target, target]
    tss = yy - sums[target] ** 2 / n if n else 0.0
    if not others:
        rss = yy
    else:
        xtx = g[np.ix_(others, others)]
        xty = g[others, target]
        beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
        rss = yy - xty @ beta
    if tss <= 0:
        return math.inf
    r2 = 1.0 - rss / tss
    return math.inf if r2 >= 1.0 - 1e-15 else 1.0 / (1.0 - r2)


def variance_inflation(df: DataFrame, cols: list[str]) -> DataFrame:
    g, sums, n = gram(df, cols)
    rows = [(c, float(vif_from_gram(g, sums, n, i, [j for j in range(len(cols)) if j != i])))
            for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "feature string, vif double")


def rank_fusion(importance: DataFrame) -> DataFrame:
    """Rank features by gain and by weight (descending, ties take the minimum) and order by the mean."""
    w_all = Window.partitionBy(F.lit(0))
    r = importance.withColumns({
        "gain_rank": F.rank().over(w_all.orderBy(F.desc("gain"))).cast("int"),
        "weight_rank": F.rank().over(w_all.orderBy(F.desc("weight"))).cast("int")})
    r = r.withColumn("mean_rank", (F.col("gain_rank") + F.col("weight_rank")) / 2.0)
    return r.withColumn("order", F.row_number().over(w_all.orderBy("mean_rank", "feature")).cast("int")) \
        .select("feature", "gain_rank", "weight_rank", "mean_rank", "order")


def select_features(values: DataFrame, ranked: list[tuple[str, float]], vif_limit: float = 10.0,
                    max_features: int = 12, always: list[str] | None = None) -> list[str]:
    """Greedy selection in rank order: skip unused (weight 0), accept the first, then each
    candidate whose VIF on the accepted ones is below ``vif_limit``; stop at ``max_features``.
    ``always`` features are appended whatever happens.  One Gram-matrix pass serves every test.
    """
    cands = [f for f, w in ranked if w and w > 0]
    accepted: list[str] = []
    if cands:
        g, sums, n = gram(values, cands)
        idx = {c: i for i, c in enumerate(cands)}
        for c in cands:
            if len(accepted) >= max_features:
                break
            if not accepted:
                accepted.append(c)
                continue
            v = vif_from_gram(g, sums, n, idx[c], [idx[a] for a in accepted])
            if v < vif_limit:
                accepted.append(c)
    for a in always or []:
        if a not in accepted:
            accepted.append(a)
    return accepted
