"""Scoring and evaluation over tables of labels, predictions and probabilities.

Every metric is a small aggregate: rows are reduced to counts per (true,
predicted) pair or per threshold bucket in one partial-aggregate pass, and
the metric arithmetic runs over that tiny table.  Threshold sweeps bucket each
row once instead of copying it per threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tier number to text, as the project's label guide names the five tiers.
TIER_TEXT = {0: "falling", 1: "flat", 2: "rising", 3: "surging", 4: "soaring"}


def threshold_labels(df: DataFrame, p: str = "p", t: float = 0.5, out: str = "pred") -> DataFrame:
    """1 when p >= t (inclusive), else 0."""
    return df.withColumn(out, (F.col(p) >= F.lit(t)).cast("int"))


def argmax_class(probs: str = "probs"):
    """(label, confidence) of the most probable class; the lowest class on ties."""
    top = F.array_max(probs)
    return (F.array_position(probs, top) - 1).cast("int"), top


def with_prediction(df: DataFrame, probs: str = "probs", pred: str = "pred", conf: str = "conf") -> DataFrame:
    label, top = argmax_class(probs)
    return df.withColumns({pred: label, conf: top})


def rare_class_override(df: DataFrame, probs: str = "probs", pred: str = "pred", th: float = 0.10,
                        rare: int = 4, out_pred: str = "pred_th4", out_conf: str = "conf_th4") -> DataFrame:
    """Force class ``rare`` when its probability reaches ``th``; confidence follows the label."""
    forced = F.when(F.element_at(probs, rare + 1) >= F.lit(th), F.lit(rare)).otherwise(F.col(pred))
    return df.withColumn(out_pred, forced.cast("int")) \
             .withColumn(out_conf, F.element_at(probs, F.col(out_pred) + 1))


def label_domain(df: DataFrame, y: str = "y", pred: str = "pred") -> DataFrame:
    """Distinct union of true and predicted labels."""
    return df.select(F.col(y).alias("label")).union(df.select(F.col(pred).alias("label"))) \
        .filter(F.col("label").isNotNull()).distinct()


def pair_counts(df: DataFrame, y: str = "y", pred: str = "pred", group: list[str] | None = None) -> DataFrame:
    group = group or []
    return df.groupBy(*group, F.col(y).alias("true_label"), F.col(pred).alias("pred_label")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def confusion_from_counts(counts: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Full confusion table over the label domain of each group, zeros included.

    Label pairs come from exploding the (small) domain array twice, not from a join.
    """
    group = group or []
    labels = counts.select(*group, F.col("true_label").alias("l")).union(
        counts.select(*group, F.col("pred_label").alias("l")))
    dom = labels.groupBy(*group).agg(F.array_sort(F.collect_set("l")).alias("_dom"))
    grid = dom.select(*group, F.explode("_dom").alias("true_label"), "_dom") \
        .select(*group, "true_label", F.explode("_dom").alias("pred_label"))
    return grid.join(counts, group + ["true_label", "pred_label"], "left") \
        .select(*group, "true_label", "pred_label", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def confusion_matrix(df: DataFrame, y: str = "y", pred: str = "pred") -> DataFrame:
    return confusion_from_counts(pair_counts(df, y, pred))


def report_from_confusion(conf: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Precision, recall, F1 and support per label; 0/0 gives 0."""
    group = group or []
    tp = conf.filter(F.col("true_label") == F.col("pred_label")) \
        .select(*group, F.col("true_label").alias("label"), F.col("rows").alias("tp"))
    support = conf.groupBy(*group, F.col("true_label").alias("label")).agg(F.sum("rows").alias("support"))
    predicted = conf.groupBy(*group, F.col("pred_label").alias("label")).agg(F.sum("rows").alias("predicted"))
    j = support.join(tp, group + ["label"], "left").join(predicted, group + ["label"], "left") \
        .withColumns({"tp": F.coalesce("tp", F.lit(0)), "predicted": F.coalesce("predicted", F.lit(0))})
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    j = j.withColumns({"precision": precision, "recall": recall})
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
                    F.lit(0.0))
    return j.select(*group, F.col("label").cast("int").alias("label"), "precision", "recall",
                    f1.alias("f1"), F.col("support").cast("bigint").alias("support"),
                    F.col("tp").cast("bigint").alias("tp"))


def class_report(df: DataFrame, y: str = "y", pred: str = "pred") -> DataFrame:
    return report_from_confusion(confusion_matrix(df, y, pred)).drop("tp")


def metrics_from_report(report: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Accuracy, macro and weighted F1, macro recall (macro over the label domain)."""
    group = group or []
    return report.groupBy(*group).agg(
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg("f1").alias("f1_macro"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1_weighted"),
        F.avg("recall").alias("recall_macro"))


def classification_metrics(df: DataFrame, y: str = "y", pred: str = "pred") -> DataFrame:
    conf = confusion_matrix(df, y, pred)
    return metrics_from_report(report_from_confusion(conf))


def regression_error(df: DataFrame, y: str = "y", pred: str = "pred", digits: int = 5) -> DataFrame:
    """Row count, mean squared error and its root rounded half-to-even."""
    d = F.col(y).cast("double") - F.col(pred).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(d * d).alias("mse")) \
        .withColumn("rmse", F.bround(F.sqrt("mse"), digits))


def tune_binary_threshold(df: DataFrame, y: str = "y", p: str = "p", lo: int = 5, hi: int = 95,
                          scale: int = 100) -> DataFrame:
    """Binary F1 at thresholds lo/scale ... hi/scale; best marks the highest, ties to the smaller.

    Each row is bucketed once by the largest grid threshold it reaches; per
    threshold counts are suffix sums over the buckets.  If every F1 is 0, no
    row is marked best (the chosen threshold is then 0.0).
    """
    c = F.floor(F.col(p) * scale)
    c = F.when(c / scale > F.col(p), c - 1).otherwise(c)
    c = F.when((c + 1) / scale <= F.col(p), c + 1).otherwise(c)
    c = F.least(F.greatest(c, F.lit(lo - 1)), F.lit(hi)).cast("int")
    v = df.filter(F.col(p).isNotNull())
    b = v.groupBy(c.alias("bucket")).agg(
        F.count_if(F.col(y) == 1).alias("pos"), F.count_if(F.col(y) != 1).alias("neg"))
    zeros = v.agg(F.count(F.lit(1)).alias("_n")).select(
        F.explode(F.sequence(F.lit(lo - 1), F.lit(hi))).alias("bucket"),
        F.lit(0).cast("bigint").alias("pos"), F.lit(0).cast("bigint").alias("neg"))
    dense = b.unionByName(zeros).groupBy("bucket").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    suffix = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, 0)
    total = v.agg(F.count_if(F.col(y) == 1)).scalar()
    out = dense.select("bucket", F.sum("pos").over(suffix).alias("tp"), F.sum("neg").over(suffix).alias("fp")) \
        .filter(F.col("bucket").between(lo, hi))
    fn = total - F.col("tp")
    f1 = F.coalesce(F.try_divide(2.0 * F.col("tp"), 2.0 * F.col("tp") + F.col("fp") + fn), F.lit(0.0))
    out = out.select((F.col("bucket") / F.lit(float(scale))).alias("t"), f1.alias("f1"))
    w = Window.orderBy(F.desc("f1"), F.asc("t"))
    return out.withColumn("best", (F.row_number().over(w) == 1) & (F.col("f1") > 0))


def tune_override_threshold(df: DataFrame, y: str = "y", probs: str = "probs", pred: str = "pred",
                            thresholds=None, rare: int = 4) -> DataFrame:
    """Macro F1 of the rare-class override at each threshold; best is the highest, ties to the smaller.

    Rows are reduced to counts per (number of thresholds reached, truth,
    prediction); the per-threshold confusion tables come from that small table.
    """
    thresholds = thresholds or [round(0.05 * (i + 1), 2) for i in range(10)]
    pr = F.element_at(probs, rare + 1)
    reached = sum((F.when(pr >= F.lit(t), 1).otherwise(0) for t in thresholds), F.lit(0))
    small = df.groupBy(reached.alias("m"), F.col(y).alias("y"), F.col(pred).alias("pred")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    th = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(t).alias("th")) for i, t in enumerate(thresholds)])
    per = small.select("*", F.explode(th).alias("_t")).select(
        F.col("_t.th").alias("th"), "y",
        F.when(F.col("m") > F.col("_t.i"), F.lit(rare)).otherwise(F.col("pred")).alias("pred"), "rows")
    counts = per.groupBy("th", F.col("y").alias("true_label"), F.col("pred").alias("pred_label")) \
        .agg(F.sum("rows").alias("rows"))
    conf = confusion_from_counts(counts, ["th"])
    m = metrics_from_report(report_from_confusion(conf, ["th"]), ["th"])
    w = Window.orderBy(F.desc("f1_macro"), F.asc("th"))
    return m.select("th", "f1_macro").withColumn("best", F.row_number().over(w) == 1)


def leaderboard(scored: DataFrame, y: str, variants: dict[tuple[str, str], str], digits: int = 4) -> DataFrame:
    """Metrics per (model, variant) prediction column, rounded, ranked by falling macro F1."""
    arr = F.array(*[F.struct(F.lit(m).alias("model"), F.lit(v).alias("variant"), F.col(c).alias("pred"))
                    for (m, v), c in variants.items()])
    long = scored.select(F.col(y).alias("y"), F.explode(arr).alias("_v")).select("y", "_v.*")
    counts = long.groupBy("model", "variant", F.col("y").alias("true_label"), F.col("pred").alias("pred_label")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    g = ["model", "variant"]
    conf = confusion_from_counts(counts, g)
    m = metrics_from_report(report_from_confusion(conf, g), g)
    m = m.select(*g, *[F.bround(c, digits).alias(c) for c in ["accuracy", "f1_macro", "f1_weighted", "recall_macro"]])
    w = Window.orderBy(F.desc("f1_macro"), F.asc("model"), F.asc("variant"))
    return m.withColumn("rank", F.row_number().over(w).cast("int"))


def describe_tiers(label, guide: dict | None = None, default=None):
    """Tier number to text; unknown values give ``default``."""
    guide = guide or TIER_TEXT
    pairs = []
    for k, v in guide.items():
        pairs += [F.lit(k), F.lit(v)]
    m = F.create_map(*pairs)
    out = F.try_element_at(m, label.cast("int"))
    return F.coalesce(out, F.lit(default)) if default is not None else out
