"""Resale-premium tier modelling over the trade feature table.

The job: split products into train / validation / test, turn the clipped log
premium into five ordered tiers (k-means fitted on training products), weight
classes, fit boosted five-class trees, tune the top-tier override threshold on
validation products, select features by fused importance ranks and variance
inflation, refit, and compare both models with and without the override.

The feature table is computed once and check-pointed (lineage cut in the shared checkpoint
folder) before the fits. Fitted models are saved: every job that scores trades takes the folder
of saved models, and fits and saves new ones only where it gets none.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemetrics.ml import clustering as CU
from solemetrics.ml import models as ML
from solemetrics.ml import prepare as PR
from solemetrics.ml.boosting import BoostedTrees, fit_boosted_trees
from solemetrics.operators import cleaning as CL
from solemetrics.operators import evaluation as EV
from solemetrics.operators.drift import distribution_gaps
from solemetrics.plans import features as FT
from solemetrics.plans import queries as Q
from solemetrics.session import checkpoint_dir, run_folder, written

log = logging.getLogger(__name__)

K_TIERS = 5
TOP_TIER = 4
SPLIT_SEED = 42
# Boosting settings of the method: 300 rounds of depth-4 trees at rate 0.05.
ROUNDS, DEPTH, RATE = 300, 4, 0.05
OVERRIDE_GRID = [round(0.05 * (i + 1), 2) for i in range(10)]


def _split(trades: DataFrame) -> DataFrame:
    return PR.split_grouped(trades, "product_id", 0.2, SPLIT_SEED)


def split_grouped(spark: SparkSession, folder: str) -> DataFrame:
    return _split(Q.clean_trades(spark, folder))


def model_inputs(df: DataFrame) -> DataFrame:
    """The 22 inputs in training order; averages over earlier trades are 0 where there are none yet."""
    types = {"is_collaboration": "int", "golden_size": "int", "days_since_release": "int"}
    cols = {c: F.col(c).cast("int" if c in CL.COLOR_COLUMNS else types.get(c, "double")) for c in FT.MODEL_INPUTS}
    for c in ("rolling_price_std", "trade_interval_density", "recent_avg_premium_5"):
        cols[c] = F.coalesce(cols[c], F.lit(0.0))
    return df.withColumns(cols)


def modelling_table(spark: SparkSession, folder: str) -> DataFrame:
    """Trades with a premium, their split part and model inputs (check-pointed)."""
    trades = Q.stored_trades(spark, folder)
    t = Q.trade_features(spark, folder, trades).filter(F.col("premium_ratio").isNotNull())
    t = t.join(_split(trades), "product_id", "inner")
    t = model_inputs(t).select("product_id", "trade_date", "size", "premium_ratio", "log_premium_ratio", "part",
                               *[c for c in FT.MODEL_INPUTS if c != "size"])
    checkpoint_dir(spark)
    return t.checkpoint()


def premium_tier_table(table: DataFrame, k: int = K_TIERS, starts: int = 10) -> DataFrame:
    """Clipped log premium, standardised on training products, k-means into k, ordered by raw mean."""
    is_fit = F.col("part") != "test"
    scaler = PR.fit_standardizer(table.filter(is_fit), ["log_premium_ratio"])
    z = scaler.transform(table, ["z_premium"])
    best = CU.kmeans_best_of(z.filter(is_fit), ["z_premium"], k=k, starts=starts)
    labelled = best.assign(z, ["z_premium"], "cluster")
    tiers = ML.ordered_tiers(labelled, "cluster", "premium_ratio", is_fit, "target_label")
    return tiers


def premium_tiers(spark: SparkSession, folder: str) -> DataFrame:
    t = premium_tier_table(modelling_table(spark, folder))
    return t.select("product_id", "trade_date", "part", "premium_ratio", "log_premium_ratio", "cluster",
                    "target_label")


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    t = premium_tier_table(modelling_table(spark, folder))
    return t.select("product_id", "trade_date", "part", *FT.MODEL_INPUTS, "target_label")


def weighted(train: DataFrame, label: str = "target_label") -> DataFrame:
    w = PR.balanced_weights(train, label).select(F.col("label").alias(label), F.col("weight").alias("_w"))
    return train.join(F.broadcast(w), label, "left")


@dataclass
class TierModels:
    """Both tier models; the refined one also keeps the override threshold in its notes."""

    full: BoostedTrees
    refined: BoostedTrees

    @property
    def threshold(self) -> float:
        return self.refined.notes["threshold"]

    def save(self, spark: SparkSession, path: str) -> None:
        self.full.save(spark, f"{path}/full")
        self.refined.save(spark, f"{path}/refined")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TierModels:
        return cls(BoostedTrees.load(spark, f"{path}/full"), BoostedTrees.load(spark, f"{path}/refined"))


def tier_table(spark: SparkSession, folder: str) -> DataFrame:
    """Trades with their split part, model inputs and tier (check-pointed)."""
    return premium_tier_table(modelling_table(spark, folder)).checkpoint()


def _fit(train: DataFrame, features: list[str], rounds: int) -> BoostedTrees:
    return fit_boosted_trees(weighted(train), features, "target_label", "_w", K_TIERS, rounds, DEPTH, RATE)


def fit_tier_models(spark: SparkSession, table: DataFrame, rounds: int = ROUNDS) -> TierModels:
    """Fit the full model, tune the top-tier override, select features and fit the refined model.

    ``table`` has the columns of ``tier_table``. Test products take no part.
    """
    train = table.filter(F.col("part") != "test")
    with ThreadPoolExecutor(2) as pool:  # two independent fits
        tuner = pool.submit(_fit, table.filter(F.col("part") == "train"), FT.MODEL_INPUTS, rounds)
        full = pool.submit(_fit, train, FT.MODEL_INPUTS, rounds).result()
        tuner = tuner.result()
    scored = EV.with_prediction(tuner.predict(table.filter(F.col("part") == "valid")), "probs", "pred", "conf")
    tuned = EV.tune_override_threshold(scored, "target_label", "probs", "pred", OVERRIDE_GRID, TOP_TIER)
    best = tuned.filter("best").select("th").first()

    imp = full.importance(spark)
    ranked = ML.rank_fusion(imp).join(imp, "feature").orderBy("order").select("feature", "weight").collect()
    numeric = [(r["feature"], r["weight"]) for r in ranked if r["feature"] in FT.NUMERIC_INPUTS]
    refined = _fit(train, ML.select_features(train, numeric, 10.0, 12, always=CL.COLOR_COLUMNS), rounds)
    refined.notes["threshold"] = float(best[0]) if best else OVERRIDE_GRID[0]
    return TierModels(full, refined)


def saved_tier_models(spark: SparkSession, table: DataFrame, models: str | None) -> TierModels:
    """The models saved in ``models``, or new ones, which are then saved in a folder of their own."""
    if models is None:
        models = run_folder(spark, "tier-models")
        fit_tier_models(spark, table).save(spark, models)
        log.info("tier models in %s", models)
    return TierModels.load(spark, models)


def boosted_multiclass(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted five-class boosted trees on the 22 inputs; probabilities for test trades."""
    table = tier_table(spark, folder)
    model = _fit(table.filter(F.col("part") != "test"), FT.MODEL_INPUTS, ROUNDS)
    scored = EV.with_prediction(model.predict(table.filter(F.col("part") == "test")), "probs", "pred", "conf")
    return scored.select("product_id", "trade_date", "size", "target_label", "pred", "conf", "probs")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean split gain and split count per input of the boosted model."""
    return _fit(tier_table(spark, folder).filter(F.col("part") != "test"), FT.MODEL_INPUTS, ROUNDS).importance(spark)


def _score_both(m: TierModels, rows: DataFrame) -> DataFrame:
    s = m.full.predict(rows, "m1_probs")
    s = EV.with_prediction(s, "m1_probs", "m1_pred", "m1_conf")
    s = EV.rare_class_override(s, "m1_probs", "m1_pred", m.threshold, TOP_TIER, "m1_pred_th4", "m1_conf_th4")
    s = m.refined.predict(s, "m2_probs")
    s = EV.with_prediction(s, "m2_probs", "m2_pred", "m2_conf")
    s = EV.rare_class_override(s, "m2_probs", "m2_pred", m.threshold, TOP_TIER, "m2_pred_th4", "m2_conf_th4")
    return s


def tier_model(spark: SparkSession, folder: str, models: str | None = None) -> DataFrame:
    """Leaderboard of the full and refined models, plain and with the tuned override, on test products."""
    table = tier_table(spark, folder)
    m = saved_tier_models(spark, table, models)
    s = _score_both(m, table.filter(F.col("part") == "test"))
    board = EV.leaderboard(s, "target_label", {("m1", "plain"): "m1_pred", ("m1", "th4"): "m1_pred_th4",
                                               ("m2", "plain"): "m2_pred", ("m2", "th4"): "m2_pred_th4"})
    return board.withColumns({"threshold": F.lit(m.threshold), "features": F.lit(",".join(m.refined.features))})


def prediction_report(spark: SparkSession, folder: str, models: str | None = None) -> DataFrame:
    """Per test trade: keys, true tier, both models' label, confidence and text, with and without the
    override, and five probabilities each."""
    table = tier_table(spark, folder)
    m = saved_tier_models(spark, table, models)
    s = _score_both(m, table.filter(F.col("part") == "test"))
    cols = ["product_id", "trade_date", "size", F.col("target_label").alias("true_label")]
    for p in ("m1", "m2"):
        cols += [F.col(f"{p}_pred"), F.col(f"{p}_conf"), EV.describe_tiers(F.col(f"{p}_pred")).alias(f"{p}_diag"),
                 F.col(f"{p}_pred_th4"), F.col(f"{p}_conf_th4"),
                 EV.describe_tiers(F.col(f"{p}_pred_th4")).alias(f"{p}_diag_th4")]
        cols += [F.element_at(f"{p}_probs", i + 1).alias(f"{p}_p{i}") for i in range(K_TIERS)]
    cols.append(F.lit(m.threshold).alias("th4_threshold"))
    return s.select(*cols)


def _serving_rows(spark: SparkSession, folder: str, trades: DataFrame | None = None) -> DataFrame:
    return FT.serving_features(Q.trade_features(spark, folder, trades), with_colors=True)


def compare_models(spark: SparkSession, folder: str, models: str | None = None) -> DataFrame:
    """Score unseen (test-product) trades from their serving inputs with both models; flag agreement."""
    m = TierModels.load(spark, models) if models else saved_tier_models(spark, tier_table(spark, folder), None)
    trades = Q.stored_trades(spark, folder)
    unseen = _serving_rows(spark, folder, trades).join(_split(trades).filter(F.col("part") == "test"), "product_id", "left_semi")
    s = _score_both(m, unseen)
    return s.select("product_id", "trade_date", "m1_pred", "m2_pred",
                    (F.col("m1_pred") == F.col("m2_pred")).alias("agree"),
                    "m1_pred_th4", "m2_pred_th4",
                    (F.col("m1_pred_th4") == F.col("m2_pred_th4")).alias("agree_th4"))


def tier_scores(rows: DataFrame, model: BoostedTrees) -> DataFrame:
    """Most probable tier of each row, its probability and all five; only the model's features are read."""
    s = EV.with_prediction(model.predict(rows, "probabilities"), "probabilities", "pred", "confidence")
    return s.select("product_id", "trade_date", "size", "pred", "confidence", "probabilities")


def score_saved_model(spark: SparkSession, folder: str, models: str | None = None) -> DataFrame:
    """Score all trades that have their inputs with the saved refined model; without one, fit and save it first."""
    m = TierModels.load(spark, models) if models else saved_tier_models(spark, tier_table(spark, folder), None)
    return tier_scores(_serving_rows(spark, folder), m.refined)


def _first_recent_day(rows: DataFrame, days: int) -> dt.date:
    """The day after the latest trade less ``days``; any day where there are no rows."""
    latest = rows.agg(F.max("trade_date")).first()[0] or dt.date.max
    return latest - dt.timedelta(days=days - 1)


def input_drift(spark: SparkSession, folder: str, recent_days: int = 90) -> DataFrame:
    """How far the numeric model inputs of recent trades differ from those of earlier ones."""
    rows = written(FT.serving_features(Q.trade_features(spark, folder)), "serving-inputs")
    recent = F.col("trade_date") >= F.lit(_first_recent_day(rows, recent_days))
    return distribution_gaps(rows, FT.NUMERIC_INPUTS, recent)


def backtest(rows: DataFrame, test_days: int = 90, rounds: int = ROUNDS) -> DataFrame:
    """Fit tiers and classifier on the trades before the last ``test_days`` days, and score the others.

    ``rows`` have the model inputs, ``premium_ratio`` and ``log_premium_ratio``. Later trades take
    no part in tiers, class weights or trees. Without earlier trades nothing can be fitted, and
    tier and prediction are null.
    """
    later = F.col("trade_date") >= F.lit(_first_recent_day(rows, test_days))
    table = model_inputs(rows).withColumn("part", F.when(later, "test").otherwise("train"))
    test = table.filter("part = 'test'")
    if table.filter("part = 'train'").isEmpty():
        scored = test.withColumns({"target_label": F.lit(None), "pred": F.lit(None), "conf": F.lit(None)})
    else:
        tiers = written(premium_tier_table(table), "backtest-tiers")
        model = _fit(tiers.filter("part = 'train'"), FT.MODEL_INPUTS, rounds)
        scored = EV.with_prediction(model.predict(tiers.filter("part = 'test'")), "probs", "pred", "conf")
    return scored.select("product_id", "trade_date", "size", "premium_ratio", F.col("target_label").cast("int").alias("true_tier"),
                         F.col("pred").cast("int").alias("pred"), F.col("conf").cast("double").alias("confidence"))


def metrics_by_month(scored: DataFrame) -> DataFrame:
    """Accuracy and macro-F1 of predicted tiers for each calendar month."""
    month = ["month"]
    counts = EV.pair_counts(scored.withColumn("month", F.trunc("trade_date", "month")), "true_tier", "pred", month)
    report = EV.report_from_confusion(EV.confusion_from_counts(counts, month), month)
    return EV.metrics_from_report(report, month).select("month", "accuracy", "f1_macro")


def tier_backtest(spark: SparkSession, folder: str, test_days: int = 90, out: str | None = None) -> DataFrame:
    """How well a classifier fitted on earlier trades predicts the tiers of later ones.

    Writes the scored trades and their metrics per month to ``out``, by default a new folder
    beside the checkpoints.
    """
    out = out or run_folder(spark, "tier-backtest")
    rows = written(FT.serving_features(Q.trade_features(spark, folder), with_colors=True, keep=("premium_ratio", "log_premium_ratio")), "backtest-rows")
    scored = backtest(rows, test_days)
    scored.write.mode("overwrite").parquet(f"{out}/scored_trades")
    scored = spark.read.schema(scored.schema).parquet(f"{out}/scored_trades")
    metrics_by_month(scored).write.mode("overwrite").parquet(f"{out}/months")
    log.info("tier backtest: scored trades and metrics per month in %s", out)
    return scored
