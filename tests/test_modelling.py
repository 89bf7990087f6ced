"""Boosted trees, k-means and the tier jobs on small invented rows."""

import numpy as np
import pandas as pd
import pytest
from solemetrics.ml.models import silhouette_per_row
from solemetrics.plans import features as FT
from solemetrics.plans import modelling as M
from solemetrics.session import run_folder


def invented(rows=3000, seed=1):
    """Five labels that depend on two numbers, a flag and on whether a third number is missing."""
    random = np.random.default_rng(seed)
    out = pd.DataFrame({"a": random.normal(size=rows), "b": random.normal(size=rows), "flag": random.integers(0, 2, rows), "c": random.normal(size=rows), "same": 1.0})
    out.loc[random.random(rows) < 0.3, "c"] = None
    out["y"] = np.digitize(out["a"] * out["b"] + out["flag"] + out["c"].isna() + random.normal(0, 0.1, rows), [-0.3, 0.3, 0.9, 1.5])
    out["id"] = range(rows)
    return out


INPUTS = ["a", "b", "flag", "c", "same"]


def tier_rows(spark):
    random = np.random.default_rng(6)
    data = pd.DataFrame({c: random.integers(0, 2, 600) if c.startswith("color") else random.normal(size=600) for c in FT.MODEL_INPUTS})
    data["target_label"] = np.digitize(data["recent_avg_premium_5"], [-1, -0.3, 0.3, 1])
    data["product_id"], data["trade_date"] = "1", "2024-01-01"
    data["part"] = random.choice(["train", "train", "valid", "test"], 600)
    return spark.createDataFrame(data)


def test_tier_models_keep_features_and_threshold(spark):
    table = tier_rows(spark)
    models = M.fit_tier_models(spark, table, rounds=8)
    path = run_folder(spark, "test-tiers")
    models.save(spark, path)
    again = M.TierModels.load(spark, path)
    assert again.full.features == FT.MODEL_INPUTS and again.threshold == models.threshold in M.OVERRIDE_GRID
    assert again.refined.features == models.refined.features and "recent_avg_premium_5" in again.refined.features
    scored = M.tier_scores(table.drop("target_label", "part"), again.refined)
    assert scored.columns == ["product_id", "trade_date", "size", "pred", "confidence", "probabilities"] and scored.count() == 600


class Fitted(Exception):
    """Carries the settings of the first fit, which then need not run."""


@pytest.mark.parametrize("job", [M.boosted_multiclass, M.feature_importance, M.tier_model, M.prediction_report, M.compare_models, M.score_saved_model])
def test_jobs_train_all_rounds(spark, monkeypatch, job):
    def fit(train, features, label, weight, classes, rounds, depth, rate):
        raise Fitted(rounds, depth, rate)

    table = spark.createDataFrame([("1", "train", 0)], "product_id string, part string, target_label int")
    monkeypatch.setattr(M, "tier_table", lambda spark, folder: table)
    monkeypatch.setattr(M, "fit_boosted_trees", fit)
    with pytest.raises(Fitted) as settings:
        job(spark, "unused")
    assert settings.value.args == (300, 4, 0.05)


def _dated_trades(spark, later_factor=1.0):
    """Invented trades of 200 days whose premium follows the trend, with other premiums in the last 30 days."""
    random = np.random.default_rng(9)
    out = pd.DataFrame({c: random.normal(size=2400) for c in FT.NUMERIC_INPUTS} | {c: 0 for c in FT.CL.COLOR_COLUMNS})
    day = np.arange(2400) % 200
    out["premium_ratio"] = np.exp(out["trend_retention"] + random.normal(0, 0.1, 2400)) * np.where(day >= 170, later_factor, 1) - 0.5
    out["log_premium_ratio"] = np.log1p(out["premium_ratio"])
    out["trade_date"] = (pd.Timestamp("2024-01-01") + pd.to_timedelta(day, "D")).date
    return spark.createDataFrame(out.assign(product_id=[str(i % 40) for i in range(2400)]))


def test_backtest_learns_from_earlier_trades_only(spark):
    found = M.backtest(_dated_trades(spark), test_days=30, rounds=20)
    scored = found.toPandas()
    assert len(scored) == 360 and set(scored["true_tier"]) == set(range(5))
    assert scored.sort_values("premium_ratio")["true_tier"].is_monotonic_increasing
    months = M.metrics_by_month(found).toPandas()
    assert len(months) == 2 and months["f1_macro"].min() > 0.6
    other = M.backtest(_dated_trades(spark, 3.0), test_days=30, rounds=20).toPandas()
    assert sorted(scored["confidence"]) == sorted(other["confidence"]) and scored["true_tier"].mean() < other["true_tier"].mean()


def test_backtest_without_earlier_trades(spark):
    rows = _dated_trades(spark)
    found = M.backtest(rows, test_days=1000)
    assert found.count() == 2400 and found.filter("true_tier is not null or pred is not null").isEmpty()
    assert M.backtest(rows.limit(0)).isEmpty()


def test_silhouette_adds_up_small_blocks(spark):
    random = np.random.default_rng(3)
    x, own = random.normal(size=(40, 2)), random.integers(0, 3, 40)
    x += own[:, None]
    rows = spark.createDataFrame([(f"r{i}", *map(float, p), int(c)) for i, (p, c) in enumerate(zip(x, own, strict=True))], "id string, a double, b double, c int")
    found = silhouette_per_row(rows, "id", ["a", "b"], "c", block_rows=7).collect()
    far = np.sqrt(((x[:, None] - x) ** 2).sum(-1))
    assert len(found) == 40
    for r in found:
        i = int(r.id[1:])
        inner = far[i, own == own[i]].sum() / ((own == own[i]).sum() - 1)
        outer = min(far[i, own == c].mean() for c in range(3) if c != own[i])
        assert r.s == pytest.approx((outer - inner) / max(outer, inner), abs=1e-12)
