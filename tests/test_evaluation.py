"""Evaluation jobs against brute-force Python on small rows built here.

The rows include a label that is never predicted, a prediction that is never
true, and probabilities lying exactly on grid thresholds.
"""

import math
import random

import pytest

from solemetrics.operators import evaluation as EV


def _pairs():
    rnd = random.Random(7)
    rows = [(i, rnd.choice([0, 1, 2, 4]), rnd.choice([0, 1, 2, 3])) for i in range(300)]
    rows += [(1000, 4, 4), (1001, 1, 3), (1002, 1, 1)]
    return rows


def _brute_report(rows):
    labels = sorted({y for _, y, _ in rows} | {p for _, _, p in rows})
    out = {}
    for c in labels:
        tp = sum(1 for _, y, p in rows if y == c and p == c)
        support = sum(1 for _, y, _ in rows if y == c)
        predicted = sum(1 for _, _, p in rows if p == c)
        prec = tp / predicted if predicted else 0.0
        rec = tp / support if support else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        out[c] = (prec, rec, f1, support, tp)
    return labels, out


@pytest.fixture
def scored(spark):
    return spark.createDataFrame(_pairs(), "id long, y int, pred int")


def test_confusion_matrix_has_every_pair(scored):
    rows = _pairs()
    labels, _ = _brute_report(rows)
    got = {(r.true_label, r.pred_label): r.rows for r in EV.confusion_matrix(scored).collect()}
    want = {(a, b): sum(1 for _, y, p in rows if y == a and p == b) for a in labels for b in labels}
    assert got == want


def test_class_report_and_metrics(scored):
    rows = _pairs()
    labels, want = _brute_report(rows)
    got = {r.label: r for r in EV.class_report(scored).collect()}
    assert sorted(got) == labels
    for c in labels:
        prec, rec, f1, support, _ = want[c]
        assert got[c].precision == pytest.approx(prec)
        assert got[c].recall == pytest.approx(rec)
        assert got[c].f1 == pytest.approx(f1)
        assert got[c].support == support
    m = EV.classification_metrics(scored).first()
    n = len(rows)
    assert m.accuracy == pytest.approx(sum(w[4] for w in want.values()) / n)
    assert m.f1_macro == pytest.approx(sum(w[2] for w in want.values()) / len(labels))
    assert m.f1_weighted == pytest.approx(sum(w[2] * w[3] for w in want.values()) / n)
    assert m.recall_macro == pytest.approx(sum(w[1] for w in want.values()) / len(labels))


def test_regression_error(spark):
    rows = [(1, 3.0, 2.5), (2, -1.0, 0.0), (3, 2.0, 2.0), (4, 10.0, 7.0)]
    df = spark.createDataFrame(rows, "id long, y double, pred double")
    r = EV.regression_error(df).first()
    mse = sum((y - p) ** 2 for _, y, p in rows) / len(rows)
    assert r.n == 4
    assert r.mse == pytest.approx(mse)
    assert r.rmse == pytest.approx(round(math.sqrt(mse), 5))


def test_tune_binary_threshold(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.random(), int(rnd.random() < 0.4)) for i in range(400)]
    rows += [(900 + i, i / 100, 1) for i in (5, 30, 95)] + [(990, None, 1), (991, 0.0, 0)]
    df = spark.createDataFrame(rows, "id long, p double, y int")
    got = {round(r.t, 2): (r.f1, r.best) for r in EV.tune_binary_threshold(df).collect()}
    valid = [(p, y) for _, p, y in rows if p is not None]
    want = {}
    for i in range(5, 96):
        t = i / 100
        tp = sum(1 for p, y in valid if p >= t and y == 1)
        fp = sum(1 for p, y in valid if p >= t and y != 1)
        fn = sum(1 for p, y in valid if p < t and y == 1)
        want[round(t, 2)] = 2 * tp / (2 * tp + fp + fn) if tp + fp + fn else 0.0
    assert sorted(got) == sorted(want)
    for t, f1 in want.items():
        assert got[t][0] == pytest.approx(f1), t
    best = min(want, key=lambda t: (-want[t], t))
    assert [t for t, (_, b) in got.items() if b] == [best]


def test_threshold_labels_inclusive(spark):
    df = spark.createDataFrame([(1, 0.5), (2, 0.4999), (3, None)], "id long, p double")
    got = {r.id: r.pred for r in EV.threshold_labels(df, "p", 0.5).collect()}
    assert got[1] == 1 and got[2] == 0
