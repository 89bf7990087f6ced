"""Document quality from a linear-chain conditional random field over lines.

Every line gets the chance to be a good one, given its own look, that of its neighbours and
how labels follow each other. A document's quality is the mean of its lines' chances, weighted
by their length and set against what labelled documents show.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemetrics.llm.common import LISTS, held_out, map_lists, texts
from solemetrics.sources.tables import read_table

KINDS = ("newline", "blank", "upper", "lower", "digit", "stop", "sign", "wide")
KIND_OF = np.full(256, KINDS.index("sign"), np.uint8)
for _kind, _chars in (
    ("newline", b"\n"), ("blank", b" \t\r\x0b\x0c"), ("upper", bytes(range(65, 91))), ("lower", bytes(range(97, 123))),
    ("digit", b"0123456789"), ("stop", b".,;:'\"-()?"), ("wide", bytes(range(128, 256))),
):
    KIND_OF[list(_chars)] = KINDS.index(_kind)


@dataclass
class Lines:
    """Lines of many documents: looks, byte lengths, and each document's first line and count."""

    looks: np.ndarray
    length: np.ndarray
    first: np.ndarray
    count: np.ndarray


def twin_share(data: np.ndarray, kinds: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Share of each line's words that equal the word before in length, first and last byte."""
    inner = kinds > 1
    edge = np.flatnonzero(np.diff(np.concatenate(([False], inner, [False]))))
    first, last = edge[::2], edge[1::2] - 1
    look = np.stack((last - first, data[first], data[last]), 1)
    line = np.searchsorted(starts, first, side="right") - 1
    same = np.zeros(len(first), bool)
    same[1:] = (look[1:] == look[:-1]).all(1) & (line[1:] == line[:-1])
    return np.bincount(line, same, len(starts)) / np.maximum(np.bincount(line, minlength=len(starts)), 1)


def lines_of(all_texts: list[str]) -> Lines:
    """Count the kinds of characters in every line of all texts at once."""
    data = np.frombuffer("\n".join([*all_texts, ""]).encode(), np.uint8)
    kinds = KIND_OF[data]
    ends = np.flatnonzero(kinds == 0)
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = {k: np.add.reduceat(kinds == i, starts, dtype=np.int64) for i, k in enumerate(KINDS)}
    length = ends - starts
    some, letters = np.maximum(length, 1), np.maximum(n["upper"] + n["lower"] + n["wide"], 1)
    twins = twin_share(data, kinds, starts)
    own = np.stack([
        twins > 0.15, twins > 0.4,
        n["upper"] / letters > 0.5, n["sign"] / some > 0.02, n["sign"] / some > 0.1, n["digit"] / some > 0.2,
        n["stop"] / some > 0.15, n["blank"] / some < 0.05, n["blank"] / some > 0.3, length < 20, length == 0,
        np.concatenate(([False], (length[1:] == length[:-1]) & (n["blank"][1:] == n["blank"][:-1]) & (length[1:] > 20))),
    ], 1).astype(np.float64)
    count = np.array([text.count("\n") + 1 for text in all_texts])
    first = np.concatenate(([0], np.cumsum(count)[:-1])).astype(np.int64)
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first], after[first + count - 1] = 0, 0
    own[first, -1] = 0
    return Lines(np.concatenate((np.ones((len(own), 1)), own, before[:, :5], after[:, :5]), 1), length, first, count)


def marginals(scores: np.ndarray, follow: np.ndarray, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Chance of a good label for every line, and how often each label follows each.

    The forward and backward passes take the k-th line of all documents in one step.
    """
    order = np.argsort(-lines.count, kind="stable")
    first, count = lines.first[order], lines.count[order]
    active = np.searchsorted(-count, -np.arange(count[0]), side="left")
    local = np.exp(np.stack((np.zeros_like(scores), np.clip(scores, -30, 30)), 1))
    move, ahead, back = np.exp(follow), np.empty_like(local), np.ones_like(local)
    for k, n in enumerate(active):
        at = first[:n] + k
        ahead[at] = local[at] * (ahead[at - 1] @ move if k else 1.0)
        ahead[at] /= ahead[at].sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for k in range(len(active) - 1, 0, -1):
        at = first[: active[k]] + k
        right = local[at] * back[at]
        both = ahead[at - 1][:, :, None] * move * right[:, None]
        pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
        left = right @ move.T
        back[at - 1] = left / left.sum(1, keepdims=True)
    chance = ahead * back
    return chance[:, 1] / chance.sum(1), pairs


@dataclass
class QualityModel:
    """Weights of looks, of label successions, and of the document's mean chance."""

    weights: np.ndarray
    follow: np.ndarray
    slope: float
    base: float

    def mean_chance(self, lines: Lines) -> np.ndarray:
        good, _ = marginals(lines.looks @ self.weights, self.follow, lines)
        weight = lines.length + 1.0
        return np.add.reduceat(good * weight, lines.first) / np.add.reduceat(weight, lines.first)

    def __call__(self, all_texts: list[str]) -> np.ndarray:
        if not all_texts:
            return np.zeros(0)
        return 1 / (1 + np.exp(-(self.base + self.slope * self.mean_chance(lines_of(all_texts)))))


def fit(all_texts: list[str], good: np.ndarray, turns: int = 150) -> QualityModel:
    """Maximise the likelihood of labels, each line taking its document's, by scaled gradients."""
    lines = lines_of(all_texts)
    target = np.repeat(good, lines.count).astype(np.float64)
    inner = np.ones(len(target), bool)
    inner[lines.first] = False
    stays = np.array([[np.sum(inner & (target == 0)), 0], [0, np.sum(inner & (target == 1))]], float)
    theta, speed = np.zeros(lines.looks.shape[1] + 4), np.full(lines.looks.shape[1] + 4, 1e-8)
    for _ in range(turns):
        chance, pairs = marginals(lines.looks @ theta[:-4], theta[-4:].reshape(2, 2), lines)
        slope = np.concatenate((lines.looks.T @ (target - chance), (stays - pairs).ravel())) / len(target) - 1e-3 * theta
        speed += slope**2
        theta += 0.3 * slope / np.sqrt(speed)
    model = QualityModel(theta[:-4], np.clip(theta[-4:].reshape(2, 2), -3, 3), 1.0, 0.0)
    mean = model.mean_chance(lines)
    x = np.stack((np.ones_like(mean), mean), 1)
    line = np.zeros(2)
    for _ in range(30):  # Newton steps of a logistic fit with a small penalty
        p = 1 / (1 + np.exp(-(x @ line)))
        line += np.linalg.solve(x.T * (p * (1 - p)) @ x + np.eye(2) * 0.1, x.T @ (good - p) - 0.1 * line)
    return QualityModel(model.weights, model.follow, float(line[1]), float(line[0]))


def trained(docs: DataFrame, labels: DataFrame, most: int = 1500) -> QualityModel:
    """Learn from at most ``most`` good and as many bad training documents, in a hash's order.

    Without labels of both kinds every document gets the same score.
    """
    known = labels.select("doc_id", "quality").filter("quality is not null").filter(~held_out())
    order = F.xxhash64("doc_id")
    picked = known.filter("quality = 0").orderBy(order).limit(most).unionByName(known.filter("quality = 1").orderBy(order).limit(most))

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        found = fit(rows["text"].tolist(), rows["quality"].to_numpy())
        return pd.DataFrame({"weights": [found.weights.tolist()], "follow": [found.follow.ravel().tolist()], "slope": [found.slope], "base": [found.base]})

    sample = texts(docs).join(F.broadcast(picked), "doc_id").withColumn("sample", F.col("quality") * 0)  # bounded by ``most``
    found = sample.groupBy("sample").applyInPandas(learn, "weights array<double>, follow array<double>, slope double, base double").first()
    if found is None:
        return QualityModel(np.zeros(23), np.zeros((2, 2)), 0.0, 0.0)
    return QualityModel(np.array(found.weights), np.array(found.follow).reshape(2, 2), found.slope, found.base)


def quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1; a null text counts as one empty line."""

    def run(rows: LISTS) -> LISTS:
        return {"doc_id": rows["doc_id"], "score": model(rows["text"]).tolist()}

    return map_lists(texts(docs), run, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    scored = quality(docs, trained(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
