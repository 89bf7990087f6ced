"""Toxicity of texts, with disguised words restored first.

A disguised word is read as a noisy message: a lattice offers the letters that each character
may stand for, and the most likely path under a letter model of the whole corpus is the
restored word. Learned weights of words and word beginnings then score the restored text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemetrics.llm.common import LISTS, held_out, map_lists, texts
from solemetrics.llm.minhash import shingles, signature
from solemetrics.sources.tables import read_table

LETTERS = " abcdefghijklmnopqrstuvwxyz"
CODES = np.zeros(256, np.int32)
for _i, _c in enumerate(LETTERS):
    CODES[ord(_c)] = CODES[ord(_c.upper())] = _i
#: Letters that digits and signs are written for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e"}
FILLERS = ".-_*~'"
#: A letter among signs or digits, or three equal letters in a row.
DISGUISED = re.compile(r"[^\W\d_][^\w\s,;:?)\"]+[^\W_]|[^\W\d_][\d@$!|+]|[\d@$|+(][^\W\d_]|([^\W\d_])\1\1")
#: Three or more single letters or signs written apart.
SPACED = re.compile(r"(?<!\S)[\w@$!|+(€](?:[ .*_-]{1,3}[\w@$!|+(€]){2,}(?!\w)")
GAP = re.compile(r"[ .*_-]+")
LETTER = re.compile(r"[^\W\d_]")
#: More than three equal characters in a row say no more than three.
REPEATED = re.compile(r"(.)\1{3,}", re.S)
TRIM = "\"'.,;:?!()[]{}<>«»“”„…*#%&$-_"


def letter_counts(docs: DataFrame) -> DataFrame:
    """How often each run of three letters occurs in all texts: ``code`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                at = CODES[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]
                total += np.bincount((at[:-2] * 27 + at[1:-1]) * 27 + at[2:], minlength=27**3) if len(at) > 2 else 0
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["code", "n"])

    return texts(docs).select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def letter_model(docs: DataFrame) -> np.ndarray:
    """Cost of each letter after the two before it. The table has 27 x 27 x 27 numbers at any size."""
    counts = np.full(27**3, 0.1)
    for code, n in letter_counts(docs).collect():
        counts[code] += n
    counts = counts.reshape(27, 27, 27)
    return -np.log(counts / counts.sum(2, keepdims=True))


def restored(word: str, costs: np.ndarray, repeats: bool = True) -> str:
    """The most likely letters behind a disguised word or a run of letters written apart.

    A character may be itself, a letter it is written for, or left out: fillers cheaply,
    letters only if they repeat the one before and ``repeats`` is set. A space is a gap inside
    a word or a border between two. Other characters stay as they are.
    """
    paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    for c in word:
        letters = STANDS_FOR.get(c, c)
        step: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (cost, text) in paths.items():
            if c == " ":
                options = [(0.0, ""), (0.0, " ")]
            else:
                options = [(1.0 if c in STANDS_FOR else 0.0, x) for x in letters] if c not in FILLERS else [(0.5, "")]
                if repeats and text and text[1] in letters:
                    options.append((1.0, ""))
            for own, x in options:
                at = LETTERS.find(x) if x else b
                state = (b, max(at, 0)) if x else (a, b)
                total = cost + own + (costs[a, b, at] if x and (at > 0 or x == " ") else 0.0)
                if state not in step or total < step[state][0]:
                    step[state] = total, (text, x) if x else text
        paths = step
    text = min(((cost + costs[a, b, 0], text) for (a, b), (cost, text) in paths.items()), key=lambda path: path[0])[1]
    found = []
    while text:
        text, x = text
        found.append(x)
    return "".join(reversed(found))


def written_apart(word: str) -> bool:
    """Whether this is a run of single letters with gaps."""
    return bool(SPACED.fullmatch(word) and LETTER.search(word))


def divided(run: str, costs: np.ndarray) -> list[str]:
    """The most likely words of letters written apart, without and with repeated letters."""
    run = GAP.sub(" ", run)
    return [restored(run, costs), restored(run, costs, repeats=False)]


def readings(word: str, costs: np.ndarray) -> set[str]:
    """The word without outer signs, and its restored form if it looks disguised.

    Letters written apart give all words of their most likely division.
    """
    word = REPEATED.sub(r"\1\1\1", word)
    plain = word.strip(TRIM)
    if written_apart(word):
        return {part for text in divided(word, costs) for part in text.split()}
    if not DISGUISED.search(word):
        return {plain}
    return {plain, restored(word.rstrip(".,;:?"), costs), restored(plain, costs)}


def parts(word: str) -> set[str]:
    """The word itself and its beginnings of four to six letters."""
    return {word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) >= n)}


def words_of(text: str) -> set[str]:
    """Distinct lower-case words, and runs of letters written apart."""
    text = text.lower()
    return {*text.split(), *(m[0] for m in SPACED.finditer(text))}


class Scorer:
    """Scores texts by the most telling part of their words; remembers words."""

    def __init__(self, weights: dict[str, float], rest: float, costs: np.ndarray):
        self._weights, self._rest, self._costs = weights, rest, costs
        self._known: dict[str, float] = {}
        self._words = [w for w in weights if len(w) > 3 and not w.endswith("-")]

    def _word(self, word: str) -> float:
        found = [self._weights[p] for w in readings(word, self._costs) for p in parts(w) if p in self._weights]
        if written_apart(word):  # rare words, such as insults, may be divided at the wrong gaps
            letters = [text.replace(" ", "") for text in divided(REPEATED.sub(r"\1\1\1", word), self._costs)]
            found += [self._weights[w] for w in self._words if any(w in text for text in letters)]
        return max(found, default=self._rest)

    def __call__(self, text: str) -> float:
        words = words_of(text)
        if len(self._known) > 400_000:
            self._known.clear()
        for word in words.difference(self._known):
            self._known[word] = self._word(word)
        out = max(map(self._known.__getitem__, words), default=self._rest)
        for word in [w for w in words if len(w) > 64]:  # long ones hardly come again
            del self._known[word]
        return out


def apart(texts_: pd.Series) -> np.ndarray:
    """Marks texts that are no near copy of an earlier one; copies would count as evidence again."""
    seen: set[tuple[int, int, int]] = set()
    out = np.ones(len(texts_), bool)
    for i, text in enumerate(texts_):
        least = signature(shingles(text))[:8].reshape(4, 2).tolist()
        bands = {(k, a, b) for k, (a, b) in enumerate(least)}
        out[i] = seen.isdisjoint(bands)
        seen |= bands
    return out


def learn(docs: pd.DataFrame, costs: np.ndarray) -> tuple[dict[str, float], float]:
    """Chance of toxicity given each telling part, and the chance without any.

    A part is telling if nearly all texts with it are toxic, and if that can't be chance among
    so many parts tried.
    """
    docs = docs[apart(docs["text"])]
    toxic = docs["toxic"].to_numpy() == 1
    share = float(np.clip(toxic.mean(), 1e-3, 0.999))

    @lru_cache(maxsize=300_000)
    def told(word: str) -> frozenset[str]:
        return frozenset(p for r in readings(word, costs) for p in parts(r))

    seen = [set().union(*map(told, words_of(t))) for t in docs["text"][toxic]]
    hits = {p: n for p, n in Counter(p for s in seen for p in s).items() if n >= 4}
    clean: Counter = Counter()
    for text in docs["text"][~toxic]:
        clean.update(hits.keys() & set().union(*map(told, words_of(text))))
    weights, least = {}, math.log(len(hits) + 1) + 5
    for part, n in hits.items():
        other = clean[part]
        rate = n / (n + other)
        surprise = n * math.log(rate / share) + (other * math.log((1 - rate) / (1 - share)) if other else 0)
        if rate > 0.95 and surprise > least:
            weights[part] = (n + 0.5) / (n + other + 1)
    missed = sum(not s & weights.keys() for s in seen)
    return weights, (missed + 0.5) / (missed + len(docs) - len(seen) + 2)


def trained(docs: DataFrame, labels: DataFrame, most: int = 1500) -> Scorer:
    """Learn from at most ``most`` toxic and three times as many other training documents.

    Documents are taken in the order of a hash, so the choice does not follow their storage.
    Without labels of both kinds every text gets the same score.
    """
    known = labels.select("doc_id", "toxic").filter("toxic is not null").filter(~held_out())
    order = F.xxhash64("doc_id")
    picked = known.filter("toxic = 1").orderBy(order).limit(most).unionByName(known.filter("toxic = 0").orderBy(order).limit(3 * most))
    costs = letter_model(docs)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        weights, rest = learn(rows, costs)
        return pd.DataFrame({"part": [*weights, ""], "weight": [*weights.values(), rest]})

    sample = texts(docs).join(F.broadcast(picked), "doc_id")  # bounded by ``most``
    one = sample.withColumn("sample", F.col("toxic") * 0)
    model = dict(one.groupBy("sample").applyInPandas(fit, "part string, weight double").collect())
    rest = model.pop("", 0.0)
    return Scorer(model, rest, costs)


def toxicity(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1; null and empty texts get the score of no finding."""

    def run(rows: LISTS) -> LISTS:
        return {"doc_id": rows["doc_id"], "score": [scorer(text) for text in rows["text"]]}

    return map_lists(texts(docs), run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity(docs, trained(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
