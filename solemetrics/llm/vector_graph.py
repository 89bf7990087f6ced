"""Nearest neighbours by cosine through pruned directed graphs, one for each shard.

Greedy searches propose neighbours for every vector. Pruning keeps a neighbour only if no
nearer kept one is much closer to it, so that edges lead in different directions. A query
walks each shard's graph with a beam of its best finds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solemetrics.llm.common import LISTS, map_lists, stored
from solemetrics.sources.tables import read_table

DEGREE, BEAM, RELAXED = 24, 64, 1.2
GRAPH = "dim int, shard int, members array<array<long>>, vectors binary, edges binary"


class VectorGraph:
    """Unit vectors, the out-edges of each and the vector nearest to the middle, the entry."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray):
        self.vectors, self.edges = vectors, edges
        self.entry = int(np.argmax(vectors @ vectors.mean(0)))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best finds of every query, nearest first, and their distances.

        All queries take their steps together; a query is done when its beam holds nothing new.
        """
        rows = np.arange(len(queries))
        ids = np.full((len(queries), beam), -1)
        far = np.full((len(queries), beam), np.inf, np.float32)
        open_ = np.zeros((len(queries), beam), bool)
        seen = np.zeros((len(queries), len(self.vectors)), bool)
        ids[:, 0], far[:, 0], open_[:, 0] = self.entry, 1 - queries @ self.vectors[self.entry], True
        seen[:, self.entry] = True
        while True:
            rows = np.flatnonzero(open_.any(1))
            if not len(rows):
                return ids, far
            best = np.where(open_[rows], far[rows], np.inf).argmin(1)
            open_[rows, best] = False
            near = self.edges[ids[rows, best]]
            repeated = np.tril(near[:, :, None] == near[:, None, :], -1).any(2)
            new = ~seen[rows[:, None], near] & ~repeated
            seen[rows[:, None], near] = True
            away = np.where(new, 1 - np.einsum("qd,qkd->qk", queries[rows], self.vectors[near]), np.inf)
            all_far = np.concatenate((far[rows], away), 1)
            keep = np.argsort(all_far, 1, kind="stable")[:, :beam]
            far[rows] = np.take_along_axis(all_far, keep, 1)
            ids[rows] = np.take_along_axis(np.concatenate((ids[rows], near), 1), keep, 1)
            open_[rows] = np.take_along_axis(np.concatenate((open_[rows], new), 1), keep, 1) & np.isfinite(far[rows])


def pruned(vectors: np.ndarray, nodes: np.ndarray, near: np.ndarray, relaxed: float) -> np.ndarray:
    """Up to DEGREE of the proposed neighbours ``near`` of each node; free places repeat the first."""
    own = vectors[nodes]
    away = 1 - np.einsum("nd,nkd->nk", own, vectors[near])
    order = np.argsort(away, 1, kind="stable")
    near, away = np.take_along_axis(near, order, 1), np.take_along_axis(away, order, 1)
    alive = near != nodes[:, None]
    alive[:, 1:] &= near[:, 1:] != near[:, :-1]
    held, rows = vectors[near], np.arange(len(nodes))
    out = np.empty((len(nodes), DEGREE), np.int64)
    for k in range(DEGREE):
        first = alive.argmax(1)
        any_ = alive[rows, first]
        out[:, k] = np.where(any_, near[rows, first], out[:, 0] if k else nodes)
        between = 1 - np.einsum("nd,nkd->nk", held[rows, first], held)
        alive &= ~(any_[:, None] & (relaxed * between <= away))
        alive[rows, first] = False
    return out


def build(vectors: np.ndarray, batch: int = 1000) -> VectorGraph:
    """Start from random edges and renew every vector's edges twice, the second time relaxed."""
    n, random = len(vectors), np.random.default_rng(7)
    graph = VectorGraph(vectors, random.integers(0, n, (n, DEGREE)))
    for relaxed in (1.0, RELAXED):
        order = random.permutation(n)
        for i in range(0, n, batch):
            nodes = order[i : i + batch]
            found, _ = graph.search(vectors[nodes], BEAM)
            found = np.where(found < 0, nodes[:, None], found)
            graph.edges[nodes] = pruned(vectors, nodes, np.concatenate((found, graph.edges[nodes]), 1), relaxed)
            _add_back(graph, nodes, relaxed)
    return graph


def _add_back(graph: VectorGraph, nodes: np.ndarray, relaxed: float) -> None:
    """Propose each node to the neighbours that it has chosen, which prune their edges anew."""
    to, of = graph.edges[nodes].ravel(), np.repeat(nodes, DEGREE)
    order = np.argsort(to, kind="stable")
    to, of = to[order], of[order]
    targets, start, count = np.unique(to, return_index=True, return_counts=True)
    for a in range(0, int(count.max()), DEGREE):
        some = count > a
        place = start[some, None] + np.minimum(a + np.arange(DEGREE), count[some, None] - 1)
        near = np.concatenate((graph.edges[targets[some]], of[place]), 1)
        graph.edges[targets[some]] = pruned(graph.vectors, targets[some], near, relaxed)


def usable(embeddings: DataFrame) -> DataFrame:
    """Vectors with a direction: not null or zero, and all components finite numbers."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.select("vec_id", "embedding").filter(fine & F.exists("embedding", lambda x: x != 0))


def vector_graphs(embeddings: DataFrame, shard_rows: int, copies: int) -> DataFrame:
    """Graphs over the distinct vectors; each vector keeps its ``copies`` smallest keys."""
    order = Window.partitionBy("embedding").orderBy("vec_id")
    few = usable(embeddings).withColumn("place", F.row_number().over(order)).filter(F.col("place") <= copies)
    distinct = few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    shards = embeddings.count() // shard_rows + 1
    placed = distinct.withColumn("dim", F.size("embedding")).withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))

    def make(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float32)
        unit = vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
        edges = build(unit.astype(np.float32)).edges.astype(np.int32)
        return pd.DataFrame({"dim": rows["dim"].iloc[:1], "shard": rows["shard"].iloc[:1], "members": [rows["ids"].tolist()], "vectors": [vectors.tobytes()], "edges": [edges.tobytes()]})

    return stored(placed.groupBy("dim", "shard").applyInPandas(make, GRAPH), "vector-graphs")


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 4000, block: int = 1000) -> DataFrame:
    """The ``k`` nearest found of each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Vectors are compared with those of their own length only, never with their own row. Ties
    go to the smaller key. Unusable vectors take no part.
    """
    graphs = vector_graphs(embeddings, shard_rows, k + 1)
    blocks = queries.count() // block + 1
    asked = usable(queries).withColumn("dim", F.size("embedding")).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    asked = asked.groupBy("dim", "block").agg(F.collect_list(F.struct("vec_id", "embedding")).alias("asked"))

    def walk(rows: LISTS) -> LISTS:
        out: LISTS = {"query_id": [], "vec_id": [], "score": []}
        for dim, asked, members, vectors, edges in zip(*(rows[c] for c in ("dim", "asked", "members", "vectors", "edges")), strict=True):
            exact = np.frombuffer(vectors, np.float32).reshape(-1, dim).astype(np.float64)
            norms = np.sqrt((exact * exact).sum(1))
            graph = VectorGraph((exact / norms[:, None]).astype(np.float32), np.frombuffer(edges, np.int32).reshape(-1, DEGREE))
            wanted = np.array([q["embedding"] for q in asked], np.float64)
            length = np.sqrt((wanted * wanted).sum(1))
            found, _ = graph.search((wanted / length[:, None]).astype(np.float32), BEAM)
            for i, q in enumerate(asked):
                own = found[i][found[i] >= 0][: 4 * k]
                score = (exact[own] * wanted[i]).sum(1) / (norms[own] * length[i])
                best = sorted((-s, v) for s, at in zip(score.tolist(), own.tolist(), strict=True) for v in members[at] if v != q["vec_id"])[:k]
                out["query_id"] += [q["vec_id"]] * len(best)
                out["vec_id"] += [v for _, v in best]
                out["score"] += [-s for s, _ in best]
        return out

    pairs = graphs.join(asked, "dim").repartition("shard", "block")
    found = map_lists(pairs, walk, "query_id long, vec_id long, score double", rows=1)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every fiftieth key among all embeddings."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest(embeddings, embeddings.filter("vec_id % 50 = 0"))
