"""Exact Jaccard join of documents by their word shingles, and the groups it links.

Jaccard distance is a metric, but almost all documents lie at distance 1 from any pivot, so
pivots alone cannot part a corpus. A first cut therefore splits the space of shingles into so
many classes that two linked documents must agree in one; documents that agree somewhere gather
around the pivot of that place. Such a region is joined exactly. A region that is too large is
parted into rings of rising distance from its pivot: by the triangle inequality links reach no
further than the next ring, so each document goes to its own ring and the next one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemetrics.llm.common import LISTS, map_lists, packed_texts, shuffle_partitions, stored_lean, texts, unpacked
from solemetrics.sources.tables import read_table

ODD = np.uint64(0x9E3779B97F4A7C15)
GROWTH = 1.6  # of set sizes from one level to the next


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word; of bytes, only A to Z change case and only ASCII white space parts words."""
    words = text.encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, or of the whole shorter text."""
    hashed = word_hashes(text)
    if not len(hashed):
        return hashed
    size = min(words, len(hashed))
    out = np.full(len(hashed) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ hashed[i : i + len(out)]) * ODD
        out ^= out >> np.uint64(29)
    return np.unique(out)


def set_key(found: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(found.tobytes())


def level_starts(largest: int) -> list[int]:
    starts = [1]
    while starts[-1] <= largest:
        starts.append(int(starts[-1] * GROWTH) + 1)
    return starts


def places(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys of places of which two sets that are ``percent`` alike share at least one.

    Sets of a level differ in at most d shingles, so of more than d classes that hold any, one
    is free of differences. A set that fills too few classes also gives its first shingles.
    """
    n, starts, out = len(found), level_starts(len(found) * 100 // percent), []
    own = max(i for i, s in enumerate(starts) if s <= n)
    levels = [own, own + 1] if n * 100 // percent >= starts[own + 1] else [own]
    mixed = np.concatenate((np.zeros(1, np.uint64), np.cumsum((found ^ found >> np.uint64(31)) * ODD, dtype=np.uint64)))
    for level in levels:
        top = int(starts[level] * GROWTH)
        most = 2 * top * (100 - percent) // (100 + percent)
        classes = most + 1 + (most // 12 + 1) * (most > 0)
        of = (found >> np.uint64(32)) * np.uint64(classes) >> np.uint64(32)
        cut = np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1], [True])))
        salt = np.uint64(level * 2 + 1)
        out.append((mixed[cut[1:]] - mixed[cut[:-1]] ^ salt) * ODD)
        if len(cut) - 1 <= most:
            first = n - -(-n * percent // 100) + 1
            out.append((found[:first] ^ salt + np.uint64(1 << 40)) * ODD)
    return np.concatenate(out)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """Size and key of every document's set; an empty set has no key."""

    def run(rows: LISTS) -> LISTS:
        found = [shingle_set(text, words) for text in rows["text"]]
        return {"doc_id": rows["doc_id"], "n_shingles": [len(x) for x in found], "set_id": [set_key(x) if len(x) else None for x in found]}

    return map_lists(texts(docs), run, "doc_id long, n_shingles long, set_id binary")


def _regions(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``region`` and ``set_id``: sets that share a place belong to the least of them, the pivot.

    Places travel in packed blocks, one for each target task and batch, in which copies of a
    set count once.
    """
    tasks = shuffle_partitions(docs.sparkSession)
    pairs = np.dtype([("place", "<u8"), ("set", "V16")])

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 4096):
                held = {}
                for text in batch.slice(i, 4096).column(0).to_pylist():
                    found = shingle_set(text, words)
                    if len(found):
                        held.setdefault(set_key(found), found)
                if not held:
                    continue
                found = [places(x, percent) for x in held.values()]
                rows = np.empty(sum(map(len, found)), pairs)
                rows["place"] = np.concatenate(found)
                rows["set"] = np.repeat(np.frombuffer(b"".join(held), "V16"), [len(x) for x in found])
                task = (rows["place"] % np.uint64(tasks)).astype(np.int64)
                order = np.argsort(task, kind="stable")
                cut = np.searchsorted(task[order], np.arange(tasks + 1))
                parts = [(t, rows[order[a:b]].tobytes()) for t, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)) if b > a]
                yield pa.RecordBatch.from_pydict({"task": [t for t, _ in parts], "held": [x for _, x in parts]}, schema=pa.schema([("task", pa.int32()), ("held", pa.binary())]))

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        held = np.frombuffer(b"".join(rows["held"]), pairs)
        held = held[np.argsort(held["place"], kind="stable")]
        start = np.flatnonzero(np.concatenate(([True], held["place"][1:] != held["place"][:-1])))
        size = np.diff(np.append(start, len(held)))
        found = set()
        for a, n in zip(start[size > 1].tolist(), size[size > 1].tolist(), strict=True):
            sets = {x.tobytes() for x in held["set"][a : a + n]}
            if len(sets) > 1:
                pivot = min(sets)
                found.update((pivot, x) for x in sets)
        return pd.DataFrame(sorted(found), columns=["region", "set_id"])

    packed = texts(docs).select("text").mapInArrow(scatter, "task int, held binary")
    return packed.groupBy("task").applyInPandas(gather, "region binary, set_id binary").distinct()


def without_contained(regions: DataFrame) -> DataFrame:
    """``regions`` without those whose sets all lie in another region, which compares them too.

    The other region is the least one that holds the pivot, so a chain of such regions ends in
    one that stays.
    """
    outer = regions.filter("region < set_id").groupBy(F.col("set_id").alias("region")).agg(F.min("region").alias("outer"))
    inner = regions.join(outer, "region")
    held = regions.select(F.col("region").alias("outer"), "set_id")
    alone = inner.join(held, ["outer", "set_id"], "left_anti").select("region").distinct()
    contained = outer.join(alone, "region", "left_anti").select("region")
    return regions.join(contained, "region", "left_anti")


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of its group's first one.

    Each turn measures one set against all others. Pairs between two groups are all known once
    every set outside the largest group has had its turn.
    """
    sizes = np.array([len(x) for x in sets])
    values, joined = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    group, waiting = np.arange(len(sets)), np.ones(len(sets), bool)
    turn = 0
    while True:
        waiting[turn] = False
        own = np.zeros(len(values), np.int32)
        own[joined[starts[turn] : starts[turn] + sizes[turn]]] = 1
        common = np.add.reduceat(own[joined], starts)
        near = common * 100 >= (sizes + sizes[turn] - common) * percent
        merged = np.unique(group[near])
        group[np.isin(group, merged)] = merged[0]
        open_ = np.flatnonzero(waiting & (group != np.bincount(group).argmax()))
        if not len(open_):
            return group
        turn = int(open_[0])


def _part(members: DataFrame, shingled: Callable[[str], np.ndarray], percent: int, most: int) -> DataFrame:
    """Part regions of more than ``most`` sets into rings around their pivots, then into blocks.

    Where even a ring is too large, every two of its blocks meet in one cell.
    """
    sizes = members.groupBy("region").agg(F.count("*").alias("size"))
    large = stored_lean(sizes.filter(F.col("size") > most), "large-regions")
    if large.isEmpty():
        return members.withColumn("cell", F.lit("0"))
    small = members.join(large, "region", "left_anti").withColumn("cell", F.lit("0"))
    pivots = members.filter("region = set_id").select("region", F.col("text").alias("pivot")).join(large.select("region"), "region")

    @F.pandas_udf("int")
    def ring(own: pd.Series, pivot: pd.Series) -> pd.Series:
        found, last, b = [], None, None
        for text, other in zip(own, pivot, strict=True):
            if other != last:
                last, b = other, shingled(*unpacked([other]))
            a = shingled(*unpacked([text]))
            common = len(np.intersect1d(a, b, assume_unique=True))
            union = len(a) + len(b) - common
            found.append((union - common) * 100 // (union * (100 - percent)))
        return pd.Series(found)

    rings = members.join(pivots, "region").withColumn("own", ring("text", "pivot")).drop("pivot")
    rings = stored_lean(rings.withColumn("ring", F.explode(F.array("own", F.col("own") + 1))).drop("own"), "rings")
    blocks = rings.groupBy("region", "ring").agg(F.ceil(2 * F.count("*") / most).cast("int").alias("blocks"))
    placed = rings.join(blocks, ["region", "ring"]).withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = placed.withColumn("other", other).withColumn("cell", F.concat_ws(":", "ring", F.least("block", "other"), F.greatest("block", "other")))
    return small.unionByName(cells.select(*small.columns))


def _links(members: DataFrame, shingled: Callable[[str], np.ndarray], percent: int) -> DataFrame:
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["set_id"].tolist()
        group = linked_sets([shingled(*unpacked([x])) for x in rows["text"]], percent)
        found = [(keys[i], keys[g]) for i, g in enumerate(group.tolist()) if i != g]
        return pd.DataFrame(found, columns=["a", "b"])

    return members.groupBy("region", "cell").applyInPandas(join, "a binary, b binary")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that links ``a``-``b`` lead to.

    Each turn takes the least root among the neighbours, then that root's own root, until
    nothing changes.
    """
    both = stored_lean(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = stored_lean(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root")).withColumnRenamed("a", "node"), "roots")
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        step = roots.join(near, roots["node"] == near["a"]).select("node", "root", F.least("root", "near").alias("new"))
        jump = roots.select(F.col("node").alias("new"), F.col("root").alias("far"))
        step = step.join(jump, "new", "left").select("node", "root", F.least("new", "far").alias("new"))
        step = stored_lean(step, "roots")
        roots = step.select("node", F.col("new").alias("root"))
        if step.filter("new < root").isEmpty():
            return roots


def linked_groups(docs: DataFrame, sets: DataFrame, regions: DataFrame, shingled: Callable[[str], np.ndarray], percent: int, region_sets: int = 4000) -> DataFrame:
    """``sets`` with ``component_id``, the least document that links lead to.

    ``sets`` has ``doc_id`` and ``set_id``, ``regions`` the sets to compare with each other, of
    which the least names the region. Sets travel as compressed texts, which are much smaller;
    ``shingled`` builds them again where they are compared. Documents without a ``set_id`` link
    with nothing.
    """
    regions = stored_lean(without_contained(regions), "outer-regions")
    first = sets.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    wanted = first.join(regions.select("set_id").distinct(), "set_id")
    found = packed_texts(texts(docs)).join(wanted.hint("shuffle_hash"), "doc_id").select("set_id", "text")
    members = stored_lean(regions.join(found, "set_id"), "region-members")
    roots = connected(_links(_part(members, shingled, percent, region_sets), shingled, percent))
    grouped = first.join(roots, first["set_id"] == roots["node"], "left").select("set_id", F.col("doc_id").alias("first_id"), F.coalesce("root", "set_id").alias("root"))
    grouped = stored_lean(grouped, "set-groups")
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = grouped.join(least, "root").select("set_id", "component_id")
    return sets.join(ids, "set_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, region_sets: int = 4000) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least document that links lead to.

    Two documents link when their shingle sets are at least ``percent`` % alike. Null, empty
    and blank texts link with nothing, not even with each other.
    """
    sets = stored_lean(_sets(docs, words), "shingle-sets")
    regions = stored_lean(_regions(docs, words, percent), "regions")
    groups = linked_groups(docs, sets, regions, lambda text: shingle_set(text, words), percent, region_sets)
    return groups.select("doc_id", "n_shingles", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents whose four-word shingles are at least 85 % alike."""
    return similar_documents(read_table(spark, folder, "documents"), words=4, percent=85)
