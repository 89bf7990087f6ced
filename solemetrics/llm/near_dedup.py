"""Near copies by one-permutation hashing: one hash of each shingle instead of one for each value.

The hashes fall into bins, and a bin's least hash is one value of the signature. A bin without
any takes the value of the first filled one in an order of its own, so that two signatures agree
in as large a share of their bins as the sets are alike. Documents that agree in a whole band of
bins share a bucket, and a bucket is a star around its least document. Each document is first
compared with one middle only. Where a star's documents remain apart after that, those outside
its largest group are compared with all others of the star, in blocks, so that no link between
two of its rays is lost. The full shingle sets decide which documents link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemetrics.llm.common import LISTS, Workspace, map_lists, stored, texts
from solemetrics.llm.jaccard_join import connected, set_key, shingle_set
from solemetrics.sources.tables import read_table

BIN_BITS = 7
BINS = 1 << BIN_BITS
#: Bins in a band. Two documents that are 80 % alike miss each other in all 32 bands once in 20 million times.
BAND = 4
#: In what order each bin looks for a filled one.
DONORS = np.argsort(np.random.default_rng(12).random((BINS, BINS)), 1)
#: Signature bits in which sets 80 % alike differ at most: 13 are usual, and 3 the deviation.
BITS_APART = 40
#: Shingles that one block of a star holds at most, about.
BLOCK_SHINGLES = 2_000_000
ODD = np.uint64(0x9E3779B97F4A7C15)
CELL = ["middle", "i", "j"]


def signature(found: np.ndarray) -> np.ndarray:
    """The least hash of each bin of a sorted, non-empty set of hashes."""
    of = (found >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(of, prepend=-1))
    out, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    out[of[first]], filled[of[first]] = found[first], True
    empty = np.flatnonzero(~filled)
    if len(empty):
        tries = DONORS[empty]
        out[empty] = out[tries[np.arange(len(empty)), filled[tries].argmax(1)]]
    return out


def bands(values: np.ndarray) -> np.ndarray:
    """One number for each band of a signature."""
    rows = values.reshape(-1, BAND)
    out = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for i in range(BAND):
        out = (out ^ rows[:, i]) * ODD
        out ^= out >> np.uint64(31)
    return out.view(np.int64)


def _signed(docs: DataFrame, words: int) -> DataFrame:
    def run(rows: LISTS) -> LISTS:
        out: LISTS = {"doc_id": rows["doc_id"], "n_shingles": [], "set_id": [], "low": [], "high": [], "bands": []}
        for text in rows["text"]:
            found = shingle_set(text, words)
            values = signature(found) if len(found) else None
            out["n_shingles"].append(len(found))
            out["set_id"].append(None if values is None else set_key(found))
            # The lowest bit of each value, as two numbers of 64 bits.
            low, high = (None, None) if values is None else np.packbits((values & np.uint64(1)).astype(np.uint8)).view(np.int64).tolist()
            out["low"].append(low)
            out["high"].append(high)
            out["bands"].append(None if values is None else bands(values))
        return out

    return map_lists(texts(docs), run, "doc_id long, n_shingles long, set_id binary, low long, high long, bands array<long>")


def _linked(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``-``b`` whose full sets are at least ``percent`` % alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                near.append(common * 100 >= (len(x) + len(y) - common) * percent)
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    of = [shingles.select(F.col("node").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab"]
    return pairs.select("a", "b").join(of[0], "a").join(of[1], "b").mapInArrow(run, "a long, b long")


def _cells(stars: DataFrame) -> DataFrame:
    """Rows of stars with more than one ``root``, in cells in which askers meet members.

    All documents are members; those outside the star's largest group also ask. Every block of
    askers meets every block of members in one cell, and the rows of a cell follow each other.
    """
    groups = stars.groupBy("middle", "root").agg(F.sum("size").alias("size"))
    ask, all_ = F.sum("size") - F.max("size"), F.sum("size")
    blocks = groups.groupBy("middle").agg(F.max_by("root", F.struct("size", "root")).alias("main"), F.count("*").alias("groups"), F.ceil(ask / BLOCK_SHINGLES).cast("int").alias("askers"), F.ceil(all_ / BLOCK_SHINGLES).cast("int").alias("members"))
    placed = stars.join(blocks.filter("groups > 1").drop("groups"), "middle")

    def block(of: str):
        return F.pmod(F.xxhash64("node"), of).cast("int")

    def every(of: str):
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    members = placed.withColumn("asks", F.lit(False)).withColumn("j", block("members")).withColumn("i", every("askers"))
    askers = placed.filter("root != main").withColumn("asks", F.lit(True)).withColumn("i", block("askers")).withColumn("j", every("members"))
    both = members.unionByName(askers).drop("main", "askers", "members")
    return both.repartition(*CELL).sortWithinPartitions(*CELL)


def _by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """One cell after the other, also where it spans several batches."""
    held, last = [], None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in CELL], 1)
        cut = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        for a, b in zip(cut[:-1], cut[1:], strict=True):
            if a == b:
                continue
            if held and last != tuple(keys[a]):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = tuple(keys[a])
    if held:
        yield pa.Table.from_batches(held)


def _columns(cell: pa.Table, names: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Row numbers of askers and members, and the named columns."""
    asks = cell.column("asks").to_numpy()
    return np.flatnonzero(asks), np.flatnonzero(~asks), [cell.column(c).to_numpy() for c in names]


def _close(cells: DataFrame, percent: int) -> DataFrame:
    """``middle`` and ``node`` of documents that may link with another group of their star.

    Sizes and signature bits decide.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _by_cell(batches):
            askers, members, (node, root, size, low, high) = _columns(cell, ["node", "root", "size", "low", "high"])
            low, high = low.view(np.uint64), high.view(np.uint64)
            found = np.zeros(len(node), bool)
            rows = max(1, 4_000_000 // len(members))
            for i in range(0, len(askers), rows):
                own = askers[i : i + rows, None]
                apart = np.bitwise_count(low[own] ^ low[members]).astype(np.int16) + np.bitwise_count(high[own] ^ high[members])
                least, most = np.minimum(size[own], size[members]), np.maximum(size[own], size[members])
                near = (apart <= BITS_APART) & (root[own] != root[members]) & (least * 100 >= most * percent)
                found[own[:, 0]] |= near.any(1)
                found[members] |= near.any(0)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(found.sum(), cell["middle"][0].as_py())), pa.array(node[found])], names=["middle", "node"])

    return cells.select(*CELL, "asks", "node", "root", "size", "low", "high").mapInArrow(run, "middle long, node long").distinct()


def _links_between(cells: DataFrame, percent: int) -> DataFrame:
    """Links ``a``-``b`` of askers, one for each other group that they link with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _by_cell(batches):
            askers, members, (node, root) = _columns(cell, ["node", "root"])
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in cell.column("shingles")]
            sizes = np.array([len(sets[m]) for m in members])
            values, joined = np.unique(np.concatenate([sets[m] for m in members]), return_inverse=True)
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            a, b = [], []
            for k in askers:
                place = np.minimum(np.searchsorted(values, sets[k]), len(values) - 1)
                own = np.zeros(len(values), np.int32)
                own[place[values[place] == sets[k]]] = 1
                common = np.add.reduceat(own[joined], starts)
                near = members[(common * 100 >= (sizes + len(sets[k]) - common) * percent) & (root[members] != root[k])]
                _, first = np.unique(root[near], return_index=True)
                a += [node[k]] * len(first)
                b += node[near[first]].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return cells.select(*CELL, "asks", "node", "root", "shingles").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Two documents link when their sets of ``words``-word shingles are at least ``percent`` %
    alike; ``component_id`` is the least document that links lead to, and that one is kept.
    Missing and blank texts link with nothing. Rows that share a key count as one document.
    Rows without a key have no component and are kept.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near-dedup")
    signed = work.keep(_signed(docs, words))
    known = signed.filter("set_id is not null and doc_id is not null")
    sets = work.keep(known.groupBy("set_id").agg(F.min("doc_id").alias("node"), *[F.first(c).alias(n) for c, n in (("n_shingles", "size"), ("low", "low"), ("high", "high"), ("bands", "bands"))]))

    banded = sets.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("middle"), F.max("node").alias("last")).filter("middle < last")
    stars = work.keep(banded.join(shared.select("band", "middle"), "band").select("middle", "node").distinct())
    build = map_lists(
        texts(docs).withColumnRenamed("doc_id", "node").join(stars.select("node").distinct().hint("shuffle_hash"), "node"),
        lambda rows: {"node": rows["node"], "shingles": [shingle_set(x, words).tobytes() for x in rows["text"]]},
        "node long, shingles binary",
    )
    shingles = work.keep(build)
    one = stars.filter("middle != node").groupBy(F.col("node").alias("a")).agg(F.min("middle").alias("b"))
    links = work.keep(_linked(one, shingles, percent))

    rooted = stars.join(connected(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    rooted = work.keep(rooted.join(sets.select("node", "size", "low", "high"), "node"))
    close = work.keep(_close(_cells(rooted), percent))
    again = _cells(rooted.drop("low", "high").join(close, ["middle", "node"]))
    more = _links_between(again.join(shingles, "node").repartition(*CELL).sortWithinPartitions(*CELL), percent)
    roots = connected(work.keep(links.unionByName(more)))

    nodes = sets.select("set_id", "node").join(roots, "node", "left").select("set_id", F.coalesce("root", "node").alias("found"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    out = signed.select("doc_id", "n_shingles", "set_id").join(nodes, "set_id", "left").withColumn("component_id", component)
    out = stored(out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")), "near-duplicates")
    work.remove()
    return out


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents whose four-word shingles are at least 80 % alike, and which one stays."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4, percent=80)
