"""Short codes of vectors: each part of a vector becomes the number of its nearest codebook entry.

Components count in whole steps, so that every distance is exact. The nearest entry is found
with bit masks: along each dimension the entries' coordinates lie sorted, and a mask for every
place says which entries come before it. The distance to any one entry bounds the search; the
masks of the range that it leaves in each dimension, joined by AND, name the entries that are
still possible, and only those are measured.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from solemetrics.llm.common import stored
from solemetrics.sources.tables import read_table

STEPS = 4096
#: Steps further from zero count as this many, so that squared distances fit in 64 bits.
FURTHEST = 1 << 26
PARTS, ENTRIES, ROUNDS = 8, 16, 6

#: For each vector length, the entries of every part as rows of whole steps.
Codebooks = dict[int, list[np.ndarray]]


class PartIndex:
    """Up to 64 codebook entries of one part, with a mask of preceding entries in each dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = np.argsort(entries, 0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, 0)
        bits = np.uint64(1) << self.order.astype(np.uint64)
        self.before = np.concatenate((np.zeros_like(bits[:1]), np.bitwise_or.accumulate(bits, 0)))

    def possible(self, rows: np.ndarray) -> np.ndarray:
        """For each row the mask of entries that may be nearest to it; the nearest ones are among them."""
        guess = np.zeros(len(rows), np.int64)
        if rows.shape[1]:
            place = np.searchsorted(self.sorted[:, 0], rows[:, 0])
            guess = self.order[np.minimum(place, len(self.entries) - 1), 0]
        far = ((rows - self.entries[guess]) ** 2).sum(1)
        radius = np.sqrt(far.astype(np.float64)).astype(np.int64) + 1
        mask = np.full(len(rows), ~np.uint64(0))
        for d in range(rows.shape[1]):
            low = np.searchsorted(self.sorted[:, d], rows[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], rows[:, d] + radius, "right")
            mask &= self.before[high, d] & ~self.before[low, d]
        return mask

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row and its squared distance; ties go to the lower entry."""
        mask = self.possible(rows)
        chosen, best = np.zeros(len(rows), np.int64), np.full(len(rows), np.iinfo(np.int64).max)
        for k, entry in enumerate(self.entries):
            at = np.flatnonzero(mask >> np.uint64(k) & np.uint64(1))
            far = ((rows[at] - entry) ** 2).sum(1)
            nearer = far < best[at]
            chosen[at[nearer]], best[at[nearer]] = k, far[nearer]
        return chosen, best


def complete(embeddings: DataFrame) -> DataFrame:
    """Rows whose vector is not null and holds finite numbers only."""
    return embeddings.filter(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def in_steps(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The batch's vectors in whole steps, with their row numbers, one matrix for each length."""
    held = batch.column("embedding")
    sizes = held.value_lengths().to_numpy(zero_copy_only=False)
    flat = held.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(sizes) - sizes
    for length in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == length)
        found = flat[starts[rows, None] + np.arange(length)]
        with np.errstate(over="ignore"):
            yield length, rows, np.clip(np.floor(found * STEPS), -FURTHEST, FURTHEST).astype(np.int64)


def first_codebooks(rows: DataFrame, parts: int, entries: int) -> Codebooks:
    """The parts of the vectors with the smallest keys, for each vector length."""
    order = Window.partitionBy("length").orderBy("vec_id", "embedding")
    sized = rows.select("vec_id", "embedding", F.size("embedding").alias("length"))
    first = sized.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= entries)
    table = first.orderBy("length", "place").select("embedding").toArrow()
    held: dict[int, list[np.ndarray]] = {}
    for batch in table.to_batches():
        for length, _, steps in in_steps(batch):
            held.setdefault(length, []).append(steps)
    return {length: np.array_split(np.concatenate(found), parts, axis=1) for length, found in held.items()}


def _sums(rows: DataFrame, books: Codebooks) -> DataFrame:
    """Number and component sums of the parts that lie nearest to each entry."""
    schema = "length int, part int, entry int, position int, total long, n long"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {length: [PartIndex(x) for x in book] for length, book in books.items()}
        sums = {(length, p): np.zeros((len(x), x.shape[1] + 1), np.int64) for length, book in books.items() for p, x in enumerate(book)}
        for batch in batches:
            for length, _, steps in in_steps(batch):
                for p, rows in enumerate(np.array_split(steps, len(index[length]), axis=1)):
                    chosen, _ = index[length][p].nearest(rows)
                    np.add.at(sums[length, p], chosen, np.column_stack((rows, np.ones(len(rows), np.int64))))
        found = [(length, p, e, i, int(row[i]), int(row[-1])) for (length, p), held in sums.items() for e, row in enumerate(held) if row[-1] for i in range(len(row) - 1)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found, strict=True), arrow.types, strict=True)], schema=arrow)

    placed = rows.select("embedding").mapInArrow(run, schema)
    return placed.groupBy("length", "part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def fit_codebooks(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks of ``entries`` vectors for each of ``parts`` equal parts.

    They start from the vectors with the smallest keys. Each round replaces an entry by the mean
    of all parts nearest to it, rounded down; entries without any stay. Only the codebooks come
    to the driver. Vectors of different lengths have codebooks of their own, and incomplete ones
    take no part. There are fewer entries where there are fewer vectors.
    """
    if not 0 < entries <= 64:
        raise ValueError("a codebook has 1 to 64 entries")
    rows = complete(embeddings)
    books = first_codebooks(rows, parts, entries)
    for _ in range(rounds if books else 0):
        for r in _sums(rows, books).collect():
            books[r.length][r.part][r.entry, r.position] = r.total // r.n
    return books


def encode(embeddings: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id``, ``label``, ``length``, ``code`` and ``error`` of every complete vector.

    ``code`` holds two hexadecimal digits for each part; ``error`` is the squared distance, in
    steps, between the vector and the entries that its code names.
    """
    rows = complete(embeddings).select("vec_id", "label", "embedding")
    out = StructType([*rows.schema.fields[:2], *StructType.fromDDL("length int, code string, error long")])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {length: [PartIndex(x) for x in book] for length, book in books.items()}
        for batch in batches:
            for length, at, steps in in_steps(batch):
                split = np.array_split(steps, len(index[length]), axis=1)
                found = [part.nearest(rows) for part, rows in zip(index[length], split, strict=True)]
                codes = np.column_stack([chosen for chosen, _ in found]).astype(np.uint8)
                kept = batch.select(["vec_id", "label"]).take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array([length] * len(at), pa.int32()), pa.array([x.tobytes().hex() for x in codes]), pa.array(sum(far for _, far in found))], schema=arrow)

    return rows.mapInArrow(run, out)


def codebook_digest(book: list[np.ndarray]) -> str:
    """SHA-256 of all components, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for part in book for x in part.ravel().tolist()).encode()).hexdigest()


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, their errors, and the summed error of each label."""
    embeddings = read_table(spark, folder, "embeddings")
    books = fit_codebooks(embeddings)
    coded = stored(encode(embeddings, books), "vector-codes")
    totals = stored(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = F.coalesce(F.lit(None).cast("string"), *[F.when(F.col("length") == n, codebook_digest(x)) for n, x in books.items()])
    joined = coded.join(totals, coded["label"].eqNullSafe(totals["same"]))
    return joined.select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
