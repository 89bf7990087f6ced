"""MinHash fingerprints of documents, how alike they are, and the near copies they reveal.

Near copies agree in at least one band of their signatures. Spark joins documents on those
bands, and the Jaccard similarity of the full shingle sets decides which of them link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from solemetrics.llm.common import ordered_blocks, packed_texts, shuffle_partitions, stored_lean, texts, unpacked
from solemetrics.llm.jaccard_join import linked_groups, set_key
from solemetrics.sources.tables import read_table

HASHES = 128
#: Values in a band. At 0.8, two documents miss each other in all 25 bands once in 20,000 times.
BAND = 5
_numbers = np.random.default_rng(20).integers(1, 1 << 63, (2, HASHES), dtype=np.uint64)
FACTORS, SHIFTS = _numbers[0] * np.uint64(2) + np.uint64(1), _numbers[1]
EMPTY = np.full(HASHES, 0xFFFF, "<u2")


def shingles(text: str, words: int = 5) -> np.ndarray:
    """Distinct 64-bit hashes of the runs of ``words`` words that end at each word.

    Runs at the start are filled up with blanks, so that short texts have shingles too.
    """
    hashed = np.array([xxhash.xxh3_64_intdigest(w) for w in text.split()], np.uint64)
    padded = np.concatenate((np.zeros(words - 1, np.uint64), hashed))
    out = np.zeros(len(hashed), np.uint64)
    for i in range(words):
        out = (out ^ padded[i : i + len(hashed)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(found: np.ndarray) -> np.ndarray:
    """The least value of each universal hash over the shingles, as 16 bits."""
    least = np.full(HASHES, 0xFFFFFFFF, np.uint64)
    if not len(found):
        return EMPTY
    for i in range(0, len(found), 2048):
        part = found[i : i + 2048, None] * FACTORS + SHIFTS >> np.uint64(32)
        np.minimum(least, part.min(0), out=least)
    return least.astype("<u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal values: an estimate of the Jaccard similarity."""
    return float((a == b).mean())


def with_next(docs: DataFrame) -> DataFrame:
    """Documents in blocks of rising ``doc_id``, texts packed, each block followed by the next block's first.

    ``extra`` marks those copies; the last block is followed by the very first document. Only
    one key for each block comes to the driver.
    """
    spark = docs.sparkSession
    placed = docs.withColumn("block", ordered_blocks(docs.select("doc_id"), 2 * shuffle_partitions(spark)))
    heads = sorted((b, i) for b, i in placed.groupBy("block").agg(F.min("doc_id")).collect())
    before = {i: heads[k - 1][0] for k, (_, i) in enumerate(heads)}
    if not before:
        return packed_texts(placed.withColumn("extra", F.lit(False)))
    moved = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("doc_id"))
    copies = docs.filter(F.col("doc_id").isin(list(before))).withColumn("block", moved)
    both = placed.withColumn("extra", F.lit(False)).unionByName(copies.withColumn("extra", F.lit(True)))
    return packed_texts(both).repartition(shuffle_partitions(spark), "block").sortWithinPartitions("block", "extra", "doc_id")


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


PRINTS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, set_id binary"


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited form, and how alike they are.

    A single document is its own successor. Texts without words share one fingerprint.
    ``set_id`` is a key of the shingle set, null for an empty one.
    """
    arrow = to_arrow_schema(StructType.fromDDL(PRINTS))

    def row(a: tuple, b: tuple) -> dict:
        new = edited(a[2], b[2])
        own = signature(shingles(new))
        return {
            "doc_id": a[1], "n_chars": len(a[2]), "edited_sha256": hashlib.sha256(new.encode()).hexdigest(),
            "fingerprint": a[4].tobytes().hex(), "edited_fingerprint": own.tobytes().hex(),
            "near_edited": likeness(a[4], own), "near_next": likeness(a[4], b[4]),
            "set_id": a[5],
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                rows, out = batch.slice(i, 256).to_pydict(), []
                for block, key, text, extra in zip(rows["block"], rows["doc_id"], unpacked(rows["text"]), rows["extra"], strict=True):
                    found = shingles(text)
                    now = block, key, text, extra, signature(found), set_key(found) if len(found) else None
                    if last and last[0] == block and not last[3]:
                        out.append(row(last, now))
                    last = now
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema=arrow)

    return with_next(texts(docs)).select("block", "doc_id", "text", "extra").mapInArrow(run, PRINTS)


def near_copies(docs: DataFrame, prints: DataFrame, percent: int = 80) -> DataFrame:
    """``prints`` with ``component_id``, the least document that near copies lead to.

    ``prints`` are the fingerprints of ``docs``; each row stays one row. Documents that share a band gather in the region
    of the least of them, where every two are compared. Texts without words link with nothing.
    """
    width = 4 * BAND  # a value has four hexadecimal digits
    bands = [F.xxhash64(F.lit(i), F.substring("fingerprint", 1 + i * width, width)) for i in range(HASHES // BAND)]
    sets = prints.filter("set_id is not null").groupBy("set_id").agg(F.min("fingerprint").alias("fingerprint"))
    banded = sets.select("set_id", F.explode(F.array(*bands)).alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_id").alias("region"), F.max("set_id").alias("last")).filter("region < last")
    regions = stored_lean(banded.join(shared, "band").select("region", "set_id").distinct(), "band-regions")
    return linked_groups(docs, prints, regions, shingles, percent).drop("set_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and groups of near copies."""
    docs = read_table(spark, folder, "documents")
    return near_copies(docs, stored_lean(fingerprints(docs), "fingerprints"))
