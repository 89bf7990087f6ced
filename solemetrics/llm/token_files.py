"""Token files: the ids of a corpus in document order, one wavelet matrix for each shard.

Files are Parquet; a row is a shard with its documents' keys and lengths and its bit-planes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from solemetrics.llm.common import LISTS, map_lists, new_folder, ordered_blocks, shuffle_partitions, texts
from solemetrics.llm.tokens import library_encoder, tokenizer_file
from solemetrics.llm.wavelet import WaveletMatrix, build
from solemetrics.sources.tables import read_table

SHARD = "block long, part long, doc_ids array<long>, lengths array<long>, n_tokens long, zeros array<long>, planes array<binary>"


def write_token_files(docs: DataFrame, out: str, tokenizer: str, end_id: int = 2, shard_tokens: int = 2_000_000) -> None:
    """Write every text's ids, each followed by ``end_id``, in ascending ``doc_id`` order.

    Null and empty texts leave only the end id. A shard closes when it holds ``shard_tokens``
    or its block of documents ends, so a task keeps one shard in memory.
    """
    arrow, end = to_arrow_schema(StructType.fromDDL(SHARD)), np.array([end_id], "<u2").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, part, keys, held, size = None, 0, [], [], 0

        def close() -> pa.RecordBatch:
            lengths = [len(x) // 2 for x in held]
            planes, zeros = build(np.frombuffer(b"".join(held), "<u2"))
            row = {"block": block, "part": part, "doc_ids": keys, "lengths": lengths, "n_tokens": sum(lengths), "zeros": zeros, "planes": planes}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        encode = library_encoder(tokenizer)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                rows = batch.slice(i, 256).to_pydict()
                for at, key, ids in zip(rows["block"], rows["doc_id"], encode(rows["text"]), strict=True):
                    if held and (at != block or size >= shard_tokens):
                        yield close()
                        part, keys, held, size = part + 1 if at == block else 0, [], [], 0
                    block = at
                    keys.append(key)
                    held.append(ids + end)
                    size += len(ids) // 2 + 1
        if held:
            yield close()

    rows = texts(docs)
    blocks = 2 * shuffle_partitions(docs.sparkSession)
    placed = rows.withColumn("block", ordered_blocks(docs.select("doc_id"), blocks).cast("long"))
    ordered = placed.repartition(shuffle_partitions(docs.sparkSession), "block").sortWithinPartitions("block", "doc_id")
    ordered.mapInArrow(shards, SHARD).write.option("compression", "zstd").parquet(out)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The shards as written, with ``first``: how many ids all shards before one hold."""
    shards = spark.read.schema(SHARD).parquet(path)
    order = Window.orderBy("block", "part")  # one small row for each shard
    first = shards.select("block", "part", (F.sum("n_tokens").over(order) - F.col("n_tokens")).alias("first"))
    return shards.join(first, ["block", "part"])


def document_tokens(shards: DataFrame) -> DataFrame:
    """Place, length and checksum of every document's ids, read from the shards."""

    def run(rows: LISTS) -> LISTS:
        out: LISTS = {"doc_id": [], "start": [], "n_tokens": [], "ids_crc32": []}
        for first, keys, lengths, zeros, planes in zip(*(rows[c] for c in ("first", "doc_ids", "lengths", "zeros", "planes")), strict=True):
            ends = np.cumsum(lengths)
            ids = WaveletMatrix(planes, zeros, int(ends[-1])).tokens().astype("<u4")
            out["doc_id"] += keys
            out["start"] += (first + ends - lengths).tolist()
            out["n_tokens"] += lengths
            out["ids_crc32"] += [zlib.crc32(ids[e - n : e]) for e, n in zip(ends, lengths, strict=True)]
        return out

    return map_lists(shards, run, "doc_id long, start long, n_tokens long, ids_crc32 long", rows=1)


def token_file_index(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files, read the files back and list each document's ids."""
    out = new_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), out, tokenizer_file("byte_bpe_50k.json", tokenizers))
    return document_tokens(read_token_files(spark, out))
