"""Reading, batching, ordering and writing shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from solemetrics.session import checkpoint_dir

LISTS = dict[str, list]


def texts(docs: DataFrame) -> DataFrame:
    """Key and text only; a missing text counts as an empty one."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def packed_texts(rows: DataFrame) -> DataFrame:
    """``rows`` with ``text`` compressed, for texts that are about to be shuffled; see ``unpacked``.

    Scans of the result compress again, so pack last.
    """

    def run(held: LISTS) -> LISTS:
        pack = zstandard.ZstdCompressor(level=1).compress
        return held | {"text": [pack(x.encode()) for x in held["text"]]}

    types = {f.name: f.dataType.simpleString() for f in rows.schema} | {"text": "binary"}
    return map_lists(rows, run, ", ".join(f"{name} {kind}" for name, kind in types.items()))


def unpacked(packed: list[bytes]) -> list[str]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [unpack(x).decode() for x in packed]


def map_lists(df: DataFrame, fn: Callable[[LISTS], LISTS], schema: str, rows: int = 512) -> DataFrame:
    """Apply ``fn`` to the columns of every ``rows`` rows, as Python lists.

    Spark deals out the partitions; a task holds one slice at a time, so its memory does
    not grow with the partition.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, rows):
                part = batch.slice(i, rows)
                yield pa.RecordBatch.from_pydict(fn(part.to_pydict()), schema=arrow)

    return df.mapInArrow(run, schema)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one run's intermediate table in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read again after a loss.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of a query as soon as it ends.

    For queries whose result is written: what follows reads that, never the query again.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored_lean(df: DataFrame, name: str) -> DataFrame:
    """As ``stored``, without leaving shuffle files behind; ``df`` itself must not run again."""
    with shuffles_removed(df.sparkSession):
        return stored(df, name)


class Workspace:
    """Intermediate tables of one run, in a folder of their own that ``remove`` deletes."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.tables = spark, new_folder(spark, name), 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back, so that what follows starts from files."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        with shuffles_removed(self.spark):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete the tables; call it once all that is read from them has been written."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def ordered_blocks(keys: DataFrame, blocks: int) -> Column:
    """A block number that rises with ``doc_id``; blocks hold about equally many rows.

    Only the block borders come to the driver, one number for each block.
    """
    shares = [i / blocks for i in range(1, blocks)]
    found = keys.stat.approxQuantile("doc_id", shares, 0.2 / blocks) if shares else []
    borders = sorted({int(x) for x in found})
    if not borders:
        return F.lit(0)
    return F.size(F.filter(F.lit(borders), lambda border: border <= F.col("doc_id")))


def held_out() -> Column:
    """True for the fifth of the documents that no model may learn labels from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
