"""Line deduplication that can be undone document by document.

An index keeps a log of references, one for each document and distinct line, with +1 when the
document comes and -1 when it goes. The log gives exact counts. Sharded cuckoo filters hold
the lines found often enough to be dropped; they spare most lines the lookup in the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemetrics.llm.common import LISTS, map_lists, new_folder, shuffle_partitions, stored, texts
from solemetrics.llm.cuckoo import CuckooFilter
from solemetrics.sources.tables import read_table

BLANK = " \t\n\r\x0b\x0c"
REFERENCE = "doc_id long, line binary, shard int, change int"
FILTER = "shard int, held binary"
#: Rows that carry a filter and rows to test travel together; the filter sorts first.
PROBE = "doc_id long, line binary"


def line_key(line: str, shortest: int) -> bytes | None:
    """Digest of a line without outer blanks and with a to z for A to Z; None for short lines."""
    key = line.strip(BLANK)
    return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= shortest else None


class LineIndex:
    """References to lines in a folder of the shared file system, and the filters over them."""

    def __init__(self, spark: SparkSession, path: str, shards: int, shortest: int = 20, least_docs: int = 3):
        self.spark, self.path, self.shards = spark, path, shards
        self.shortest, self.least_docs = shortest, least_docs
        self._filters: DataFrame | None = None

    def insert(self, docs: DataFrame) -> None:
        """Count the lines of new documents."""
        self._change(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Take back documents that were inserted, given with the same texts."""
        self._change(docs, -1)

    def _references(self, docs: DataFrame, change: int) -> DataFrame:
        shards, shortest = self.shards, self.shortest

        def run(rows: LISTS) -> LISTS:
            found = [(i, k) for i, t in zip(rows["doc_id"], rows["text"], strict=True) for k in {line_key(x, shortest) for x in t.split("\n")} if k]
            return {
                "doc_id": [i for i, _ in found],
                "line": [k for _, k in found],
                "shard": [int.from_bytes(k[-4:], "little") % shards for _, k in found],
                "change": [change] * len(found),
            }

        return map_lists(texts(docs), run, REFERENCE)

    def _log(self) -> DataFrame:
        return self.spark.read.schema(REFERENCE).parquet(self.path)

    def _counts(self, log: DataFrame) -> DataFrame:
        """How many documents hold each line now, and the last of them."""
        held = log.groupBy("shard", "line", "doc_id").agg(F.sum("change").alias("held")).filter("held > 0")
        return held.groupBy("shard", "line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))

    def common_lines(self) -> DataFrame:
        """Lines in ``least_docs`` documents or more: ``shard``, ``line``, ``n_docs``, ``last_doc``."""
        return self._counts(self._log()).filter(F.col("n_docs") >= self.least_docs)

    def _change(self, docs: DataFrame, change: int) -> None:
        first = self._filters is None
        new = self._references(docs, change)
        if first:
            new.write.mode("append").parquet(self.path)
            turned = self.common_lines().select("shard", "line", F.lit(True).alias("common"))
        else:
            new = stored(new, "line-changes")
            touched = new.select("shard", "line").distinct()
            before = self.common_lines().join(touched, ["shard", "line"], "left_semi").select("shard", "line", F.lit(False).alias("common"))
            before = stored(before, "common-before")
            new.write.mode("append").parquet(self.path)
            after = self.common_lines().join(touched, ["shard", "line"], "left_semi").select("shard", "line", F.lit(True).alias("common"))
            turned = after.join(before, ["shard", "line"], "left_anti").unionByName(before.join(after, ["shard", "line"], "left_anti"))
        held = self.spark.createDataFrame([], FILTER) if first else self._filters
        filters = stored(held.groupBy("shard").cogroup(turned.groupBy("shard")).applyInPandas(_updated, FILTER), "line-filters")
        full = [row.shard for row in filters.filter("held is null").select("shard").collect()]
        if full:
            lines = self.common_lines().filter(F.col("shard").isin(full)).select("shard", "line")
            larger = lines.groupBy("shard").applyInPandas(_made, FILTER)
            filters = stored(filters.filter("held is not null").unionByName(larger), "line-filters")
        self._filters = filters

    def _probably_common(self, lines: DataFrame) -> DataFrame:
        """The references whose shard's filter holds their line.

        A shard's rows are spread over several tasks, each of which gets the filter once.
        """
        spread, arrow = 8, pa.schema([("doc_id", pa.int64()), ("line", pa.binary())])

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, held = None, None
            for batch in batches:
                rows = batch.to_pandas(integer_object_nulls=True)  # keys would lose digits as floats
                for at, part in rows.groupby((rows["shard"] != rows["shard"].shift()).cumsum()):
                    own = part["held"].iloc[0]
                    if part["shard"].iloc[0] != shard or own is not None:
                        shard, held = part["shard"].iloc[0], CuckooFilter.load(own) if own is not None else None
                    tested = part[part["line"].notna()]
                    if held is not None and len(tested):
                        found = tested[held.contains(tested["line"].tolist())]
                        yield pa.RecordBatch.from_pydict({"doc_id": found["doc_id"].tolist(), "line": found["line"].tolist()}, schema=arrow)

        part = F.pmod(F.xxhash64("doc_id"), F.lit(spread)).cast("int")
        tested = lines.select("shard", part.alias("part"), "doc_id", "line", F.lit(None).cast("binary").alias("held"))
        filters = self._filters.select("shard", F.explode(F.lit(list(range(spread)))).alias("part"), F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("binary").alias("line"), "held")
        both = tested.unionByName(filters).repartition(shuffle_partitions(self.spark), "shard", "part")
        return both.sortWithinPartitions("shard", "part", F.col("held").isNull()).mapInArrow(probe, PROBE)

    def deduplicated(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``kept`` (text without dropped lines) for ``text``, ``n_lines`` and ``n_dropped``.

        A common line stays only in the last document that holds it, and in documents without a
        key, which have no place in that order. A null text counts as one empty line.
        """
        maybe = self._probably_common(self._references(docs, 1))
        dropped = maybe.join(self.common_lines(), "line").filter("doc_id < last_doc")
        dropped = dropped.groupBy("doc_id").agg(F.collect_list("line").alias("dropped_lines"))
        return rewritten(docs.join(dropped.hint("shuffle_hash"), "doc_id", "left"), self.shortest)


def _made(lines: pd.DataFrame) -> pd.DataFrame:
    """A new filter of all common lines of a shard."""
    return pd.DataFrame({"shard": [int(lines["shard"].iloc[0])], "held": [CuckooFilter.of(lines["line"].tolist()).dump()]})


def _updated(held: pd.DataFrame, turned: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter with the lines that became common and without those that no longer are.

    A filter without room for all of them is null.
    """
    shard = int((held if len(held) else turned)["shard"].iloc[0])
    new = turned.loc[turned["common"].astype(bool), "line"].tolist()
    if not len(held):
        return pd.DataFrame({"shard": [shard], "held": [CuckooFilter.of(new).dump()]})
    own = CuckooFilter.load(held["held"].iloc[0])
    for line in turned.loc[~turned["common"].astype(bool), "line"]:
        own.delete(line)
    fits = all(map(own.insert, new))
    return pd.DataFrame({"shard": [shard], "held": [own.dump() if fits else None]})


def rewritten(docs: DataFrame, shortest: int) -> DataFrame:
    """Texts without the lines whose keys ``dropped_lines`` lists; other columns are carried along."""
    carried = [c for c in docs.columns if c not in ("text", "dropped_lines")]
    schema = docs.select(*carried).schema.add("kept", "string").add("n_lines", "long").add("n_dropped", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                out: LISTS = {"kept": [], "n_lines": [], "n_dropped": []}
                for text, dropped in zip(part["text"].to_pylist(), part["dropped_lines"].to_pylist(), strict=True):
                    lines, gone = (text or "").split("\n"), set(dropped or ())
                    kept = [x for x in lines if line_key(x, shortest) not in gone] if gone else lines
                    out["kept"].append("\n".join(kept))
                    out["n_lines"].append(len(lines))
                    out["n_dropped"].append(len(lines) - len(kept))
                new = [pa.array(out["kept"], pa.string()), pa.array(out["n_lines"], pa.int64()), pa.array(out["n_dropped"], pa.int64())]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in carried), *new], [*carried, *out])

    return docs.mapInArrow(run, schema)


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Index ``docs`` alone and drop their repeated lines; columns as :meth:`LineIndex.deduplicated`."""
    spark = docs.sparkSession
    index = LineIndex(spark, new_folder(spark, "line-index"), shuffle_partitions(spark))
    index.insert(docs)
    return index.deduplicated(docs)


def line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the lines of all documents; counts and a digest of each remaining text."""
    done = deduplicate_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
