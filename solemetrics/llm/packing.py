"""Packing documents into fixed-length training sequences.

Best-fit decreasing packs groups of pieces side by side. A lower bound from dual-feasible
functions certifies the groups that cannot do with fewer sequences; the documents of the
other groups are dealt anew among those groups and packed again.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemetrics.llm.common import LISTS, map_lists, stored, texts
from solemetrics.llm.tokens import library_encoder, tokenizer_file
from solemetrics.sources.tables import read_table

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every text's ids with ``end_id`` behind them, cut into pieces only beyond ``capacity``.

    Null and empty texts are one piece that holds the end id.
    """

    def run(rows: LISTS) -> LISTS:
        out: LISTS = {c.split()[0]: [] for c in PIECE.split(", ")}
        for key, ids in zip(rows["doc_id"], library_encoder(tokenizer)(rows["text"]), strict=True):
            ids = np.append(np.frombuffer(ids, "<u2"), end_id).astype("<u4")
            for piece, start in enumerate(range(0, len(ids), capacity)):
                part = ids[start : start + capacity]
                for c, v in zip(out, (key, piece, start, len(part), zlib.crc32(part)), strict=True):
                    out[c].append(v)
        return out

    return map_lists(texts(docs), run, PIECE)


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """No packing of ``lengths`` needs fewer sequences.

    For each threshold t, pieces above capacity - t count fully, those under t not at all and
    the others by their share. Each of these functions is dual-feasible: what fits into one
    sequence never counts for more than one.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(1, capacity // 2 + 1)
    large = number[-1] - number[capacity - t]
    return int(np.max(large + -(-(total[capacity - t] - total[t - 1]) // capacity)))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest first into the fullest that has room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: dict[int, list[int]] = {}
    free, made = 0, 0  # bit r of free is set while a sequence with r places left exists
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = free >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            at = room[left].pop()
            if not room[left]:
                free &= ~(1 << left)
        else:
            at, left, made = made, capacity, made + 1
        bins[i], offsets[i] = at, capacity - left
        if left > size:
            room.setdefault(left - size, []).append(at)
            free |= 1 << (left - size)
    return bins, offsets


def _pack(pieces: DataFrame, groups: int, first: int, capacity: int) -> DataFrame:
    """Deal pieces to ``groups`` groups, numbered from ``first``, and pack each group."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins, offsets = best_fit(lengths, capacity)
        spare = int(bins.max()) + 1 - least_sequences(lengths, capacity)
        number = (first + rows["pack_group"].to_numpy()) * (1 << 32) + bins
        return rows.assign(sequence_id=number, offset=offsets, spare=spare).drop(columns="pack_group")

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", F.lit(first)), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(pack, f"{PIECE}, sequence_id long, offset long, spare long")


def pack(pieces: DataFrame, capacity: int = 4096, group_rows: int = 6000) -> DataFrame:
    """Place every piece: ``sequence_id`` and ``offset``, gapless from 0.

    ``spare`` is the group's number of sequences above its certified lower bound. Groups with
    a gap exchange their documents as long as that saves sequences. Equal lengths may land in any order. No pieces give no rows.
    """
    groups = pieces.count() // group_rows + 1
    placed = stored(_pack(pieces, groups, 0, capacity), "packed")
    first = groups  # no group number comes twice, so sequences of different turns stay apart
    while True:
        gaps = placed.filter("spare > 0")
        rows, before = gaps.agg(F.count("*"), F.countDistinct("sequence_id")).first()
        if rows <= group_rows:  # one group has nobody to exchange with
            break
        groups = rows // group_rows + 1
        anew = stored(_pack(gaps.select("doc_id", "piece", "start", "length", "ids_crc32"), groups, first, capacity), "packed")
        first += groups
        if anew.select("sequence_id").distinct().count() >= before:
            break
        placed = placed.filter("spare = 0").unionByName(anew)
    return placed


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens; one row for each piece."""
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))
    return pack(stored(pieces, "pieces")).drop("spare")
