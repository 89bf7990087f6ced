"""Fill-in-the-middle training texts: a text's middle moves behind its prefix and suffix.

Where to cut is drawn in units, characters or words. A Fenwick tree over fixed blocks of the
text's bytes holds how many units and characters each block starts; a descent by powers of two
finds the block of a cut, and only that block is searched for the exact place.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solemetrics.llm.common import LISTS, map_lists, texts
from solemetrics.sources.tables import read_table

BLOCK = 4096
#: What stands before the prefix, the suffix and the middle.
SIGNS = ("<P>", "<S>", "<M>")
#: Percent of texts that stay plain, and of the others that begin with their suffix.
PLAIN, SUFFIX_FIRST = 10, 20
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


class CutFinder:
    """Where the n-th unit of a text starts, in bytes and in characters."""

    def __init__(self, data: bytes, unit: str = "character"):
        held = np.frombuffer(data, np.uint8)
        self.chars = (held & 0xC0) != 0x80
        if unit == "character":
            self.units = self.chars
        elif unit == "word":
            self.units = ~BLANK[held] & np.concatenate((np.ones(1, bool), BLANK[held[:-1]]))[: len(held)]
        else:
            raise ValueError(f"no unit {unit!r}")
        self.size = len(data)
        starts = np.arange(0, self.size, BLOCK)
        both = np.stack((self.units, self.chars), 1).astype(np.int64)
        tree = np.add.reduceat(both, starts) if len(starts) else both
        self.n_units, self.n_chars = tree.sum(0).tolist()
        step = 1
        while step < len(tree):
            upper = tree[2 * step - 1 :: 2 * step]
            upper += tree[step - 1 :: 2 * step][: len(upper)]
            step *= 2
        self.tree = tree.tolist()

    def after(self, units: int) -> tuple[int, int]:
        """Bytes and characters of the text's first ``units`` units; what follows a unit is part of it."""
        if units == 0:
            return 0, 0
        if units >= self.n_units:
            return self.size, self.n_chars
        block, chars, step = 0, 0, 1 << len(self.tree).bit_length()
        while step:
            if block + step <= len(self.tree) and self.tree[block + step - 1][0] <= units:
                block += step
                units -= self.tree[block - 1][0]
                chars += self.tree[block - 1][1]
            step //= 2
        at = block * BLOCK
        found = int(np.flatnonzero(self.units[at : at + BLOCK])[units])
        return at + found, chars + int(self.chars[at : at + found].sum())


def draws(key: int | None, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the document's key alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = "character", plain: int = PLAIN, suffix_first: int = SUFFIX_FIRST, signs: tuple[str, str, str] = SIGNS) -> DataFrame:
    """``doc_id``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the text as ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``. Missing
    and empty texts and those that hold one of ``signs`` always stay plain. Equal keys draw
    alike; a missing key counts as an empty one.
    """
    p, s, m = (x.encode() for x in signs)
    held = re.compile(b"|".join(map(re.escape, (p, s, m))))

    def run(rows: LISTS) -> LISTS:
        out: LISTS = {"doc_id": rows["doc_id"], "n": [], "form": [], "prefix_chars": [], "middle_chars": [], "output": []}
        for key, text in zip(rows["doc_id"], rows["text"], strict=True):
            data = text.encode()
            cuts, (one, two, stay, order) = CutFinder(data, unit), draws(key, seed)
            n = cuts.n_units
            form, before, middle = "plain", None, None
            if data and stay % 100 < 100 - plain and not held.search(data):
                (a, before), (b, upto) = (cuts.after(x) for x in sorted((one % (n + 1), two % (n + 1))))
                middle = upto - before
                if order % 100 < suffix_first:
                    form, data = "spm", b"".join((s, data[b:], p, data[:a], m, data[a:b]))
                else:
                    form, data = "psm", b"".join((p, data[:a], s, data[b:], m, data[a:b]))
            for name, value in zip(("n", "form", "prefix_chars", "middle_chars", "output"), (n, form, before, middle, data.decode()), strict=True):
                out[name].append(value)
        return out

    return map_lists(texts(docs), run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string", rows=128)


def restored(output: str = "output", form: str = "form", signs: tuple[str, str, str] = SIGNS) -> Column:
    """The text that ``fill_in_middle`` has turned into ``output``."""
    parts = F.split(F.col(output), "|".join(map(re.escape, signs)))  # the first part is empty
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output))


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and checksums of all documents' training texts, and of the texts rebuilt from them."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))
