"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word exactly one token can end the prefix's own encoding. An automaton
over the vocabulary reports all tokens that end at each position; the one that is compatible
with the last token of the prefix before it is stored. Following the stored tokens back from
the end gives the same ids as applying the merges one after another, in linear time.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from solemetrics.llm.common import LISTS, map_lists, texts
from solemetrics.llm.tokens import PartEncoder, tokenizer_file
from solemetrics.sources.tables import read_table

NEVER = 1 << 30
#: How the vocabulary's texts are cut into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteCodec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        import ahocorasick
        import regex

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        raw = {t: bytes(letters[c] for c in t) for t in spec["model"]["vocab"]}
        ids = {raw[t]: i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.content = {i: b for b, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self._rank: dict[tuple[int, int], int] = {}
        self._made: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            pair = ids[raw[a]], ids[raw[b]]
            self._rank[pair] = rank
            self._made.setdefault(ids[raw[a] + raw[b]], (*pair, rank))
        self._ends = ahocorasick.Automaton()
        for token, i in ids.items():
            if len(token) == 1 or i in self._made:
                self._ends.add_word(token.decode("latin-1"), (len(token), i))
        self._ends.make_automaton()
        self._edge: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self._words = regex.compile(WORDS)
        self._specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def _border(self, token: int, side: int) -> list[tuple[int, int]]:
        """Symbols at one border of ``token`` while it is built, with the merge that ends each."""
        if (token, side) not in self._edge:
            chain, until, at = [], NEVER, token
            while True:
                chain.append((at, until))
                if at not in self._made:
                    break
                until, at = self._made[at][2], self._made[at][side]
            self._edge[token, side] = chain[::-1]
        return self._edge[token, side]

    def compatible(self, left: int, right: int) -> bool:
        """True if no merge ever joins the two tokens' neighbouring symbols."""
        known = self._fits.get((left, right))
        if known is None:
            known = self._stay_apart(self._border(left, 1), self._border(right, 0))
            if len(self._fits) > 1_000_000:
                self._fits.clear()
            self._fits[left, right] = known
        return known

    def _stay_apart(self, a: list[tuple[int, int]], b: list[tuple[int, int]]) -> bool:
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            joins = self._rank.get((x, y), NEVER)
            if joins < x_ends and joins <= y_ends:  # of equal merges the leftmost comes first
                return False
            if x_ends == y_ends == NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def word(self, word: bytes) -> list[int]:
        """Ids of one word: the last token of every prefix, then back from the end."""
        last, size = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        for end, (length, token) in self._ends.iter(word.decode("latin-1")):
            start = end + 1 - length
            if last[end + 1] < 0 and (start == 0 or last[start] >= 0 and self.compatible(last[start], token)):
                last[end + 1], size[end + 1] = token, length
        found, at = [], len(word)
        while at:
            found.append(last[at])
            at -= size[at]
        return found[::-1]

    def part(self, text: str) -> bytes:
        ids, at = [], 0
        for special in [*self._specials.finditer(text), None]:
            for word in self._words.findall(text[at : special.start() if special else len(text)]):
                ids += self.word(word.encode())
            if special:
                ids.append(self.special[special[0]])
                at = special.end()
        return np.array(ids, "<u2").tobytes()

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.content.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> tuple[ByteCodec, PartEncoder]:
    """The codec and its memory of parts; one for each Python worker."""
    found = ByteCodec(path)
    return found, PartEncoder(lambda parts: [found.part(p) for p in parts])


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 16-bit ids) of every text; null texts have no ids."""

    def run(rows: LISTS) -> LISTS:
        return {"doc_id": rows["doc_id"], "ids": codec(path)[1](rows["text"])}

    return map_lists(texts(docs), run, "doc_id long, ids binary")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``ids`` as :func:`encode` returns them."""

    def run(rows: LISTS) -> LISTS:
        back = codec(path)[0].decode
        found = [back(np.frombuffer(x or b"", "<u2").tolist()) for x in rows["ids"]]
        return {"doc_id": rows["doc_id"], "text": found}

    return map_lists(encoded, run, "doc_id long, text string")


def codec_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; token count and digests of the ids and of the text.

    Null and empty texts have no tokens and the digests of nothing. Further columns of
    ``documents`` play no part.
    """
    path = tokenizer_file("byte_bpe_50k.json", tokenizers)

    def run(rows: LISTS) -> LISTS:
        own, encoder = codec(path)
        ids = [np.frombuffer(x, "<u2") for x in encoder(rows["text"])]
        return {
            "doc_id": rows["doc_id"],
            "n_tokens": [len(x) for x in ids],
            "ids_sha256": [hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids],
            "decoded_sha256": [hashlib.sha256(own.decode(x.tolist()).encode()).hexdigest() for x in ids],
        }

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_lists(texts(read_table(spark, folder, "documents")), run, schema)
