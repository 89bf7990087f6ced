"""Exact token ids for many texts by encoding each distinct space-separated part once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import islice

#: A space between two white-space characters may belong to one token with them.
_RUN = re.compile(r"\s \s|\s $")
#: White space as the tokenizers' patterns define it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PART = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: Places inside a part that no token crosses: around the comma or full stop behind a word, and
#: between the one line break after these and the next word.
_INNER = re.compile(r"(?<=[A-Za-z])(?=[,.])|(?<=[,.])(?=\n)|(?<=[,.]\n)(?=[A-Za-z])")


class PartEncoder:
    """Encodes texts part by part and remembers the parts.

    Tokens never cross from text into a following space, so a text's ids are the ids of its
    parts in order. New parts are cut at their punctuation first, so that a word is encoded once
    with and without it. ``encode`` turns a list of strings into one bytes object of little-endian
    16-bit ids for each. Beyond ``limit`` parts the memory forgets the later half; frequent
    parts come early and stay. Parts of more than ``longest`` characters, as in scripts without
    spaces, are not remembered, so that the memory has a bound.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 800_000, longest: int = 64):
        self._encode, self._limit, self._longest, self._known = encode, limit, longest, {}

    @staticmethod
    def split(text: str) -> list[str]:
        if "\0" in text or _RUN.search(text):
            return _PART.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def __call__(self, texts: list[str]) -> list[bytes]:
        parts = [self.split(text) for text in texts]
        if len(self._known) > self._limit:
            self._known = dict(islice(self._known.items(), self._limit // 2))
        known = self._known
        new = {part: _INNER.split(part) for part in set().union(*parts).difference(known)}
        words = list(set().union(*new.values()).difference(known))
        known.update(zip(words, self._encode(words), strict=True))
        known.update((part, b"".join(map(known.__getitem__, cut))) for part, cut in new.items() if len(cut) > 1)
        out = [b"".join(map(known.__getitem__, p)) for p in parts]
        for part in {p for held in (new, words) for p in held if len(p) > self._longest}:
            del known[part]
        return out


@lru_cache(maxsize=2)
def library_encoder(path: str) -> PartEncoder:
    """The tokenizers library with the vocabulary file ``path``; one for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import numpy as np
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if tokenizer.get_vocab_size() > 1 << 16:
        raise ValueError("the vocabulary has more ids than 16 bits can hold")

    mark, mark_id = next((t.content, i) for i, t in tokenizer.get_added_tokens_decoder().items())

    def encode(parts: list[str]) -> list[bytes]:
        """Many parts go through the library as one text, with a special token between them."""
        out: dict[str, bytes] = {}
        for part in parts:
            if mark in part:
                out[part] = np.array(tokenizer.encode(part, add_special_tokens=False).ids, "<u2").tobytes()
        plain = [p for p in parts if p not in out]
        groups = [plain[i : i + 50] for i in range(0, len(plain), 50)]
        for group, found in zip(groups, tokenizer.encode_batch_fast([mark.join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u2")
            cut = [-1, *np.flatnonzero(ids == mark_id).tolist(), len(ids)]
            data = ids.tobytes()
            out.update((p, data[2 * a + 2 : 2 * b]) for p, a, b in zip(group, cut[:-1], cut[1:], strict=True))
        return [out[p] for p in parts]

    return PartEncoder(encode)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
