"""Ids of texts encoded part by part, against the tokenizers library on whole texts."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from solemetrics.llm.bpe_codec import codec
from solemetrics.llm.tokens import PartEncoder, library_encoder, tokenizer_file

#: Deliberately odd pieces, made up for the test: joined at random they meet at every kind of border.
PIECES = ["a", "B", "the", " ", "  ", "\n", "\n\n", ",", ".", "...", "'s", "'", "é", "é", "̸", "\xa0", "İ",
          "<|endoftext|>", "<|startoftext|>", "1", "23", "\t", "中", "!", "<", "|", "\r\n", "don't", "\0"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_parts_give_the_ids_of_whole_texts(name):
    rnd = random.Random(3)
    texts = ["", "one, two.\nThree", "two.\n\nThree"]
    texts += ["".join(rnd.choices(PIECES, k=rnd.randint(0, 30))) for _ in range(5000)]
    whole = Tokenizer.from_file(tokenizer_file(name))
    whole.no_truncation()
    whole.no_padding()
    expected = [np.array(e.ids, "<u2").tobytes() for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert library_encoder(tokenizer_file(name))(texts) == expected
    if name.startswith("byte"):
        assert codec(tokenizer_file(name))[1](texts) == expected


def test_long_parts_are_encoded_but_not_remembered():
    """Made-up texts without spaces, one of them with punctuation."""
    encoder = PartEncoder(lambda parts: [p.encode("utf-16-le") for p in parts])
    texts = ["東京" * 2000, "ab" * 100 + "," + "cd", "short words", "東京" * 2000]
    for _ in range(2):
        assert [x.decode("utf-16-le") for x in encoder(texts)] == texts
    assert encoder._known and max(map(len, encoder._known)) <= 64
