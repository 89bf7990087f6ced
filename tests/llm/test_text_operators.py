"""Corpus operators on small invented rows against plain calculations."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from solemetrics.llm import bpe_codec, jaccard_join, line_index, minhash, packing, personal_data, token_files
from solemetrics.llm.common import new_folder
from solemetrics.llm.cuckoo import CuckooFilter
from solemetrics.llm.wavelet import WaveletMatrix, build

SCHEMA = "doc_id long, text string, lang string, ids string, line string, block int"
LONG = "one long line of words that comes again and again"
#: Invented texts: missing, empty, blank, odd white space, special tokens, repeated and very long.
TEXTS = [
    None, "", " ", "a  b \n\n c\t d ", "<|endoftext|> end <|endoftext|>x  ", "naïve café — 東京 🙂 ñ", LONG, f"{LONG}\nmore",
    f" {LONG.upper()} \nrest", f"{LONG}\n{LONG}", "it's we'll 12345 !!!", "x" * 3000, "lorem ipsum dolor " * 3000, "same text here", "same text here",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, None, "x", "y", 1) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_codec_matches_the_library_and_returns_the_text(docs, empty):
    path, own = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), library("byte_bpe_50k.json")
    encoded = bpe_codec.encode(docs, path)
    found = {r.doc_id: np.frombuffer(r.ids, "<u2").tolist() for r in encoded.collect()}
    assert found == {i * 3: own.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.text for r in bpe_codec.decode(encoded, path).collect()} == {i * 3: t or "" for i, t in enumerate(TEXTS)}
    assert bpe_codec.encode(empty, path).count() == 0


def test_token_files_hold_all_ids_in_order(spark, docs):
    path, own = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), library("byte_bpe_50k.json")
    out = new_folder(spark, "test-tokens")
    token_files.write_token_files(docs, out, path, shard_tokens=50)
    rows = sorted(token_files.document_tokens(token_files.read_token_files(spark, out)).collect())
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_wavelet_matrix_answers_like_the_array():
    ids = np.random.default_rng(1).integers(0, 300, 1000).astype(np.uint16)
    planes, zeros = build(ids)
    held = WaveletMatrix(planes, zeros, len(ids))
    assert (held.tokens() == ids).all() and (held.access(np.arange(1000)) == ids).all()
    assert held.count(7, 100, 900) == (ids[100:900] == 7).sum()
    assert sorted(held.positions(7)) == np.flatnonzero(ids == 7).tolist()


def test_packing_is_gapless_and_certified(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path, capacity=64)
    held = defaultdict(list)
    for r in packing.pack(pieces, capacity=64).collect():
        held[r.sequence_id].append((r.offset, r.length))
    for spans in held.values():
        assert sum(n for _, n in spans) <= 64
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(spans), sorted(spans)[1:], strict=False))
    lengths = np.array([n for spans in held.values() for _, n in spans])
    assert packing.least_sequences(lengths, 64) <= len(held) <= packing.least_sequences(lengths, 64) + 1
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_packing_exchanges_until_nothing_is_saved(spark, monkeypatch):
    random = np.random.default_rng(1)
    rows = [(i, 0, 0, int(n), 0) for i, n in enumerate(random.integers(20, 50, 1000))]
    pieces = spark.createDataFrame(rows, packing.PIECE)
    made, pack_groups = [], packing._pack

    def counted(*args):
        made.append(pack_groups(*args))
        return made[-1]

    monkeypatch.setattr(packing, "_pack", counted)
    held = defaultdict(list)
    for r in packing.pack(pieces, capacity=100, group_rows=20).collect():
        held[r.sequence_id].append((r.offset, r.length))
    assert sum(map(len, held.values())) == 1000 and len(made) > 3
    for spans in held.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(spans), [*sorted(spans)[1:], (sum(n for _, n in spans), 0)], strict=True))
        assert sum(n for _, n in spans) <= 100


def test_personal_data_is_found_behind_disguises():
    # Invented addresses and numbers, some written so as to hide them.
    text = "write to ann.lee at mail dot example dot com or bob@site.example.org, call +1 (555) 010-2000, from 10.0.0.255 not 10.0.0.256"
    plain, hidden = personal_data.find_all(text)
    assert [text[a:b] for a, b in plain["email"]] == ["bob@site.example.org"]
    assert [text[a:b] for a, b in hidden["email"]] == ["ann.lee at mail dot example dot com"]
    assert [text[a:b] for a, b in plain["ip"]] == ["10.0.0.255"]
    assert [text[a:b] for a, b in plain["phone"]] == ["+1 (555) 010-2000"]
    spelled = "card four one one one " + "one " * 12
    assert [spelled[a:b] for a, b in personal_data.find_all(spelled)[1]["card"]] == [spelled[5:].strip()]
    assert personal_data.masked("to bob@site.example.org now") == "to [EMAIL] now"


@pytest.mark.parametrize(("kind", "hidden"), [
    # Invented addresses and numbers.
    ("ip", "one nine two dot one six eight dot zero dot one"),
    ("ip", "10 dot zero dot 0 dot seven"),
    ("card", "4111 1111 1111 111 one"),
    ("card", "four 111 1111 1111 1111"),
    ("email", "jane at example.com"),
    ("email", "jane.roe at mail.example.org"),
])
def test_personal_data_with_single_digit_words_and_a_bare_at(kind, hidden):
    for before, after in (("", ""), ("ask ", " or wait")):
        text = before + hidden + after
        found = personal_data.find_all(text)[1]
        assert {k: [text[a:b] for a, b in spans] for k, spans in found.items() if spans} == {kind: [hidden]}


def test_a_digit_word_after_a_disguised_number_hides_nothing():
    text = "４111 1111 1111 1111 one of these days"  # an invented card number
    assert personal_data.masked(text) == "[CARD] one of these days"


@pytest.mark.parametrize("text", [
    "Look at example.com for more, or find us at shop.example.org.", "We met at noon. One of 12 came at 5.30, two at home.Then we left.",
    "In 2019 one dot was red, and one 3 dot pattern was blue.", "Chapter 7 one more time, at last.",
])
def test_ordinary_prose_holds_no_personal_data(text):
    assert personal_data.masked(text) == text


def test_personal_data_of_odd_rows(docs, empty):
    rows = personal_data.personal_data(docs).collect()
    assert len(rows) == len(TEXTS) and rows[0].spans == "" and rows[0].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert personal_data.personal_data(empty).count() == 0
    assert personal_data.mask_personal_data(docs).filter("text is null").count() == 1


def test_line_index_drops_and_restores(spark, docs, empty):
    index = line_index.LineIndex(spark, new_folder(spark, "test-lines"), shards=4)
    index.insert(docs)
    found = {r.doc_id: (r.kept, r.n_lines, r.n_dropped) for r in index.deduplicated(docs).collect()}
    assert found[18] == ("", 1, 1) and found[21] == ("more", 2, 1) and found[24] == ("rest", 2, 1)
    assert found[27] == (f"{LONG}\n{LONG}", 2, 0) and found[0] == ("", 1, 0)
    index.delete(docs.filter("doc_id in (24, 27)"))
    again = {r.doc_id: r.n_dropped for r in index.deduplicated(docs).collect()}
    assert not any(again.values())
    index.insert(docs.filter("doc_id = 27"))
    assert {r.doc_id: r.n_dropped for r in index.deduplicated(docs.filter("doc_id < 24")).collect()}[18] == 1
    assert line_index.deduplicate_lines(empty).count() == 0


def test_line_index_grows_beyond_its_first_batch(spark):
    def batch(first, lines):
        text = "\n".join(f"a common line with the number {i}" for i in range(lines))
        return spark.createDataFrame([(first + i, text) for i in range(3)], "doc_id long, text string")

    index = line_index.LineIndex(spark, new_folder(spark, "test-growth"), shards=1)
    index.insert(batch(0, 1))
    index.insert(batch(10, 300))
    assert {r.doc_id: r.n_dropped for r in index.deduplicated(batch(10, 300)).collect()} == {10: 300, 11: 300, 12: 0}
    index.delete(batch(10, 300).filter("doc_id = 12"))
    assert {r.n_dropped for r in index.deduplicated(batch(10, 300).filter("doc_id < 12")).collect()} == {0, 1}


def test_cuckoo_filter_holds_inserts_and_forgets_deletions():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(3000)]
    held = CuckooFilter.of(keys[:2000])
    assert held.contains(keys[:2000]).all() and held.contains(keys[2000:]).sum() < 5
    for key in keys[:1000]:
        held.delete(key)
    assert held.contains(keys[1000:2000]).all() and held.contains(keys[:1000]).sum() < 5


def test_fingerprints_compare_with_the_next_document(docs, empty):
    rows = sorted(minhash.fingerprints(docs).collect())
    assert [r.doc_id for r in rows] == [i * 3 for i in range(len(TEXTS))]
    for row, text, following in zip(rows, TEXTS, TEXTS[1:] + TEXTS[:1], strict=True):
        text, half = text or "", len(text or "") // 2
        new = text[: len(text) - half] + (following or "")[:half]
        assert row.edited_sha256 == hashlib.sha256(new.encode()).hexdigest()
    assert rows[-2].fingerprint == rows[-1].fingerprint and rows[-2].near_next == 1
    assert minhash.fingerprints(empty).count() == 0


def test_near_copies_equal_brute_force(spark, docs, empty):
    random = np.random.default_rng(8)
    rows = [None, " ", "one two", "one two", "one three"]
    for n in (40, 80, 400):
        words = [f"w{x}" for x in random.integers(0, 500, n)]
        rows += [" ".join([*words[:i], *["changed"] * (i % 3), *words[i + i % 3 :]]) for i in range(20)]
    sets = [set(minhash.shingles(t or "").tolist()) for t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    made = spark.createDataFrame([(i, t, None, "x", "y", 1) for i, t in enumerate(rows)], SCHEMA)
    found = minhash.near_copies(made, minhash.fingerprints(made)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert minhash.near_copies(docs, minhash.fingerprints(docs)).count() == len(TEXTS)
    assert minhash.near_copies(empty, minhash.fingerprints(empty)).count() == 0


@pytest.mark.parametrize("region_sets", [4000, 3])
def test_jaccard_groups_equal_brute_force(spark, empty, region_sets):
    random = np.random.default_rng(5)
    base = [[f"w{x}" for x in random.integers(0, 500, n)] for n in (30, 60, 90)]
    rows = [None, "", " \n", "short text", "Short  TEXT"]
    for words in base:
        for _ in range(12):
            own = list(words)
            for at in random.integers(0, len(own), int(random.integers(0, 4))):
                own[at] = "changed"
            rows.append(" ".join(own))
    sets = []
    for text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    docs = spark.createDataFrame([(i, t, None, "x", "y", 1) for i, t in enumerate(rows)], SCHEMA)
    found = jaccard_join.similar_documents(docs, words=4, percent=85, region_sets=region_sets).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in range(len(rows))}
    assert jaccard_join.similar_documents(empty).count() == 0


def test_long_words_of_two_letters_stay_apart(spark):
    # Made up for the test: sums of letter values times powers of one number agree for such words.
    turns = [i.bit_count() % 2 for i in range(4096)]
    words = ["".join("ab"[x] for x in turns), "".join("ba"[x] for x in turns)]
    rows = [*words, " ".join([words[0]] * 4 + [words[1]])]
    docs = spark.createDataFrame([(i, t, None, "x", "y", 1) for i, t in enumerate(rows)], SCHEMA)
    found = jaccard_join.similar_documents(docs, words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {0: (1, 0), 1: (1, 1), 2: (2, 2)}


def test_regions_inside_others_are_left_out(spark):
    held = {b"a": b"abcd", b"b": b"bcd", b"c": b"cd", b"d": b"de", b"e": b"ef"}
    rows = [(region, bytes([x])) for region, sets in held.items() for x in sets]
    regions = spark.createDataFrame(rows, "region binary, set_id binary")
    left = {bytes(r.region) for r in jaccard_join.without_contained(regions).collect()}
    assert left == {b"a", b"d", b"e"}
