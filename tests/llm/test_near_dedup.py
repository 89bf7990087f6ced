"""Near copies against a comparison of every two texts."""

import re
from collections import Counter

import numpy as np
import pytest

from solemetrics.llm import near_dedup

SCHEMA = "doc_id long, text string, n string, kept string, set_id int, node string"


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(words, len(found))
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set()


def groups(texts, words, percent):
    """Least linked key of each text, by comparing every two."""
    sets, root = {k: shingles(t, words) for k, t in texts.items()}, {k: k for k in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {k: (len(sets[k]), root[k]) for k in texts}


def drifting_texts():
    """Families in which each text changes a few words of the one before, and odd texts. All invented."""
    random = np.random.default_rng(3)
    texts = [None, "", " \t\n", "one", "One ", "two words", "x" * 5000, "a b c d e", "a b c d f"]
    for family in range(12):
        words = [f"w{x}" for x in random.integers(0, 5000, int(random.integers(8, 400)))]
        for _ in range(12):
            texts.append(" ".join(words))
            for at in random.integers(0, len(words), max(1, len(words) // int(random.integers(20, 60)))):
                words[at] = f"w{random.integers(0, 5000)}"
        texts += [texts[-1]] * (20 if family == 0 else 1)
    return dict(zip(random.permutation(len(texts) * 3)[: len(texts)].tolist(), texts, strict=True))


@pytest.mark.parametrize(("words", "percent"), [(4, 80), (5, 80)])
def test_groups_equal_a_comparison_of_every_two(spark, words, percent):
    texts = drifting_texts()
    docs = spark.createDataFrame([(k, t, "x", "y", 1, None) for k, t in texts.items()], SCHEMA)
    found = near_dedup.near_duplicates(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(texts, words, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_sets_apart_from_the_middle_of_their_star_still_link(spark):
    """2 and 3 are alike, and both share buckets with 1, which is like neither."""
    words = [f"w{i}" for i in range(300)]
    cut = [f"v{i}" for i in range(60)]
    texts = {1: " ".join(words), 2: " ".join(words[60:] + cut), 3: " ".join(words[65:] + cut)}
    docs = spark.createDataFrame([(k, t, None, None, None, None) for k, t in texts.items()], SCHEMA)
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, 4, 80).collect()}
    assert found == {k: root for k, (_, root) in groups(texts, 4, 80).items()} == {1: 1, 2: 2, 3: 2}


def test_rows_without_or_with_repeated_keys_stay(spark):
    rows = [(None, "the same few words here"), (5, "the same few words here"), (5, "the same few words here"), (7, "the same few words here")]
    docs = spark.createDataFrame([(*r, None, None, None, None) for r in rows], SCHEMA)
    found = near_dedup.near_duplicates(docs, 4, 80).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in found) == {(None, None, True): 1, (5, 5, True): 2, (7, 5, False): 1}
    assert near_dedup.near_duplicates(docs.limit(0), 4, 80).count() == 0


def test_equal_share_of_bins_as_sets_are_alike():
    random = np.random.default_rng(5)
    for size in (5, 50, 2000):
        shares = []
        for _ in range(200):
            values = np.unique(random.integers(0, 1 << 63, size * 2, dtype=np.uint64) << np.uint64(1))
            common = values[: size * 2 // 3]
            rest = values[len(common) :]
            a, b = (np.sort(np.concatenate((common, x))) for x in (rest[: len(rest) // 2], rest[len(rest) // 2 :]))
            shares.append((near_dedup.signature(a) == near_dedup.signature(b)).mean())
        assert abs(np.mean(shares) - len(common) / len(values)) < 0.04
