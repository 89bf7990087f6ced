"""Learned operators by held-out accuracy, and vector search by recall."""

import numpy as np

from solemetrics.llm import line_quality, toxicity, vector_graph


def rows_with_labels(spark):
    """Invented texts; some hold one of two made-up insults, some are shouted noise."""
    random = np.random.default_rng(3)
    texts, labels = [], []
    for i in range(400):
        words = ["".join(random.choice(list("abdeiklmnorstu"), 6)) for _ in range(40)]
        toxic, good = int(i % 4 == 0), int(i % 3 != 0)
        if toxic:
            words[int(random.integers(40))] = ("blorgface", "snargle")[i % 8 // 4]
        line = " ".join(words)
        texts.append((i, line if good else " ".join(f"{w.upper()}!!" for w in words), "x"))
        labels.append((i, good, toxic))
    texts.append((1000, None, "x"))
    return spark.createDataFrame(texts, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_finds_disguised_words(spark):
    docs, labels = rows_with_labels(spark)
    scorer = toxicity.trained(docs, labels)
    known = {r.doc_id: r.toxic for r in labels.collect()}
    scores = {r.doc_id: r.score for r in toxicity.toxicity(docs, scorer).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(t) for i, t in known.items()]) > 0.95
    assert scorer("you bl0rgf4ce") > 0.5 > scorer("you there") and scores[1000] == scorer("")
    assert toxicity.toxicity(docs.limit(0), scorer).count() == 0
    # Made-up insults, written apart among other words, alone or with a sign.
    for text in ("such a s n a r g l e man", "y o u a r e a s n a r g l e t o m e", "$ n a r g l e", "s.n.a.r.g.l.e"):
        assert scorer(text) > 0.5, text
    assert scorer("y o u a r e a m a n") < 0.5
    for text in ("snarg" + 60 * "l" + "e", "-.-".join("snargle") + 30 * ".-", "*".join("snargle" * 9)):
        assert scorer(text) > 0.5, text


def test_letters_written_apart_are_divided_into_words():
    costs = np.full((27, 27, 27), 5.0)
    for text in ("  you", "you ", "ou a", "u an", " and", "and ", "nd i", "d i ", " i  "):
        for a, b, c in zip(text, text[1:], text[2:]):
            costs[tuple(map(toxicity.LETTERS.index, (a, b, c)))] = 0.1
    assert toxicity.restored("y o u a n d i", costs) == "you and i"


def test_quality_marks_noise(spark):
    docs, labels = rows_with_labels(spark)
    model = line_quality.trained(docs, labels)
    known = {r.doc_id: r.quality for r in labels.collect()}
    scores = {r.doc_id: r.score for r in line_quality.quality(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.3) == bool(q) for i, q in known.items()]) > 0.95
    assert 0 <= scores[1000] <= 1


def test_models_without_labels_score_everything_alike(spark):
    docs, labels = rows_with_labels(spark)
    nothing = labels.limit(0)
    assert toxicity.toxicity(docs, toxicity.trained(docs, nothing)).select("score").distinct().count() == 1
    assert line_quality.quality(docs, line_quality.trained(docs, nothing)).select("score").distinct().count() == 1


def test_vector_search_recall_and_odd_vectors(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(900, 16)).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(2000, None, "x"), (2050, [0.0] * 16, "x"), (2100, [float("nan")] * 16, "x"), (2150, [None] * 16, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = {}
    for r in vector_graph.nearest(table, table.filter("vec_id % 50 = 0"), shard_rows=300).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    assert sorted(found) == list(range(0, 900, 50))
    assert [found[100][k] for k in range(1, 6)] == [101, 102, 103, 104, 105]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q, best in found.items():
        near = unit @ unit[q]
        near[q] = -2
        hits += len(set(np.lexsort((np.arange(900), -near.round(6)))[:5].tolist()) & set(best.values()))
    assert hits >= 0.9 * 5 * len(found)
