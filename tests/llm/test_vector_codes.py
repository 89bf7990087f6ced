"""Vector codes against a measurement of every distance."""

import numpy as np

from solemetrics.llm import vector_codes


def plain_codes(rows, parts, size, rounds):
    """Codes, errors and codebooks of vectors in whole steps, by measuring every distance."""
    split = [[x.astype(object) for x in np.array_split(r, parts)] for r in rows]
    books = [[split[i][p] for i in range(min(size, len(rows)))] for p in range(parts)]
    for turn in range(rounds + 1):
        chosen = [[min((int(((x - e) ** 2).sum()), k) for k, e in enumerate(books[p])) for p, x in enumerate(r)] for r in split]
        if turn == rounds:
            return ["".join(f"{k:02x}" for _, k in r) for r in chosen], [sum(d for d, _ in r) for r in chosen], books
        for p in range(parts):
            for k in range(len(books[p])):
                own = [r[p] for r, c in zip(split, chosen, strict=True) if c[p][1] == k]
                if own:
                    books[p][k] = sum(own) // len(own)


VECTORS = "vec_id long, embedding array<float>, label int, code string, length string"


def test_codes_equal_a_measurement_of_every_distance(spark):
    random = np.random.default_rng(9)
    held = random.normal(0, 0.3, (300, 20)).astype(np.float32)
    held[50:90] = held[49]  # equal vectors
    held[90:120] = np.round(held[90:120])  # many ties
    rows = [(i * 2, x.tolist(), None if i % 7 == 0 else i % 3, "x", "y") for i, x in enumerate(held)]
    odd = [(1, None, 1, "", ""), (3, [None] * 20, 1, "", ""), (5, [float("nan")] * 20, 1, "", ""), (7, [float("inf")] * 20, None, "", "")]
    table = spark.createDataFrame(rows + odd, VECTORS).repartition(5)
    books = vector_codes.fit_codebooks(table)
    codes, errors, expected = plain_codes(np.floor(held.astype(float) * 4096).astype(np.int64), 8, 16, 6)
    assert [x.tolist() for x in books[20]] == [[e.tolist() for e in part] for part in expected]
    found = {r.vec_id: (r.code, r.error) for r in vector_codes.encode(table, books).collect()}
    assert found == {i * 2: x for i, x in enumerate(zip(codes, errors, strict=True))}


def test_few_short_large_or_no_vectors(spark):
    rows = [(1, [1.0, 2.0], 1, "", ""), (2, [3e38, -3e38], 1, "", ""), (3, [], None, "", ""), (4, [0.5], None, "", "")]
    table = spark.createDataFrame(rows, VECTORS)
    found = vector_codes.encode(table, vector_codes.fit_codebooks(table)).collect()
    assert {r.vec_id: r.error for r in found} == {1: 0, 2: 0, 3: 0, 4: 0}
    none = table.limit(0)
    assert vector_codes.fit_codebooks(none) == {} and vector_codes.encode(none, {}).count() == 0
