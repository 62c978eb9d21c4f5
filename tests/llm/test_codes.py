"""Vector codes against plain integer arithmetic, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from taxilens.llm import codes


def test_products_are_exact_beyond_floating_point():
    draw = random.Random(3)
    for limit in (2, 1 << 10, 1 << 27):
        rows, columns = ([[draw.randrange(-limit, limit) for _ in range(16)] for _ in range(20)] for _ in range(2))
        found = codes.exact_products(np.array(rows), np.array(columns))
        assert found.tolist() == [[sum(a * b for a, b in zip(r, c)) for c in columns] for r in rows]


def plain_codes(vectors: dict, parts: int, entries: int, rounds: int):
    """The same codes by Python integers."""
    stored = {k: [math.floor(1024 * x) for x in v] for k, v in sorted(vectors.items())}
    width = len(next(iter(stored.values()))) // parts
    cut = {k: [v[p * width:(p + 1) * width] for p in range(parts)] for k, v in stored.items()}
    books = [[cut[k][p] for k in list(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        distances = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        for p in range(parts):
            members: dict[int, list] = {}
            for v in cut.values():
                members.setdefault(nearest(v[p], books[p])[0], []).append(v[p])
            for entry, held in members.items():
                books[p][entry] = [sum(column) // len(held) for column in zip(*held)]
    found = {k: [nearest(v[p], books[p]) for p in range(parts)] for k, v in cut.items()}
    return {k: ("".join(f"{c:02x}" for c, _ in v), sum(e for _, e in v)) for k, v in found.items()}, books


def test_codes_match_plain_arithmetic(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(codes, "ENTRIES", 9)
    draw = random.Random(8)
    vectors = {i: [round(draw.gauss(0, 1), 2) for _ in range(8)] for i in range(120)}
    vectors.update({200 + i: vectors[i] for i in range(20)})
    broken = [(-1, 1, None), (-2, 1, [None] * 8), (-3, None, [0.5] * 7 + [math.nan]), (-4, 1, [math.inf] * 8)]
    rows = [(k, k % 3 or None, v) for k, v in vectors.items()] + broken
    spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    want, books = plain_codes(vectors, codes.PARTS, 9, codes.ROUNDS)
    found = {row["vec_id"]: row for row in codes.embedding_codes(spark, str(tmp_path)).collect()}
    assert {k: (row["code"], row["error"]) for k, row in found.items()} == want
    assert all(row["label_error"] == sum(want[k][1] for k in want if k % 3 == vec_id % 3) for vec_id, row in found.items())
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {row["codebooks_sha256"] for row in found.values()} == {hashlib.sha256(text.encode()).hexdigest()}


def test_odd_vectors(spark):
    rows = [(1, [0.5] * 4, "x"), (1, [0.5] * 4, "x"), (2, [0.25] * 4, None), (3, [0.5] * 8, "y"), (None, [1.0] * 4, "z"), (4, [], "e")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string")
    coded, books = codes.compress_vectors(vectors)
    assert coded.columns == ["vec_id", "code", "error"]
    assert sorted(map(tuple, coded.collect()), key=str) == [(1, "00000000", 0), (1, "00000000", 0), (2, "02020202", 0), (3, None, None),
                                                             (4, None, None), (None, "03030303", 0)]
    assert books.shape == (4, 4, 1)
    for table in (vectors.where("false"), vectors.where("vec_id = 4")):
        coded, books = codes.compress_vectors(table)
        assert coded.count() == table.count() and books.size == 0
