"""Codebooks and codes of vectors, compared with a search over all entries."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np

from tessera.llm import vector_codes as vc


def nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = ((x[:, None] - entries) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def test_walking_neighbour_lists_finds_the_first_nearest_entry():
    rng = np.random.default_rng(1)
    for size, width, spread in ((256, 4, 3), (256, 16, 500), (100, 2, 40), (1, 3, 5), (2, 1, 1)):
        entries = rng.integers(-spread, spread + 1, (size, width))  # few values, so many ties
        x = rng.integers(-spread, spread + 1, (700, width))
        for got, want in zip(vc.NeighbourSearch(entries).nearest(x), nearest(x, entries)):
            assert (got == want).all()


def test_codes_equal_a_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(vc, "_ROWS", 50)
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(300, 8)), 2)
    vectors[200:220] = vectors[0]
    rows = [(int(i), v.tolist(), [None, 1, 2][i % 3], "x") for i, v in enumerate(vectors)]
    odd = [(-5, None, 1, "x"), (-4, [], 1, "x"), (-3, [1.0, None] * 4, 1, "x"), (-2, [float("nan")] * 8, 1, "x"),
           (-1, [float("-inf")] * 8, 2, "x"), (400, [1.0] * 4, 2, "x"), (401, [1.0] * 7, 2, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, label int, code string").repartition(5)
    found = sorted(vc.vector_codes(table, size=32).collect())

    parts = np.split(np.floor(1024 * vectors).astype(int), 4, axis=1)
    books = [part[:32].copy() for part in parts]
    for _ in range(4):
        for part, book in zip(parts, books):
            at, _ = nearest(part, book)
            for entry in set(at.tolist()):
                book[entry] = part[at == entry].sum(axis=0) // (at == entry).sum()
    at, distances = zip(*(nearest(part, book) for part, book in zip(parts, books)))
    errors, labels = sum(distances).tolist(), Counter()
    for row, error in zip(rows, errors):
        labels[row[2]] += error
    digest = sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    assert [tuple(r) for r in found] == [
        (i, "".join(f"{a[i]:02x}" for a in at), errors[i], labels[rows[i][2]], digest) for i in range(300)]


def test_few_repeated_or_no_vectors(spark):
    schema = "vec_id long, vector array<float>, label string"
    rows = [(None, [1.0, 2.0, 3.0, 4.0], None), (1, [1.0, 2.0, 3.0, 4.0], None), (1, [0.5, 0.5, 0.5, 0.5], "a")]
    found = vc.vector_codes(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 3 and all(r.error == r.label_error == 0 for r in found)
    assert vc.vector_codes(spark.createDataFrame([], schema)).collect() == []
