"""Vector codes against the same rounds written out in numpy."""

from __future__ import annotations

import numpy as np

from registry_lake.llm import vector_codes


def plain(rows: list[tuple[int, list[float]]]) -> tuple[list[tuple], np.ndarray]:
    rows = sorted(rows)
    whole = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64).reshape(len(rows), 16, -1)
    books = whole[:64].transpose(1, 0, 2).copy()

    def nearest() -> tuple[np.ndarray, np.ndarray]:
        far = ((whole[:, :, None] - books) ** 2).sum(3)
        return far.argmin(2), far.min(2)

    for _ in range(2):
        at = nearest()[0]
        for p in range(16):
            for e in set(at[:, p]):
                members = whole[at[:, p] == e, p]
                books[p, e] = members.sum(0) // len(members)
    at, far = nearest()
    return [(i, bytes(a.astype(np.uint8)).hex(), f.sum()) for (i, _), a, f in zip(rows, at, far)], books


def test_codes_equal_plain_rounds(spark, monkeypatch):
    """Many equal vectors, one row twice, an id with two vectors, and vectors to leave out."""
    monkeypatch.setattr(vector_codes, "OWNER_PARTS", 100)
    random = np.random.default_rng(1)
    good = [(3 * i - 50, random.normal(0, 0.3, 32).tolist()) for i in range(300)]
    good += [(2000 + i, good[7][1]) for i in range(300)] + [good[20], (good[30][0], good[31][1]), (5000, [3e5] * 32)]
    left_out = [(1, None), (2, [0.5] * 31 + [None]), (4, [float("nan")] * 32), (None, [0.1] * 32), (5, [float("inf")] + [0.0] * 31)]
    table = spark.createDataFrame([(*r, "x") for r in good + left_out], "vec_id long, embedding array<double>, code string")
    codes, books = vector_codes.compressed(table)
    want, want_books = plain(good)
    assert sorted(map(tuple, codes.collect())) == sorted(want)
    assert (books == want_books).all()


def test_few_short_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5]), (2, [0.5, 0.25]), (3, [])], "vec_id int, embedding array<float>")
    codes, books = vector_codes.compressed(table)
    assert books.shape == (16, 3, 1)
    assert {r["vec_id"]: r["error"] for r in codes.collect()} == {1: 0, 2: 0, 3: 0}
    assert vector_codes.compressed(table.limit(0))[0].count() == 0
