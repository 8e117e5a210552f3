"""Compressed vectors against k-means that compares every part with every entry."""

import math

import numpy as np
import pytest

from epochal.llm.vector_codes import compress_vectors

VECTORS = "codes string, vec_id long, embedding array<float>, label int"


def plain_codes(vectors, parts, entries, rounds, scale=4096):
    ints = np.floor(np.array([v for _, v in sorted(vectors)], np.float32).astype(float) * scale).astype(np.int64)
    ints = ints.reshape(len(ints), parts, -1)
    books = ints[:entries].transpose(1, 0, 2).copy()

    def nearest(p):
        return ((ints[:, p, None, :] - books[p][None]) ** 2).sum(axis=2)

    for _ in range(rounds):
        for p in range(parts):
            code = nearest(p).argmin(axis=1)
            for e in range(len(books[p])):
                if (code == e).any():
                    books[p, e] = ints[code == e, p].sum(axis=0) // (code == e).sum()
    far = np.stack([nearest(p) for p in range(parts)], axis=1)
    return far.argmin(axis=2), far.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("seed, entries, count", [(1, 16, 900), (2, 4, 400), (3, 16, 9), (4, 2, 50), (5, 1, 20)])
def test_codes_equal_full_comparison(spark, seed, entries, count):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 24))
    rows = {int(i): (centres[rng.integers(12)] + rng.normal(size=24) * rng.choice([0, 0.05, 1])).astype(np.float32) for i in rng.permutation(count * 3)[:count]}
    # a third of the vectors are one and the same, also at the start
    first = rows[min(rows)]
    rows.update({i: first for i in sorted(rows)[:: 3]})
    odd = [(None, 1), ([math.nan] * 24, 2), ([math.inf] + [0.0] * 23, None), ([None] * 24, 3)]
    table = [("x", i, [float(x) for x in v], i % 3) for i, v in rows.items()] + [("x", -1 - n, v, label) for n, (v, label) in enumerate(odd)]
    got = compress_vectors(spark.createDataFrame(table, VECTORS), keep=["label"], parts=6, entries=entries)
    codes, error, books = plain_codes(list(rows.items()), 6, entries, 6)
    assert (got.codebooks == books).all()
    found = {r.vec_id: (r.codes, r.error, r.label) for r in got.vectors.collect()}
    assert found == {i: (codes[n].tolist(), error[n], i % 3) for n, i in enumerate(sorted(rows))}


def test_tables_with_nothing_to_compress(spark):
    for rows in ([], [("x", 1, None, None)]):
        made = compress_vectors(spark.createDataFrame(rows, VECTORS))
        assert made.vectors.count() == 0 and made.codebooks.size == 0
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([("x", 1, [1.0] * 8, 1), ("x", 2, [1.0] * 16, 1)], VECTORS))


def test_repeated_rows_and_rows_without_an_id(spark):
    rows = [("x", i, [float(v)] * 8, None) for i, v in ((1, 1), (1, 1), (None, 5), (2, 3), (2, -3))]
    made = compress_vectors(spark.createDataFrame(rows, VECTORS), entries=4)
    moved = 8 * 4096**2  # the fourth entry ends between 3 and 5
    assert sorted((r.vec_id or 0, tuple(r.codes), r.error) for r in made.vectors.collect()) == [
        (0, (3,) * 8, moved), (1, (0,) * 8, 0), (1, (0,) * 8, 0), (2, (2,) * 8, 0), (2, (3,) * 8, moved),
    ]
