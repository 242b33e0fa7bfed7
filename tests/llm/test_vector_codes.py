"""Vector codes against a full search of made-up vectors."""

import numpy as np
import pytest

from shelfcast.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def _full(x: np.ndarray, entries: int, rounds: int):
    """x: vectors x parts x width. The codebooks and codes of a search without any shortcut."""
    books = x[:entries].transpose(1, 0, 2).copy()
    for last in range(rounds + 1):
        distance = np.stack([((x[:, p, None] - books[p]) ** 2).sum(-1) for p in range(len(books))], axis=1)
        code = distance.argmin(axis=2)
        for p, e in np.ndindex(books.shape[:2]) if last < rounds else ():
            if (code[:, p] == e).any():
                books[p, e] = x[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()
    return books, code, distance.min(axis=2).sum(axis=1)


def _table(spark, vectors):
    rows = [(k, [float(c) for c in v], None, "clash", "clash") for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize("scale", [0.1, 30.0])
def test_codes_equal_a_full_search(spark, scale):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((700, 12)) * scale).astype(np.float32)
    vectors[50:250] = vectors[3]  # many equal vectors, also among the first entries
    table = _table(spark, vectors)
    books = vector_codes.fit_codebooks(table, parts=4, entries=60, rounds=2)
    expected, code, error = _full(vector_codes.whole_steps(vectors).reshape(-1, 4, 3), 60, 2)
    assert (books.books == expected).all()
    rows = sorted(vector_codes.encode_vectors(table, books).collect())
    assert [list(r.code) for r in rows] == code.tolist() and [r.error for r in rows] == error.tolist()


def test_a_forgetful_search_and_cells_that_share_a_key_stay_exact(monkeypatch):
    rng = np.random.default_rng(6)
    book, x = rng.integers(-90, 90, (64, 4)), rng.integers(-120, 120, (20_000, 4))
    distance = ((x[:, None] - book) ** 2).sum(-1)
    for name, value in (("_CELLS", 50), ("_MIX", np.uint64(0))):
        monkeypatch.setattr(vector_codes, name, value)
        number, error = vector_codes.CellSearch(book).nearest(x)
        assert (number == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()


def test_only_possible_entries_are_compared():
    rng = np.random.default_rng(7)
    search = vector_codes.CellSearch(rng.integers(-90, 90, (64, 4)))
    search.nearest(rng.integers(-90, 90, (1000, 4)))
    assert search._many.mean() < 32


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [-inf, 1.0]), (6, [3e38, -1e-9]), (7, [1.0, 2.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    whole = vector_codes.whole_vectors(table)
    assert sorted(r.vec_id for r in whole.collect()) == [1, 6, 7]
    books = vector_codes.fit_codebooks(whole, parts=2)
    rows = {r.vec_id: (list(r.code), r.error) for r in vector_codes.encode_vectors(whole, books).collect()}
    assert rows == {1: ([0, 0], 0), 6: ([1, 1], 0), 7: ([0, 0], 0)}  # the first of equal entries
    assert books.books[1].tolist() == [[512], [-1], [512]] and books.books[0, 1, 0] == vector_codes.LARGEST


def test_no_vectors_and_uneven_parts(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_codes.encode_vectors(empty, vector_codes.fit_codebooks(empty)).count() == 0
    with pytest.raises(ValueError):
        vector_codes.fit_codebooks(_table(spark, np.ones((3, 5))), parts=2)
