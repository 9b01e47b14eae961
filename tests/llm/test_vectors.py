"""Operators on vectors against brute force, with odd rows among the vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tipoff.llm import product_search, queries, vector_codes, whitening
from tipoff.llm.vectors import usable_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, id int, `row` int"
LENGTH = 16


def vectors(count: int, seed: int = 3) -> list[list[float]]:
    """Vectors in a few bundles, with repeated ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.4, (4, LENGTH))
    found = centres[rng.integers(0, 4, count)] + rng.normal(0, 0.1, (count, LENGTH)) * np.linspace(1, 3, LENGTH)
    found[count // 2:count // 2 + 5] = found[0]
    return np.float32(found).tolist()


def odd_vectors() -> list[list[float] | None]:
    plain = [0.5] * LENGTH
    return [None, [], [None] + plain[1:], [float("nan")] + plain[1:], [float("-inf")] + plain[1:], plain[1:]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A table of 300 good vectors, ids in no order, and one of each odd kind between them."""
    good = vectors(300)
    rows = [(i, v, None if i % 7 == 0 else i % 3, "x", None, 5) for i, v in enumerate(good)]
    rows += [(1000 + i * 50, v, 1, "x", 1, None) for i, v in enumerate(odd_vectors())]
    path = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(rows[::-1], SCHEMA).repartition(3).write.parquet(f"{path}/embeddings.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("no-vectors"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/embeddings.parquet")
    return path


def good_matrix() -> np.ndarray:
    return np.array(vectors(300), np.float32).astype(float)


def test_whitened_vectors_match_eigenvectors(spark, folder):
    x = np.floor(64 * good_matrix()).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = (x - 1_000_000) - (sums - n * 1_000_000) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ (directions / np.sqrt(values))[:, ::-1]
    rows = queries.whitened_vectors(spark, folder).orderBy("vec_id", "component").collect()
    found = np.array([r.whitened for r in rows]).reshape(n, LENGTH)
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-8)
    assert [r.deviation for r in rows[::LENGTH]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in rows[:LENGTH]], values[::-1] / values.sum(), rtol=1e-9)
    assert [r.component for r in rows[:LENGTH]] == list(range(1, LENGTH + 1))
    assert {r.n for r in rows} == {n} and rows[0].identity_error < 1e-10


def test_factor_of_a_scatter_without_full_rank():
    rng = np.random.default_rng(5)
    half = rng.normal(size=(9, 4)) * [100, 1, 1, 0.1]
    factor = whitening.pivoted_factor(half @ half.T)
    columns = whitening.orthogonal_columns(factor)
    assert factor.shape == (9, 4) and np.allclose(columns @ columns.T, half @ half.T)
    lengths = np.sqrt((columns ** 2).sum(axis=0))
    assert np.allclose(lengths, np.linalg.svd(half, compute_uv=False), rtol=1e-6)
    assert np.allclose(columns.T @ columns, np.diag(lengths ** 2), atol=1e-6)
    assert whitening.orthogonal_columns(whitening.pivoted_factor(np.zeros((3, 3)))).shape == (3, 0)


def test_equal_vectors_have_no_components(spark):
    rows, count, _ = usable_vectors(spark.createDataFrame([(i, [1.0, 2.0]) for i in range(4)], "i int, v array<double>"), "v")
    model = whitening.fit_whitening(rows, count)
    assert len(model.eigenvalues) == 0
    assert [r.vector for r in whitening.whiten(rows, model, 5).collect()] == [[]] * 4


def brute_products(cells: np.ndarray, ids: np.ndarray, query: int, k: int) -> list[tuple[int, int]]:
    others = ids != ids[query]
    scores = (cells @ cells[query])[others]
    first = np.lexsort((ids[others], -scores))[:k]
    return list(zip(ids[others][first].tolist(), scores[first].tolist()))


def test_nearest_vectors_match_brute_force(spark, folder):
    cells, ids = np.floor(256 * good_matrix()).astype(np.int64), np.arange(300)
    rows = queries.nearest_vectors(spark, folder).orderBy("query_id", "rank").collect()
    for query in range(0, 300, 50):
        own = [r for r in rows if r.query_id == query]
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert [(r.vec_id, r.score) for r in own] == brute_products(cells, ids, query, 5)
    assert len(rows) == 30


def test_search_in_many_blocks(spark, folder, monkeypatch):
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    whole = product_search.search_products(table, F.lit(True), k=4).collect()
    monkeypatch.setattr(product_search, "BLOCK_ROWS", 40)
    monkeypatch.setattr(product_search, "BLOCK_QUERIES", 70)
    assert sorted(product_search.search_products(table, F.lit(True), k=4).collect()) == sorted(whole)
    assert len(whole) == 1200


@pytest.mark.parametrize("size", [3, 10 ** 6])
def test_lists_stop_early_and_keep_ties(size):
    """Many equal scores, zero weights and numbers too large for exact doubles."""
    rng = np.random.default_rng(1)
    rows = rng.integers(-size, size + 1, (2000, 6)) * (rng.random((2000, 1)) ** 6 * 20).astype(np.int64)
    rows[:, 2] = 7
    ids = rng.permutation(2000)
    chosen = rng.integers(0, 2000, 80)
    queries_ = rows[chosen] * (rng.random((80, 6)) < 0.7)
    for (found, scores), query, own in zip(product_search.largest_products(queries_, ids[chosen], rows, ids, 5), queries_,
                                           ids[chosen]):
        others = ids != own
        all_scores = (rows @ query)[others]
        first = np.lexsort((ids[others], -all_scores))[:5]
        assert found.tolist() == ids[others][first].tolist() and scores.tolist() == all_scores[first].tolist()


def test_lists_are_not_read_to_their_end(monkeypatch):
    """A few long vectors settle the search after the first entries of each list."""
    rng = np.random.default_rng(2)
    rows = rng.integers(-3, 4, (5000, 4))
    rows[:20] *= 1000
    added = []
    monkeypatch.setattr(product_search._Best, "add", lambda self, scores, ids, add=product_search._Best.add:
                        (added.append(len(ids)), add(self, scores, ids)))
    product_search.largest_products(np.array([[1, 2, -1, 3]]), np.array([-1]), rows, np.arange(5000), 3)
    assert sum(added) < 500


def test_compressed_vectors_match_brute_force(spark, folder):
    parts = np.floor(256 * good_matrix()).astype(np.int64).reshape(300, 16, -1)
    books = parts[:64].transpose(1, 0, 2).copy()

    def nearest():
        distances = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        return distances.argmin(axis=2), distances.min(axis=2).sum(axis=1)

    for _ in range(2):
        codes, _ = nearest()
        for part in range(16):
            for entry in range(64):
                if (codes[:, part] == entry).any():
                    own = parts[codes[:, part] == entry, part]
                    books[part, entry] = own.sum(axis=0) // len(own)
    codes, errors = nearest()
    rows = queries.compressed_vectors(spark, folder).orderBy("vec_id").collect()
    assert [r.code for r in rows] == [bytes(c.astype(np.uint8)).hex() for c in codes]
    assert [r.error for r in rows] == errors.tolist()
    labels = np.array([-1 if i % 7 == 0 else i % 3 for i in range(300)])
    assert [r.label_error for r in rows] == [int(errors[labels == label].sum()) for label in labels]
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in rows} == {digest}


@pytest.mark.parametrize("entries", [1, 2, 7, 200])
def test_entry_tree_finds_the_lowest_nearest_entry(entries):
    rng = np.random.default_rng(entries)
    book = rng.integers(-6, 7, (entries, 2))  # close together, so ties and repeated entries are common
    parts = rng.integers(-9, 10, (500, 2))
    index, distance = vector_codes.nearest_entries(parts, book, vector_codes.entry_tree(book))
    every = vector_codes.squared_distances(parts, book)
    assert index.tolist() == every.argmin(axis=1).tolist() and distance.tolist() == every.min(axis=1).tolist()


def test_tables_without_vectors(spark, empty_folder):
    for query in (queries.whitened_vectors, queries.nearest_vectors, queries.compressed_vectors):
        assert query(spark, empty_folder).collect() == []


def test_few_and_repeated_rows(spark, tmp_path):
    rows = [(50, [1.0] * 16, None, "x", 1, 1)] * 2 + [(51, [0.5] * 16, None, "x", 1, 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    coded = queries.compressed_vectors(spark, str(tmp_path)).orderBy("vec_id").collect()
    assert [(r.vec_id, r.error, r.label_error) for r in coded] == [(50, 0, 0), (50, 0, 0), (51, 0, 0)]
    assert {(r.vec_id, r.score) for r in queries.nearest_vectors(spark, str(tmp_path)).collect()} == {(51, 16 * 256 * 128)}
    assert len(queries.whitened_vectors(spark, str(tmp_path)).collect()) == 3
