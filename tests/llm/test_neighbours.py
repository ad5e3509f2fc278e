from collections import defaultdict

import numpy as np
import pytest

from tests.support import collect_rows
from tillhouse.llm.neighbours import CollisionIndex, LshConfig, find_nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>, score string, shard string"


def search(spark, rows, query_filter="vec_id % 10 = 0", **options):
    vectors = spark.createDataFrame(
        [(*row, "extra", "extra") for row in rows], VECTORS_SCHEMA
    )
    result = find_nearest_neighbours(
        vectors.filter(query_filter), vectors, 5, **options
    )
    neighbours = defaultdict(list)
    for query_id, rank, *hit in sorted(collect_rows(result)):
        neighbours[query_id].append(tuple(hit))
        assert rank == len(neighbours[query_id])
    return neighbours


@pytest.mark.parametrize("clusters, dimensions", [(0, 64), (12, 32), (0, 3)])
def test_recall_and_exact_scores(spark, clusters, dimensions):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(2000, dimensions))
    if clusters:
        vectors += (
            4 * rng.normal(size=(clusters, dimensions))[np.arange(2000) % clusters]
        )
    vectors *= rng.uniform(0.01, 100, (2000, 1))
    neighbours = search(
        spark, enumerate(vectors.tolist()), tile_rows=150 if clusters else 8192
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in range(0, 2000, 10):
        similarities = unit_vectors @ unit_vectors[query_id]
        ids, scores = map(list, zip(*neighbours[query_id]))
        assert scores == pytest.approx(similarities[ids], abs=1e-12)
        assert (
            scores == sorted(scores, reverse=True) and len(set(ids) - {query_id}) == 5
        )
        hits += len(set(ids) & set(np.argsort(-similarities)[1:6]))
    assert hits >= 0.95 * 1000


def test_search_verifies_few_candidates():
    class AccessCountingArray(np.ndarray):
        verified = 0

        def __getitem__(self, indices):
            AccessCountingArray.verified += len(indices)
            return np.asarray(self)[indices]

    vectors = np.random.default_rng(1).normal(size=(8000, 24))
    index = CollisionIndex(np.arange(8000), vectors, LshConfig())
    index._vectors = vectors.view(AccessCountingArray)
    index.search(vectors[0], 0, 5)
    assert 5 <= AccessCountingArray.verified < 400


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    rows = [(vec_id, [0.3, -1.7, 2.9, 0.1, 5.5]) for vec_id in range(600)]
    neighbours = search(spark, rows, "vec_id IN (2, 500)", tile_rows=100)
    assert [
        [vec_id for vec_id, _ in neighbours[query_id]] for query_id in (2, 500)
    ] == [[0, 1, 3, 4, 5], [*range(5)]]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [(10 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    rows += [
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (None, [1.0, 0.0]),
    ] * 2
    rows += [(3, [1.0, 0.0, 0.0]), (100, [1.0])]
    assert search(spark, rows) == {0: [(2, 0.0), (1, -1.0)]}


def test_handles_empty_input(spark):
    assert search(spark, []) == {}
