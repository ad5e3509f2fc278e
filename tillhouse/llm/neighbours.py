"""Approximate nearest neighbours using LSH collision counting (based on Huang et al., 2015).

Each random projection stores a shard's vectors in one sorted array. A query centres a window on
its projected value in every array, and widens the windows instead of rehashing for a larger radius.
Vectors that collide in enough windows are verified by exact cosine similarity. The search stops
once the nearest neighbours found lie within the radius.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import ceil, comb, erf, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.tasks import map_groups

# Radii are distances between unit vectors. A window extends _COLLISION_WINDOW radii to either side.
_INITIAL_RADIUS = 0.25
_RADIUS_GROWTH = 1.5
_COLLISION_WINDOW = 1.2


@dataclass(frozen=True)
class LshConfig:
    """LSH settings. More ``projections`` mean fewer candidates. ``miss_rate`` is 1 minus recall."""

    projections: int = 96
    miss_rate: float = 0.04
    seed: int = 0

    def directions(self, dimensions: int) -> np.ndarray:
        """Return one random direction per projection, seeded to be identical in every task."""
        return np.random.default_rng(self.seed).standard_normal(
            (self.projections, dimensions)
        )

    def threshold(self) -> int:
        """Return the highest collision threshold that satisfies ``miss_rate`` within the radius."""
        n = self.projections
        p = erf(_COLLISION_WINDOW / sqrt(2))
        binomial_pmf = (comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))


class CollisionIndex:
    """An index of sorted random projections. All vectors must be non-zero."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lsh_config: LshConfig):
        self._ids = ids
        self._vectors = vectors
        self._norms = _norms(vectors)
        self._directions = lsh_config.directions(vectors.shape[1])
        self._threshold = lsh_config.threshold()
        values = self._directions @ (vectors / self._norms[:, None]).T
        # Shift the arrays into disjoint ranges and concatenate them, so one search covers them all.
        self._reach = _norms(self._directions).max() + 1
        self._shifts = 2 * self._reach * np.arange(len(values))
        order = np.argsort(values, axis=1)
        self._rows = order.astype(np.min_scalar_type(len(ids))).ravel()
        self._values = (
            np.take_along_axis(values, order, 1) + self._shifts[:, None]
        ).ravel()

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine scores of the top ``k`` found, excluding ``query_id``."""
        norm = _norms(query)
        centres = self._directions @ (query / norm)
        low = high = self._positions(centres)
        collisions = np.zeros(len(self._ids), np.int64)
        unverified = self._ids != query_id
        ids, scores, radius = self._ids[:0], np.empty(0), _INITIAL_RADIUS
        while unverified.any():
            new_low, new_high = (
                self._positions(centres + sign * _COLLISION_WINDOW * radius)
                for sign in (-1, 1)
            )
            new_ranges = zip(
                np.append(new_low, high).tolist(), np.append(low, new_high).tolist()
            )
            new_rows = np.concatenate(
                [self._rows[start:end] for start, end in new_ranges]
            )
            collisions += np.bincount(new_rows, minlength=len(collisions))
            low, high = new_low, new_high

            candidates = np.flatnonzero(unverified & (collisions >= self._threshold))
            unverified[candidates] = False
            cosines = np.einsum("ij,j->i", self._vectors[candidates], query) / (
                self._norms[candidates] * norm
            )
            ids, scores = _top_k(
                np.append(ids, self._ids[candidates]), np.append(scores, cosines), k
            )

            kth_distance = sqrt(max(0, 2 - 2 * scores[-1])) if len(ids) == k else np.inf
            if kth_distance <= radius:
                break
            radius = min(kth_distance, radius * _RADIUS_GROWTH)
        return ids, scores

    def _positions(self, values: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            self._values, values.clip(-self._reach, self._reach) + self._shifts
        )


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    lsh_config: LshConfig = LshConfig(),
    tile_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and cosine ``score`` for each query's top ``k``.

    Both inputs need ``vec_id`` and ``embedding``. All vectors are indexed in shards of about
    ``tile_rows`` rows. Queries are split into blocks of the same size, each searching every shard.

    A query never matches its own id or vectors of a different dimension. If there are fewer than
    ``k`` candidates, all are returned. Ties are broken by the smaller id. Rows without an id are
    skipped, as are vectors that are null, zero or contain a null or non-finite value. Rows are
    deduplicated by id. Other columns are ignored.
    """
    shard, shards = _assign_partitions(vectors, tile_rows)
    block, blocks = _assign_partitions(queries, tile_rows)
    vector_rows = _clean_vectors(vectors).select(
        "*", F.lit(False), shard, F.explode(blocks)
    )
    query_rows = _clean_vectors(queries).select(
        "*", F.lit(True), F.explode(shards), block
    )
    tiles = vector_rows.union(query_rows).toDF(
        "vec_id", "embedding", "is_query", "shard", "block"
    )

    def search_tile(tile: pa.Table) -> dict:
        tile_queries = tile.filter(tile["is_query"])
        tile_vectors = tile.filter(pc.invert(tile["is_query"]))
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(tile_queries) and len(tile_vectors):
            index = CollisionIndex(*_to_scaled_matrix(tile_vectors), lsh_config)
            for query_id, query in zip(*_to_scaled_matrix(tile_queries)):
                ids, scores = index.search(query, query_id, k)
                results.append((np.full(len(ids), query_id), ids, scores))
        return dict(
            zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
        )

    candidates = map_groups(
        tiles.withColumn("dimensions", F.size("embedding")),
        ["dimensions", "shard", "block"],
        search_tile,
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ids and scores by descending score, breaking ties by the smaller id."""
    if len(ids) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _clean_vectors(df: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    )
    valid_rows = df.filter(is_valid).select(F.col("vec_id").cast("long"), embedding)
    return valid_rows.groupBy("vec_id").agg(F.min(embedding).alias("embedding"))


def _assign_partitions(df: DataFrame, rows_per_partition: int) -> tuple[Column, Column]:
    """Return columns for a row's hash partition id and the array of all partition ids."""
    num_partitions = max(1, ceil(df.count() / rows_per_partition))
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)), F.sequence(
        F.lit(0), F.lit(num_partitions - 1)
    )


def _to_scaled_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors, scaled by powers of two to keep squares finite and cosines exact."""
    vectors = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return table["vec_id"].to_numpy(), np.ldexp(vectors, -exponents)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))
