"""Connected components by repeated contraction (after Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookups
from tillhouse.sources.scratch import staged


def connected_components(edges: DataFrame, about: int | None = None) -> DataFrame:
    """Return ``vertex`` and ``component`` for each vertex with a neighbour in ``edges`` (two columns).

    Each iteration merges every vertex into a leader chosen from itself and its neighbours, until
    no edges remain. The graph shrinks by a constant fraction each time, so even a long chain takes
    O(log n) iterations. Each component is identified by one of its vertices. ``about`` is the
    estimated edge count, if known.
    """
    edges = staged(_simplify_edges(edges), about)
    leader_mappings = []
    while not edges.isEmpty():
        leaders = staged(_elect_leaders(edges, seed=len(leader_mappings)), about)
        leader_mappings.append(leaders)
        contracted = join_lookups(
            edges, {side: leaders.toDF(side, f"new_{side}") for side in ("a", "b")}
        )
        edges = staged(_simplify_edges(contracted.select("new_a", "new_b")), about)

    components = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "vertex", "component"
    )
    for leaders in reversed(leader_mappings):
        resolved = join_lookups(
            leaders, {"leader": components.toDF("leader", "component")}
        )
        components = staged(
            resolved.select(
                "vertex", F.coalesce("component", "leader").alias("component")
            ),
            about,
        )
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    endpoints = edges.columns
    ordered = edges.select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    )
    return ordered.filter("a <> b").distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose high-degree leaders so a star contracts in one iteration. Break ties by hash."""
    directed_edges = edges.toDF("vertex", "leader").union(edges.select("b", "a"))
    log_degrees = directed_edges.groupBy("leader").agg(
        F.floor(F.log2(F.count("*"))).alias("standing")
    )
    candidates = join_lookups(directed_edges, {"leader": log_degrees}).unionByName(
        log_degrees.withColumn("vertex", F.col("leader"))
    )
    priority = F.struct("standing", F.xxhash64("leader", F.lit(seed)), "leader")
    return candidates.groupBy("vertex").agg(
        F.max_by("leader", priority).alias("leader")
    )
