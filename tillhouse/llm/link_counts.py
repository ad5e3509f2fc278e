"""Exact link counts for each set in a similarity join, without materialising the pairs.

Jaccard distance satisfies the triangle inequality, so the sets within half the distance threshold
of a hub (its *core*) are all linked to each other, and an aggregation counts those links. Every
other pair is verified in a tile of its first shared hub, and each tile returns one total per set.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import tiles
from tillhouse.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from tillhouse.llm.parity import Sets, SimilarityConfig
from tillhouse.llm.tasks import map_groups
from tillhouse.operators.joins import join_lookups
from tillhouse.sources.scratch import staged


def count_linked_documents(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id`` and ``linked``, the total ``copies`` of all other sets linked to each set.

    ``sets`` has ``doc_id``, ``size``, ``shingles`` and ``copies``. Any two linked sets must share a
    ``hub`` in the materialised ``members`` table, where each hub is also a member of itself.
    """
    n_rows = members.count()
    hubs = staged(tiles.count_blocks_per_hub(members), about=n_rows)
    assignments = staged(
        _assign_hubs_and_cores(members, hubs, sets, similarity), about=n_rows
    )
    cores = staged(
        assignments.groupBy("core").agg(F.sum("copies").alias("in_core")), about=n_rows
    )
    intra_core = join_lookups(assignments, {"core": cores}).selectExpr(
        "doc_id", "in_core - copies AS linked"
    )

    hub_members = assignments.select(
        F.explode("hubs").alias("hub"), "doc_id", "size", "core"
    )
    core_sizes = hub_members.groupBy("hub", "core").count()
    main_cores = core_sizes.groupBy("hub").agg(
        F.max_by("core", F.struct("count", "core")).alias("main")
    )
    hub_members = staged(
        join_lookups(hub_members, {"hub": staged(main_cores, about=n_rows)}),
        about=n_rows,
    )
    cross_core_tiles = tiles.crossing(hub_members, F.col("core") != F.col("main"), hubs)
    sets_with_hubs = sets.drop("size").join(
        assignments.select("doc_id", "hubs"), "doc_id"
    )
    cross_core = map_groups(
        cross_core_tiles.join(sets_with_hubs, "doc_id"),
        ["hub", "tile"],
        lambda tile: {
            "doc_id": tile["doc_id"],
            "linked": _count_tile_links(tile, similarity),
        },
        "doc_id long, linked long",
    )
    return (
        intra_core.union(cross_core)
        .groupBy("doc_id")
        .agg(F.sum("linked").alias("linked"))
    )


def symmetric_difference_sizes(
    sets: Sets, query_idx: np.ndarray
) -> Iterator[np.ndarray]:
    """For each set in ``query_idx``, yield the sizes of its symmetric differences with all sets."""
    rows, cols = _diff_from_majority(sets)
    sizes = np.bincount(rows, minlength=len(sets.sizes))
    counts = np.bincount(cols)
    diffs = Sets(cols[np.argsort(rows, kind="stable")], lengths_to_offsets(sizes))
    postings = rows[np.argsort(cols)]
    starts = lengths_to_offsets(counts)
    for i in query_idx:
        diff = diffs.of(i)
        overlap = np.bincount(
            postings[concat_ranges(starts[diff], counts[diff])], minlength=len(sizes)
        )
        yield sizes + sizes[i] - 2 * overlap


def _diff_from_majority(sets: Sets) -> tuple[np.ndarray, np.ndarray]:
    """Return the (set, shingle) indices where membership differs from the majority.

    The result is sparse and preserves all pairwise symmetric differences.
    """
    _, cols, doc_freq = np.unique(
        sets.shingles, return_inverse=True, return_counts=True
    )
    rows = offsets_to_parent_indices(sets.offsets)
    is_majority = 2 * doc_freq > len(sets.sizes)
    majority = np.flatnonzero(is_majority)
    in_majority = is_majority[cols]
    is_missing = np.ones((len(sets.sizes), len(majority)), bool)
    is_missing[rows[in_majority], np.searchsorted(majority, cols[in_majority])] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    return np.append(rows[~in_majority], missing_rows), np.append(
        cols[~in_majority], majority[missing_cols]
    )


def _assign_hubs_and_cores(
    members: DataFrame, hubs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each set its ``hubs`` (at most one per probe) and ``core`` (its own id if none)."""

    def flag_core_members(tile: pa.Table) -> dict:
        shingles = Sets.stored_in(tile["shingles"])
        hub_idx = np.flatnonzero(tile["doc_id"].to_numpy() == tile["hub"].to_numpy())
        (diff_sizes,) = symmetric_difference_sizes(shingles, hub_idx)
        union_sizes = (shingles.sizes + shingles.sizes[hub_idx] + diff_sizes) // 2
        is_close = 200 * diff_sizes <= (100 - similarity.percent) * union_sizes
        passthrough_cols = {
            name: tile[name] for name in ("hub", "doc_id", "size", "copies")
        }
        return passthrough_cols | {"is_close": is_close}

    hub_tiles = tiles.build_hub_tiles(members, hubs).join(sets, "doc_id")
    schema = "hub long, doc_id long, size long, copies long, is_close boolean"
    flagged = staged(
        map_groups(hub_tiles, ["hub", "tile"], flag_core_members, schema),
        about=members.count(),
    )
    core_hub = F.max(F.when(F.col("is_close"), F.struct("blocks", "hub")))["hub"]
    return (
        join_lookups(flagged, {"hub": hubs})
        .groupBy("doc_id", "size", "copies")
        .agg(
            F.collect_set("hub").alias("hubs"),
            F.coalesce(core_hub, "doc_id").alias("core"),
        )
    )


def _count_tile_links(tile: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Sum the copies linked to each set, excluding links counted by a core or another tile."""
    column_names = ("block", "partner", "core", "copies")
    block, partner, core, copies = (tile[name].to_numpy() for name in column_names)
    shingles = Sets.stored_in(tile["shingles"])
    hubs, offsets = from_lists(tile["hubs"].combine_chunks())
    is_earlier = hubs < tile["hub"][0].as_py()
    earlier_hubs = Sets(
        hubs[is_earlier], lengths_to_offsets(segment_sums(is_earlier, offsets))
    )

    sizes = shingles.sizes
    n_earlier = earlier_hubs.sizes
    counts = np.zeros(len(tile), np.int64)
    query_idx = np.flatnonzero(block <= partner)
    comparisons = zip(
        query_idx,
        symmetric_difference_sizes(shingles, query_idx),
        symmetric_difference_sizes(earlier_hubs, query_idx),
    )
    for i, diff_sizes, hub_diff_sizes in comparisons:
        is_first_shared_hub = hub_diff_sizes == n_earlier + n_earlier[i]
        is_candidate = (block == partner[i]) & (core != core[i]) & is_first_shared_hub
        is_linked = is_candidate & similarity.may_link(diff_sizes, sizes[i], sizes)
        counts[i] += copies @ is_linked
        if block[i] != partner[i]:
            counts += copies[i] * is_linked
    return counts
