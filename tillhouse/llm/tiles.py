"""Partition the neighbourhoods of a similarity join into tiles small enough for a single task.

A neighbourhood is the group of rows that share a ``hub``. Each row holds the ``doc_id`` and
``size`` of a shingle set.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookups
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import staged

TILE_TEXTS = 8192
TILE_SHINGLES = 1 << 20

_MIN_TEXTS = 96


def count_blocks_per_hub(members: DataFrame) -> DataFrame:
    """Return each ``hub`` with the number of ``blocks`` to hash-partition its members into."""
    n_tasks = get_shuffle_partitions(members.sparkSession)
    return members.groupBy("hub").agg(_required_block_count(n_tasks).alias("blocks"))


def build_hub_tiles(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return ``hub``, ``tile`` and ``doc_id``, where a tile is a block of members plus its hub."""
    n_blocks = F.col("blocks")
    member_tiles = join_lookups(members, {"hub": hubs}).select(
        "hub", _assign_block(n_blocks).alias("tile"), "doc_id"
    )
    return member_tiles.union(hubs.select("hub", _explode_block_ids(n_blocks), "hub"))


def crossing(members: DataFrame, is_outside: Column, hubs: DataFrame) -> DataFrame:
    """Build tiles covering all outside-outside and outside-inside member pairs of the given hubs.

    Each row is replicated once per ``partner``, a block that shares a ``tile`` with the row's own
    ``block``. Inside members are optional; a neighbourhood with no outside members has no tiles.
    """
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    block = F.col("block")
    blocks_per_side = members.groupBy("hub", is_outside.alias("outside")).agg(
        _required_block_count(sqrt(get_shuffle_partitions(members.sparkSession))).alias(
            "needed"
        )
    )
    blocks_per_hub = staged(
        blocks_per_side.groupBy("hub")
        .pivot("outside", [True, False])
        .sum("needed")
        .toDF("hub", "outer", "inner")
        .filter(n_outer.isNotNull())
        .fillna(0, "inner")
        .join(hubs, "hub", "semi"),
        about=hubs.count(),
    )
    tile = F.least(block, "partner") * (n_outer + n_inner) + F.greatest(
        block, "partner"
    )
    return (
        join_lookups(members, {"hub": blocks_per_hub}, "inner")
        .withColumn(
            "block",
            F.when(is_outside, _assign_block(n_outer)).otherwise(
                n_outer + _assign_block(n_inner)
            ),
        )
        .withColumn(
            "partner",
            _explode_block_ids(
                F.when(is_outside, n_outer + n_inner).otherwise(n_outer)
            ),
        )
        .withColumn("tile", tile)
        .drop("outer", "inner")
    )


def _required_block_count(n_tasks: float) -> Column:
    """Return the number of blocks a group needs to stay within the tile size limits.

    For parallelism, the count is raised as far as ``n_tasks`` if the group has enough texts.
    """
    parallelism = F.least(F.count("*") / _MIN_TEXTS, F.lit(n_tasks))
    return F.ceil(
        F.greatest(
            F.count("*") / TILE_TEXTS, F.sum("size") / TILE_SHINGLES, parallelism
        )
    )


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _explode_block_ids(n_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_blocks - 1))
