"""Exact co-occurrence counts for item pairs in baskets of any size.

Only baskets of up to ``TILE_SIZE`` items are expanded into pairs directly. Two techniques keep
counts exact for larger baskets without enumerating all their pairs:

* Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): a pair that shares n baskets must share one
  that is not among the n - 1 largest of either item. Each item is therefore excluded from its
  largest baskets during candidate generation, and those baskets are checked only for candidates.
* The rest of a large basket is split into tiles, so no task holds more than two of its tiles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.joins import join_lookups
from tillhouse.sources.scratch import staged

TILE_SIZE = 64

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs ``item_a < item_b`` in at least ``min_baskets`` baskets, with ``pair_count``.

    ``basket_items`` must be a materialized table of distinct (``basket``, ``item``) rows.
    """
    large_baskets = staged(
        compute_basket_sizes(basket_items).filter(F.col("size") > tile_size)
    )
    if large_baskets.isEmpty():
        pair_counts = count_small_basket_pairs(basket_items)
    else:
        items_with_size = staged(join_lookups(basket_items, {"basket": large_baskets}))
        pair_counts = _count_with_large_baskets(items_with_size, min_baskets, tile_size)
    return pair_counts.filter(F.col("pair_count") >= min_baskets)


def count_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Return all pairs with their ``pair_count``, assuming each basket fits in one tile."""
    return _count_pairs(basket_items.withColumn("tiles", F.lit(1)))


def compute_basket_sizes(basket_items: DataFrame) -> DataFrame:
    """Return the number of items in each basket as ``size``."""
    return basket_items.groupBy("basket").agg(F.count("*").alias("size"))


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    def get_tile_id(item_col: str) -> Column:
        return F.pmod(F.hash(item_col), F.col("tiles"))

    tile_pair = get_tile_id("item"), F.col("other")
    low_tile = F.least(*tile_pair).alias("low")
    high_tile = F.greatest(*tile_pair).alias("high")
    tile_groups = (
        basket_items.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        )
        .groupBy("basket", "tiles", low_tile, high_tile)
        .agg(F.collect_list("item").alias("items"))
    )
    # A pair within one tile appears in every group containing that tile, so count it only once.
    should_count = (F.col("low") == F.col("high")) | (
        get_tile_id("item_a") != get_tile_id("item_b")
    )
    return (
        tile_groups.withColumn("item_a", F.explode("items"))
        .withColumn("item_b", F.explode("items"))
        .filter((F.col("item_a") < F.col("item_b")) & should_count)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("pair_count"))
    )


def _count_with_large_baskets(
    items_with_size: DataFrame, min_baskets: int, tile_size: int
) -> DataFrame:
    small_basket_items = items_with_size.filter(F.isnull("size"))
    large_basket_items = items_with_size.filter(F.isnotnull("size"))
    excluded = staged(
        top_n_per_key(
            large_basket_items, ["item"], [F.desc("size"), "basket"], min_baskets - 1
        )
    )
    remaining = staged(
        large_basket_items.drop("size").join(excluded, ["basket", "item"], "anti")
    )
    items_to_pair = join_lookups(
        remaining, {"basket": compute_basket_sizes(remaining)}
    ).unionByName(small_basket_items)
    num_tiles = F.coalesce(F.ceil(F.col("size") / tile_size).cast("int"), F.lit(1))
    candidates = staged(_count_pairs(items_to_pair.withColumn("tiles", num_tiles)))
    uncounted = _find_uncounted_baskets(
        candidates, excluded, large_basket_items
    ).withColumn("pair_count", F.lit(1))
    return (
        candidates.unionByName(uncounted)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("pair_count").alias("pair_count"))
    )


def _find_uncounted_baskets(
    pairs: DataFrame, excluded: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Return one row per pair and shared basket from which either item was excluded."""
    excluded_by_item = excluded.groupBy("item").agg(F.collect_list("basket"))
    probes = (
        join_lookups(
            pairs,
            {
                item_col: excluded_by_item.toDF(item_col, f"{item_col}_out")
                for item_col in _PAIR_COLUMNS
            },
        )
        .withColumn(
            "out", F.flatten(F.array_compact(F.array("item_a_out", "item_b_out")))
        )
        .select(*_PAIR_COLUMNS, F.explode(F.array_distinct("out")).alias("basket"))
    )
    # Check that both items are in the basket. An item in many pairs produces a hot join key.
    join_keys = {
        f"{item_col}_in": F.struct(F.col(item_col).alias("item"), "basket")
        for item_col in _PAIR_COLUMNS
    }
    lookups = {
        name: large_basket_items.select(F.struct("item", "basket").alias(name))
        for name in join_keys
    }
    return join_lookups(staged(probes.withColumns(join_keys)), lookups, "semi").select(
        *_PAIR_COLUMNS
    )
