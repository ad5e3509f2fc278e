"""Item co-occurrence without enumerating every pair in repeated large baskets.

Items in exactly the same large baskets form an equivalence class with one representative
(``twin``). Pairs are enumerated only within small baskets and between classes. Results are exact.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.baskets import (
    TILE_SIZE,
    compute_basket_sizes,
    find_frequent_pairs,
    count_small_basket_pairs,
)
from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.figures import union_tables
from tillhouse.operators.joins import join_lookups
from tillhouse.sources.scratch import staged


class _ItemClasses(NamedTuple):
    members: DataFrame  # item, its class representative (lowest id), and its large basket count
    contents: DataFrame  # basket, class representative


def find_connecting_pairs(
    basket_items: DataFrame, min_baskets: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Return enough pairs sharing at least ``min_baskets`` baskets to connect all such pairs.

    ``basket_items`` must be a materialized table of distinct (``basket``, ``item``) rows.
    """
    pairs, classes = _build_pairs_and_item_classes(basket_items, tile)
    edges = pairs.filter(F.col("pair_count") >= min_baskets).select("item_a", "item_b")
    if classes is None:
        return edges
    intra_class_edges = classes.members.filter(F.col("baskets") >= min_baskets).select(
        "item", "twin"
    )
    inter_class_edges = find_frequent_pairs(
        classes.contents.toDF("basket", "item"), min_baskets, tile
    )
    return edges.union(intra_class_edges).union(
        inter_class_edges.select("item_a", "item_b")
    )


def find_top_cooccurring_items(
    basket_items: DataFrame, popularity: DataFrame, top_n: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Return (``item``, ``other``, ``pair_count``) rows that include each item's ``top_n`` matches.

    Matches are ranked by most shared baskets, then highest ``popularity`` (``item``, ``weight``),
    then lowest id. A pair may appear more than once; for the top matches, the maximum
    ``pair_count`` is the exact count.
    """
    pairs, classes = _build_pairs_and_item_classes(basket_items, tile)
    cooccurrences = _symmetrize_pairs(pairs)
    if classes is None:
        return cooccurrences

    def select_top(df: DataFrame, key: str, *leading_order) -> DataFrame:
        # Keep one extra row because self-pairs are filtered out later.
        order_by = [*leading_order, F.desc("weight"), "other"]
        return top_n_per_key(df, [key], order_by, top_n + 1).drop("position")

    def group_candidates(df: DataFrame, key: str) -> DataFrame:
        candidate_list = F.collect_list(F.struct(*df.drop(key).columns)).alias("offers")
        return df.groupBy(key).agg(candidate_list)

    weighted_members = classes.members.join(popularity, "item").selectExpr(
        "twin", "item AS other", "weight"
    )
    top_by_class = staged(
        group_candidates(select_top(weighted_members, "twin"), "twin")
    )
    basket_candidates = join_lookups(classes.contents, {"twin": top_by_class}).select(
        "basket", F.inline("offers")
    )
    top_by_basket = group_candidates(select_top(basket_candidates, "basket"), "basket")

    # Pairs sharing one basket tie on count, so only each basket's most popular items can qualify.
    single_basket = join_lookups(
        classes.contents, {"basket": top_by_basket}
    ).withColumn("pair_count", F.lit(1))
    multi_basket = _symmetrize_pairs(
        find_frequent_pairs(classes.contents.toDF("basket", "item"), 2, tile)
    )
    multi_basket = multi_basket.union(classes.members.filter("item = twin")).toDF(
        "twin", "partner", "pair_count"
    )
    multi_basket = join_lookups(
        staged(multi_basket), {"partner": top_by_class.toDF("partner", "offers")}
    )
    candidates = (
        union_tables([single_basket, multi_basket])
        .select("twin", "pair_count", F.inline("offers"))
        .groupBy("twin", "other", "weight")
        .agg(F.max("pair_count").alias("pair_count"))
    )
    top_candidates = group_candidates(
        select_top(candidates, "twin", F.desc("pair_count")), "twin"
    )
    item_candidates = join_lookups(classes.members, {"twin": top_candidates}).select(
        "item", F.inline("offers")
    )
    return cooccurrences.union(
        item_candidates.filter("item <> other").select(*cooccurrences.columns)
    )


def _build_pairs_and_item_classes(
    basket_items: DataFrame, tile: int
) -> tuple[DataFrame, _ItemClasses | None]:
    """Return pairs that share a small basket, counted over all baskets, and any item classes."""
    large_baskets = staged(
        compute_basket_sizes(basket_items).filter(F.col("size") > tile)
    )
    if large_baskets.isEmpty():
        return count_small_basket_pairs(basket_items), None
    items_with_size = staged(
        join_lookups(basket_items, {"basket": large_baskets}, row_id="item")
    )
    classes = _group_equivalent_items(items_with_size.filter(F.isnotnull("size")))

    class_lookups = {
        f"item_{side}": classes.members.toDF(f"item_{side}", side, f"{side}_baskets")
        for side in "ab"
    }
    pairs = staged(count_small_basket_pairs(items_with_size.filter(F.isnull("size"))))
    # Put the class with fewer baskets first, since each of its baskets is looked up in the other.
    class_pair_expr = (
        "if(a_baskets <= b_baskets, struct(a, b), struct(b AS a, a AS b)) AS twins"
    )
    pairs = staged(
        join_lookups(pairs, class_lookups).selectExpr(
            "item_a", "item_b", "pair_count", class_pair_expr
        )
    )
    shared_counts = _count_shared_baskets(
        pairs.select("twins.*").dropna().distinct(), classes.contents
    )
    pair_counts = join_lookups(pairs, {"twins": shared_counts}).selectExpr(
        "item_a", "item_b", "pair_count + nvl(shared, 0) AS pair_count"
    )
    return pair_counts, classes


def _group_equivalent_items(large_basket_items: DataFrame) -> _ItemClasses:
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in range(2)]
    signatures = staged(
        large_basket_items.groupBy("item").agg(
            F.array(*digests).alias("set"), F.count("*").alias("baskets")
        )
    )
    representatives = signatures.groupBy("set").agg(F.min("item").alias("twin"))
    members = join_lookups(signatures, {"set": representatives}, row_id="item").select(
        "item", "twin", "baskets"
    )
    basket_classes = join_lookups(
        large_basket_items, {"item": representatives.selectExpr("twin AS item")}, "semi"
    )
    return _ItemClasses(
        staged(members), staged(basket_classes.selectExpr("basket", "item AS twin"))
    )


def _count_shared_baskets(
    class_pairs: DataFrame, basket_classes: DataFrame
) -> DataFrame:
    """Count the large baskets shared by each pair of class representatives ``a`` and ``b``."""
    probes = class_pairs.join(basket_classes.toDF("basket", "a"), "a")
    shared = probes.join(basket_classes.toDF("basket", "b"), ["basket", "b"], "semi")
    return shared.groupBy(F.struct("a", "b").alias("twins")).agg(
        F.count("*").alias("shared")
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    directions = "struct(item_a AS item, item_b AS other), struct(item_b AS item, item_a AS other)"
    return pairs.selectExpr(f"inline(array({directions}))", "pair_count")
