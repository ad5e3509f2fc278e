"""Market basket analysis. A checkout is all purchases by one client at the same timestamp."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import defaults
from tillhouse.functions.money import safe_ratio
from tillhouse.operators.baskets import find_frequent_pairs
from tillhouse.operators.companions import (
    find_top_cooccurring_items,
    find_connecting_pairs,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.joins import join_lookups
from tillhouse.schemas import TIMESTAMP
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import Source, read_table


def _get_checkout_items(sales_df: DataFrame) -> DataFrame:
    """Return the distinct products in each checkout, excluding returns."""
    basket = F.struct("client_id", "sale_date_time").alias("basket")
    purchases_df = sales_df.filter("quantity > 0").select(
        "client_id", "sale_date_time", "product_id"
    )
    return staged(
        purchases_df.distinct().select(basket, F.col("product_id").alias("item"))
    )


def _count_checkouts_per_product(items_df: DataFrame) -> DataFrame:
    return items_df.groupBy(F.col("item").alias("product_id")).agg(
        F.count("*").alias("checkouts")
    )


def cross_sell_product_pairs(
    spark: SparkSession, source: Source, *, min_checkouts: int = 2
) -> DataFrame:
    """Return co-purchased product pairs with their lift and confidence in each direction."""
    items_df = _get_checkout_items(read_table(spark, source, "ops_sales"))
    pairs_df, popularity_df, num_checkouts = run_concurrently(
        spark,
        [
            lambda: staged(find_frequent_pairs(items_df, min_checkouts)),
            lambda: staged(_count_checkouts_per_product(items_df)),
            items_df.select("basket.*").distinct().count,
        ],
    )
    count_lookups = {
        f"item_{side}": popularity_df.toDF(f"item_{side}", f"count_{side}")
        for side in "ab"
    }
    return join_lookups(pairs_df, count_lookups).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        "pair_count",
        "count_a",
        "count_b",
        safe_ratio("pair_count", "count_a").alias("confidence_a_to_b"),
        safe_ratio("pair_count", "count_b").alias("confidence_b_to_a"),
        (
            safe_ratio("pair_count", "count_a")
            * safe_ratio(F.lit(num_checkouts), "count_b")
        ).alias("lift"),
    )


def cross_sell_product_groups(
    spark: SparkSession, source: Source, *, min_checkouts: int = 3
) -> DataFrame:
    """Group products into connected components of the co-purchase graph."""
    items_df = _get_checkout_items(read_table(spark, source, "ops_sales"))
    edges_df = find_connecting_pairs(items_df, min_checkouts)
    components_df = connected_components(edges_df).toDF("product_id", "component")
    groups_df = components_df.groupBy("component").agg(
        F.min("product_id").alias("group_id"), F.count("*").alias("group_size")
    )
    product_groups_df = join_lookups(components_df, {"component": groups_df})
    return (
        _count_checkouts_per_product(items_df)
        .join(product_groups_df, "product_id", "left")
        .select(
            "product_id",
            F.coalesce("group_id", "product_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def product_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    before: date = defaults.LAST_QUARTER_START,
    count: int = 5,
) -> DataFrame:
    """Return the top ``count`` recommendations per product, based on sales before a cutoff date.

    The score is the co-purchase count plus a fractional tiebreaker that increases with the
    recommended product's popularity. Best sellers fill any remaining positions.
    """
    sales_df = read_table(spark, source, "ops_sales")
    items_df = _get_checkout_items(
        sales_df.filter(F.col("sale_date_time") < F.lit(before).cast(TIMESTAMP))
    )
    popularity_df = staged(_count_checkouts_per_product(items_df))
    pairs_df = staged(
        find_top_cooccurring_items(
            items_df, popularity_df.toDF("item", "weight"), count
        )
    )
    popularity_scores_df = popularity_df.select(
        F.col("product_id").alias("recommended_id"),
        safe_ratio("checkouts", F.col("checkouts") + 1).alias("score"),
    )
    scored_pairs_df = join_lookups(
        pairs_df.toDF("product_id", "recommended_id", "pair_count"),
        {"recommended_id": popularity_scores_df},
    ).selectExpr("product_id", "recommended_id", "pair_count + score AS score")
    best_sellers_df = popularity_scores_df.orderBy(
        F.desc("score"), "recommended_id"
    ).limit(count + 1)
    fallback_df = popularity_df.withColumn(
        "offers", best_sellers_df.agg(F.collect_list(F.struct("*"))).scalar()
    ).select("product_id", F.inline("offers"))
    candidates_df = (
        scored_pairs_df.unionByName(fallback_df.filter("product_id <> recommended_id"))
        .groupBy("product_id", "recommended_id")
        .agg(F.max("score").alias("score"))
    )
    recommendations_df = top_n_per_key(
        candidates_df, ["product_id"], [F.desc("score"), "recommended_id"], count
    )
    return recommendations_df.select(
        "product_id", "position", "recommended_id", "score"
    )
