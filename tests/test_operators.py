"""Test operators against brute-force results on data with skewed keys, ties and duplicates."""

from collections import Counter
from datetime import date
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import bag, collect_rows
from tillhouse.operators.baskets import find_frequent_pairs
from tillhouse.operators.companions import (
    find_top_cooccurring_items,
    find_connecting_pairs,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.history import apply_scd2_changes
from tillhouse.operators.joins import as_of_join, fits_broadcast, join_lookups
from tillhouse.operators.keys import assign_surrogate_keys
from tillhouse.operators.ranking import count_below
from tillhouse.session import session_setting
from tillhouse.sources.scratch import staged


@pytest.fixture
def fixed_partitions(spark):
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        yield


def largest_task_share(df):
    sizes = [
        size
        for (size,) in collect_rows(df.groupBy(F.spark_partition_id()).count(), "count")
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, no_broadcast, how):
    df = spark.range(3000).selectExpr(
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN NULL WHEN 2 THEN 404 ELSE id % 50 END AS a",
        "if(id % 3 = 0, 'hot', string(id % 7)) AS b",
    )
    lookup_a = spark.range(40).selectExpr("id AS a", "id * 2 AS x")
    lookup_b = spark.createDataFrame(
        [("hot", 1), ("2", 2), (None, 3)], "b string, y int"
    )
    expected = df.join(lookup_a, "a", how).join(lookup_b, "b", how)
    assert bag(
        join_lookups(df, {"a": lookup_a, "b": lookup_b}, how), *expected.columns
    ) == bag(expected)


@pytest.mark.parametrize("types", [("int", "bigint"), ("bigint", "int")])
def test_hot_key_matches_across_integer_types(spark, no_broadcast, types):
    df = spark.range(900).selectExpr(f"{types[0]}(id % 3) AS client")
    clients = spark.range(3).selectExpr(f"{types[1]}(id) AS client")
    assert join_lookups(df, {"client": clients}, "inner").count() == 900


@pytest.mark.parametrize("hot", ["1", "NULL"])
def test_lookup_join_spreads_hot_key_across_partitions(
    spark, no_broadcast, fixed_partitions, hot
):
    df = spark.range(60_000).selectExpr("id", f"if(id % 2 = 0, {hot}, id) AS client")
    clients = spark.range(60_000).selectExpr("id AS client", "id AS name")
    assert largest_task_share(df.join(clients, "client", "left")) > 0.5
    assert largest_task_share(join_lookups(df, {"client": clients})) < 0.2


def test_salted_join_allows_predicate_pushdown_and_column_pruning(
    spark, no_broadcast, capsys
):
    sales = spark.range(9000).selectExpr(
        "id", "id % 2 * id AS client", "id AS a", "0 AS b"
    )
    joined = join_lookups(
        staged(sales), {"client": spark.range(9000).toDF("client")}, row_id="id"
    )
    joined.filter("a > 5").select("client").explain("formatted")
    plan = capsys.readouterr().out
    assert "_salt" in plan and "GreaterThan(a,5)" in plan
    assert "ReadSchema: struct<id:bigint,client:bigint,a:bigint>" in plan


def test_only_small_tables_are_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_surrogate_keys_are_unique_nearly_dense_and_order_independent(spark):
    ids = spark.range(50_000)
    keys = dict(collect_rows(assign_surrogate_keys(ids, "key", ["id"], above=1000)))
    assert len(set(keys.values())) == 50_000
    # The largest of the 128 hash buckets determines the maximum key. Its size should be within
    # five standard deviations of the mean.
    mean_bucket_size = 50_000 / 128
    assert 1000 < min(keys.values())
    assert max(keys.values()) < 1000 + 128 * (
        mean_bucket_size + 5 * mean_bucket_size**0.5
    )
    assert (
        dict(
            collect_rows(
                assign_surrogate_keys(ids.repartition(5), "key", ["id"], above=1000)
            )
        )
        == keys
    )


def test_key_buckets_are_allocated_by_group_size(spark):
    ids = spark.range(200_000).union(spark.range(10**6, 256 * 10**6, 10**6))
    sizes = {0: 200_000} | dict.fromkeys(range(1, 256), 1)
    group_kwargs = {"group": F.expr("int(id div 1000000)"), "group_sizes": sizes}
    keys = dict(collect_rows(assign_surrogate_keys(ids, "key", ["id"], **group_kwargs)))
    assert len(set(keys.values())) == 200_255 and min(keys.values()) > 0
    assert max(Counter(key % 128 for key in keys.values()).values()) < 0.01 * len(keys)
    assert (
        dict(
            collect_rows(
                assign_surrogate_keys(ids.repartition(5), "key", ["id"], **group_kwargs)
            )
        )
        == keys
    )


def test_existing_surrogate_keys_are_preserved(spark):
    df = spark.range(100).selectExpr("id", "if(id < 10, 10 - id, NULL) AS key")
    keys = dict(collect_rows(assign_surrogate_keys(df, "key", ["id"], above=10)))
    assert [keys[id_] for id_ in range(10)] == list(range(10, 0, -1))
    assert len(set(keys.values())) == 100


def test_task_retries_produce_same_rows_and_keys(spark, no_broadcast, warehouse):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    def load(transform):
        sales = transform(
            spark.range(4000).selectExpr("id", "if(id % 2 = 0, 1, id) AS client")
        )
        joined = join_lookups(
            sales, {"client": spark.range(3000).toDF("client")}, "semi"
        )
        return bag(
            warehouse.save(
                "test/keyed", transform(assign_surrogate_keys(joined, "key", ["id"]))
            )
        )

    assert load(lambda df: df.mapInArrow(fail_once, df.schema)) == load(lambda df: df)


def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, no_broadcast, fixed_partitions
):
    sc = spark.sparkContext
    spark_env = sc._jsc.sc().env()
    sales = (
        spark.range(4000).selectExpr("id", "if(id % 2 = 0, 1, id) AS client").distinct()
    )
    joined = join_lookups(sales, {"client": spark.range(4000).toDF("client")}, "semi")
    keyed = assign_surrogate_keys(joined, "key", ["id"])

    first_half = sc.runJob(keyed.rdd, list, [0, 1, 2, 3])
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    second_half = sc.runJob(keyed.rdd, list, [4, 5, 6, 7])
    assert sorted(row.id for row in first_half + second_half) == list(range(4000))
    assert len({row.key for row in first_half + second_half}) == 4000


@pytest.mark.parametrize(
    "pool", [[7], [0] * 300 + list(range(-300, 300)), range(2**62, 2**62 + 900)]
)
def test_count_below_matches_brute_force(spark, pool):
    values = Random(3).choices(pool, k=1500)
    df = spark.createDataFrame(list(enumerate(values)), "id long, value long")
    counts = count_below(df, "id", {"below": F.col("value"), "above": -F.col("value")})
    assert sorted(collect_rows(counts, "id", "below", "above")) == [
        (
            id_,
            sum(other < value for other in values),
            sum(other > value for other in values),
        )
        for id_, value in enumerate(values)
    ]


def test_count_below_spreads_skewed_value_across_partitions(spark, fixed_partitions):
    df = spark.range(60_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS value")
    counts = count_below(df, "id", {"below": F.col("value")})
    assert largest_task_share(counts.filter("below >= 0")) < 0.3


@pytest.mark.parametrize("min_baskets", [1, 2, 3])
@pytest.mark.parametrize("tile", [4, 64])
def test_frequent_pairs_match_brute_force(spark, no_broadcast, min_baskets, tile):
    rng = Random(4)
    sizes = [1, 2, 3, 4, 5] * 12 + [20, 20, 30, 50]
    baskets = [rng.sample(range(-5, 45), size) for size in sizes]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    actual = find_frequent_pairs(
        staged(spark.createDataFrame(basket_items, "basket long, item long")),
        min_baskets,
        tile,
    )
    assert sorted(collect_rows(actual)) == sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )


def test_frequent_pairs_are_exact_for_basket_with_billions_of_pairs(spark):
    large_basket = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    small_baskets = spark.createDataFrame(
        [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7), (2, -1)], large_basket.schema
    )
    actual = find_frequent_pairs(
        staged(large_basket.union(small_baskets)), min_baskets=2
    )
    assert sorted(collect_rows(actual)) == [(5, 6, 3), (5, 7, 2), (6, 7, 2)]


@pytest.fixture
def overlapping(spark):
    """Return items and pair counts for small baskets and large duplicate or overlapping ones."""
    rng = Random(8)
    large_baskets = [rng.sample(range(90), 25) for _ in range(4)]
    baskets = [
        *large_baskets,
        *large_baskets[:2],
        large_baskets[0],
        large_baskets[1][:15],
        large_baskets[2][5:],
        range(200, 230),
    ]
    baskets += [rng.sample(range(100), rng.randint(1, 4)) for _ in range(150)]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    counts = Counter(pair for basket in baskets for pair in permutations(basket, 2))
    return staged(spark.createDataFrame(basket_items, "basket long, item long")), counts


def find_connected_components(edges):
    components = {vertex: {vertex} for edge in edges for vertex in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {
        tuple(sorted(component))
        for component in components.values()
        if len(component) > 1
    }


@pytest.mark.parametrize("min_baskets", [2, 3, 4])
def test_connecting_pairs_preserve_connected_components(overlapping, min_baskets):
    basket_items, counts = overlapping
    edges = collect_rows(find_connecting_pairs(basket_items, min_baskets, tile=4))
    assert find_connected_components(edges) == find_connected_components(
        [pair for pair in counts if counts[pair] >= min_baskets]
    )


def test_top_cooccurring_items_match_brute_force(overlapping, no_broadcast):
    basket_items, counts = overlapping
    popularity = basket_items.groupBy("item").agg(F.count("*").alias("weight"))
    weights = dict(collect_rows(popularity))
    actual = Counter()
    for item, other, count in collect_rows(
        find_top_cooccurring_items(basket_items, popularity, 3, tile=4)
    ):
        actual[item, other] = max(actual[item, other], count)

    def get_top_items(pair_counts, item):
        return sorted(
            (-n, -weights[b], b) for (a, b), n in pair_counts.items() if a == item
        )[:3]

    assert all(
        get_top_items(actual, item) == get_top_items(counts, item) for item in weights
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(5)
    edges = [(n, n + 1) for n in range(600)] + [
        (2000, leaf) for leaf in range(1000, 1500)
    ]
    edges += [tuple(rng.sample(range(-400, -1), 2)) for _ in range(220)] + [
        (3, 2),
        (9000, 9000),
    ]
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components = collect_rows(
        actual.groupBy("component").agg(F.collect_list("vertex").alias("all")), "all"
    )
    assert {
        tuple(sorted(component)) for (component,) in components
    } == find_connected_components(edges)


def test_as_of_join_includes_same_day_change(spark):
    changes = spark.createDataFrame(
        [(1, 5, "a"), (1, 8, "b")], "id int, day int, value string"
    )
    df = spark.createDataFrame(
        [(1, 4), (1, 5), (1, 7), (1, 9), (2, 9)], "id int, day int"
    )
    actual = collect_rows(
        as_of_join(df, changes, "id", "day", "value").orderBy("id", "day"), "value"
    )
    assert actual == [(None,), ("a",), ("a",), ("b",), (None,)]


def test_scd2_expires_overwrites_or_preserves_current_version(spark):
    past_date, previous_day, effective_date, future_date = (
        date(2025, 1, day) for day in (1, 9, 10, 20)
    )
    history = spark.createDataFrame(
        [
            (1, 10, past_date, None, True, 101),
            (2, 10, past_date, None, True, 102),
            (3, 10, effective_date, None, True, 103),
            (4, 10, future_date, None, True, 104),
            (5, None, past_date, None, True, 105),
        ],
        "id int, price int, start_date date, end_date date, current_flag boolean, key int",
    )
    updates = spark.createDataFrame(
        [(1, 11), (2, 10), (3, 13), (4, 14), (5, None), (6, 16)], "id int, price int"
    )
    assert bag(apply_scd2_changes(history, updates, "id", effective_date)) == Counter(
        [
            (1, 10, past_date, previous_day, False, 101),
            (1, 11, effective_date, None, True, None),
            (2, 10, past_date, None, True, 102),
            (3, 13, effective_date, None, True, 103),
            (4, 10, future_date, None, True, 104),
            (5, None, past_date, None, True, 105),
            (6, 16, effective_date, None, True, None),
        ]
    )
