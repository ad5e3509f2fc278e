"""Test promotion loads into the star schema and that revenue allocation preserves totals."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from tests.support import (
    assert_matches_sql,
    bag,
    run_duckdb_query,
    collect_rows,
    write_tables,
)
from tillhouse import sql
from tillhouse.plans.loads import promotions
from tillhouse.plans.reports.promotions import promotion_revenue_allocation
from tillhouse.sources.tables import read_folder

PROMOTIONS = [
    (11, "First days", date(2025, 1, 1), date(2025, 1, 2)),
    (12, "Without end", date(2025, 1, 2), None),
    (13, "One day", date(2025, 1, 2), date(2025, 1, 2)),
]


def get_allocated_revenue(spark, data_dir, bridge, sales):
    rows = [
        (
            id_,
            1,
            product,
            datetime(2024, 12, 31, 23) + timedelta(days=day),
            1,
            Decimal(amount),
            1,
        )
        for id_, (product, day, amount) in enumerate(sales)
    ]
    tables = {"promotions": PROMOTIONS, "product_promotions": bridge, "ops_sales": rows}
    result = promotion_revenue_allocation(spark, write_tables(data_dir, tables))
    return dict(collect_rows(result, "promotion_id", "allocated_revenue"))


def test_allocation_with_weights_totaling_under_and_over_100_percent(spark, tmp_path):
    bridge = [
        (7, 11, Decimal(50)),
        (7, 12, Decimal(100)),
        (7, 13, None),
        (7, 404, Decimal(10)),
    ]
    sales = [(7, 0, "1000"), (7, 1, "100"), (7, 2, "0.10"), (7, 3, "-2"), (8, 2, "7")]
    assert get_allocated_revenue(spark, tmp_path, bridge, sales) == {
        11: Decimal("50.03"),
        12: Decimal("-1.93"),
        None: Decimal("1057.00"),
    }


def test_allocation_with_random_weights_matches_per_sale_calculation(spark, tmp_path):
    rng = Random(6)
    bridge = [
        (p, id_, Decimal(rng.randrange(1, 7000)) / 100)
        for p in range(6)
        for id_ in (11, 12, 13)
    ]
    sales = [
        (rng.randrange(8), rng.randrange(4), Decimal(rng.randrange(-999, 99999)) / 100)
        for _ in range(500)
    ]
    expected = Counter()
    for product, day, amount in sales:
        sale_date = date(2024, 12, 31) + timedelta(days=day)
        active_ids = {
            id_
            for id_, _, start, end in PROMOTIONS
            if start <= sale_date <= (end or sale_date)
        }
        weights = {
            id_: pct for p, id_, pct in bridge if p == product and id_ in active_ids
        }
        weights[None] = max(100 - sum(weights.values()), 0)
        expected.update(
            {id_: amount * pct / sum(weights.values()) for id_, pct in weights.items()}
        )

    actual = get_allocated_revenue(spark, tmp_path, bridge, sales)
    assert sum(actual.values()) == sum(amount for *_, amount in sales)
    product_day_count = len({sale[:2] for sale in sales})
    assert actual == pytest.approx(
        dict(expected), abs=Decimal("0.01") * product_day_count
    )


def test_price_history_and_bridge_table_across_two_loads(spark, sample, run):
    source = read_folder(spark, sample)
    first_batch = source["raw_products"].filter("load_date < '2025-01-01'")
    second_batch = source["raw_products"].filter("load_date >= '2025-01-01'")
    promotions.promotion_bridge_load(spark, source | {"raw_products": first_batch}, run)
    key_columns = ["product_key", "start_date", "price_key"]
    initial_keys = bag(run.warehouse.read(promotions.PRICES_TABLE), *key_columns)
    bridge = promotions.promotion_bridge_load(
        spark, source | {"raw_products": second_batch}, run
    )

    prices = run.warehouse.read(promotions.PRICES_TABLE)
    assert initial_keys < bag(prices, *key_columns)
    product_ids = run.warehouse.read(promotions.PRODUCTS_TABLE).select(
        "product_key", "product_id"
    )
    history_sql = sql.load_statement("price_history_rebuild")
    assert_matches_sql(
        prices.join(product_ids, "product_key").drop("product_key"), sample, history_sql
    )
    reject_counts = bag(run.warehouse.read(promotions.REJECTED_LINKS_TABLE), "reason")
    assert set(reject_counts) == {("unknown_product",), ("unknown_promotion",)}
    assert bridge.count() + reject_counts.total() == len(
        run_duckdb_query(sample, "FROM product_promotions")
    )
