"""Tests for incremental loads into a warehouse populated by an earlier run.

All shop and client data is synthetic.
"""

from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest
from pyspark.sql import functions as F

from tests.awkward_shop import PAYMENT_CSV_HEADER
from tests.support import (
    assert_matches_sql,
    bag,
    counting_written_rows,
    collect_rows,
    stopping_before_commit,
    write_tables,
)
from tillhouse import QualityError, Run, sql
from tillhouse.plans.loads import stars
from tillhouse.plans.loads.dimensions import load_customers
from tillhouse.plans.loads.facts import select_rejected_sales, validate_sales
from tillhouse.plans.loads.models import MODELS, STAR
from tillhouse.plans.loads.nightly import nightly_run
from tillhouse.plans.loads.source import source_tables_init
from tillhouse.plans.payments.load import payment_file_load
from tillhouse.plans.quality.layers import layer_revenue_check
from tillhouse.plans.reports.products import product_sales_summary
from tillhouse.plans.reports.regions import region_daily_sales
from tillhouse.sources.backups import BackupStore
from tillhouse.sources.tables import read_folder

NOON = datetime(2025, 6, 1, 12)
NEXT_NOON = datetime(2025, 6, 2, 12)
LOAD_DATE = date(2025, 6, 2)
TEN = Decimal(10)
LARGE_ID = 10**9

SHOP_TABLES = {
    "ops_regions": [(1, "North", "N", NOON), (2, "South", "S", NOON)],
    "ops_categories": [(1, "Lamps")],
    "ops_products": [(7, "Desk lamp", 1, TEN)],
    "ops_clients": [(1, "Ada", "Test", "ada@shop.example", NOON)],
    "ops_sales": [(1, 1, 7, NOON, 1, TEN, 1), (LARGE_ID, 1, 7, NOON, 2, 2 * TEN, 2)],
}


def make_raw_client(row_no, client):
    return (row_no, LOAD_DATE, client, "Ada", "Test", "ada@shop.example", "2025-01-01")


def make_raw_product(row_no, product):
    return (row_no, LOAD_DATE, product, "Lamp", "1", "10")


def make_raw_sale(row_no, sale_id, client="1", product="7", amount="10", region="1"):
    return (
        row_no,
        LOAD_DATE,
        sale_id,
        client,
        product,
        "01/06/2025 12:00",
        "1",
        amount,
        region,
    )


def payment(payment_id, sale_id, method):
    return (payment_id, sale_id, 1, NEXT_NOON, TEN, method, "completed")


RAW_DIMENSION_TABLES = {
    "raw_clients": [make_raw_client(1, "1")],
    "raw_products": [make_raw_product(1, "7")],
}


@pytest.fixture
def shop(spark, tmp_path):
    shop_ids = count()

    def create_shop(**tables):
        return read_folder(
            spark,
            write_tables(tmp_path / f"shop{next(shop_ids)}", SHOP_TABLES | tables),
        )

    return create_shop


def collect_payment_facts(warehouse, model):
    facts_df = stars.join_dimension_attributes(
        warehouse, model, dim_payment_method=["method"]
    )
    return sorted(collect_rows(facts_df, "sale_id", "total_amount", "method"))


@pytest.mark.parametrize("merging", [False, True])
def test_sale_is_quarantined_unchanged_until_client_arrives(
    run, warehouse, shop, merging
):
    def load_and_read_quarantine(**tables):
        if merging:
            stars.merge_into_stars(run, shop(**tables))
        else:
            stars.load_star(warehouse, STAR, shop(**tables))
        return sorted(collect_rows(warehouse.read("quarantine/star_fact_sales")))

    orphan_sale = make_raw_sale(2, "2", client=" 02", region="north")
    malformed_sale = make_raw_sale(3, "x")
    rejected = [(*orphan_sale, "unknown_client"), (*malformed_sale, "bad_sale_id")]
    assert (
        load_and_read_quarantine(
            raw_sales=[make_raw_sale(1, "1"), orphan_sale, malformed_sale],
            **RAW_DIMENSION_TABLES,
        )
        == rejected
    )
    assert load_and_read_quarantine(raw_sales=[make_raw_sale(4, "4")]) == rejected
    assert load_and_read_quarantine(raw_sales=[orphan_sale, malformed_sale]) == rejected
    with stopping_before_commit("star/fact_sales"):
        load_and_read_quarantine(raw_clients=[make_raw_client(2, "2")])
    assert load_and_read_quarantine() == rejected[1:]
    assert collect_payment_facts(warehouse, STAR) == [
        (1, 10, None),
        (2, 10, None),
        (4, 10, None),
    ]


def test_rejected_dimension_rows_stay_quarantined_across_loads(warehouse, shop):
    for row_no in (1, 2, 2):
        batch = shop(raw_clients=[make_raw_client(row_no, "x")])
        load_customers(warehouse, STAR, batch["raw_clients"])
    assert sorted(
        collect_rows(warehouse.read("quarantine/star_dim_customer"), "row_no")
    ) == [(1,), (2,)]


def test_merge_keeps_latest_sale_and_first_payment_in_any_batch_order(
    run, warehouse, shop
):
    first_batch = shop(
        raw_sales=[make_raw_sale(5, "1", amount="15")],
        ops_payments=[payment(8, 1, "cash"), payment(9, 2, "card")],
        **RAW_DIMENSION_TABLES,
    )
    second_batch = shop(
        raw_sales=[make_raw_sale(4, "1", amount="14"), make_raw_sale(6, "2")],
        ops_payments=[payment(7, 1, " cheque"), payment(10, 2, "cash")],
    )
    for batch in (first_batch, second_batch):
        stars.merge_into_stars(run, batch)
    with counting_written_rows() as rows_written:
        stars.merge_into_stars(run, first_batch)
    for layer, model in MODELS.items():
        assert collect_payment_facts(warehouse, model) == [
            (1, 15, "CHEQUE"),
            (2, 10, "CARD"),
        ]
        assert rows_written[f"{layer}/fact_sales"] == 0
    assert run.outcomes() == {"olap_validation": "passed", "star_validation": "passed"}


def test_next_nightly_run_applies_correction_and_late_payment(
    spark, run, warehouse, shop
):
    nightly_run(spark, shop(), run)
    original_keys = bag(warehouse.read("star/fact_sales"), "sale_id", "sale_key")
    sales = [(1, 1, 7, NEXT_NOON, 1, Decimal(99), 2), SHOP_TABLES["ops_sales"][1]]
    next_run = Run.start(spark, warehouse.root.location)
    with counting_written_rows() as rows_written:
        nightly_run(
            spark, shop(ops_sales=sales, ops_payments=[payment(1, 1, "card")]), next_run
        )

    for layer, model in MODELS.items():
        daily_sales_df = region_daily_sales(
            spark, stars.star_as_source(warehouse, model), next_run
        )
        assert collect_rows(daily_sales_df, "sale_date", "region_name", "revenue") == [
            (NOON.date(), "SOUTH", 20),
            (NEXT_NOON.date(), "SOUTH", 99),
        ]
        assert collect_payment_facts(warehouse, model) == [
            (1, 99, "CARD"),
            (LARGE_ID, 20, None),
        ]
        assert (
            bag(warehouse.read(f"{layer}/fact_sales"), "sale_id", "sale_key")
            == original_keys
        )
        assert rows_written[f"{layer}/fact_sales"] == 1


def test_corrections_apply_regardless_of_previous_load_method(
    spark, run, warehouse, shop
):
    payments = [payment(1, 1, "card")]
    initial_batch = shop(
        raw_sales=[make_raw_sale(50, "1")],
        ops_payments=payments,
        **RAW_DIMENSION_TABLES,
    )
    stars.load_star(warehouse, STAR, initial_batch)
    stars.merge_into_stars(run, shop(raw_sales=[make_raw_sale(51, "1", amount="11")]))
    assert collect_payment_facts(warehouse, STAR) == [(1, 11, "CARD")]
    nightly_run(spark, shop(ops_payments=payments), run)
    assert collect_payment_facts(warehouse, STAR) == [
        (1, 10, "CARD"),
        (LARGE_ID, 20, None),
    ]
    stars.merge_into_stars(
        run, shop(raw_sales=[make_raw_sale(52, str(LARGE_ID), amount="21")])
    )
    assert collect_payment_facts(warehouse, STAR) == [
        (1, 10, "CARD"),
        (LARGE_ID, 21, None),
    ]


def test_failure_before_quarantine_commit_loses_no_pending_sales(
    spark, small_sample, run
):
    with stopping_before_commit("quarantine/olap_fact_sales"):
        stars.warehouse_corrections_upsert(spark, small_sample, run)
    facts_df = stars.warehouse_corrections_upsert(spark, small_sample, run)
    assert_matches_sql(
        facts_df, small_sample, sql.load_statement("warehouse_corrections_upsert")
    )


def test_large_insert_does_not_rewrite_existing_facts(
    spark, small_sample, run, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.warehouse.MAX_AMENDED_ROWS", 200)
    # Simulate a large dataset: unmatched IDs are small enough to broadcast, but dimensions are not.
    monkeypatch.setattr(
        "tillhouse.plans.loads.facts.fits_broadcast",
        lambda df: len(df.columns) == 1,
        raising=False,
    )
    with counting_written_rows() as rows_written:
        facts = stars.warehouse_corrections_upsert(spark, small_sample, run).toArrow()
    assert_matches_sql(
        facts, small_sample, sql.load_statement("warehouse_corrections_upsert")
    )
    raw_sales_df = read_folder(spark, small_sample)["raw_sales"]
    for layer, model in MODELS.items():
        dimensions = [
            model.table(run.warehouse, f"dim_{name}").read()
            for name in ("customer", "product")
        ]
        rejected = bag(select_rejected_sales(validate_sales(raw_sales_df, *dimensions)))
        assert (
            rejected
            and bag(run.warehouse.read(f"quarantine/{layer}_fact_sales")) == rejected
        )
        fact_count = facts["model"].to_pylist().count(layer)
        assert (
            1000 < fact_count <= rows_written[f"{layer}/fact_sales"] < 1.1 * fact_count
        )


def test_nightly_run_overwrites_independently_loaded_olap_star(
    spark, run, warehouse, shop
):
    nightly_run(spark, shop(), run)
    stars.olap_warehouse_load(
        spark, shop(raw_sales=[make_raw_sale(1, "5")], **RAW_DIMENSION_TABLES), run
    )
    nightly_run(spark, shop(), Run.start(spark, warehouse.root.location))
    assert collect_payment_facts(warehouse, MODELS["olap"]) == [
        (1, 10, None),
        (LARGE_ID, 20, None),
    ]


def test_category_rename_does_not_duplicate_products(spark, warehouse, shop):
    stars.load_star(
        warehouse, STAR, shop(raw_sales=[make_raw_sale(1, "1")], **RAW_DIMENSION_TABLES)
    )
    second_batch = shop(
        ops_categories=[(1, "Lights")],
        raw_products=[make_raw_product(2, "8")],
        raw_sales=[make_raw_sale(2, "2", product="8")],
    )
    stars.load_star(warehouse, STAR, second_batch)
    summary_df = product_sales_summary(spark, stars.star_as_source(warehouse, STAR))
    actual = sorted(collect_rows(summary_df, "product_id", "category_name", "revenue"))
    assert actual == [(7, "LIGHTS", 10), (8, "LIGHTS", 10)]


def test_payments_are_updated_only_from_a_file_and_after_backup(
    spark, run, warehouse, shop
):
    source_payments = [payment(1, 1, "card"), payment(2, 404, "card")]
    source_tables_init(spark, shop(ops_payments=source_payments), run)
    with pytest.raises(QualityError):
        payment_file_load(spark, shop(ops_payments=source_payments), run)
    assert collect_rows(warehouse.read("source/ops_payments")) == source_payments[:1]

    lines = [(1, 1, PAYMENT_CSV_HEADER), (1, 2, "1,1,1,2025-06-03,8,cash,completed")]
    loaded_df = payment_file_load(
        spark, shop(ops_payments=source_payments, payment_file_lines=lines), run
    )
    assert collect_rows(loaded_df, "payment_id", "amount", "origin") == [
        (1, 8, "updated")
    ]
    (backup_df,) = BackupStore(warehouse, "ops_payments").copies().values()
    assert collect_rows(backup_df) == source_payments[:1]


@pytest.mark.parametrize("broken_key", ["NULL", "-1", "max(region_key) OVER ()"])
def test_layer_revenue_check_detects_invalid_region_key(
    run, warehouse, shop, broken_key
):
    raw_sales = [
        make_raw_sale(1, "1"),
        make_raw_sale(2, str(LARGE_ID), amount="20", region="2"),
    ]
    tables = shop(raw_sales=raw_sales, **RAW_DIMENSION_TABLES)
    stars.merge_into_stars(run, tables)
    for name in ("ops_sales", "ops_regions"):
        warehouse.save(f"source/{name}", tables[name])
    layer_revenue_check(run)
    assert not run.failures()

    fact_table = warehouse.table("olap/fact_sales")
    fact_table.replace(fact_table.read().withColumn("region_key", F.expr(broken_key)))
    layer_revenue_check(run)
    reports = bag(warehouse.read("reports/layer_revenue"), "star_revenue", "consistent")
    assert reports == {(30, True): 1, (30, False): 1} and run.failures() == [
        "layer_revenue"
    ]
