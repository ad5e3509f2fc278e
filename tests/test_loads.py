"""Tests for warehouse state after loads are rerun, interrupted and resumed."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    bag,
    run_duckdb_query,
    collect_rows,
    stopping_before_commit,
    to_tuples,
)
from tillhouse import MissingTableError, QualityError, Run, schemas, sql
from tillhouse.jobs import discover_jobs
from tillhouse.plans.loads import corrections, nightly
from tillhouse.plans.loads.models import MODELS
from tillhouse.plans.loads.stars import star_as_source
from tillhouse.session import session_setting
from tillhouse.sources.tables import read_folder

JOBS = discover_jobs()


def contents(warehouse, layer):
    return {name: bag(df) for name, df in warehouse.read_layer(layer).items()}


@pytest.mark.parametrize(
    ("name", "layer"),
    [
        ("source_tables_init", "source"),
        ("inventory_stale_refresh", "source"),
        ("payment_file_load", "source"),
        ("star_incremental_load", "star"),
        ("dim_payment_method_load", "star"),
        ("olap_warehouse_load", "olap"),
        ("star_to_olap_conform", "archive"),
        ("fact_sales_upsert", "current"),
        ("fact_month_reload", "current"),
        ("daily_summary_refresh", "summary"),
        ("price_history_merge", "history"),
        ("promotion_bridge_load", "star"),
        ("warehouse_corrections_upsert", "olap"),
    ],
)
def test_load_is_idempotent(spark, small_sample, run, name, layer):
    JOBS[name](spark, small_sample, run)
    snapshot = contents(run.warehouse, layer)
    JOBS[name](spark, small_sample, run)
    assert snapshot and all(snapshot.values())
    assert contents(run.warehouse, layer) == snapshot


@pytest.mark.parametrize("table", ["star/dim_customer", "star/fact_sales"])
def test_interrupted_star_load_completes_on_rerun(spark, small_sample, run, table):
    with stopping_before_commit(table):
        JOBS["star_warehouse_load"](spark, small_sample, run)
    assert run.warehouse.table(table).is_empty()
    facts_df = JOBS["star_warehouse_load"](spark, small_sample, run)
    assert_matches_sql(
        facts_df, small_sample, sql.load_statement("star_warehouse_load")
    )
    assert run.outcomes() == {"star_validation": "passed"}


def test_every_raw_sale_is_loaded_or_rejected(spark, awkward, run):
    facts_df = JOBS["star_warehouse_load"](spark, awkward, run)
    rejected_df = JOBS["fact_sales_rejects"](spark, awkward, run)
    raw_rows = set(to_tuples(run_duckdb_query(awkward, "SELECT * FROM raw_sales")))
    assert facts_df.count() + rejected_df.count() == len(raw_rows)
    raw_quarantine_df = run.warehouse.read("quarantine/raw_sales").drop(
        "reason", "copies"
    )
    assert set(collect_rows(raw_quarantine_df)) <= raw_rows
    fact_quarantine_df = run.warehouse.read("quarantine/star_fact_sales")
    invalid_df = rejected_df.filter("reason <> 'repeated_sale'")
    assert set(collect_rows(fact_quarantine_df, "row_no", "reason")) == set(
        collect_rows(invalid_df, "row_no", "reason")
    )


def test_olap_rebuild_discards_existing_rows(spark, awkward, small_sample, run):
    JOBS["olap_warehouse_load"](spark, awkward, run)
    reasons = set(
        collect_rows(run.warehouse.read("quarantine/olap_dim_product"), "reason")
    )
    assert {("bad_price",), ("bad_category_name",), ("bad_product_name",)} <= reasons
    rebuilt_df = JOBS["olap_warehouse_load"](spark, small_sample, run)
    assert bag(rebuilt_df) == bag(JOBS["olap_warehouse_load"](spark, small_sample))


def raw_sales(spark, *sales):
    rows = [
        (row_no, date(2025, 6, 1), str(sale_id), "1", "7", sale_date, "1", amount, None)
        for row_no, sale_id, sale_date, amount in sales
    ]
    return spark.createDataFrame(rows, schemas.INPUTS["raw_sales"])


def test_date_correction_moves_sale_and_empties_old_partition(spark, warehouse):
    initial_df = raw_sales(spark, (1, 1, "2025-01-31", "5"), (2, 2, "2025-03-01", "7"))
    corrections.reload_months(warehouse, initial_df)
    table = warehouse.table(corrections.SALES_BY_MONTH_TABLE)
    march_files = table.read({"2025-03-01"}).inputFiles()

    correction_df = raw_sales(spark, (3, 1, "2025-02-01", "6"))
    assert corrections.reload_months(warehouse, correction_df) == {
        "2025-01-01",
        "2025-02-01",
    }
    assert table.read({"2025-01-01"}).isEmpty()
    assert table.read({"2025-03-01"}).inputFiles() == march_files
    assert corrections.reload_months(warehouse, initial_df) == set()
    assert sorted(collect_rows(table.read(), "sale_id", "total_amount")) == [
        (1, 6),
        (2, 7),
    ]


def test_daily_summary_recovers_from_failure_between_writes(spark, warehouse):
    def merge_and_refresh(*sales):
        corrections.reload_months(warehouse, raw_sales(spark, *sales))
        return corrections.refresh_daily_summary(warehouse)

    merge_and_refresh((0, 2, "2024-12-01", "1"), (1, 1, "2025-01-31", "5"))
    december_files = (
        warehouse.table(corrections.SUMMARY_TABLE).read({"2024-12-01"}).inputFiles()
    )
    correction = (2, 1, "2025-02-01", "6")
    with stopping_before_commit(corrections.SUMMARY_TABLE):
        merge_and_refresh(correction)
    summary_df = merge_and_refresh(correction, (3, 1, "2025-03-01", "8"))
    assert sorted(collect_rows(summary_df)) == [
        (date(2024, 12, 1), 7, 1, 1, Decimal(1)),
        (date(2025, 3, 1), 7, 1, 1, Decimal(8)),
    ]
    assert set(december_files) < set(summary_df.inputFiles())


def test_quantity_overflow_nulls_only_affected_total(spark, warehouse):
    sales_df = raw_sales(
        spark, *[(n, n, f"2025-01-0{min(n, 2)}", "5") for n in (1, 2, 3)]
    )
    corrections.reload_months(
        warehouse, sales_df.withColumn("quantity", F.lit(str(2**63 - 1)))
    )
    summary_df = corrections.refresh_daily_summary(warehouse).orderBy("sale_date")
    assert collect_rows(summary_df, "total_quantity", "revenue") == [
        (2**63 - 1, 5),
        (None, 10),
    ]


@pytest.mark.parametrize("name", ["daily_summary_refresh", "star_region_sales"])
def test_quantity_overflow_fails_run(spark, small_sample, run, name):
    source = read_folder(spark, small_sample)
    source["raw_sales"] = source["raw_sales"].withColumn(
        "quantity", F.lit(str(2**63 - 1))
    )
    JOBS[name](spark, source, run)
    assert len(run.failures()) == 1


def test_price_change_preserves_existing_surrogate_keys(spark, small_sample, run):
    initial_df = JOBS["price_history_merge"](spark, small_sample, run)
    products_df = read_folder(spark, small_sample)["ops_products"]
    repriced_source = {
        "ops_products": products_df.withColumn("price", products_df.price + 1)
    }
    updated_df = JOBS["price_history_merge"](
        spark, repriced_source, run, today=date(2025, 7, 9)
    )
    key_columns = ["product_id", "start_date", "price_key"]
    assert set(collect_rows(initial_df, *key_columns)) < set(
        collect_rows(updated_df, *key_columns)
    )
    assert updated_df.filter("end_date = '2025-07-08'").count() == products_df.count()


def test_listing_is_sorted_across_output_files(spark, sample, run):
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        files = sorted(JOBS["sale_region_listing"](spark, sample, run).inputFiles())
    positions = [
        n
        for file in files
        for (n,) in collect_rows(spark.read.parquet(file), "position")
    ]
    assert len(files) > 1 and positions == list(range(1, len(positions) + 1))


@pytest.fixture
def counted_stages(monkeypatch):
    """Count calls to ``land_source`` and ``load_dimensions``.

    Set the counter's ``failures`` entry to N to make the first N ``load_dimensions`` calls fail.
    """
    call_counts = Counter()

    def patch_stage(name):
        stage = getattr(nightly, name)

        def wrapper(*args):
            call_counts[name] += 1
            if (
                name == "load_dimensions"
                and call_counts[name] <= call_counts["failures"]
            ):
                raise OSError("stopped by the test")
            return stage(*args)

        monkeypatch.setattr(nightly, name, wrapper)

    patch_stage("land_source")
    patch_stage("load_dimensions")
    return call_counts


def test_nightly_run_retries_twice_and_resumes(
    spark, small_sample, run, counted_stages
):
    counted_stages["failures"] = 5
    with pytest.raises(OSError):
        nightly.nightly_run(spark, small_sample, run)
    assert (
        counted_stages["load_dimensions"] == 3 and "star_dimensions" in run.failures()
    )

    resumed_run = Run.start(spark, run.warehouse.root.location, run_id=run.id)
    row_counts_df = nightly.nightly_run(spark, small_sample, resumed_run)
    assert_matches_sql(
        row_counts_df, small_sample, sql.load_statement("nightly_run_resume")
    )
    assert (counted_stages["land_source"], counted_stages["load_dimensions"]) == (1, 6)
    assert "star_dimensions" not in resumed_run.failures()


def test_strict_nightly_run_fails_on_orphan_records(
    spark, awkward, tmp_path, counted_stages
):
    run = Run.start(spark, str(tmp_path), strict=True)
    with pytest.raises(QualityError, match="raw_validation"):
        nightly.nightly_run(spark, awkward, run)
    assert counted_stages["land_source"] == 1 and run.warehouse.tables("star") == []


def test_reports_match_across_source_and_both_star_schemas(spark, awkward, run):
    nightly.nightly_run(spark, awkward, run)
    source = read_folder(spark, awkward)
    source["ops_sales"] = (
        source["ops_sales"]
        .join(source["ops_clients"], "client_id", "semi")
        .join(source["ops_products"], "product_id", "semi")
    )
    reports = (
        "region_sales_report region_top_products customer_revenue_rank cohort_retention"
    )
    for name in [*reports.split(), "time_of_day_moving_average"]:
        expected = bag(JOBS[name](spark, source))
        for model in MODELS.values():
            assert (
                bag(JOBS[name](spark, star_as_source(run.warehouse, model))) == expected
            )


def test_star_reports_join_only_required_dimensions(
    spark, awkward, no_broadcast, run, capsys
):
    JOBS["star_region_sales"](spark, awkward, run)
    star_source = star_as_source(run.warehouse, MODELS["star"])
    for name, expected_joins in {
        "weekly_sales": 0,
        "customer_purchase_frequency": 1,
    }.items():
        JOBS[name](spark, star_source).explain()
        assert capsys.readouterr().out.count("Join") == expected_joins
    years = {
        sold_at.year
        for (sold_at,) in collect_rows(star_source["ops_sales"], "sale_date_time")
    }
    assert {2024, 2025} < years


@pytest.mark.parametrize(
    ("name", "tables", "failures"),
    [
        ("source_consistency_checks", "awkward", ["source_consistency"]),
        ("source_consistency_checks", "empty", []),
        ("star_fact_validation", "awkward", ["archive_validation"]),
        ("olap_warehouse_validation", "awkward", []),
        ("olap_warehouse_validation", "empty", ["olap_trial_validation"]),
    ],
)
def test_quality_checks_record_failures_on_run(
    spark, request, run, name, tables, failures
):
    JOBS[name](spark, request.getfixturevalue(tables), run)
    assert run.failures() == failures


def test_daily_sync_writes_worklists(spark, small_sample, run):
    JOBS["source_daily_sync"](spark, small_sample, run)
    worklists = run.warehouse.read_layer("worklists")
    assert len(worklists) == 4
    for name, df in worklists.items():
        assert_matches_sql(df, small_sample, sql.load_statement(name))
    inventory_sql = f"SELECT * EXCLUDE (refreshed) FROM ({sql.load_statement('inventory_stale_refresh')})"
    assert_matches_sql(
        run.warehouse.read("source/ops_inventory"), small_sample, inventory_sql
    )


def test_daily_sync_raises_on_missing_table(spark, tmp_path, run):
    with pytest.raises(MissingTableError, match="ops_categories"):
        JOBS["source_daily_sync"](spark, str(tmp_path), run)
