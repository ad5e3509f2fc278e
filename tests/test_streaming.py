"""Test streaming jobs with late data, duplicates, restarts and mid-batch failures.

The malformed rows and files are synthetic.
"""

import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward_shop import PAYMENT_CSV_HEADER
from tests.support import (
    make_arrow_table,
    counting_written_rows,
    collect_rows,
    stopping_before_commit,
    write_tables,
)
from tillhouse.jobs import invoke_job
from tillhouse.sources.tables import read_table
from tillhouse.streaming import dashboards, facts, jobs, payments
from tillhouse.streaming.batches import read_inbox_stream

NOON = datetime(2025, 6, 1, 12)
TEN = Decimal(10)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    # The client record is synthetic.
    tables = {
        "ops_clients": [(1, "Ada", "Test", "ada@shop.example", NOON)],
        "ops_products": [(7, "Lamp", 1, TEN)],
        "ops_regions": [(3, " north", "n", NOON)],
        "ops_payments": [(id_, 1, 1, NOON, TEN, "card", "pending") for id_ in (1, 2)],
    }
    return write_tables(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture
def inbox(tmp_path):
    for table in (
        "raw_sales",
        "ops_sales",
        "ops_payments",
        "payment_file_lines",
        "payment_files",
    ):
        (tmp_path / "inbox" / table).mkdir(parents=True)
    return tmp_path / "inbox"


@pytest.fixture
def deliver(inbox):
    file_ids = count()

    def write(table, *rows):
        pq.write_table(
            make_arrow_table(table, rows), inbox / table / f"{next(file_ids)}.parquet"
        )

    return write


@pytest.fixture
def drain(spark, shop, run, inbox):
    return lambda job: invoke_job(job, spark, shop, run, inbox=str(inbox))


def make_raw_sale(
    row_no, sale_id, client="1", time="31/05/2025 10:00", amount="5", night=1
):
    return (row_no, date(2025, 6, night), sale_id, client, "7", time, "1", amount, "3")


def sale(sale_id, sold_at=NOON, region=3):
    return (sale_id, 1, 7, sold_at, 2, TEN, region)


@pytest.mark.parametrize(
    "stop_at", [facts.FACTS_TABLE, facts.REJECTS_TABLE, "live/dim_time"]
)
def test_each_sale_is_appended_exactly_once(warehouse, deliver, drain, stop_at):
    deliver(
        "raw_sales",
        make_raw_sale(1, "1"),
        make_raw_sale(1, "1"),
        make_raw_sale(2, "2", client="404"),
    )
    drain(jobs.stream_fact_append)
    corrected_sale = make_raw_sale(4, "2", time="2020-01-01", amount="6")
    deliver(
        "raw_sales",
        make_raw_sale(3, " 01", amount="9"),
        corrected_sale,
        make_raw_sale(5, "x"),
    )
    with stopping_before_commit(stop_at):
        drain(jobs.stream_fact_append)
    result = drain(jobs.stream_fact_append)

    assert sorted(collect_rows(result, "sale_id", "row_no", "total_amount")) == [
        (1, 1, 5),
        (2, 4, 6),
    ]
    rejects = collect_rows(warehouse.read(facts.REJECTS_TABLE), "sale_id", "reason")
    assert sorted(rejects) == [("2", "unknown_client"), ("x", "bad_sale_id")]
    live_tables = warehouse.read_layer("live")
    assert sorted(collect_rows(live_tables["dim_date"], "date_key")) == [
        (20200101,),
        (20250531,),
    ]
    assert sorted(collect_rows(live_tables["dim_time"], "time_key")) == [
        (0,),
        (100000,),
    ]


def test_late_sale_updates_its_event_time_hour(deliver, drain):
    past_hour = datetime(2024, 3, 31, 2)
    deliver("ops_sales", sale(1, past_hour), sale(2, region=404))
    drain(jobs.stream_region_hourly_revenue)
    deliver(
        "ops_sales", sale(3, past_hour + timedelta(minutes=59)), sale(4, region=405)
    )
    with stopping_before_commit(dashboards.HOURLY_SALES_TABLE):
        drain(jobs.stream_region_hourly_revenue)
    assert sorted(collect_rows(drain(jobs.stream_region_hourly_revenue))) == [
        (past_hour, 3, "NORTH", 2, 4, 20),
        (NOON, None, "Non défini", 2, 4, 20),
    ]


def test_region_rename_preserves_hourly_totals(spark, shop, run, inbox, deliver):
    regions = read_table(spark, shop, "ops_regions")
    for sale_id, name in enumerate(["old", "new"]):
        deliver("ops_sales", sale(sale_id))
        source = {"ops_regions": regions.withColumn("region_name", F.lit(name))}
        hourly = jobs.stream_region_hourly_revenue(spark, source, run, inbox=str(inbox))
    assert collect_rows(hourly) == [(NOON, 3, "NEW", 2, 4, 20)]


def test_running_stream_commits_each_micro_batch(
    spark, shop, warehouse, inbox, deliver
):
    sales = read_inbox_stream(spark, str(inbox), "ops_sales")
    regions = read_table(spark, shop, "ops_regions")
    query = dashboards.track_hourly_sales(
        sales, regions, warehouse, every="100 milliseconds"
    )
    try:
        for sale_no in (1, 2):
            deliver("ops_sales", sale(sale_no))
            query.processAllAvailable()
            assert collect_rows(
                warehouse.read(dashboards.HOURLY_SALES_TABLE), "sales_count"
            ) == [(sale_no,)]
    finally:
        query.stop()


@pytest.mark.parametrize(
    "stop_at", [dashboards.LANDING_QUALITY_TABLE, dashboards.LANDED_ROWS_TABLE]
)
def test_duplicates_are_detected_across_batches(deliver, drain, stop_at):
    malformed_sale = make_raw_sale(2, None, amount="free")
    deliver("raw_sales", make_raw_sale(1, "1"), malformed_sale)
    drain(jobs.stream_raw_quality_monitor)
    deliver("raw_sales", make_raw_sale(3, "3", night=2))
    drain(jobs.stream_raw_quality_monitor)
    deliver("raw_sales", malformed_sale)
    with stopping_before_commit(stop_at):
        drain(jobs.stream_raw_quality_monitor)
    assert sorted(collect_rows(drain(jobs.stream_raw_quality_monitor))) == [
        (date(2025, 6, 1), 3, 2, 1, 1, 0, 0, 1, 0),
        (date(2025, 6, 2), 1, 1, 1, 0, 0, 0, 0, 1),
    ]


@pytest.mark.parametrize("stop_at", [payments.MATCHES_TABLE, payments.ARRIVALS_TABLE])
def test_sales_and_payments_match_in_any_arrival_order(deliver, drain, stop_at):
    def make_payment(id_, sale_id, delay_seconds, amount="10.01"):
        paid_at = NOON + timedelta(seconds=delay_seconds)
        return (id_, sale_id, 1, paid_at, Decimal(amount), "card", "failed")

    def run_matching():
        matches = drain(jobs.stream_sale_payment_match)
        return set(collect_rows(matches, "sale_id", "payment_id", "outcome"))

    large_id = 10**9
    deliver("ops_sales", sale(1), sale(3), sale(large_id))
    deliver("ops_payments", make_payment(20, 2, 0, "10.02"), make_payment(30, 3, -1))
    assert run_matching() == {(id_, None, "unpaid") for id_ in (1, 3, large_id)}
    deliver("ops_sales", sale(2))
    deliver(
        "ops_payments",
        make_payment(10, 1, 86400),
        make_payment(11, 1, 5),
        make_payment(31, 3, 86401),
    )
    with stopping_before_commit(stop_at):
        run_matching()
    expected_paid = {(1, 10, "matched"), (1, 11, "matched"), (2, 20, "mismatch")}
    assert run_matching() == expected_paid | {
        (3, None, "unpaid"),
        (large_id, None, "unpaid"),
    }


@pytest.mark.parametrize(
    "job", [jobs.stream_payment_file_upsert, jobs.stream_payment_csv_upsert]
)
def test_upsert_from_older_file_does_not_overwrite_newer_records(
    warehouse, inbox, deliver, drain, job
):
    def deliver_file(file_id, *lines):
        (inbox / "payment_files" / f"payments [{file_id}].csv").write_text(
            "\n".join(lines)
        )
        deliver(
            "payment_file_lines",
            *[(file_id, n, line) for n, line in enumerate(lines, 1)],
        )

    deliver_file(
        9,
        PAYMENT_CSV_HEADER,
        "1,1,1,2025-06-01,8,card,failed",
        '1,1,1,2025-06-01,"9,995",card,paid',
    )
    drain(job)
    older_lines = [
        "1,1,1,2025-06-01,4,card,old",
        "3,1,1,2025-06-01,3,card,new",
        "cut,short",
    ]
    deliver_file(4, PAYMENT_CSV_HEADER, *older_lines)
    deliver_file(5, "wrong header")
    with stopping_before_commit(payments.PAYMENTS_TABLE):
        drain(job)
    assert sorted(
        collect_rows(drain(job), "payment_id", "amount", "status", "file_id", "line_no")
    ) == [
        (1, 10, "paid", 9, 3),
        (2, 10, "pending", None, None),
        (3, 3, "new", 4, 3),
    ]
    rejects = collect_rows(
        warehouse.read(payments.REJECTED_LINES_TABLE), "line", "reason"
    )
    assert sorted(rejects) == [
        ("cut,short", "malformed_line"),
        ("wrong header", "invalid_file"),
    ]


def test_large_csv_upserts_write_only_incoming_rows(
    spark, sample, run, inbox, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.warehouse.MAX_AMENDED_ROWS", 10)
    payments.seed_payments(run.warehouse, read_table(spark, sample, "ops_payments"))
    with counting_written_rows() as rows_written:
        for file_id, start_id in [(2, 1), (1, 31)]:
            lines = [
                f"{id_},1,1,2025-06-01,8,card,paid"
                for id_ in range(start_id, start_id + 50)
            ]
            (inbox / "payment_files" / f"{file_id}.csv").write_text(
                "\n".join([PAYMENT_CSV_HEADER, *lines])
            )
            result = jobs.stream_payment_csv_upsert(
                spark, sample, run, inbox=str(inbox)
            )
    upserted_rows = collect_rows(
        result.filter("file_id IS NOT NULL"), "payment_id", "file_id"
    )
    assert sorted(upserted_rows) == [
        (id_, 2 if id_ <= 50 else 1) for id_ in range(1, 81)
    ]
    assert result.count() == read_table(spark, sample, "ops_payments").count()
    assert rows_written[payments.PAYMENTS_TABLE] == 100


@pytest.fixture
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr("tillhouse.streaming.batches.MAX_BATCH_BYTES", 1)


def test_sales_deduplication_is_independent_of_batch_boundaries(
    warehouse, deliver, drain, one_file_per_batch
):
    deliver("raw_sales", make_raw_sale(5, "1", amount="9"), make_raw_sale(2, "2"))
    deliver("raw_sales", make_raw_sale(1, "1"), make_raw_sale(6, "2", amount="9"))
    result = drain(jobs.stream_fact_append)
    assert sorted(collect_rows(result, "sale_id", "row_no", "total_amount")) == [
        (1, 1, 5),
        (2, 2, 5),
    ]
    assert warehouse.table(facts.REJECTS_TABLE).last_batch("facts") == 1


def test_payment_file_can_span_multiple_batches(
    warehouse, deliver, drain, one_file_per_batch
):
    deliver(
        "payment_file_lines",
        (1, 2, "1,1,1,2025-06-01,8,card,paid"),
        (2, 2, "no header"),
    )
    deliver("payment_file_lines", (1, 1, PAYMENT_CSV_HEADER))
    deliver("payment_file_lines", (1, 3, "2,1,1,2025-06-01,9,card,paid"))
    result = drain(jobs.stream_payment_file_upsert)
    assert sorted(collect_rows(result, "payment_id", "amount")) == [(1, 8), (2, 9)]
    assert collect_rows(warehouse.read(payments.REJECTED_LINES_TABLE), "line") == [
        ("no header",)
    ]
    assert (
        warehouse.table(payments.REJECTED_LINES_TABLE).last_batch("payment_lines") == 2
    )


@pytest.mark.parametrize(
    ("job", "history", "rows"),
    [
        (jobs.stream_fact_append, ["raw_sales"], [make_raw_sale(10**9, "9000000")]),
        (
            jobs.stream_sale_payment_match,
            ["ops_payments", "ops_sales"],
            [(10**9, 5, 1, NOON, TEN, "card", "paid")],
        ),
        (
            jobs.stream_payment_file_upsert,
            ["payment_file_lines"],
            [
                (10**9, 1, PAYMENT_CSV_HEADER),
                (10**9, 2, "5,1,1,2025-06-01,8,card,paid"),
            ],
        ),
    ],
)
def test_single_record_batch_has_low_write_amplification(
    spark, large_sample, run, inbox, deliver, job, history, rows
):
    for table in history:
        shutil.copy(f"{large_sample}/{table}.parquet", inbox / table)
    assert invoke_job(job, spark, large_sample, run, inbox=str(inbox)).count() > 100_000
    deliver(history[0], *rows)
    with counting_written_rows() as rows_written:
        invoke_job(job, spark, large_sample, run, inbox=str(inbox))
    assert 1 <= rows_written.total() <= 3
