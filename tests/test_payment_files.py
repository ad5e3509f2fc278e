"""Test CSV ingestion and payment load outputs. The malformed files are synthetic."""

import csv
from datetime import datetime
from pathlib import Path

import pytest

from tests.awkward_shop import PAYMENT_CSV_HEADER
from tests.support import bag, run_duckdb_query, collect_rows
from tillhouse import QualityError, Run, schemas
from tillhouse.plans.payments import files
from tillhouse.plans.payments.load import payment_backup, payment_file_load
from tillhouse.session import session_setting
from tillhouse.sources.backups import BackupStore
from tillhouse.sources.csv_files import read_lines
from tillhouse.sources.tables import read_folder


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" * (line_no % 4) for line_no in range(1, 20_002)]
    (tmp_path / "payments_20250701_002.csv").write_text("\n".join(lines))
    (tmp_path / "payments 7.csv").write_bytes(
        b"\xef\xbb\xbfheader\r\n\xff\xfe\r\n\r\nlast\r\n"
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "20000"):
        actual = collect_rows(
            read_lines(spark, str(tmp_path)).orderBy("file_id", "line_no")
        )
    assert actual[:4] == [(7, 1, "header"), (7, 2, None), (7, 3, ""), (7, 4, "last")]
    assert actual[4:] == [
        (20250701002, line_no, line) for line_no, line in enumerate(lines, 1)
    ]


@pytest.mark.parametrize("names", [["payments.csv"], ["card_1.csv", "cash_01.csv"]])
def test_files_with_missing_or_duplicate_ids_are_rejected(
    spark, tmp_path, names, caplog
):
    for name in [*names, "payments_5.csv"]:
        (tmp_path / name).write_text(
            f"{PAYMENT_CSV_HEADER}\n1,1,1,2025-01-01,5,card,completed"
        )
    cleaned = files.clean_lines(read_lines(spark, str(tmp_path)))
    assert collect_rows(files.select_records(cleaned), "file_id") == [(5,)]
    assert bag(files.select_rejected_lines(cleaned), "reason") == {
        ("invalid_file",): 2 * len(names)
    }
    assert any(name in caplog.text for name in names)


def test_cleaned_csv_round_trips(spark, awkward, run):
    cleaned = files.payment_file_clean(spark, awkward, run)
    exported_rows = []
    for path in Path(run.warehouse.root.location).glob(
        "exports/cleaned_payments/*/*.csv"
    ):
        with path.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header == cleaned.columns
        for *ids, paid_at, amount, method, status in records:
            exported_rows.append(
                (*map(int, ids), paid_at, float(amount), method or None, status or None)
            )
    assert sorted(exported_rows) == sorted(collect_rows(cleaned)) != []


def test_header_record_and_quarantine_counts_sum_to_input(spark, awkward, run):
    record_count = files.payment_file_clean(spark, awkward, run).count()
    header_count = (
        files.payment_file_header_check(spark, awkward).filter("valid").count()
    )
    quarantined = run.warehouse.read(files.QUARANTINE_TABLE)
    input_count = run_duckdb_query(awkward, "FROM payment_file_lines").num_rows
    assert header_count + record_count + quarantined.count() == input_count
    reasons = {reason for (reason,) in collect_rows(quarantined, "reason")}
    assert {"invalid_file", "malformed_line", "blank_line", "bad_amount"} <= reasons


def test_quarantined_lines_are_retained_until_file_is_redelivered(spark, run):
    for batch in (
        [(1, 1, "bad"), (2, 1, "worse")],
        [(2, 1, PAYMENT_CSV_HEADER), (3, 1, "worst")],
    ):
        lines = spark.createDataFrame(batch, schemas.INPUTS["payment_file_lines"])
        files.payment_file_clean(spark, {"payment_file_lines": lines}, run)
    assert sorted(collect_rows(run.warehouse.read(files.QUARANTINE_TABLE), "line")) == [
        ("bad",),
        ("worst",),
    ]


def test_load_backs_up_existing_payments_and_checks_integrity(
    spark, awkward, run, caplog
):
    loaded = payment_file_load(spark, awkward, run)
    (backup,) = BackupStore(run.warehouse, "ops_payments").copies().values()
    assert bag(backup) == bag(read_folder(spark, awkward)["ops_payments"])
    integrity = run.warehouse.read("reports/payment_integrity").first()
    assert integrity.total_payments == loaded.count() > backup.count()
    assert integrity.integrity_warning and "repeat a payment id" in caplog.text


def test_load_without_valid_records_fails_and_leaves_payments_unchanged(
    spark, small_sample, run, tmp_path
):
    (tmp_path / "payments_1.csv").write_text(
        f"{PAYMENT_CSV_HEADER}\n1,1,1,never,5,card,completed\n"
    )
    source = read_folder(spark, small_sample)
    source["payment_file_lines"] = read_lines(spark, str(tmp_path / "payments_1.csv"))
    with pytest.raises(QualityError, match="No payment record"):
        payment_file_load(spark, source, run)
    assert bag(run.warehouse.read("source/ops_payments")) == bag(source["ops_payments"])
    assert run.failures() == ["payment_delivery"]


def test_daily_backups_retain_latest_seven_snapshots(spark, small_sample, tmp_path):
    for day in range(1, 10):
        run = Run.start(spark, str(tmp_path), time=datetime(2025, 7, day))
        snapshots = payment_backup(spark, small_sample, run)
    payment_count = run_duckdb_query(small_sample, "FROM ops_payments").num_rows
    expected = [(f"2025070{day}_000000", payment_count) for day in range(3, 10)]
    assert sorted(collect_rows(snapshots, "snapshot_id", "payment_count")) == expected
