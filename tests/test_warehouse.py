"""Tests for warehouse tables, merges, backups and runs."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    bag,
    counting_written_rows,
    collect_rows,
    count_shuffled_rows,
    stopping_before_commit,
)
from tillhouse import MissingTableError, QualityError, Run, Warehouse, schemas
from tillhouse.errors import ConcurrentWriteError
from tillhouse.operators.key_sets import MAX_BITMAPS, KeySet
from tillhouse.operators.merge import (
    append_missing,
    insert_absent,
    compute_merge_scope,
    upsert,
    upsert_newest,
)
from tillhouse.session import run_concurrently, session_setting
from tillhouse.sources.backups import BackupStore
from tillhouse.sources.scratch import get_scratch_dir, staged, staging_scope
from tillhouse.sources.warehouse import Batch, Table, by_id_range

COLUMNS = schemas.columns(id=schemas.BIGINT, value=schemas.TEXT)
KEYED_COLUMNS = schemas.with_columns(COLUMNS, key=schemas.BIGINT)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), COLUMNS)


def test_failed_write_leaves_table_unchanged(spark, warehouse, rows):
    warehouse.save("test/t", rows((1, "old")))
    failing_df = spark.range(1000).selectExpr(
        "id", "if(id = 999, raise_error('no'), 'new') AS value"
    )
    for name in ("test/t", "test/new"):
        with pytest.raises(PySparkException):
            warehouse.save(name, failing_df)
    assert collect_rows(warehouse.read("test/t")) == [(1, "old")]
    assert warehouse.tables("test") == ["t"]


def test_table_can_be_overwritten_from_its_own_snapshot(spark, warehouse, rows):
    original_df = warehouse.save("test/t", rows((1, "a")))
    warehouse.table("test/t").replace(original_df.withColumn("value", F.upper("value")))
    assert collect_rows(Warehouse(spark, warehouse.root.location).read("test/t")) == [
        (1, "A")
    ]
    assert collect_rows(original_df) == [(1, "a")]


def test_concurrent_write_is_rejected(warehouse, rows, monkeypatch):
    table = warehouse.create("test/t", COLUMNS)
    original_write = Table._write

    def write_after_concurrent_append(self, version, df):
        monkeypatch.setattr(Table, "_write", original_write)
        table.append(rows((2, "quick")))
        return original_write(self, version, df)

    monkeypatch.setattr(Table, "_write", write_after_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.append(rows((1, "slow")))
    assert collect_rows(table.read()) == [(2, "quick")]


def test_batch_append_is_idempotent(warehouse, rows):
    table = warehouse.create("test/t", COLUMNS)
    for feed, batch_id in [("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 0)]:
        table.append(rows((batch_id, feed)), Batch(feed, batch_id))
    assert sorted(collect_rows(table.read())) == [(0, "a"), (0, "b"), (1, "a")]


@pytest.mark.parametrize("partition_by", [None, by_id_range("id")])
def test_repeated_appends_are_compacted(warehouse, rows, monkeypatch, partition_by):
    monkeypatch.setattr("tillhouse.sources.warehouse.MAX_FOLDERS_PER_PARTITION", 3)
    table = warehouse.create("test/t", COLUMNS, partition_by)
    for id_ in range(12):
        assert collect_rows(table.append(rows((id_, "a")))) == [(id_, "a")]
    assert sorted(collect_rows(table.read())) == [(id_, "a") for id_ in range(12)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_add_column_is_idempotent_and_defaults_to_null(warehouse, rows):
    warehouse.save("test/t", rows((1, "a")))
    for _ in range(2):
        warehouse.table("test/t").add_column("region", schemas.BIGINT)
    assert collect_rows(warehouse.read("test/t")) == [(1, "a", None)]


def test_missing_table_error_includes_table_name(warehouse):
    assert warehouse.table("test/absent").is_empty()
    with pytest.raises(MissingTableError, match="test/absent"):
        warehouse.read("test/absent")


def test_large_upsert_preserves_keys_and_rewrites_only_affected_partitions(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.warehouse.MAX_AMENDED_ROWS", 1)
    table = warehouse.create("test/t", KEYED_COLUMNS, by_id_range("id", width=10))
    upsert(table, rows((1, "a"), (11, "b"), (12, "c")), ["id"], surrogate="key")
    keys_before = dict(collect_rows(table.read(), "id", "key"))
    untouched_files = table.read({"0"}).inputFiles()
    upsert(table, rows((11, None), (25, "d")), ["id"], surrogate="key")

    assert dict(collect_rows(table.read(), "id", "value")) == {
        1: "a",
        11: None,
        12: "c",
        25: "d",
    }
    keys_after = dict(collect_rows(table.read(), "id", "key"))
    assert keys_before.items() < keys_after.items() and keys_after[25] > max(
        keys_before.values()
    )
    assert table.read({"0"}).inputFiles() == untouched_files
    assert [Path(folder).name for folder in table.unused_folders()] == ["part=1"]


def test_small_upserts_defer_partition_rewrites_until_limit(
    spark, warehouse, rows, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.warehouse.MAX_AMENDED_ROWS", 12)
    monkeypatch.setattr("tillhouse.sources.warehouse.MAX_FOLDERS_PER_PARTITION", 3)
    table = warehouse.create("test/t", KEYED_COLUMNS, by_id_range("id", width=100))
    upsert(
        table,
        spark.range(950).withColumn("value", F.lit("first")),
        ["id"],
        surrogate="key",
    )
    expected = dict(collect_rows(table.read(), "id", "value"))
    keys_before = bag(table.read(), "id", "key")
    rows_written = []
    for step in range(8):
        batch = dict.fromkeys([7, 100 + step, 948 + step], f"step {step}")
        with counting_written_rows() as counts:
            upsert(table, rows(*batch.items()), ["id"], surrogate="key")
        rows_written.append(counts["test/t"])
        expected |= batch
        assert sorted(collect_rows(table.read(), "id", "value")) == sorted(
            expected.items()
        )
    # The amendments are compacted once, then later applied by rewriting their three partitions.
    assert rows_written == [3, 3, 3, 9, 3, 254, 3, 3]
    assert keys_before < bag(table.read(), "id", "key") and len(
        bag(table.read(), "key")
    ) == len(expected)


@pytest.mark.parametrize(("changes", "expected"), [(0, 30), (3, 33), (10, 130)])
def test_large_upsert_appends_new_rows(
    spark, warehouse, monkeypatch, changes, expected
):
    monkeypatch.setattr("tillhouse.sources.warehouse.MAX_AMENDED_ROWS", 5)
    table = warehouse.create("test/t", KEYED_COLUMNS, by_id_range("id", width=110))

    def upsert_range(start, end, value):
        batch_df = spark.range(start, end).withColumn("value", F.lit(value))
        batch_df = batch_df.join(table.read().drop("value"), "id", "left")
        upsert(table, batch_df, ["id"], surrogate="key", is_new=F.isnull("key"))

    upsert_range(0, 100, "old")
    keys_before, (version, _) = bag(table.read(), "id", "key"), table.changes_since(
        None
    )
    with counting_written_rows() as counts:
        upsert_range(100 - changes, 130, "new")
    assert counts["test/t"] == expected
    assert bag(table.read(), "value") == {
        ("old",): 100 - changes,
        ("new",): 30 + changes,
    }
    assert (
        keys_before < bag(table.read(), "id", "key")
        and len(bag(table.read(), "key")) == 130
    )
    untouched_rows, written_rows = map(bag, table.read_since(version))
    assert (
        untouched_rows + written_rows == bag(table.read())
        and written_rows.total() == expected
    )


def test_compaction_skips_large_folders(spark, warehouse, rows, monkeypatch):
    monkeypatch.setattr("tillhouse.sources.warehouse.MAX_FOLDERS_PER_PARTITION", 4)
    table = warehouse.create("test/t", COLUMNS, by_id_range("id"))
    bulk_files = table.append(
        spark.range(5000).withColumn("value", F.lit("a"))
    ).inputFiles()
    for id_ in range(8):
        table.append(rows((id_, "b")))
    assert (
        set(bulk_files) < set(table.read().inputFiles())
        and table.read().count() == 5008
    )


def test_merge_scans_only_batch_id_ranges(spark, warehouse, rows):
    table = warehouse.create("test/t", COLUMNS, by_id_range("id", width=100))
    table.append(spark.range(1000).withColumn("value", F.lit("a")))
    partition_counts, target_df = compute_merge_scope(
        table, rows((3, "late"), (990, "new"), (992, "new")), "id"
    )
    assert partition_counts == {"0": 1, "9": 2}
    assert sorted(collect_rows(target_df, "id")) == [(3,), (990,), (991,), (992,)]


def test_surrogate_key_assignment_does_not_rescan_existing_rows(warehouse, rows):
    table = warehouse.create("test/t", KEYED_COLUMNS, by_id_range("id", width=10))
    for id_ in (1, 11):
        insert_absent(table, rows((id_, "a")), ["id"], surrogate="key")
    max_key = max(collect_rows(table.read(), "key"))
    for file in table.read({"0"}).inputFiles():
        Path(file.removeprefix("file:")).write_text("made unreadable for the test")
    insert_absent(table, rows((21, "a")), ["id"], surrogate="key")
    assert collect_rows(table.read({"2"}), "key") > [max_key]


def test_upsert_matches_null_keys(warehouse, rows):
    table = warehouse.create("test/t", COLUMNS, by_id_range("id"))
    for value in "ab":
        upsert(table, rows((None, value)), ["id"])
    assert collect_rows(table.read()) == [(None, "b")]


def test_insert_absent_does_not_update_existing_rows(warehouse, rows):
    table = warehouse.create("test/t", KEYED_COLUMNS, by_id_range("id", width=10))
    insert_absent(table, rows((1, "first")), ["id"], surrogate="key")
    insert_absent(table, rows((1, "second"), (30, "new")), ["id"], surrogate="key")
    assert collect_rows(table.read().orderBy("key"), "id", "value") == [
        (1, "first"),
        (30, "new"),
    ]


def test_surrogate_key_assignment_writes_few_files_per_partition(spark, warehouse):
    table = warehouse.create("test/t", KEYED_COLUMNS, by_id_range("id", width=100))
    source_df = spark.range(6400).withColumn("value", F.lit("a")).repartition(8)
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        insert_absent(table, source_df, ["id"], surrogate="key")
    assert len(set(collect_rows(table.read(), "key"))) == 6400
    assert len(table.read().inputFiles()) <= 2 * 64


def test_append_missing_preserves_duplicates(warehouse, rows):
    table = warehouse.create("test/t", COLUMNS, by_id_range("id"))
    source_df = rows((1, "a"), (1, "a"), (1, "a"), (2, None))
    for batch_df in (rows((1, "a")), source_df, source_df):
        append_missing(table, batch_df)
    assert bag(table.read()) == bag(source_df)


def test_upsert_newest_handles_out_of_order_rows(warehouse, rows):
    table = warehouse.create("test/t", COLUMNS)
    for value in (None, "c", "a"):
        upsert_newest(table, rows((1, value)), ["id"], ["value"])
    assert collect_rows(table.read()) == [(1, "c")]


def test_upsert_newest_defers_rewrite_until_half_of_table_changes(
    spark, warehouse, rows, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.warehouse.MAX_AMENDED_ROWS", 5)
    table = warehouse.create("test/t", COLUMNS, by_id_range("id"))
    table.append(spark.range(100).withColumn("value", F.lit(None)))
    expected, rows_written = dict.fromkeys(range(100)), []
    for start, value in [(0, "b"), (10, "a"), (15, "c")]:
        batch = dict.fromkeys(range(start, start + 20), value)
        with counting_written_rows() as counts:
            upsert_newest(table, rows(*batch.items()), ["id"], ["value"])
        rows_written.append(counts["test/t"])
        expected |= {id_: max(value, expected[id_] or "") for id_ in batch}
        assert sorted(collect_rows(table.read())) == sorted(expected.items())
    assert rows_written == [20, 20, 100]


def test_reading_many_amendments_does_not_shuffle_untouched_rows(
    spark, warehouse, monkeypatch, no_broadcast
):
    monkeypatch.setattr("tillhouse.sources.warehouse.MAX_AMENDED_ROWS", 5)
    table = warehouse.create("test/t", COLUMNS, by_id_range("id"))
    table.append(spark.range(5000).withColumn("value", F.lit(None)))
    for start, value in [(0, "a"), (100, "b")]:
        batch_df = spark.range(start, start + 200).withColumn("value", F.lit(value))
        upsert_newest(table, batch_df, ["id"], ["value"])
    assert bag(table.read(), "value") == {("a",): 100, ("b",): 200, (None,): 4700}
    assert 400 <= count_shuffled_rows(table.read()) < 450
    by_id_df = table.read(keys=spark.range(50, 400, 100))
    assert count_shuffled_rows(by_id_df) < 50
    assert sorted(collect_rows(by_id_df)) == [
        (50, "a"),
        (150, "b"),
        (250, "b"),
        (350, None),
    ]
    by_value_df = table.read(keys=spark.createDataFrame([("a",)], "value string"))
    assert sorted(collect_rows(by_value_df)) == [(id_, "a") for id_ in range(100)]


@pytest.mark.parametrize("max_bitmaps", [MAX_BITMAPS, 1])
def test_key_set_membership_is_exact_for_edge_case_ids(rows, monkeypatch, max_bitmaps):
    monkeypatch.setattr("tillhouse.operators.key_sets.MAX_BITMAPS", max_bitmaps)
    ids = [
        None,
        0,
        -1,
        1,
        31,
        32,
        63,
        64,
        511,
        512,
        -512,
        -513,
        2**62,
        2**63 - 1,
        -(2**63),
    ]
    df = rows(*[(id_, "x") for id_ in ids * 2])
    for included_ids, excluded_ids in [(ids[::2], ids[1::2]), (ids[1::2], ids[::2])]:
        key_set = KeySet(rows(*[(id_, None) for id_ in included_ids * 2]).select("id"))
        assert bag(key_set.inside(df)) == {(id_, "x"): 2 for id_ in included_ids}
        assert bag(key_set.outside(df)) == {(id_, "x"): 2 for id_ in excluded_ids}


def test_backups_are_immutable_and_only_latest_are_retained(warehouse, rows):
    backups = BackupStore(warehouse, "t", keep=2)
    start = datetime(2025, 6, 30)
    with stopping_before_commit("20250702_000000"):
        backups.take(rows((9, "stopped")), start + timedelta(days=2))
    for day, value in [(0, "a"), (1, "b"), (2, "c"), (2, "repeated")]:
        backups.take(rows((day, value)), start + timedelta(days=day))
    retained = {
        timestamp: collect_rows(backup_df)
        for timestamp, backup_df in backups.copies().items()
    }
    assert retained == {"20250701_000000": [(1, "b")], "20250702_000000": [(2, "c")]}
    assert len(warehouse.table("backups/t/20250630_000000").unused_folders()) == 1


def test_reports_are_appended_with_run_time(spark, tmp_path, rows):
    run_times = [datetime(2024, 3, 31, 2, 30), datetime(2024, 4, 1)]
    for index, run_time in enumerate(run_times):
        run = Run.start(spark, str(tmp_path), time=run_time)
        report_df = run.report("r", rows((index, "x")), failed=F.col("id") > 0)
        assert collect_rows(report_df) == [(index, "x")]
        assert run.failures() == ["r"] * index
    history_df = run.warehouse.read("reports/r")
    assert sorted(collect_rows(history_df, "id", "run_time")) == list(
        enumerate(run_times)
    )


def test_strict_run_saves_report_before_raising(spark, tmp_path, rows):
    run = Run.start(spark, str(tmp_path), strict=True)
    with pytest.raises(QualityError):
        run.report("r", rows((1, "x")), failed=F.lit(True))
    assert run.warehouse.read("reports/r").count() == 1 and run.failures() == ["r"]


def test_staging_uses_configured_checkpoint_dir(spark, tmp_path, rows):
    with session_setting(
        spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    ):
        with session_setting(spark, "spark.checkpoint.dir", str(tmp_path)):
            assert all(
                str(tmp_path) in file for file in staged(rows((1, "a"))).inputFiles()
            )
            assert Run.start(spark).warehouse.root.location.startswith(str(tmp_path))


def test_small_table_is_staged_in_few_files(spark):
    source_df = spark.range(1000, numPartitions=20)
    with session_setting(spark, "spark.sql.shuffle.partitions", "200"):
        small_df = staged(source_df, about=1000)
        large_df = staged(source_df, about=10**9)
    assert (len(small_df.inputFiles()), len(large_df.inputFiles())) == (1, 20)
    assert bag(small_df) == bag(large_df)


def test_staging_scope_cleans_up_only_its_own_files(spark, rows):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    unscoped_df = staged(rows((1, "a")))
    with staging_scope():
        scoped_dfs = [
            staged(unscoped_df),
            *run_concurrently(spark, [lambda: staged(unscoped_df)]),
        ]
        assert all(map(exists_on_disk, scoped_dfs))
    assert exists_on_disk(unscoped_df) and not any(map(exists_on_disk, scoped_dfs))


@pytest.fixture
def no_shared_folder(spark, monkeypatch):
    checkpoint_dirs = [None]
    monkeypatch.setattr(type(spark.conf), "get", lambda _conf, _name, default: default)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )


def test_local_session_reuses_temporary_scratch_dir(spark, no_shared_folder):
    scratch_dir = get_scratch_dir(spark)
    assert Path(scratch_dir).is_dir() and get_scratch_dir(spark) == scratch_dir


def test_cluster_session_requires_checkpoint_dir(spark, no_shared_folder, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(spark)
