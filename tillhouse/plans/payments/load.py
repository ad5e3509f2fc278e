"""Load incoming files into the payment table, backing it up before each load."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import QualityError
from tillhouse.functions.money import total
from tillhouse.operators.dedup import last_per_key
from tillhouse.operators.figures import union_tables
from tillhouse.operators.joins import filter_to_key_range
from tillhouse.operators.merge import upsert
from tillhouse.plans.loads.source import get_or_create_source_table
from tillhouse.plans.payments import files
from tillhouse.plans.payments.reconciliation import payment_integrity_check
from tillhouse.run import Run
from tillhouse.session import run_concurrently
from tillhouse.sources.backups import BackupStore
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import Source, read_table, read_tables

log = logging.getLogger(__name__)

PAYMENTS_TABLE = "ops_payments"


def payment_file_load(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Validate and clean incoming files, then upsert the last record for each payment id.

    A missing payment table is seeded from the source. The table is backed up before the upsert and
    checked for unknown sales and clients afterwards. If no valid records remain, raises
    ``QualityError`` without changing existing payments. Returns the table with each row's ``origin``.
    """
    run = run or Run.start(spark)
    table_names = ["payment_file_lines", PAYMENTS_TABLE, "ops_sales", "ops_clients"]
    inputs = read_tables(spark, source, table_names)
    table = get_or_create_source_table(run.warehouse, PAYMENTS_TABLE)

    def read_or_seed_payments() -> DataFrame:
        if not table.has_been_written():
            table.append(
                table.clustered(
                    inputs[PAYMENTS_TABLE], table.partitions_of(inputs[PAYMENTS_TABLE])
                )
            )
        return table.read()

    existing, incoming = run_concurrently(
        spark, [read_or_seed_payments, partial(_process_delivery, run, inputs)]
    )
    BackupStore(run.warehouse, PAYMENTS_TABLE).take(existing, run.time)
    upsert(
        table,
        last_per_key(incoming, ["payment_id"], files.POSITION_COLUMNS),
        ["payment_id"],
    )
    merged = table.read()
    run.report(
        "payment_integrity",
        payment_integrity_check(spark, inputs | {PAYMENTS_TABLE: merged}),
    )

    existing_in_range = filter_to_key_range(existing, incoming, "payment_id")
    existing_ids = existing_in_range.select(
        "payment_id", F.lit("updated").alias("origin")
    )
    origins = (
        incoming.select("payment_id")
        .distinct()
        .join(existing_ids, "payment_id", "left")
        .fillna({"origin": "inserted"})
    )
    return merged.join(origins, "payment_id", "left").fillna({"origin": "kept"})


def _process_delivery(run: Run, inputs: dict[str, DataFrame]) -> DataFrame:
    """Clean, export and report on the files, quarantine rejected lines, and return the valid records."""
    spark = run.spark
    cleaned = staged(files.clean_lines(inputs["payment_file_lines"]))
    validated = files.apply_load_rules(cleaned)
    valid_records = files.select_records(validated)
    (record_count, distinct_id_count), *_ = run_concurrently(
        spark,
        [
            valid_records.agg(F.count("*"), F.count_distinct("payment_id")).first,
            partial(files.export_cleaned, run, cleaned),
            partial(files.quarantine, run.warehouse, validated),
            partial(
                run.report,
                "payment_headers",
                files.payment_file_header_check(spark, inputs),
            ),
            partial(run.report, "payment_files", files.validate_files(cleaned)),
        ],
    )
    run.check("payment_delivery", passed=record_count > 0)
    if not record_count:
        raise QualityError("No payment record is left after cleaning")
    if record_count > distinct_id_count:
        log.warning(
            "%d records repeat a payment id; the last of each loads",
            record_count - distinct_id_count,
        )
    return valid_records


def payment_backup(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Back up the payment table under the run's timestamp, retaining only the seven latest backups.

    Returns each retained backup's row count, total amount and latest payment date, read from the backup.
    """
    run = run or Run.start(spark)
    backups = BackupStore(run.warehouse, PAYMENTS_TABLE)
    backups.take(read_table(spark, source, PAYMENTS_TABLE), run.time)
    return summarize_backups(backups)


def summarize_backups(backups: BackupStore) -> DataFrame:
    """Return one summary row per retained backup of the payment table."""
    return union_tables(
        payments.agg(
            F.lit(snapshot_id).alias("snapshot_id"),
            F.count("*").alias("payment_count"),
            total("amount").alias("total_amount"),
            F.max("payment_date").alias("latest_payment"),
        )
        for snapshot_id, payments in backups.copies().items()
    )
