"""Streaming ingestion of payment files and reconciliation of payments with sales."""

import re
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse import schemas
from tillhouse.functions.money import amounts_differ
from tillhouse.operators.figures import union_tables
from tillhouse.operators.joins import join_lookups, filter_to_key_range
from tillhouse.operators.merge import (
    insert_absent,
    read_matching_rows,
    upsert,
    upsert_newest,
)
from tillhouse.plans.payments import files
from tillhouse.schemas import BIGINT, MONEY, TEXT
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import read_lines
from tillhouse.sources.scratch import cached
from tillhouse.sources.warehouse import Batch, Table, Warehouse, by_id_range
from tillhouse.streaming.batches import (
    read_inbox_batch,
    read_inbox_stream,
    stream_file_paths,
    start_foreach_batch,
)

PAYMENTS_TABLE = "live/payments"
REJECTED_LINES_TABLE = "quarantine/live_payment_file_lines"
ARRIVALS_TABLE = "live/sales_and_payments"
MATCHES_TABLE = "live/sale_payment_matches"

PAYMENT_DEADLINE = timedelta(hours=24)

_SALE_COLUMNS = ["sale_id", "sale_date_time", "total_amount"]
_PAYMENT_COLUMNS = ["sale_id", "payment_id", "payment_date", "amount"]
_OUTCOMES_SCHEMA = schemas.columns(
    sale_id=BIGINT,
    payment_id=BIGINT,
    sale_amount=MONEY,
    payment_amount=MONEY,
    outcome=TEXT,
)


def _create_payments_table(warehouse: Warehouse) -> Table:
    schema = schemas.with_columns(schemas.PAYMENTS, file_id=BIGINT, line_no=BIGINT)
    return warehouse.create(PAYMENTS_TABLE, schema, by_id_range("payment_id"))


def seed_payments(warehouse: Warehouse, payments_df: DataFrame) -> None:
    """Seed ``live/payments`` if it is empty. Records from files take precedence over seed rows."""
    table = _create_payments_table(warehouse)
    if table.is_empty():
        seed_df = payments_df.withColumns(
            dict.fromkeys(files.POSITION_COLUMNS, F.lit(None))
        )
        insert_absent(table, seed_df, ["payment_id"])


def upsert_payment_lines(
    inbox: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Validate, clean and upsert payment file lines into ``live/payments``.

    Each file must arrive complete. A payment stores its source file and line and is replaced only
    by a record from a later position, so arrival order and redelivery do not affect the result. If
    a micro-batch has part of a file without its header, the header is read from the inbox.
    """
    spark = warehouse.spark
    stream_name = "payment_lines"
    table = "payment_file_lines"

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        is_header = F.col("line_no") == 1
        headerless_df = (
            lines_df.groupBy("file_id")
            .agg(F.bool_or(is_header).alias("has"))
            .filter("NOT has")
        )
        headers_df = lines_df.filter(is_header)
        if not headerless_df.isEmpty():
            inbox_df = filter_to_key_range(
                read_inbox_batch(spark, inbox, table), headerless_df, "file_id"
            )
            inbox_headers_df = inbox_df.filter(is_header).join(
                headerless_df, "file_id", "semi"
            )
            headers_df = headers_df.unionByName(inbox_headers_df)
        _upsert_lines_batch(
            warehouse,
            stream_name,
            lines_df,
            batch_id,
            headers_df.dropDuplicates(["file_id"]),
        )

    return start_foreach_batch(
        read_inbox_stream(spark, inbox, table),
        process_batch,
        warehouse,
        stream_name,
        every,
    )


def upsert_csv_files(
    folder: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert payments like ``upsert_payment_lines``, but from CSV files arriving in ``folder``."""
    spark = warehouse.spark
    stream_name = "payment_files"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark treats paths as glob patterns, so escape metacharacters such as brackets.
        paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path) for row in batch_df.collect()
        ]
        if paths:
            _upsert_lines_batch(
                warehouse, stream_name, read_lines(spark, paths), batch_id
            )

    return start_foreach_batch(
        stream_file_paths(spark, folder), process_batch, warehouse, stream_name, every
    )


def _upsert_lines_batch(
    warehouse: Warehouse,
    stream_name: str,
    lines_df: DataFrame,
    batch_id: int,
    headers_df: DataFrame | None = None,
) -> None:
    with cached(
        files.apply_load_rules(files.clean_lines(lines_df, headers_df))
    ) as validated_df:
        valid_df = files.select_records(validated_df)
        rejected_df = files.select_rejected_lines(validated_df)
        table = _create_payments_table(warehouse)
        rejects_table = warehouse.create(REJECTED_LINES_TABLE, rejected_df.schema)
        run_concurrently(
            warehouse.spark,
            [
                partial(
                    upsert_newest,
                    table,
                    valid_df,
                    ["payment_id"],
                    files.POSITION_COLUMNS,
                ),
                partial(
                    rejects_table.append, rejected_df, Batch(stream_name, batch_id)
                ),
            ],
        )


def compute_payment_outcomes(sales_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Return one row per payment made within 24 hours of its sale, and one per sale with none."""
    sales_df = sales_df.select(*_SALE_COLUMNS)
    payments_df = payments_df.select(*_PAYMENT_COLUMNS)
    sold_at = F.col("sale_date_time")
    is_on_time = F.col("payment_date").between(sold_at, sold_at + PAYMENT_DEADLINE)
    paid_df = join_lookups(
        payments_df, {"sale_id": sales_df}, "inner", row_id="payment_id"
    ).filter(is_on_time)
    unpaid_df = sales_df.join(paid_df.select("sale_id").distinct(), "sale_id", "anti")
    outcome = (
        F.when(F.isnull("payment_id"), "unpaid")
        .when(amounts_differ("total_amount", "amount"), "mismatch")
        .otherwise("matched")
    )
    return union_tables([paid_df, unpaid_df]).select(
        "sale_id",
        "payment_id",
        F.col("total_amount").alias("sale_amount"),
        F.col("amount").alias("payment_amount"),
        outcome.alias("outcome"),
    )


def match_payments(
    sales_df: DataFrame,
    payments_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally upsert ``compute_payment_outcomes`` results into ``live/sale_payment_matches``.

    A stream-stream join would emit unpaid sales only after the watermark passes, and would drop
    payments that arrive behind it. Instead, both streams are appended to a log partitioned by sale
    ID range, and each micro-batch recomputes and upserts outcomes only for its own sale IDs.
    """
    events_df = union_tables(
        [sales_df.select(*_SALE_COLUMNS), payments_df.select(*_PAYMENT_COLUMNS)]
    )
    log_table = warehouse.create(
        ARRIVALS_TABLE, events_df.schema, by_id_range("sale_id")
    )

    def compute_outcomes(log_df: DataFrame) -> DataFrame:
        is_sale = F.isnull("payment_id")
        return compute_payment_outcomes(log_df.filter(is_sale), log_df.filter(~is_sale))

    matches_table = warehouse.create(
        MATCHES_TABLE, _OUTCOMES_SCHEMA, by_id_range("sale_id")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log_table.append(
            log_table.clustered(batch_df, log_table.partitions_of(batch_df)),
            Batch("payment_matches", batch_id),
        )
        with cached(read_matching_rows(log_table, batch_df, "sale_id")) as affected_df:
            upsert(matches_table, compute_outcomes(affected_df), ["sale_id"])

    return start_foreach_batch(
        events_df, process_batch, warehouse, "payment_matches", every
    )
