"""Streaming job entry points. ``inbox`` has one input folder per table, named after the table.

With a trigger interval ``every``, such as ``"5 minutes"``, a job runs until it is stopped. Without
one, it processes the data that has arrived since its last run and returns its output table.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.run import Run
from tillhouse.sources.tables import Source, read_table
from tillhouse.streaming import dashboards, facts, payments
from tillhouse.streaming.batches import read_inbox_stream


def stream_fact_append(
    spark: SparkSession,
    source: Source,
    run: Run,
    *,
    inbox: str,
    every: str | None = None,
) -> DataFrame:
    """Append each new sale to the live fact table exactly once as raw rows arrive."""
    raw_sales_df = read_inbox_stream(spark, inbox, "raw_sales")
    facts.append_facts(raw_sales_df, source, run.warehouse, every).awaitTermination()
    return run.warehouse.read(facts.FACTS_TABLE)


def stream_region_hourly_revenue(
    spark: SparkSession,
    source: Source,
    run: Run,
    *,
    inbox: str,
    every: str | None = None,
) -> DataFrame:
    """Aggregate streaming sales by region and hour into a dashboard table."""
    sales_df = read_inbox_stream(spark, inbox, "ops_sales")
    regions_df = read_table(spark, source, "ops_regions")
    dashboards.track_hourly_sales(
        sales_df, regions_df, run.warehouse, every
    ).awaitTermination()
    return run.warehouse.read(dashboards.HOURLY_SALES_TABLE)


def stream_raw_quality_monitor(
    run: Run, *, inbox: str, every: str | None = None
) -> DataFrame:
    """Count duplicates, invalid fields and late sales per load date as raw rows arrive."""
    raw_sales_df = read_inbox_stream(run.spark, inbox, "raw_sales")
    dashboards.monitor_landing_quality(
        raw_sales_df, run.warehouse, every
    ).awaitTermination()
    return run.warehouse.read(dashboards.LANDING_QUALITY_TABLE)


def stream_sale_payment_match(
    run: Run, *, inbox: str, every: str | None = None
) -> DataFrame:
    """Match streaming sales with their payments and flag sales not paid within 24 hours."""
    sales_df, payments_df = (
        read_inbox_stream(run.spark, inbox, table)
        for table in ("ops_sales", "ops_payments")
    )
    payments.match_payments(
        sales_df, payments_df, run.warehouse, every
    ).awaitTermination()
    return run.warehouse.read(payments.MATCHES_TABLE)


def stream_payment_file_upsert(
    spark: SparkSession,
    source: Source,
    run: Run,
    *,
    inbox: str,
    every: str | None = None,
) -> DataFrame:
    """Clean numbered payment file lines as they arrive and upsert them into the live payments."""
    payments.seed_payments(run.warehouse, read_table(spark, source, "ops_payments"))
    payments.upsert_payment_lines(inbox, run.warehouse, every).awaitTermination()
    return run.warehouse.read(payments.PAYMENTS_TABLE)


def stream_payment_csv_upsert(
    spark: SparkSession,
    source: Source,
    run: Run,
    *,
    inbox: str,
    every: str | None = None,
) -> DataFrame:
    """Clean CSV files arriving in ``payment_files`` and upsert them into the live payments."""
    payments.seed_payments(run.warehouse, read_table(spark, source, "ops_payments"))
    payments.upsert_csv_files(
        f"{inbox}/payment_files", run.warehouse, every
    ).awaitTermination()
    return run.warehouse.read(payments.PAYMENTS_TABLE)
