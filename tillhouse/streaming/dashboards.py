"""Streaming dashboard metrics for sales and landing data quality."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse import schemas
from tillhouse.functions.dates import hour_start
from tillhouse.functions.parsing import first_parse_error
from tillhouse.operators.columns import parse_columns
from tillhouse.operators.joins import filter_to_key_range
from tillhouse.operators.merge import upsert
from tillhouse.plans.raw_rows import REQUIRED_SALE_COLUMNS
from tillhouse.plans.reports.regions import with_region_labels
from tillhouse.plans.reports.totals import MEASURES, aggregate_sales
from tillhouse.session import session_setting
from tillhouse.sources.scratch import cached
from tillhouse.sources.warehouse import Batch, Warehouse, by_month
from tillhouse.streaming.batches import start_foreach_batch

HOURLY_SALES_TABLE = "live/region_hourly_sales"
LANDING_QUALITY_TABLE = "live/landing_quality"
LANDED_ROWS_TABLE = "live/landed_rows"

MAX_STATE_PARTITIONS = 64

# A sale is expected to arrive in the next nightly load.
MAX_LANDING_DELAY_DAYS = 1

_ARRIVAL_COLUMNS = ["load_date", "row_no"]


def track_hourly_sales(
    sales_df: DataFrame,
    regions_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert totals into ``live/region_hourly_sales``. Late sales update their event-time hour.

    The state holds one row per hour and region, so it grows with time rather than sales volume.
    Region names are excluded from the state, so renaming a region preserves its totals.
    """
    spark = warehouse.spark
    keys = ["hour_start", "region_id"]
    hour = hour_start("sale_date_time").alias("hour_start")
    hourly_df = aggregate_sales(
        with_region_labels(sales_df, regions_df), hour, "region_id"
    )

    def add_region_names(totals_df: DataFrame) -> DataFrame:
        return with_region_labels(totals_df, regions_df).select(
            *keys, "region_name", *MEASURES
        )

    table = warehouse.create(
        HOURLY_SALES_TABLE,
        add_region_names(hourly_df).schema,
        partition_by="year(hour_start)",
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert(table, add_region_names(batch_df), keys)

    # The shuffle partition count at first start permanently fixes the number of state stores.
    state_partitions = min(
        ceil(spark.sparkContext.defaultParallelism / 2), MAX_STATE_PARTITIONS
    )
    with session_setting(spark, "spark.sql.shuffle.partitions", str(state_partitions)):
        return start_foreach_batch(
            hourly_df,
            process_batch,
            warehouse,
            "hourly_sales",
            every,
            output_mode="update",
        )


def _build_quality_checks() -> dict[str, Column]:
    return {
        "sound_rows": first_parse_error(REQUIRED_SALE_COLUMNS).isNull(),
        "bad_ids": first_parse_error(
            ["sale_id", "client_id", "product_id"]
        ).isNotNull(),
        "bad_times": F.isnull("sale_date_time"),
        "bad_quantities": F.isnull("quantity"),
        "bad_amounts": F.isnull("total_amount"),
        "late_rows": F.date_diff("load_date", F.to_date("sale_date_time"))
        > MAX_LANDING_DELAY_DAYS,
    }


def monitor_landing_quality(
    raw_sales_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count duplicates, invalid fields and late sales per load date in ``live/landing_quality``.

    Row-level check results are appended to a log partitioned by load month. Metrics for the load
    dates in each batch are recomputed from that log, so duplicates are detected across batches.
    """
    checks = _build_quality_checks()

    def apply_checks(df: DataFrame) -> DataFrame:
        return (
            parse_columns(df, schemas.SALES)
            .withColumns(checks)
            .select(*_ARRIVAL_COLUMNS, *checks)
        )

    def aggregate_by_load_date(df: DataFrame) -> DataFrame:
        distinct_df = df.groupBy(*_ARRIVAL_COLUMNS, *checks).agg(
            F.count("*").alias("copies")
        )
        return distinct_df.groupBy("load_date").agg(
            F.sum("copies").alias("received_rows"),
            F.count("*").alias("distinct_rows"),
            *[F.count_if(name).alias(name) for name in checks],
        )

    log_table = warehouse.create(
        LANDED_ROWS_TABLE, apply_checks(raw_sales_df).schema, by_month("load_date")
    )
    quality_table = warehouse.create(
        LANDING_QUALITY_TABLE, aggregate_by_load_date(log_table.read()).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.select("load_date").distinct()) as load_dates_df:
            months = log_table.partitions_of(load_dates_df)
            log_table.append(
                log_table.clustered(apply_checks(batch_df), months),
                Batch("landing_quality", batch_id),
            )
            log_df = filter_to_key_range(
                log_table.read(months), load_dates_df, "load_date"
            )
        upsert(quality_table, aggregate_by_load_date(log_df), ["load_date"])

    return start_foreach_batch(
        raw_sales_df, process_batch, warehouse, "landing_quality", every
    )
