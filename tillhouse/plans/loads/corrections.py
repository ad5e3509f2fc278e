"""Incremental sales loads in which a corrected sale replaces its previous version."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import defaults, schemas
from tillhouse.functions.dates import clock_text, month_start
from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.operators.columns import parse_columns
from tillhouse.operators.dedup import last_per_key
from tillhouse.operators.figures import union_tables
from tillhouse.operators.joins import filter_to_key_range
from tillhouse.operators.merge import upsert
from tillhouse.plans.loads.facts import (
    get_first_payment_methods,
    select_valid_sales,
    validate_sales,
    nullify_unknown_regions,
)
from tillhouse.plans.raw_rows import get_latest_valid_sales, landed_before, landed_since
from tillhouse.plans.reports.totals import MEASURES, quantity_overflows, aggregate_sales
from tillhouse.run import Run
from tillhouse.schemas import BIGINT, DATE, MONEY, TEXT
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import Source, read_table, read_tables
from tillhouse.sources.warehouse import Batch, Warehouse, by_id_range, by_month

FACTS_TABLE = "current/fact_sales"
SALES_BY_MONTH_TABLE = "current/sales_by_month"
SUMMARY_TABLE = "summary/daily_sales"

_FACT_SCHEMA = schemas.columns(
    sale_id=BIGINT,
    date_key=DATE,
    time_key=TEXT,
    client_id=BIGINT,
    product_id=BIGINT,
    quantity=BIGINT,
    total_amount=MONEY,
    region_id=BIGINT,
    payment_method=TEXT,
    load_date=DATE,
    sale_key=BIGINT,
)
_SALE_SCHEMA = schemas.with_columns(
    schemas.SALES, quantity=BIGINT, row_no=BIGINT, load_date=DATE
)
_SUMMARY_SCHEMA = schemas.columns(
    sale_date=DATE,
    product_id=BIGINT,
    sales_count=BIGINT,
    total_quantity=BIGINT,
    revenue=TOTAL_TYPE,
)


def upsert_sales(warehouse: Warehouse, raw_sales: DataFrame, source: Source) -> None:
    """Upsert a batch of raw sales into the current fact table, preserving surrogate keys."""
    table_names = ["ops_clients", "ops_products", "ops_regions", "ops_payments"]
    clients, products, regions, payments = read_tables(
        warehouse.spark, source, table_names
    ).values()
    payments = filter_to_key_range(
        payments, parse_columns(raw_sales, schemas.SALES), "sale_id"
    )
    valid_sales = select_valid_sales(validate_sales(raw_sales, clients, products))
    facts = (
        last_per_key(
            nullify_unknown_regions(valid_sales, regions), ["sale_id"], ["row_no"]
        )
        .join(get_first_payment_methods(payments), "sale_id", "left")
        .withColumn("date_key", F.to_date("sale_date_time"))
        .withColumn("time_key", clock_text("sale_date_time"))
        .drop("row_no", "sale_date_time")
    )
    table = warehouse.create(FACTS_TABLE, _FACT_SCHEMA, by_id_range("sale_id"))
    upsert(table, facts, ["sale_id"], surrogate="sale_key")


def reload_months(warehouse: Warehouse, raw_sales: DataFrame) -> set[str]:
    """Merge raw sales into the month-partitioned sales table and return the rewritten partitions.

    A partition is rewritten if it contains the existing or the incoming version of a sale in the
    batch. Incoming rows that are no newer than the existing row are ignored.
    """
    table = warehouse.create(
        SALES_BY_MONTH_TABLE, _SALE_SCHEMA, by_month("sale_date_time")
    )
    arrival_order = F.struct("load_date", "row_no")
    existing = filter_to_key_range(
        table.read(), parse_columns(raw_sales, schemas.SALES), "sale_id"
    ).select(
        "sale_id",
        arrival_order.alias("stored_arrival"),
        F.col("sale_date_time").alias("stored_time"),
    )
    changes = staged(
        get_latest_valid_sales(raw_sales)
        .join(existing, "sale_id", "left")
        .filter(F.isnull("stored_arrival") | (arrival_order > F.col("stored_arrival")))
    )
    affected_timestamps = F.array_compact(F.array("sale_date_time", "stored_time"))
    months = table.partitions_of(
        changes.select(F.explode(affected_timestamps).alias("sale_date_time"))
    )
    if months:
        unchanged = table.read(months).join(
            changes.select("sale_id"), "sale_id", "anti"
        )
        merged = unchanged.unionByName(changes.select(*_SALE_SCHEMA.names))
        table.replace(table.clustered(merged, months), months)
    return set(months)


def refresh_daily_summary(warehouse: Warehouse) -> DataFrame:
    """Refresh the daily product summary from the month-partitioned sales table and return it.

    The summary records the last sales table version it processed and re-aggregates only the months
    rewritten since then. This also picks up merges that were interrupted before the refresh.
    """
    summary = warehouse.create(SUMMARY_TABLE, _SUMMARY_SCHEMA, by_month("sale_date"))
    sales = warehouse.table(SALES_BY_MONTH_TABLE)
    version, months = sales.changes_since(summary.last_batch(SALES_BY_MONTH_TABLE))
    if months:
        sale_date = F.to_date("sale_date_time").alias("sale_date")
        totals = aggregate_sales(sales.read(months), sale_date, "product_id")
        summary.replace(
            summary.clustered(totals, months),
            months,
            Batch(SALES_BY_MONTH_TABLE, version),
        )
    return summary.read()


def fact_sales_upsert(
    spark: SparkSession,
    source: Source,
    run: Run | None = None,
    *,
    since: date = defaults.YEAR_START,
) -> DataFrame:
    """Upsert new and corrected sales ingested on or after ``since`` into the fact table.

    An empty table is first backfilled with earlier sales. Returns each fact with its merge action
    and its surrogate key from before the merge.
    """
    warehouse = (run or Run.start(spark)).warehouse
    raw_sales = read_table(spark, source, "raw_sales")
    if warehouse.table(FACTS_TABLE).is_empty():
        upsert_sales(warehouse, landed_before(raw_sales, since), source)
    previous_keys = warehouse.read(FACTS_TABLE).select(
        "sale_id", F.col("sale_key").alias("earlier_key")
    )
    upsert_sales(warehouse, landed_since(raw_sales, since), source)
    action = (
        F.when(F.isnull("earlier_key"), "inserted")
        .when(F.col("load_date") >= since, "updated")
        .otherwise("kept")
    )
    output_columns = [
        name for name in _FACT_SCHEMA.names if name not in ("load_date", "sale_key")
    ]
    facts = warehouse.read(FACTS_TABLE).join(previous_keys, "sale_id", "left")
    return facts.select(
        *output_columns, action.alias("action"), "sale_key", "earlier_key"
    )


def fact_month_reload(
    spark: SparkSession,
    source: Source,
    run: Run | None = None,
    *,
    since: date = defaults.LAST_MONTH_START,
) -> DataFrame:
    """Rewrite only the month partitions affected by sales ingested on or after ``since``.

    An empty table is first backfilled with earlier sales. Returns each month's sales count and
    revenue before and after the reload.
    """
    warehouse = (run or Run.start(spark)).warehouse
    raw_sales = read_table(spark, source, "raw_sales")
    if warehouse.table(SALES_BY_MONTH_TABLE).is_empty():
        reload_months(warehouse, landed_before(raw_sales, since))
    before = warehouse.read(SALES_BY_MONTH_TABLE)
    rewritten_months = reload_months(warehouse, landed_since(raw_sales, since))
    after = warehouse.read(SALES_BY_MONTH_TABLE)
    month = month_start("sale_date_time").alias("month")
    amounts = union_tables(
        snapshot.select(month, F.col("total_amount").alias(label))
        for label, snapshot in {"before": before, "after": after}.items()
    )
    return amounts.groupBy("month").agg(
        F.count("before").alias("sales_before"),
        total("before").alias("revenue_before"),
        F.count("after").alias("sales_after"),
        total("after").alias("revenue_after"),
        F.col("month").cast("string").isin(sorted(rewritten_months)).alias("rewritten"),
    )


def daily_summary_refresh(
    spark: SparkSession,
    source: Source,
    run: Run | None = None,
    *,
    since: date = defaults.LAST_MONTH_START,
) -> DataFrame:
    """Refresh the daily product summary with sales ingested on or after ``since``.

    An empty summary is first backfilled from earlier sales. Returns the refreshed summary with
    each row's ``state``: ``new``, ``changed`` or ``same``.
    """
    run = run or Run.start(spark)
    warehouse = run.warehouse
    raw_sales = read_table(spark, source, "raw_sales")
    if warehouse.table(SALES_BY_MONTH_TABLE).is_empty():
        reload_months(warehouse, landed_before(raw_sales, since))
    refresh_daily_summary(warehouse)
    rewritten_months = reload_months(warehouse, landed_since(raw_sales, since))
    summary = warehouse.table(SUMMARY_TABLE)
    before = summary.read(rewritten_months)
    after = refresh_daily_summary(warehouse)
    run.check("daily_summary", passed=after.filter(quantity_overflows()).isEmpty())
    join_keys = ["sale_date", "product_id"]
    measures = F.struct(*MEASURES)
    state = (
        F.when(F.isnull("earlier"), "new")
        .when(F.col("earlier") == measures, "same")
        .otherwise("changed")
    )
    previous_measures = before.select(*join_keys, measures.alias("earlier"))
    compared = (
        summary.read(rewritten_months)
        .join(previous_measures, join_keys, "left")
        .withColumn("state", state)
    )
    unchanged = after.filter(~summary.partition().isin(sorted(rewritten_months)))
    return compared.drop("earlier").unionByName(
        unchanged.withColumn("state", F.lit("same"))
    )
