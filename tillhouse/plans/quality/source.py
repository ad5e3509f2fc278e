"""Health, consistency and headline figures of the shop's own tables."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import defaults, schemas
from tillhouse.functions.money import total
from tillhouse.functions.text import normalized
from tillhouse.operators.constraints import Key, key_figures
from tillhouse.operators.figures import (
    unpivot_metrics,
    count_table_rows,
    combine_metrics,
)
from tillhouse.plans.loads.source import inventory_stale_refresh
from tillhouse.plans.payments.reconciliation import (
    has_status,
    payment_amount_mismatches,
    payment_status_totals,
    unpaid_sales,
)
from tillhouse.plans.reports.products import low_stock_products, needs_reordering
from tillhouse.plans.reports.totals import aggregate_sales
from tillhouse.run import Run
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Source, read_tables

WARNING_CHECKS = ["product_inventory"]
ALERTING_METRICS = ["sales_no_payment", "amount_inconsistencies"]
NOT_AVAILABLE = "N/A"


def source_consistency_checks(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Grade the source's foreign keys, inventory coverage and payment amounts.

    An error fails the run. A product without inventory is only a warning.
    """
    run = run or Run.start(spark)
    tables = read_tables(spark, source, schemas.CORE_SOURCE)
    products = tables["ops_products"]
    sales = tables["ops_sales"]
    keys = {
        "product_category": Key(products, "category_id", tables["ops_categories"]),
        "sale_client": Key(sales, "client_id", tables["ops_clients"]),
        "sale_product": Key(sales, "product_id", products),
        "product_inventory": Key(products, "product_id", tables["ops_inventory"]),
    }
    mismatches = count_table_rows(
        {"mismatches": payment_amount_mismatches(spark, tables)}
    )
    values = {name: f"{name}_orphans" for name in keys} | {
        "payment_amount": "mismatches"
    }
    severity = (
        F.when(F.col("violations") == 0, "ok")
        .when(F.col("check_name").isin(WARNING_CHECKS), "warning")
        .otherwise("error")
    )
    figures = combine_metrics(key_figures(keys), mismatches)
    report = unpivot_metrics(figures, values, "check_name", "violations").withColumn(
        "severity", severity
    )
    return run.report("source_consistency", report, failed=F.col("severity") == "error")


def source_daily_sync(
    spark: SparkSession,
    source: Source,
    run: Run | None = None,
    *,
    now: datetime = defaults.NIGHTLY_TIME,
) -> DataFrame:
    """Daily upkeep of the source: write the work lists, refresh the inventory, report quality.

    The lists, in the layer ``worklists``, hold unpaid sales, payments that are off their sale,
    payment totals by status and products to reorder.
    """
    run = run or Run.start(spark)
    tables = read_tables(spark, source, schemas.CORE_SOURCE)

    def write_list(query: Callable[[SparkSession, Source], DataFrame]) -> DataFrame:
        return run.warehouse.save(f"worklists/{query.__name__}", query(spark, tables))

    queries = [
        unpaid_sales,
        payment_amount_mismatches,
        payment_status_totals,
        low_stock_products,
    ]
    refresh = partial(inventory_stale_refresh, spark, tables, run, now=now)
    unpaid, mismatches, statuses, *_ = run_concurrently(
        spark, [*[partial(write_list, query) for query in queries], refresh]
    )

    inventory = tables["ops_inventory"]
    in_stock = inventory.filter("stock_quantity <> 0")
    counted = {
        **{f"rows_{name}": rows for name, rows in tables.items()},
        "products_no_stock": tables["ops_products"].join(
            in_stock, "product_id", "anti"
        ),
        "products_below_threshold": inventory.filter(needs_reordering()),
        "sales_no_payment": unpaid,
        "amount_inconsistencies": mismatches,
    }
    by_status = [
        F.sum(F.when(has_status(status), F.col("payment_count"))).alias(
            f"{status}_payments"
        )
        for status in ("failed", "pending")
    ]
    figures = combine_metrics(
        count_table_rows(counted), statuses.agg(*by_status)
    ).fillna(0)
    alert = F.col("metric").isin(ALERTING_METRICS) & (F.col("value") > 0)
    report = figures.unpivot([], None, "metric", "value").withColumn("alert", alert)
    return run.report("source_quality", report)


def source_kpi_report(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Check the source, then report its sizes, revenue, best seller and favourite way to pay."""
    run = run or Run.start(spark)
    tables = read_tables(spark, source, schemas.CORE_SOURCE)
    source_consistency_checks(spark, tables, run)
    sizes = {
        "category_count": tables["ops_categories"],
        "product_count": tables["ops_products"],
        "client_count": tables["ops_clients"],
        "sales_count": tables["ops_sales"],
        "inventory_count": tables["ops_inventory"],
        "payment_count": tables["ops_payments"],
    }
    buyers = aggregate_sales(tables["ops_sales"], "client_id").agg(
        total("revenue").alias("revenue"), F.count("*").alias("active_clients")
    )
    best_seller = (
        aggregate_sales(tables["ops_sales"], "product_id")
        .join(tables["ops_products"], "product_id")
        .select("product_id", "name", "total_quantity")
        .orderBy(F.desc("total_quantity"), "product_id")
        .limit(1)
        .toDF("top_product_id", "top_product_name", "top_product_quantity")
    )
    favourite_method = (
        tables["ops_payments"]
        .groupBy(normalized("method").alias("top_method"))
        .agg(F.count("*").alias("top_method_count"))
        .orderBy(F.desc("top_method_count"), "top_method")
        .limit(1)
    )
    report = (
        combine_metrics(count_table_rows(sizes), buyers, best_seller, favourite_method)
        .fillna(NOT_AVAILABLE, ["top_product_name", "top_method"])
        .fillna(0, ["top_product_quantity", "top_method_count"])
    )
    return run.report("source_kpis", report)
