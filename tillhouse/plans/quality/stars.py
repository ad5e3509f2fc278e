"""Star schema validation: row counts, orphan facts, constraints and business metrics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_from_key, is_valid_time_key
from tillhouse.functions.money import safe_ratio, total
from tillhouse.operators.constraints import Key, key_figures
from tillhouse.operators.figures import count_table_rows, combine_metrics
from tillhouse.operators.joins import join_lookups
from tillhouse.plans.loads import dimensions as members
from tillhouse.plans.loads.models import OLAP
from tillhouse.run import Run
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import Source, read_table, read_tables

# Dimension table names, keyed by metric prefix.
DIMENSIONS = {
    "date": "dim_date",
    "time": "dim_time",
    "customer": "dim_customer",
    "product": "dim_product",
    "method": "dim_payment_method",
    "region": "dim_region",
}

# A sale may be unpaid or have no region.
OPTIONAL_DIMENSIONS = {"method", "region"}


def compute_star_metrics(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row of star schema metrics; ``passed`` means non-empty with no orphan facts.

    A dimension's first column is its key. Each dimension produces ``<name>_rows`` and, if the fact
    table has that key, ``<name>_orphans``. Null keys are orphans unless the dimension is optional.
    """
    foreign_keys = {
        name: Key(facts, df.columns[0], df)
        for name, df in dimensions.items()
        if df.columns[0] in facts.columns
    }
    tables_to_count = {f"{name}_rows": df for name, df in dimensions.items()}
    mean_amount = safe_ratio(F.sum("total_amount"), F.count("total_amount"))
    fact_metrics = facts.agg(
        F.count("*").alias("fact_rows"),
        total("total_amount").alias("revenue"),
        F.coalesce(mean_amount, F.lit(0)).alias("mean_amount"),
        _format_key_range("date_key").alias("date_range"),
        _format_key_range("time_key").alias("time_range"),
    )
    orphan_counts = {
        name: F.col(f"{name}_orphans")
        + (0 if name in OPTIONAL_DIMENSIONS else F.col(f"{name}_nulls"))
        for name in foreign_keys
    }
    has_rows = F.greatest("fact_rows", *tables_to_count) > 0
    return combine_metrics(
        fact_metrics, count_table_rows(tables_to_count), key_figures(foreign_keys)
    ).select(
        *tables_to_count,
        *fact_metrics.columns,
        F.col("customer_distinct").alias("distinct_customers"),
        F.col("product_distinct").alias("distinct_products"),
        *[count.alias(f"{name}_orphans") for name, count in orphan_counts.items()],
        (has_rows & (sum(orphan_counts.values()) == 0)).alias("passed"),
    )


def _format_key_range(key: str) -> Column:
    return F.concat(F.min(key).cast("string"), F.lit(" - "), F.max(key).cast("string"))


def stored_star_validation(run: Run, *, layer: str = "star") -> DataFrame:
    """Validate a stored star schema, failing the run if it is empty or has orphan facts."""
    read = run.warehouse.read
    dimensions = {name: read(f"{layer}/{table}") for name, table in DIMENSIONS.items()}
    return _report_validation(
        run, layer, compute_star_metrics(read(f"{layer}/fact_sales"), dimensions)
    )


def _report_validation(run: Run, report_prefix: str, metrics: DataFrame) -> DataFrame:
    return run.report(f"{report_prefix}_validation", metrics, failed=~F.col("passed"))


def _source_as_dimension(key: str, df: DataFrame) -> DataFrame:
    """Select a source table's ID column as a dimension key, for facts keyed by source ID."""
    return df.select(F.col(df.columns[0]).alias(key))


def _build_archive_dimensions(
    spark: SparkSession, source: Source, facts: DataFrame
) -> dict:
    """Derive dimensions from source IDs and valid date keys, since the archive has none."""
    return {
        "date": facts.select("date_key").filter(date_from_key("date_key").isNotNull()),
        "customer": _source_as_dimension(
            "customer_key", read_table(spark, source, "ops_clients")
        ),
        "product": _source_as_dimension(
            "product_key", read_table(spark, source, "ops_products")
        ),
    }


def star_fact_validation(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Validate the archived facts: row counts, orphan keys, revenue and distinct customers."""
    facts = read_table(spark, source, "archive_facts")
    metrics = compute_star_metrics(
        facts, _build_archive_dimensions(spark, source, facts)
    ).select(
        "fact_rows",
        "customer_rows",
        "product_rows",
        "date_orphans",
        "customer_orphans",
        "product_orphans",
        "revenue",
        "mean_amount",
        "distinct_customers",
        "distinct_products",
        "passed",
    )
    return _report_validation(run or Run.start(spark), "archive", metrics)


def olap_warehouse_validation(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Validate an OLAP star schema built from the source, without touching the stored one."""
    table_names = [
        "ops_sales",
        "ops_clients",
        "ops_products",
        "ops_payments",
        "ops_inventory",
    ]
    tables = read_tables(spark, source, table_names)
    customers = _source_as_dimension("customer_key", tables["ops_clients"])
    products = _source_as_dimension("product_key", tables["ops_products"])
    sales = tables["ops_sales"].select(
        OLAP.date_key("sale_date_time").alias("date_key"),
        OLAP.time_key("sale_date_time").alias("time_key"),
        F.col("client_id").alias("customer_key"),
        F.col("product_id").alias("product_key"),
        "total_amount",
    )
    lookups = {"customer_key": customers, "product_key": products}
    timestamps = members.extract_timestamps(
        tables
        | {"raw_sales": tables["ops_sales"], "raw_clients": tables["ops_clients"]}
    )
    facts, calendar = run_concurrently(
        spark,
        [
            lambda: staged(join_lookups(sales, lookups, "semi")),
            lambda: staged(members.extract_calendar_values(timestamps)),
        ],
    )
    dimensions = {
        "date": members.build_date_dimension(OLAP, calendar),
        "time": members.build_time_dimension(OLAP, calendar),
        "customer": customers,
        "product": products,
        "method": members.build_payment_method_dimension(tables["ops_payments"]),
    }
    report = _report_validation(
        run or Run.start(spark), "olap_trial", compute_star_metrics(facts, dimensions)
    )
    return report.select(
        *[f"{name}_rows" for name in dimensions],
        "fact_rows",
        "revenue",
        "mean_amount",
        "distinct_customers",
        "distinct_products",
        "date_range",
        "time_range",
    )


def fact_constraint_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count the archived facts that violate each constraint of the OLAP fact table."""
    facts = read_table(spark, source, "archive_facts")
    parent_tables = [
        *_build_archive_dimensions(spark, source, facts).values(),
        facts.select("time_key").filter(is_valid_time_key("time_key")),
        _source_as_dimension("region_key", read_table(spark, source, "ops_regions")),
    ]
    required_cols = [name for name in facts.columns if name != "region_key"]
    unique_keys = {name: Key(facts, name) for name in ("sale_key", "sale_id")}
    foreign_keys = {
        df.columns[0]: Key(facts, df.columns[0], df) for df in parent_tables
    }
    null_counts = facts.agg(
        *[F.count_if(F.isnull(name)).alias(f"{name}_absent") for name in required_cols]
    )
    rules = {
        "not_null": (required_cols, "absent"),
        "unique": (unique_keys, "repeats"),
        "foreign_key": (foreign_keys, "orphans"),
    }
    violation_exprs = [
        f"struct('{rule}' AS rule, '{name}' AS column_name, {name}_{metric_suffix} AS violations)"
        for rule, (columns, metric_suffix) in rules.items()
        for name in columns
    ]
    metrics = combine_metrics(null_counts, key_figures(unique_keys | foreign_keys))
    return metrics.selectExpr(f"inline(array({', '.join(violation_exprs)}))")


def facts_without_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return archived facts with a null or unknown region key, and the cause, for backfilling."""
    regions = _source_as_dimension(
        "region_key", read_table(spark, source, "ops_regions")
    )
    facts = read_table(spark, source, "archive_facts").select(
        "sale_key", "sale_id", "date_key", "total_amount", "region_key"
    )
    cause = F.when(F.isnull("region_key"), "missing").otherwise("unknown")
    unmatched_facts = join_lookups(facts, {"region_key": regions}, "anti")
    return unmatched_facts.select(*facts.columns, cause.alias("cause"))
