"""Cross-layer reconciliation checks that locate missing sales and data drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.errors import MissingTableError
from tillhouse.functions.money import TOTAL_TYPE, total, totals_match
from tillhouse.operators.columns import parse_columns
from tillhouse.operators.figures import union_tables
from tillhouse.plans.raw_rows import get_latest_valid_sales
from tillhouse.plans.reports.regions import with_region_labels
from tillhouse.plans.reports.totals import aggregate_sales
from tillhouse.run import Run
from tillhouse.sources.tables import Source, read_table

STAR_LAYERS = ["star", "olap"]


def warehouse_table_sizes(run: Run) -> DataFrame:
    """Return the row count and any sales revenue for each raw, star and OLAP table."""
    tables = {
        (layer, name): df
        for layer in ["raw", *STAR_LAYERS]
        for name, df in run.warehouse.read_layer(layer).items()
    }
    if not tables:
        raise MissingTableError(
            f"Nothing has been loaded into {run.warehouse.root.location}"
        )
    labeled_dfs, placeholder_rows = [], []
    for (layer, name), df in tables.items():
        label_exprs = [f"'{layer}' AS layer", f"'{name}' AS table_name"]
        amount_cols = ["total_amount"] if "total_amount" in df.columns else []
        labeled_dfs.append(
            parse_columns(
                df.selectExpr(*label_exprs, "1 AS size", *amount_cols), schemas.SALES
            )
        )
        placeholder_rows.append(
            f"('{layer}', '{name}', 0, {0 if amount_cols else 'NULL'})"
        )
    # Add a zero-count placeholder row per table so that empty tables still appear in the result.
    placeholder_sql = f"VALUES {', '.join(placeholder_rows)} AS blanks(layer, table_name, size, total_amount)"
    return (
        union_tables([run.spark.sql(placeholder_sql), *labeled_dfs])
        .groupBy("layer", "table_name")
        .agg(
            F.sum("size").alias("row_count"),
            F.sum("total_amount").cast(TOTAL_TYPE).alias("revenue"),
        )
    )


def region_totals_by_layer(run: Run) -> DataFrame:
    """Report sales count and revenue per region in the source, raw, star and OLAP layers."""
    warehouse = run.warehouse
    totals = {
        layer: aggregate_sales(
            parse_columns(warehouse.read(f"{layer}/ops_sales"), schemas.SALES),
            "region_id",
        )
        for layer in ("source", "raw")
    }
    for layer in STAR_LAYERS:
        totals_by_key = aggregate_sales(
            warehouse.read(f"{layer}/fact_sales"), "region_key"
        )
        totals[layer] = totals_by_key.join(
            warehouse.read(f"{layer}/dim_region"), "region_key", "left"
        )
    report = union_tables(
        df.select(F.lit(layer).alias("layer"), "region_id", "sales_count", "revenue")
        for layer, df in totals.items()
    )
    return run.report("region_totals_by_layer", report)


def layer_revenue_check(run: Run) -> DataFrame:
    """Check that revenue per known region in both star schemas matches the source layer.

    Facts are joined to the region dimension, so a missing or swapped region key fails the check.
    """
    warehouse = run.warehouse

    def get_revenue_by_region(
        layer: str, sales_table: str, regions_table: str, join_key: str
    ) -> DataFrame:
        totals = aggregate_sales(warehouse.read(f"{layer}/{sales_table}"), join_key)
        joined = totals.join(warehouse.read(f"{layer}/{regions_table}"), join_key)
        return joined.select("region_id", F.col("revenue").alias(f"{layer}_revenue"))

    revenues = union_tables(
        [
            get_revenue_by_region("source", "ops_sales", "ops_regions", "region_id"),
            *[
                get_revenue_by_region(layer, "fact_sales", "dim_region", "region_key")
                for layer in STAR_LAYERS
            ],
        ]
    )
    sum_exprs = [total(name).alias(name) for name in revenues.columns[1:]]
    match_conditions = [
        totals_match("source_revenue", f"{layer}_revenue") for layer in STAR_LAYERS
    ]
    region_totals = (
        revenues.groupBy("region_id")
        .agg(*sum_exprs)
        .withColumn("agrees", F.least(*match_conditions))
    )
    report = region_totals.agg(
        *sum_exprs, (F.count_if(~F.col("agrees")) == 0).alias("consistent")
    )
    return run.report("layer_revenue", report, failed=~F.col("consistent"))


def cross_layer_reconciliation(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Reconcile source and landed sales counts and revenue by day and region to locate drift.

    Unknown regions are compared as one group. Grand totals are written to a separate report.
    """
    run = run or Run.start(spark)
    sales_by_layer = {
        "source": read_table(spark, source, "ops_sales"),
        "landed": get_latest_valid_sales(read_table(spark, source, "raw_sales")),
    }
    daily_totals = union_tables(
        sales.groupBy(F.to_date("sale_date_time").alias("sale_date"), "region_id").agg(
            F.count("*").alias(f"{layer}_count"),
            F.sum("total_amount").alias(f"{layer}_revenue"),
        )
        for layer, sales in sales_by_layer.items()
    )
    daily_totals = with_region_labels(
        daily_totals, read_table(spark, source, "ops_regions")
    )
    report = run.report(
        "landing_drift", _compare_totals(daily_totals, "sale_date", "region_id")
    )
    run.report("landing_drift_total", _compare_totals(report))
    return report


def _compare_totals(totals: DataFrame, *keys: str) -> DataFrame:
    source_revenue = total("source_revenue")
    landed_revenue = total("landed_revenue")
    return totals.groupBy(*keys).agg(
        F.coalesce(F.sum("source_count"), F.lit(0)).alias("source_count"),
        source_revenue.alias("source_revenue"),
        F.coalesce(F.sum("landed_count"), F.lit(0)).alias("landed_count"),
        landed_revenue.alias("landed_revenue"),
        (source_revenue - landed_revenue).cast(TOTAL_TYPE).alias("difference"),
        totals_match(source_revenue, landed_revenue).alias("consistent"),
    )


def sales_change_capture(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Compute the inserts, updates and deletes needed to sync landed sales with the source.

    The saved change set also includes the full new values of each sale.
    """
    warehouse = (run or Run.start(spark)).warehouse
    compare_cols = [name for name in schemas.SALES.names if name != "sale_id"]
    old = get_latest_valid_sales(read_table(spark, source, "raw_sales")).alias("old")
    new = read_table(spark, source, "ops_sales").alias("new")
    changed_cols = F.concat_ws(
        ",",
        *[
            F.when(F.expr(f"old.{name} IS DISTINCT FROM new.{name}"), name)
            for name in compare_cols
        ],
    )
    change_type = (
        F.when(F.isnull("old.sale_id"), "insert")
        .when(F.isnull("new.sale_id"), "delete")
        .otherwise("update")
    )
    changes = (
        old.join(new, F.expr("old.sale_id = new.sale_id"), "full")
        .filter(changed_cols != "")
        .select(
            F.coalesce("new.sale_id", "old.sale_id").alias("sale_id"),
            change_type.alias("change"),
            F.when(change_type == "update", changed_cols).alias("changed_columns"),
            F.col("old.total_amount").alias("old_amount"),
            *[f"new.{name}" for name in compare_cols],
        )
    )
    saved_changes = warehouse.save("worklists/sales_changes", changes)
    return saved_changes.withColumn("new_amount", F.col("total_amount")).drop(
        *compare_cols
    )


def star_vs_olap_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Compare sales by region name between the archived star schema and its OLAP copy.

    The copy drops exact duplicates and facts with a null ``sale_id``, so both sides can be
    computed from the same aggregation.
    """
    facts = read_table(spark, source, "archive_facts")
    has_sale_id = F.isnotnull("sale_id")
    region_totals = (
        facts.groupBy(*facts.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(F.col("region_key").alias("region_id"))
        .agg(
            F.sum("copies").alias("star_count"),
            F.count_if(has_sale_id).alias("olap_count"),
            F.sum(F.col("total_amount") * F.col("copies")).alias("star_revenue"),
            F.sum(F.when(has_sale_id, F.col("total_amount"))).alias("olap_revenue"),
        )
    )
    return (
        with_region_labels(region_totals, read_table(spark, source, "ops_regions"))
        .groupBy("region_name")
        .agg(
            *[F.sum(f"{layer}_count").alias(f"{layer}_count") for layer in STAR_LAYERS],
            *[
                total(f"{layer}_revenue").alias(f"{layer}_revenue")
                for layer in STAR_LAYERS
            ],
        )
    )
