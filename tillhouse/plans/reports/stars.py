"""Standard reports built from the stored fact and dimension tables of either star schema.

Facts are pre-aggregated by dimension key before joining to the dimension, to avoid join skew.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_part_of_hour, week_start
from tillhouse.operators.figures import union_tables
from tillhouse.operators.joins import join_lookups
from tillhouse.plans.loads.models import OLAP, STAR, StarModel
from tillhouse.plans.loads.stars import INPUT_TABLES, load_star
from tillhouse.plans.reports.totals import (
    MEASURES,
    quantity_overflows,
    roll_up_totals,
    aggregate_sales,
)
from tillhouse.run import Run
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import Source, read_tables


def star_business_reports(
    spark: SparkSession,
    source: Source,
    run: Run | None = None,
    *,
    best_sellers: int = 5,
) -> DataFrame:
    """Load the star schema and report sales by customer, product, weekday, month and day part.

    Each report is saved as ``reports/star_<name>``, along with the best-selling product names.
    """
    run = run or Run.start(spark)
    load_star(run.warehouse, STAR, read_tables(spark, source, INPUT_TABLES))
    customers, products, days, seconds = _aggregate_by_dimension(
        run, STAR, "dim_customer", "dim_product", "dim_date", "dim_time"
    )

    def build_report(totals: DataFrame, member: Column, **label_cols: str) -> DataFrame:
        labels = [F.col(column).alias(name) for name, column in label_cols.items()]
        return roll_up_totals(totals, member.cast("string").alias("member"), *labels)

    reports = {
        "customer": build_report(customers, F.col("client_id"), label="full_name"),
        "product": build_report(
            products,
            F.col("product_id"),
            label="product_name",
            category_name="category_name",
        ),
        "weekday": build_report(days, F.col("day_of_week_num"), label="day_of_week"),
        "month": build_report(days, _format_month(F.col("year"), F.col("month"))),
        "day_part": build_report(seconds, day_part_of_hour("hour")),
    }
    by_name = roll_up_totals(products, "product_name").select(
        "product_name", "total_quantity"
    )
    top_products = by_name.orderBy(F.desc("total_quantity"), "product_name").limit(
        best_sellers
    )
    saved_reports = _save_reports(run, STAR, reports, best_sellers=top_products)
    run.check(
        "star_reports", passed=saved_reports.filter(quantity_overflows()).isEmpty()
    )
    return saved_reports.select(
        "report", "member", "label", "category_name", *MEASURES, "mean_basket"
    )


def olap_trend_reports(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Load the OLAP star schema and report sales by hour, second, weekday, week, month and cohort.

    Each report is saved as ``reports/olap_<name>``, along with sales by day part and product name.
    """
    run = run or Run.start(spark)
    load_star(run.warehouse, OLAP, read_tables(spark, source, INPUT_TABLES))
    customers, days, seconds = _aggregate_by_dimension(
        run, OLAP, "dim_customer", "dim_date", "dim_time"
    )

    def build_report(
        totals: DataFrame, period: Column, **extra_aggs: Column
    ) -> DataFrame:
        period_totals = roll_up_totals(
            totals, period.cast("string").alias("period"), **extra_aggs
        )
        return period_totals.drop("total_quantity")

    # These unpartitioned windows run over only one row per month or second of the day.
    period_window = Window.orderBy("period")
    moving_avg = F.avg("sales_count").over(period_window.rowsBetween(-2, 2))
    months = build_report(days, _format_month(F.col("year"), F.col("month")))
    cohort = _format_month(F.year("signup_date"), F.month("signup_date"))
    reports = {
        "hour": build_report(seconds, F.format_string("%02d", "hour")),
        "weekday": build_report(days, F.col("day_of_week")),
        "week": build_report(days, week_start("date_key")),
        "cohort": build_report(customers, cohort, active_customers=F.count("*")),
        "month": months.withColumn(
            "previous_revenue", F.lag("revenue").over(period_window)
        ),
        "second": build_report(seconds, F.col("time_key")).withColumn(
            "moving_count", moving_avg
        ),
    }
    return _save_reports(
        run, OLAP, reports, day_part_products=_aggregate_day_part_products(run)
    )


def _aggregate_by_dimension(
    run: Run, model: StarModel, *dimensions: str
) -> list[DataFrame]:
    """Aggregate the fact table by each dimension, omitting members that have no facts."""
    tables = run.warehouse.read_layer(model.layer)

    def aggregate_facts(dimension: str) -> DataFrame:
        join_key = tables[dimension].columns[0]
        return staged(
            aggregate_sales(tables["fact_sales"], join_key).join(
                tables[dimension], join_key
            )
        )

    return run_concurrently(
        run.spark, [partial(aggregate_facts, name) for name in dimensions]
    )


def _aggregate_day_part_products(run: Run) -> DataFrame:
    tables = run.warehouse.read_layer(OLAP.layer)
    day_parts = tables["dim_time"].select(
        "time_key", day_part_of_hour("hour").alias("day_part")
    )
    facts = join_lookups(
        tables["fact_sales"], {"time_key": day_parts}, row_id="sale_id"
    )
    totals = aggregate_sales(facts, "day_part", "product_key").join(
        tables["dim_product"], "product_key"
    )
    keys = ["day_part", "product_name"]
    return roll_up_totals(totals, *keys).select(*keys, "sales_count")


def _save_reports(
    run: Run,
    model: StarModel,
    reports: Mapping[str, DataFrame],
    **extra_reports: DataFrame,
) -> DataFrame:
    """Save all reports concurrently and return the union of ``reports``, tagged by report name."""
    all_reports = {**reports, **extra_reports}
    writes = [
        partial(run.report, f"{model.layer}_{name}", all_reports[name])
        for name in all_reports
    ]
    return union_tables(
        df.select(F.lit(name).alias("report"), "*")
        for name, df in zip(reports, run_concurrently(run.spark, writes))
    )


def _format_month(year: Column, month: Column) -> Column:
    return F.format_string("%04d-%02d", year, month)
