"""Sales reports by product, category and price tier, plus low-stock products."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.functions.dates import day_part, month_start
from tillhouse.functions.money import percent, price_tier, total
from tillhouse.functions.text import normalized
from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.joins import as_of_join, join_lookups
from tillhouse.plans.raw_rows import get_latest_daily_prices
from tillhouse.plans.reports.regions import normalize_region_labels
from tillhouse.plans.reports.totals import MEASURES, roll_up_totals, aggregate_sales
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import Source, read_table

UNKNOWN_PRICE_TIER = "Unknown"


def needs_reordering() -> Column:
    """Return a predicate for inventory rows at or below their reorder threshold."""
    return F.col("stock_quantity") <= F.col("reorder_threshold")


def _read_products(spark: SparkSession, source: Source) -> DataFrame:
    products = read_table(spark, source, "ops_products")
    return products.select(
        "product_id", normalized("name").alias("product_name"), "category_id"
    )


def _read_categories(spark: SparkSession, source: Source) -> DataFrame:
    categories = read_table(spark, source, "ops_categories")
    return categories.select("category_id", normalized("name").alias("category_name"))


def low_stock_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return the products that need reordering."""
    low_stock = read_table(spark, source, "ops_inventory").filter(needs_reordering())
    return low_stock.join(
        read_table(spark, source, "ops_products"), "product_id"
    ).select(
        "product_id",
        F.col("name").alias("product_name"),
        "stock_quantity",
        "reorder_threshold",
    )


def product_sales_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by product, including each product's category."""
    products = join_lookups(
        _read_products(spark, source), {"category_id": _read_categories(spark, source)}
    )
    totals = aggregate_sales(read_table(spark, source, "ops_sales"), "product_id")
    return totals.join(products, "product_id").select(
        "product_id", "product_name", "category_name", *MEASURES
    )


def top_products_by_quantity(
    spark: SparkSession, source: Source, *, count: int = 5
) -> DataFrame:
    """The best-selling product names by quantity. Products of the same name count together."""
    totals = aggregate_sales(read_table(spark, source, "ops_sales"), "product_id")
    by_name = roll_up_totals(
        totals.join(_read_products(spark, source), "product_id"), "product_name"
    )
    sort_cols = [F.desc("total_quantity"), "product_name"]
    position = F.row_number().over(Window.orderBy(*sort_cols))
    top_products = by_name.orderBy(*sort_cols).limit(count)
    return top_products.select(
        position.alias("position"), "product_name", "total_quantity"
    )


def day_part_product_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Count sales by day part and product name."""
    sales = read_table(spark, source, "ops_sales")
    totals = aggregate_sales(
        sales, "product_id", day_part("sale_date_time").alias("day_part")
    )
    keys = ["day_part", "product_name"]
    by_name = roll_up_totals(
        totals.join(_read_products(spark, source), "product_id"), *keys
    )
    return by_name.select(*keys, "sales_count")


def region_product_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by region and product."""
    regions = normalize_region_labels(read_table(spark, source, "ops_regions"))
    totals = aggregate_sales(
        read_table(spark, source, "ops_sales"), "region_id", "product_id"
    )
    return (
        join_lookups(totals, {"region_id": regions}, "inner", row_id="product_id")
        .join(_read_products(spark, source), "product_id")
        .select("region_id", "product_id", "region_name", "product_name", *MEASURES)
    )


def region_top_products(
    spark: SparkSession, source: Source, *, count: int = 3
) -> DataFrame:
    """Return each region's top products by revenue from known clients, with their revenue share."""
    regions = normalize_region_labels(read_table(spark, source, "ops_regions"))
    lookups = {
        "region_id": regions.select("region_id"),
        "client_id": read_table(spark, source, "ops_clients").select("client_id"),
    }
    sales = read_table(spark, source, "ops_sales").drop("sale_id", "sale_date_time")
    totals = aggregate_sales(
        join_lookups(sales, lookups, "semi"), "region_id", "product_id"
    )
    totals = staged(totals.join(_read_products(spark, source), "product_id"))
    region_totals = totals.groupBy("region_id").agg(
        F.sum("revenue").alias("region_revenue")
    )
    return (
        top_n_per_key(totals, ["region_id"], [F.desc("revenue"), "product_id"], count)
        .join(region_totals, "region_id")
        .join(regions, "region_id")
        .join(_read_categories(spark, source), "category_id", "left")
        .select(
            "region_id",
            "position",
            "region_name",
            "product_id",
            "product_name",
            "category_name",
            *MEASURES,
            F.col("mean_basket").alias("mean_amount"),
            percent("revenue", "region_revenue").alias("region_pct"),
        )
    )


def category_year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each category's monthly revenue with the same month of the prior year."""
    sales = read_table(spark, source, "ops_sales")
    totals = aggregate_sales(
        sales, "product_id", month_start("sale_date_time").alias("month")
    )
    monthly = roll_up_totals(
        totals.join(_read_products(spark, source), "product_id"), "category_id", "month"
    )
    yoy_window = Window.partitionBy("category_id", F.month("month")).orderBy(
        F.year("month")
    )
    prior_year = F.max("revenue").over(yoy_window.rangeBetween(-1, -1))
    return monthly.join(_read_categories(spark, source), "category_id", "left").select(
        "category_id",
        "month",
        "category_name",
        "revenue",
        prior_year.alias("revenue_year_before"),
        F.when(
            prior_year > 0, percent(F.col("revenue") - prior_year, prior_year)
        ).alias("growth_pct"),
    )


def sales_by_price_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly sales by price tier, using each product's list price as of the sale date."""
    sales = read_table(spark, source, "ops_sales")
    daily = aggregate_sales(
        sales, "product_id", F.to_date("sale_date_time").alias("day")
    )
    prices = get_latest_daily_prices(read_table(spark, source, "raw_products"))
    price_changes = prices.withColumnRenamed("load_date", "day")
    priced_sales = as_of_join(daily, price_changes, "product_id", "day", "price")
    tier = F.coalesce(price_tier("price"), F.lit(UNKNOWN_PRICE_TIER))
    list_value = F.sum(F.col("total_quantity") * F.col("price")).cast(
        DecimalType(31, 2)
    )
    return priced_sales.groupBy(
        month_start("day").alias("month"), tier.alias("price_tier")
    ).agg(
        F.sum("sales_count").alias("sales_count"),
        F.sum("total_quantity").alias("total_quantity"),
        total("revenue").alias("revenue"),
        list_value.alias("list_value"),
    )
