"""SCD Type 2 history for product prices and for customer names and emails."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import defaults, schemas
from tillhouse.functions.money import price_tier
from tillhouse.functions.text import full_name, normalized
from tillhouse.operators.columns import parse_valid_rows
from tillhouse.operators.dedup import first_per_key, last_per_key
from tillhouse.operators.history import apply_scd2_changes, versions
from tillhouse.operators.keys import assign_surrogate_keys
from tillhouse.plans.raw_rows import get_latest_daily_prices, parse_landed_prices
from tillhouse.run import Run
from tillhouse.sources.tables import Source, read_table
from tillhouse.sources.warehouse import Warehouse

PRICE_HISTORY_TABLE = "history/product_price"


def update_price_history(
    warehouse: Warehouse, prices: DataFrame, effective_date: date
) -> DataFrame:
    """Merge a daily snapshot of one price per product into the history table and return the history.

    A price change expires the current version and inserts a new one in the same write.
    """
    table = warehouse.create(PRICE_HISTORY_TABLE, schemas.PRICE_HISTORY)
    history = table.read()
    snapshot = prices.select(
        "product_id", "price", price_tier("price").alias("price_tier")
    )
    updated_history = apply_scd2_changes(
        history, snapshot, "product_id", effective_date
    )
    max_key = table.highest_key("price_key")
    table.replace(
        assign_surrogate_keys(
            updated_history, "price_key", ["product_id", "start_date"], max_key
        )
    )
    return table.read()


def price_history_merge(
    spark: SparkSession,
    source: Source,
    run: Run | None = None,
    *,
    first_day: date = defaults.FIRST_LOAD_DATE,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Apply today's prices to the price history.

    An empty history is first seeded with each product's earliest ingested price, as of ``first_day``.
    """
    warehouse = (run or Run.start(spark)).warehouse
    if warehouse.table(PRICE_HISTORY_TABLE).is_empty():
        prices = parse_landed_prices(read_table(spark, source, "raw_products"))
        update_price_history(
            warehouse, first_per_key(prices, ["product_id"], ["row_no"]), first_day
        )
    return update_price_history(
        warehouse, read_table(spark, source, "ops_products"), today
    )


def price_history_rebuild(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Rebuild every product's full price history from its raw records."""
    warehouse = (run or Run.start(spark)).warehouse
    prices = get_latest_daily_prices(read_table(spark, source, "raw_products"))
    history = versions(prices, "product_id", "load_date", ["price"]).select(
        "product_id",
        "start_date",
        "end_date",
        "current_flag",
        "price",
        price_tier("price").alias("price_tier"),
    )
    return warehouse.save("history/landed_price", history)


def customer_history_rebuild(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Rebuild each customer's name and email history, ignoring formatting-only changes."""
    warehouse = (run or Run.start(spark)).warehouse
    clients = read_table(spark, source, "raw_clients").select(
        "row_no",
        "load_date",
        "client_id",
        full_name("first_name", "last_name").alias("full_name"),
        normalized("email").alias("email"),
    )
    daily_snapshots = last_per_key(
        parse_valid_rows(clients, schemas.CLIENTS, ["client_id"]),
        ["client_id", "load_date"],
        ["row_no"],
    )
    history = versions(
        daily_snapshots, "client_id", "load_date", ["full_name", "email"]
    )
    return warehouse.save("history/customer", history)
