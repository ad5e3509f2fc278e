"""Load promotions and price history into the star schema, linked to products by surrogate key."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.money import price_tier
from tillhouse.functions.text import normalized
from tillhouse.operators.history import versions
from tillhouse.operators.joins import as_of_join, join_lookups
from tillhouse.operators.keys import assign_surrogate_keys
from tillhouse.operators.merge import upsert
from tillhouse.plans.loads.dimensions import load_products
from tillhouse.plans.loads.models import STAR
from tillhouse.plans.raw_rows import get_latest_daily_prices
from tillhouse.run import Run
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import Source, read_tables
from tillhouse.sources.warehouse import Warehouse

PRODUCTS_TABLE = "star/dim_product"
PROMOTIONS_TABLE = "star/dim_promotion"
BRIDGE_TABLE = "star/bridge_product_promotion"
PRICES_TABLE = "star/dim_product_price"
REJECTED_LINKS_TABLE = "quarantine/product_promotions"


def promotion_bridge_load(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Load promotions, the product-promotion bridge and price history, preserving existing keys.

    Links to an unknown product or promotion are quarantined. Returns each link with the product's
    price as of the promotion's start date.
    """
    warehouse = (run or Run.start(spark)).warehouse
    table_names = ["promotions", "product_promotions", "raw_products", "ops_categories"]
    promotions, links, raw_products, categories = read_tables(
        spark, source, table_names
    ).values()
    products_task = partial(load_products, warehouse, STAR, raw_products, categories)
    run_concurrently(
        spark, [products_task, partial(_load_promotions, warehouse, promotions)]
    )
    prices_task = partial(_load_prices, warehouse, raw_products)
    run_concurrently(spark, [prices_task, partial(_load_bridge, warehouse, links)])
    return _read_links_with_prices(warehouse)


def _load_promotions(warehouse: Warehouse, promotions: DataFrame) -> None:
    table = warehouse.create(PROMOTIONS_TABLE, schemas.DIM_PROMOTION)
    members = promotions.withColumn("promotion_name", normalized("promotion_name"))
    upsert(table, members, ["promotion_id"], surrogate="promotion_key")


def _load_bridge(warehouse: Warehouse, links: DataFrame) -> None:
    key_lookups = {
        "product_id": _read_product_keys(warehouse),
        "promotion_id": warehouse.read(PROMOTIONS_TABLE).select(
            "promotion_id", "promotion_key"
        ),
    }
    rejection_reason = F.coalesce(
        F.when(F.isnull("product_key"), "unknown_product"),
        F.when(F.isnull("promotion_key"), "unknown_promotion"),
    )
    keyed_links = staged(
        join_lookups(links, key_lookups).withColumn("reason", rejection_reason)
    )
    valid_links = keyed_links.filter(F.isnull("reason")).select(*schemas.BRIDGE.names)
    upsert(
        warehouse.create(BRIDGE_TABLE, schemas.BRIDGE),
        valid_links,
        ["product_key", "promotion_key"],
    )
    rejected_links = keyed_links.filter(F.isnotnull("reason")).select(
        *links.columns, "reason"
    )
    warehouse.save(REJECTED_LINKS_TABLE, rejected_links)


def _load_prices(warehouse: Warehouse, raw_products: DataFrame) -> None:
    """Rebuild the price history from stored versions and raw rows, which may be a partial batch."""
    table = warehouse.create(PRICES_TABLE, schemas.DIM_PRICE)
    natural_key = ["product_key", "start_date"]
    existing = table.read()
    incoming = get_latest_daily_prices(raw_products).join(
        _read_product_keys(warehouse), "product_id"
    )
    incoming = incoming.selectExpr(
        "product_key", "load_date AS start_date", "price AS new_price"
    )
    merged = incoming.join(existing, natural_key, "full").withColumn(
        "price", F.nvl("new_price", "price")
    )
    history = (
        versions(merged, "product_key", "start_date", ["price"])
        .join(existing.select(*natural_key, "price_key"), natural_key, "left")
        .withColumn("price_tier", price_tier("price"))
    )
    table.replace(
        assign_surrogate_keys(
            history, "price_key", natural_key, table.highest_key("price_key")
        )
    )


def _read_links_with_prices(warehouse: Warehouse) -> DataFrame:
    dimensions = {
        "product_key": warehouse.read(PRODUCTS_TABLE).select(
            "product_key", "product_id", "product_name"
        ),
        "promotion_key": warehouse.read(PROMOTIONS_TABLE),
    }
    links = join_lookups(warehouse.read(BRIDGE_TABLE), dimensions)
    join_keys = ["product_key", "start_date"]
    prices = warehouse.read(PRICES_TABLE).withColumn(
        "version", F.struct("price", "price_tier")
    )
    effective_prices = as_of_join(
        links.select(*join_keys).distinct(), prices, *join_keys, "version"
    )
    return links.join(effective_prices, join_keys).select(
        "product_id",
        "promotion_id",
        "product_key",
        "promotion_key",
        "product_name",
        "promotion_name",
        "start_date",
        "end_date",
        "allocation_pct",
        "version.*",
    )


def _read_product_keys(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(PRODUCTS_TABLE).select("product_id", "product_key")
