"""Build a star schema from the raw layer: load dimensions, load facts, then validate."""

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import defaults, schemas
from tillhouse.functions.dates import clock_text, split_date_time_key
from tillhouse.operators.figures import union_tables
from tillhouse.operators.joins import join_lookups
from tillhouse.plans.loads.dimensions import load_dimensions
from tillhouse.plans.loads.fact_merge import (
    has_completed_merge,
    merge_facts,
    record_first_payments,
)
from tillhouse.plans.loads.facts import load_facts, screened_by_sale
from tillhouse.plans.loads.models import MODELS, OLAP, STAR, StarModel
from tillhouse.plans.quality.stars import stored_star_validation
from tillhouse.plans.raw_rows import landed_before, landed_since
from tillhouse.plans.reports.regions import region_sales_report
from tillhouse.run import Run
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Source, read_tables
from tillhouse.sources.warehouse import Warehouse

LANDING_TABLES = ["raw_sales", "raw_clients", "raw_products"]
INPUT_TABLES = [
    *LANDING_TABLES,
    "ops_categories",
    "ops_regions",
    "ops_payments",
    "ops_inventory",
]
DIMENSION_BY_ID = {
    "client_id": "dim_customer",
    "product_id": "dim_product",
    "region_id": "dim_region",
}

_SNAPSHOT_COLUMNS = {
    "earlier_key": "sale_key",
    "earlier_amount": "total_amount",
    "earlier_method": "method",
}


def load_star(
    warehouse: Warehouse, model: StarModel, tables: Mapping[str, DataFrame]
) -> None:
    """Insert missing dimension members, then missing facts. Idempotent, even after an interruption."""
    load_dimensions(warehouse, model, tables)
    load_facts(warehouse, model, tables["raw_sales"], tables["ops_payments"])


def merge_into_stars(run: Run, tables: Mapping[str, DataFrame]) -> None:
    """Merge new data and corrections into both star schemas, then validate them."""
    warehouse, models = run.warehouse, MODELS.values()
    dimension_tasks = [
        partial(load_dimensions, warehouse, model, tables) for model in models
    ]
    payments_task = partial(record_first_payments, warehouse, tables["ops_payments"])
    first_payments, *_ = run_concurrently(run.spark, [payments_task, *dimension_tasks])

    def merge_and_validate(model: StarModel, screened_sales: DataFrame) -> None:
        merge_facts(warehouse, model, screened_sales, first_payments)
        stored_star_validation(run, layer=model.layer)

    with screened_by_sale(warehouse, models, tables["raw_sales"]) as sales:
        run_concurrently(
            run.spark,
            [
                partial(merge_and_validate, model, sales[model.layer])
                for model in models
            ],
        )


def join_dimension_attributes(
    warehouse: Warehouse,
    model: StarModel,
    facts: DataFrame | None = None,
    *,
    optional: bool = False,
    **attributes: list[str],
) -> DataFrame:
    """Join the requested dimension attributes to the stored facts, e.g. ``dim_product=["price"]``.

    Pass ``facts`` to reuse a DataFrame that has already been read.
    """
    dimensions = {}
    for name, columns in attributes.items():
        join_key = model.schemas[name].names[0]
        dimensions[join_key] = warehouse.read(f"{model.layer}/{name}").select(
            join_key, *columns
        )
    if facts is None:
        facts = warehouse.read(f"{model.layer}/fact_sales")
    return join_lookups(facts, dimensions, row_id="sale_id", optional=optional)


def star_as_source(
    warehouse: Warehouse,
    model: StarModel,
    id_columns: Collection[str] = tuple(DIMENSION_BY_ID),
) -> dict[str, DataFrame]:
    """Expose a stored star schema as operational tables so the sales reports can run on it.

    A report only joins the dimensions whose ids it uses. Listing these in ``id_columns`` also
    skips hot-key detection for the other dimensions, whose ids are then null.
    """
    tables = warehouse.read_layer(model.layer)
    facts = join_dimension_attributes(
        warehouse,
        model,
        optional=True,
        **{DIMENSION_BY_ID[id_]: [id_] for id_ in id_columns},
    )
    for unused_column in DIMENSION_BY_ID.keys() - set(id_columns):
        facts = facts.withColumn(unused_column, F.lit(None).cast(schemas.BIGINT))
    # Names were concatenated with a single space, so splitting on any single space round-trips.
    name_parts = F.split("full_name", "(?<! ) (?! )", 2)
    clients = tables["dim_customer"].withColumns(
        {
            "first_name": F.get(name_parts, 0),
            "last_name": F.get(name_parts, 1),
            "created_at": F.col("signup_date").cast(schemas.TIMESTAMP),
        }
    )
    # Products store the category name as of their load, so the newest product has the latest name.
    categories = (
        tables["dim_product"]
        .dropna(subset=["category_id", "category_name"])
        .groupBy("category_id")
        .agg(F.max_by("category_name", "product_key").alias("name"))
    )
    return {
        "ops_sales": facts.withColumn("sale_date_time", _sold_at(model)),
        "ops_clients": clients,
        "ops_products": tables["dim_product"].withColumnRenamed("product_name", "name"),
        "ops_categories": categories,
        "ops_regions": tables["dim_region"].withColumn("created_at", F.lit(None)),
    }


def star_warehouse_load(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Load and validate the integer-keyed star schema, and return facts with dimension attributes."""
    run = run or Run.start(spark)
    load_star(run.warehouse, STAR, read_tables(spark, source, INPUT_TABLES))
    stored_star_validation(run, layer=STAR.layer)
    facts = join_dimension_attributes(
        run.warehouse,
        STAR,
        dim_customer=["client_id", "full_name"],
        dim_product=["product_id", "product_name", "category_name"],
        dim_payment_method=["method"],
        dim_region=["region_name"],
    )
    return facts.select(
        "sale_id",
        "sale_key",
        "date_key",
        "time_key",
        "client_id",
        "full_name",
        "product_id",
        "product_name",
        "category_name",
        "quantity",
        "total_amount",
        F.col("method").alias("payment_method"),
        "region_name",
    )


def olap_warehouse_load(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Truncate, reload and validate the OLAP star schema, and return facts with dimension attributes.

    Incomplete clients and products are quarantined along with their sales. Unpaid sales are loaded.
    """
    run = run or Run.start(spark)
    tables = read_tables(spark, source, INPUT_TABLES)
    OLAP.empty(run.warehouse)
    load_star(run.warehouse, OLAP, tables)
    stored_star_validation(run, layer=OLAP.layer)
    facts = join_dimension_attributes(
        run.warehouse,
        OLAP,
        dim_date=["day_of_week"],
        dim_customer=["client_id", "signup_date"],
        dim_product=["product_id", "price"],
        dim_payment_method=["method"],
        dim_region=["region_code"],
    )
    return facts.select(
        "sale_id",
        "sale_key",
        "date_key",
        "time_key",
        "day_of_week",
        "client_id",
        "signup_date",
        "product_id",
        "price",
        "quantity",
        "total_amount",
        F.col("method").alias("payment_method"),
        "region_code",
    )


def star_incremental_load(
    spark: SparkSession,
    source: Source,
    run: Run | None = None,
    *,
    first_load: date = defaults.YEAR_START,
) -> DataFrame:
    """Incrementally load new dimension members and sales. Existing facts are never updated.

    An empty star schema is first seeded with the rows that landed before ``first_load``. Returns each
    fact with ``loaded_in_run``: 1 if it existed before the incremental load, otherwise 2.
    """
    warehouse = (run or Run.start(spark)).warehouse
    tables = read_tables(spark, source, INPUT_TABLES)
    if warehouse.table("star/fact_sales").is_empty():
        initial_batch = {
            name: landed_before(tables[name], first_load) for name in LANDING_TABLES
        }
        load_star(warehouse, STAR, tables | initial_batch)
    previous_max_key = warehouse.table("star/fact_sales").highest_key("sale_key")
    load_star(warehouse, STAR, tables)
    facts = join_dimension_attributes(
        warehouse, STAR, dim_customer=["client_id"], dim_product=["product_id"]
    )
    return facts.select(
        "sale_id",
        "client_id",
        "product_id",
        "date_key",
        "quantity",
        "total_amount",
        F.when(F.col("sale_key") <= previous_max_key, 1)
        .otherwise(2)
        .alias("loaded_in_run"),
        "sale_key",
    )


def warehouse_corrections_upsert(
    spark: SparkSession,
    source: Source,
    run: Run | None = None,
    *,
    since: date = defaults.YEAR_START,
) -> DataFrame:
    """Merge sales, corrections and payments received on or after ``since`` into both star schemas.

    On the initial run, earlier data is merged first. Returns the facts of each model with their
    previous key, amount and payment method.
    """
    run = run or Run.start(spark)
    tables = read_tables(spark, source, INPUT_TABLES)
    payments = tables["ops_payments"]
    paid_before_cutoff = F.to_date("payment_date") < since
    if not all(has_completed_merge(run.warehouse, model) for model in MODELS.values()):
        initial_batch = {
            name: landed_before(tables[name], since) for name in LANDING_TABLES
        }
        merge_into_stars(
            run,
            tables
            | initial_batch
            | {"ops_payments": payments.filter(paid_before_cutoff)},
        )
    snapshots = {
        layer: _snapshot_facts(run.warehouse, model) for layer, model in MODELS.items()
    }
    incremental_batch = {
        name: landed_since(tables[name], since) for name in LANDING_TABLES
    }
    merge_into_stars(
        run,
        tables
        | incremental_batch
        | {"ops_payments": payments.filter(~paid_before_cutoff)},
    )
    return union_tables(
        _join_snapshot(run.warehouse, model, *snapshots[layer])
        for layer, model in MODELS.items()
    )


def _snapshot_facts(warehouse: Warehouse, model: StarModel) -> tuple[int, DataFrame]:
    version, _ = model.table(warehouse, "fact_sales").changes_since(None)
    facts = join_dimension_attributes(warehouse, model, dim_payment_method=["method"])
    return version, facts.select("sale_id", *_SNAPSHOT_COLUMNS.values()).toDF(
        "sale_id", *_SNAPSHOT_COLUMNS
    )


def _join_snapshot(
    warehouse: Warehouse, model: StarModel, version: int, snapshot: DataFrame
) -> DataFrame:
    """Return the current facts alongside their previous values from a snapshot.

    Facts not written since ``version`` reuse their current values, and facts above the snapshot's
    maximum sale id have no previous values. Only the remaining facts are joined to the snapshot.
    """
    unchanged_facts, written_facts = model.table(warehouse, "fact_sales").read_since(
        version
    )
    (max_sale_id,) = snapshot.agg(F.max("sale_id")).first()
    in_snapshot_range = F.coalesce(F.col("sale_id") <= max_sale_id, F.lit(False))
    fact_subsets = [
        unchanged_facts.withColumn("is_untouched", F.lit(True)),
        written_facts.filter(in_snapshot_range).join(snapshot, "sale_id", "left"),
        written_facts.filter(~in_snapshot_range),
    ]
    facts = join_dimension_attributes(
        warehouse,
        model,
        union_tables(fact_subsets),
        dim_customer=["client_id"],
        dim_product=["product_id"],
        dim_payment_method=["method"],
        dim_region=["region_id"],
    )
    return facts.select(
        F.lit(model.layer).alias("model"),
        "sale_id",
        F.to_date(_sold_at(model)).alias("sale_date"),
        clock_text(_sold_at(model)).alias("sale_time"),
        "client_id",
        "product_id",
        "quantity",
        "total_amount",
        F.col("method").alias("payment_method"),
        "region_id",
        "sale_key",
        *[
            F.expr(f"if(is_untouched, {current}, {previous}) AS {previous}")
            for previous, current in _SNAPSHOT_COLUMNS.items()
        ],
    )


def _sold_at(model: StarModel) -> Column:
    if model is STAR:
        return F.make_timestamp_ntz(
            *split_date_time_key("date_key"), *split_date_time_key("time_key")
        )
    return F.concat_ws(" ", "date_key", "time_key").try_cast(schemas.TIMESTAMP)


def star_region_sales(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Incrementally load the star schema from the raw layer, then query it for sales by region."""
    run = run or Run.start(spark)
    load_star(run.warehouse, STAR, read_tables(spark, source, INPUT_TABLES))
    return region_sales_report(
        spark, star_as_source(run.warehouse, STAR, ["region_id"]), run
    )
