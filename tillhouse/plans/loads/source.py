"""Load typed copies of the operational tables into the warehouse's ``source`` layer."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import defaults, schemas
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.figures import count_table_rows
from tillhouse.operators.joins import join_lookups
from tillhouse.operators.merge import insert_absent
from tillhouse.run import Run
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Source, read_table, read_tables
from tillhouse.sources.warehouse import Table, Warehouse, by_id_range

# Tables grouped in dependency order, each mapping its foreign keys to their parent tables.
LOAD_ORDER = [
    {"ops_categories": {}, "ops_clients": {}},
    {"ops_products": {"category_id": "ops_categories"}},
    {
        "ops_inventory": {"product_id": "ops_products"},
        "ops_sales": {"client_id": "ops_clients", "product_id": "ops_products"},
    },
    {"ops_payments": {"client_id": "ops_clients", "sale_id": "ops_sales"}},
]

STALE_AFTER = timedelta(days=1)


def get_or_create_source_table(warehouse: Warehouse, name: str) -> Table:
    """Return a typed source table, creating it if it does not exist."""
    schema = schemas.SOURCE[name]
    partition_by = (
        by_id_range(schema.names[0]) if name in ("ops_sales", "ops_payments") else None
    )
    return warehouse.create(f"source/{name}", schema, partition_by)


def source_tables_init(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Bulk-load the typed source tables in dependency order and return row counts per table.

    Orphan rows are skipped, along with any rows that reference them. Existing keys are also
    skipped, so the load is idempotent.
    """
    run = run or Run.start(spark)
    inputs = read_tables(spark, source, schemas.CORE_SOURCE)
    targets = {name: get_or_create_source_table(run.warehouse, name) for name in inputs}

    def load_table(name: str, foreign_keys: dict[str, str]) -> None:
        parent_keys = {
            key: targets[parent].read().select(key)
            for key, parent in foreign_keys.items()
        }
        df = inputs[name]
        insert_absent(
            targets[name],
            join_lookups(df, parent_keys, "semi"),
            df.columns[:1],
            scope=df,
        )

    for level in LOAD_ORDER:
        run_concurrently(
            spark,
            [
                partial(load_table, name, foreign_keys)
                for name, foreign_keys in level.items()
            ],
        )

    counts = count_table_rows(
        inputs | {f"loaded_{name}": targets[name].read() for name in inputs}
    )
    table_stats = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.col(name).alias("offered_rows"),
            F.col(f"loaded_{name}").alias("loaded_rows"),
        )
        for name in inputs
    ]
    skipped_count = F.col("offered_rows") - F.col("loaded_rows")
    return counts.select(F.inline(F.array(*table_stats))).withColumn(
        "skipped_rows", skipped_count
    )


def inventory_stale_refresh(
    spark: SparkSession,
    source: Source,
    run: Run | None = None,
    *,
    now: datetime = defaults.NIGHTLY_TIME,
) -> DataFrame:
    """Store the inventory with timestamps over a day old reset to ``now``, flagging those rows."""
    run = run or Run.start(spark)
    is_stale = F.col("updated_at") < timestamp_ntz_literal(now - STALE_AFTER)
    updated_at = F.when(is_stale, timestamp_ntz_literal(now)).otherwise(
        F.col("updated_at")
    )
    inventory = read_table(spark, source, "ops_inventory")
    refreshed = inventory.withColumns({"updated_at": updated_at, "refreshed": is_stale})
    get_or_create_source_table(run.warehouse, "ops_inventory").replace(refreshed)
    return refreshed
