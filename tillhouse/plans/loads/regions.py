"""Propagate region changes through every layer of a populated warehouse."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.text import normalized
from tillhouse.operators.columns import parse_valid_rows
from tillhouse.operators.joins import join_lookups, materialize_for_size_stats
from tillhouse.operators.keys import assign_surrogate_keys
from tillhouse.plans.loads.dimensions import (
    load_regions,
    read_region_keys,
    build_region_dimension,
)
from tillhouse.plans.loads.landing import land
from tillhouse.plans.loads.models import OLAP, STAR, StarModel
from tillhouse.plans.quality.layers import layer_revenue_check, region_totals_by_layer
from tillhouse.plans.reports.totals import aggregate_sales
from tillhouse.run import Run
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import Source, read_table
from tillhouse.sources.warehouse import Warehouse

DEFAULT_REGION_ID = 1

# Region id -> (official name, code) for the regions to rename.
OFFICIAL_NAMES = {
    1: ("ANALAMANGA", "ANA"),
    2: ("ALAOTRA MANGORO", "ALM"),
    3: ("BOENY", "BOE"),
}


def get_latest_sale_regions(raw_sales: DataFrame) -> DataFrame:
    """Return the latest parseable region id for each raw sale."""
    id_columns = ["sale_id", "region_id"]
    valid_rows = parse_valid_rows(
        raw_sales.select("row_no", *id_columns), schemas.SALES, id_columns
    )
    return valid_rows.groupBy("sale_id").agg(
        F.max_by("region_id", "row_no").alias("region_id")
    )


def roll_out_regions(
    run: Run,
    sale_regions: DataFrame,
    regions: DataFrame,
    default: int = DEFAULT_REGION_ID,
) -> DataFrame:
    """Backfill a region for every stored sale and propagate it to the raw layer and both star schemas.

    ``sale_regions`` has one ``region_id`` per ``sale_id``. Unmatched sales keep their current region
    or fall back to ``default``. Columns are added only if missing, so this is safe to rerun.
    Returns each sale with its region; ``defaulted`` is true for sales not in ``sale_regions``.
    """
    warehouse = run.warehouse
    sales_table = warehouse.table("source/ops_sales")
    sales_table.add_column("region_id", schemas.BIGINT)
    mapping = sale_regions.select("sale_id", F.col("region_id").alias("mapped"))
    region_id = F.coalesce("mapped", "region_id", F.lit(default))
    backfilled = staged(
        sales_table.read()
        .join(mapping, "sale_id", "left")
        .withColumn("region_id", region_id)
    )

    def overwrite_source_sales() -> None:
        sales_table.replace(
            sales_table.clustered(backfilled, sales_table.partitions_of(backfilled))
        )

    run_concurrently(
        warehouse.spark,
        [
            overwrite_source_sales,
            partial(warehouse.save, "source/ops_regions", regions),
            partial(
                land,
                warehouse,
                {"ops_sales": backfilled.drop("mapped"), "ops_regions": regions},
            ),
            *[
                partial(
                    _backfill_fact_region_keys, warehouse, model, backfilled, regions
                )
                for model in (STAR, OLAP)
            ],
        ],
    )
    region_totals_by_layer(run)
    assignments = backfilled.select(
        "sale_id", "total_amount", "region_id", F.isnull("mapped").alias("defaulted")
    )
    return join_lookups(
        assignments, {"region_id": build_region_dimension(regions)}, row_id="sale_id"
    ).select(*assignments.columns, "region_name", "region_code")


def _backfill_fact_region_keys(
    warehouse: Warehouse, model: StarModel, sales: DataFrame, regions: DataFrame
) -> None:
    load_regions(warehouse, model, regions)
    region_keys = read_region_keys(warehouse, model)
    keyed_sales = join_lookups(
        sales.select("sale_id", "region_id"),
        {"region_id": region_keys},
        row_id="sale_id",
    )
    fact_table = model.table(warehouse, "fact_sales")
    fact_table.add_column("region_key", schemas.BIGINT)
    existing_facts = fact_table.read()
    updated_facts = existing_facts.drop("region_key").join(
        keyed_sales, "sale_id", "left"
    )
    fact_table.replace(
        fact_table.clustered(updated_facts, fact_table.partitions_of(existing_facts))
    )


def region_column_rollout(
    spark: SparkSession, source: Source, run: Run, *, default: int = DEFAULT_REGION_ID
) -> DataFrame:
    """Backfill regions from raw sales into a warehouse that was loaded without them."""
    sale_regions = get_latest_sale_regions(read_table(spark, source, "raw_sales"))
    return roll_out_regions(
        run, sale_regions, read_table(spark, source, "ops_regions"), default
    )


def region_rename_reload(spark: SparkSession, source: Source, run: Run) -> DataFrame:
    """Apply the official names to the source regions throughout a populated warehouse."""
    return rename_regions(run, read_table(spark, source, "ops_regions"), OFFICIAL_NAMES)


def rename_regions(
    run: Run, regions: DataFrame, renames: Mapping[int, tuple[str, str]]
) -> DataFrame:
    """Update region names and codes in every layer, then reconcile revenue across layers.

    Both region dimensions are rebuilt with new surrogate keys, and the facts are remapped to them.
    Returns each region with its key in the ``star`` layer, and the sales count and revenue for that key.
    """
    warehouse = run.warehouse

    def apply_renames(column: str, index: int) -> Column:
        overrides = [
            F.when(F.col("region_id") == id_, values[index])
            for id_, values in renames.items()
        ]
        return normalized(F.coalesce(*overrides, F.col(column)))

    regions = regions.withColumns(
        {
            "region_name": apply_renames("region_name", 0),
            "region_code": apply_renames("region_code", 1),
        }
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.save, "source/ops_regions", regions),
            partial(land, warehouse, {"ops_regions": regions}),
            *[
                partial(_rebuild_dimension, warehouse, model, regions)
                for model in (STAR, OLAP)
            ],
        ],
    )
    layer_revenue_check(run)
    totals = aggregate_sales(warehouse.read("star/fact_sales"), "region_key")
    return (
        warehouse.read("star/dim_region")
        .join(totals, "region_key", "left")
        .select(
            "region_id",
            "region_name",
            "region_code",
            F.col("region_id").isin(list(renames)).alias("renamed"),
            "region_key",
            F.coalesce("sales_count", F.lit(0)).alias("sales_count"),
            F.coalesce("revenue", F.lit(0)).alias("revenue"),
        )
    )


def _rebuild_dimension(
    warehouse: Warehouse, model: StarModel, regions: DataFrame
) -> None:
    """Rekey the region dimension and its facts, deleting old rows last so foreign keys always resolve."""
    dim_table = model.table(warehouse, "dim_region")
    fact_table = model.table(warehouse, "fact_sales")
    old_rows = dim_table.read()
    max_key = dim_table.highest_key("region_key")
    new_rows = dim_table.append(
        assign_surrogate_keys(
            build_region_dimension(regions), "region_key", ["region_id"], max_key
        )
    )
    new_keys = new_rows.select("region_id", F.col("region_key").alias("new_key"))
    key_mapping = old_rows.join(new_keys, "region_id").select("region_key", "new_key")
    facts = join_lookups(
        fact_table.read(),
        {"region_key": materialize_for_size_stats(key_mapping)},
        row_id="sale_id",
    )
    fact_table.replace(facts.withColumn("region_key", F.col("new_key")))
    dim_table.replace(new_rows)
