"""Copy an integer-keyed star schema into the OLAP model, preserving surrogate keys."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.dates import clock_from_key, date_from_key
from tillhouse.operators.merge import append_missing
from tillhouse.plans.loads.models import OLAP, STAR
from tillhouse.plans.quality.stars import stored_star_validation
from tillhouse.run import Run
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Source, read_table
from tillhouse.sources.warehouse import Batch, by_id_range

# The OLAP copy of the archived facts predates regions, so it has no region_key column.
ARCHIVE_SCHEMA = schemas.with_columns(
    StructType(
        [field for field in schemas.OLAP["fact_sales"] if field.name != "region_key"]
    ),
    quantity=schemas.INT,
)


def with_native_keys(df: DataFrame) -> DataFrame:
    """Convert integer date and time keys, if present, to dates and time strings."""
    converters = {"date_key": date_from_key, "time_key": clock_from_key}
    return df.withColumns(
        {
            name: convert(name)
            for name, convert in converters.items()
            if name in df.columns
        }
    )


def deduplicate_facts(facts_df: DataFrame) -> DataFrame:
    """Drop exact duplicates and rows with a null ``sale_id`` from an unconstrained fact table."""
    return facts_df.filter(F.isnotnull("sale_id")).distinct()


def star_to_olap_copy(run: Run) -> DataFrame:
    """Sync the stored star schema to the OLAP layer and validate the result.

    Facts are copied incrementally: only partitions changed since the last copy are rewritten.
    """
    warehouse = run.warehouse

    def copy_dimension(name: str) -> None:
        df = warehouse.read(f"{STAR.layer}/{name}")
        OLAP.table(warehouse, name).replace(with_native_keys(df))

    *dimension_names, fact_name = OLAP.schemas
    run_concurrently(
        warehouse.spark, [partial(copy_dimension, name) for name in dimension_names]
    )
    source = warehouse.table(f"{STAR.layer}/{fact_name}")
    target = OLAP.table(warehouse, fact_name)
    last_copied_version = target.last_batch(STAR.layer)
    version, changed_partitions = source.changes_since(last_copied_version)
    partitions = None if last_copied_version is None else changed_partitions
    target.replace(
        with_native_keys(source.read(partitions)),
        partitions,
        Batch(STAR.layer, version),
    )
    return stored_star_validation(run, layer=OLAP.layer)


def star_to_olap_conform(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Idempotently append archived facts to their natively typed table and return that table.

    Invalid dates become null and invalid times become midnight. Columns not in the target schema
    are dropped.
    """
    warehouse = (run or Run.start(spark)).warehouse
    target = warehouse.create(
        "archive/fact_sales", ARCHIVE_SCHEMA, by_id_range("sale_id")
    )
    archived_df = read_table(spark, source, "archive_facts")
    append_missing(
        target, with_native_keys(deduplicate_facts(archived_df)), scope=archived_df
    )
    return target.read()
