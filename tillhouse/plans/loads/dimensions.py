"""Loads for the six dimensions. Each inserts new members and preserves existing keys."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.dates import (
    split_date_time_key,
    time_key,
    weekday_name,
    weekday_number,
)
from tillhouse.functions.parsing import first_parse_error
from tillhouse.functions.text import full_name, normalized, normalized_or_null
from tillhouse.operators.columns import (
    parse_columns,
    parse_valid_rows,
    filter_after_parsing,
)
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.figures import union_tables
from tillhouse.operators.joins import join_lookups, anti_join
from tillhouse.operators.merge import insert_absent, upsert
from tillhouse.plans.loads.models import STAR, StarModel
from tillhouse.plans.payments import files
from tillhouse.run import Run
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import cached
from tillhouse.sources.tables import Source, read_table, read_tables
from tillhouse.sources.warehouse import Warehouse

# Source columns that populate the date and time dimensions.
TIMESTAMP_COLUMNS = {
    "raw_sales": "sale_date_time",
    "raw_clients": "created_at",
    "ops_payments": "payment_date",
    "ops_inventory": "updated_at",
}


def extract_timestamps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all sale, sign-up, payment and inventory timestamps into a ``moment`` column."""
    schema = schemas.columns(moment=schemas.TIMESTAMP)
    return union_tables(
        parse_columns(tables[name].select(F.col(column).alias("moment")), schema)
        for name, column in TIMESTAMP_COLUMNS.items()
    )


def extract_calendar_values(moments: DataFrame) -> DataFrame:
    """Extract the distinct dates (``day``) and times of day (``clock``) in a single pass."""
    date_times = moments.select(
        F.to_date("moment").alias("day"), time_key("moment").alias("clock")
    )
    distinct_values = date_times.groupingSets(
        [["day"], ["clock"]], "day", "clock"
    ).count()
    return distinct_values.select("day", "clock")


def build_date_dimension(model: StarModel, values: DataFrame) -> DataFrame:
    """Build date dimension rows from the output of ``extract_calendar_values``."""
    return values.filter(F.isnotnull("day")).select(
        model.date_key("day").alias("date_key"),
        F.dayofmonth("day").alias("day"),
        F.month("day").alias("month"),
        F.quarter("day").alias("quarter"),
        F.year("day").alias("year"),
        weekday_name(weekday_number("day")).alias("day_of_week"),
        weekday_number("day").alias("day_of_week_num"),
    )


def build_time_dimension(model: StarModel, values: DataFrame) -> DataFrame:
    """Build time dimension rows at one-second grain from ``extract_calendar_values`` output."""
    hour, minute, second = split_date_time_key("clock")
    time_on_epoch_date = F.make_timestamp_ntz(
        F.lit(1970), F.lit(1), F.lit(1), hour, minute, second
    )
    return values.filter(F.isnotnull("clock")).select(
        model.time_key(time_on_epoch_date).alias("time_key"),
        hour.alias("hour"),
        minute.alias("minute"),
        second.alias("second"),
        F.when(hour < 12, "AM").otherwise("PM").alias("am_pm"),
    )


def build_payment_method_dimension(payments: DataFrame) -> DataFrame:
    """Normalize and then deduplicate payment methods, dropping blank values."""
    methods = payments.select(normalized_or_null("method").alias("method")).distinct()
    return filter_after_parsing(methods, F.isnotnull("method"))


def build_region_dimension(regions: DataFrame) -> DataFrame:
    """Build region dimension rows with names and codes normalized to upper case."""
    return parse_valid_rows(regions, schemas.REGIONS, ["region_id"]).select(
        "region_id",
        normalized("region_name").alias("region_name"),
        normalized("region_code").alias("region_code"),
    )


def load_dates(warehouse: Warehouse, model: StarModel, values: DataFrame) -> None:
    """Insert new dates from the output of ``extract_calendar_values``."""
    insert_absent(
        model.table(warehouse, "dim_date"),
        build_date_dimension(model, values),
        ["date_key"],
    )


def load_times(warehouse: Warehouse, model: StarModel, values: DataFrame) -> None:
    """Insert new times of day from the output of ``extract_calendar_values``."""
    insert_absent(
        model.table(warehouse, "dim_time"),
        build_time_dimension(model, values),
        ["time_key"],
    )


def load_calendar(warehouse: Warehouse, model: StarModel, moments: DataFrame) -> None:
    """Insert new dates and times of day from the ``moment`` column into their dimensions."""
    with cached(extract_calendar_values(moments)) as values:
        tasks = [
            partial(loader, warehouse, model, values)
            for loader in (load_dates, load_times)
        ]
        run_concurrently(warehouse.spark, tasks)


def load_customers(
    warehouse: Warehouse, model: StarModel, raw_clients: DataFrame
) -> None:
    """Insert new customers, using the earliest record per client that is valid for the model."""
    candidates = parse_columns(_with_original(raw_clients), schemas.CLIENTS).select(
        "row_no",
        "original",
        "client_id",
        full_name("first_name", "last_name").alias("full_name"),
        normalized("email").alias("email"),
        F.to_date("created_at").alias("signup_date"),
    )
    _load_dimension_members(warehouse, model, "dim_customer", candidates)


def load_products(
    warehouse: Warehouse,
    model: StarModel,
    raw_products: DataFrame,
    categories: DataFrame,
) -> None:
    """Insert new products, using the earliest record per product that is valid for the model."""
    category_names = parse_columns(categories, schemas.CATEGORIES).select(
        "category_id", normalized("name").alias("category_name")
    )
    products = parse_columns(_with_original(raw_products), schemas.PRODUCTS).select(
        "row_no",
        "original",
        "product_id",
        normalized("name").alias("product_name"),
        "category_id",
        "price",
    )
    _load_dimension_members(
        warehouse,
        model,
        "dim_product",
        join_lookups(products, {"category_id": category_names}),
    )


def _with_original(raw_rows: DataFrame) -> DataFrame:
    return raw_rows.withColumn("original", F.struct("*"))


def _load_dimension_members(
    warehouse: Warehouse, model: StarModel, table_name: str, candidates: DataFrame
) -> None:
    surrogate_key, natural_key, *attributes = model.schemas[table_name].names
    reject_reason = first_parse_error(
        [natural_key, *attributes] if model.complete_members else [natural_key]
    )
    valid_rows = filter_after_parsing(candidates, reject_reason.isNull()).drop(
        "original"
    )
    rejected_rows = filter_after_parsing(candidates, reject_reason.isNotNull()).select(
        "original.*", reject_reason.alias("reason")
    )
    members = first_per_key(valid_rows, [natural_key], ["row_no"])
    table = model.table(warehouse, table_name)
    quarantine = warehouse.create(
        f"quarantine/{model.layer}_{table_name}", rejected_rows.schema
    )
    previous_rejects = anti_join(
        quarantine.read(), candidates.select("row_no").distinct(), ["row_no"]
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(
                insert_absent, table, members, [natural_key], surrogate=surrogate_key
            ),
            partial(quarantine.replace, rejected_rows.unionByName(previous_rejects)),
        ],
    )


def load_methods(warehouse: Warehouse, model: StarModel, payments: DataFrame) -> None:
    """Insert new payment methods."""
    table = model.table(warehouse, "dim_payment_method")
    insert_absent(
        table,
        build_payment_method_dimension(payments),
        ["method"],
        surrogate="payment_method_key",
    )


def load_regions(warehouse: Warehouse, model: StarModel, regions: DataFrame) -> None:
    """Upsert regions, overwriting existing names and codes (SCD Type 1)."""
    table = model.table(warehouse, "dim_region")
    upsert(
        table, build_region_dimension(regions), ["region_id"], surrogate="region_key"
    )


def read_region_keys(warehouse: Warehouse, model: StarModel) -> DataFrame:
    """Return the latest surrogate key per region id, as there may be several during a rebuild."""
    members = model.table(warehouse, "dim_region").read()
    return members.groupBy("region_id").agg(F.max("region_key").alias("region_key"))


def load_dimensions(
    warehouse: Warehouse, model: StarModel, tables: Mapping[str, DataFrame]
) -> None:
    """Load all six dimensions concurrently."""
    inputs_by_loader = {
        load_calendar: [extract_timestamps(tables)],
        load_customers: [tables["raw_clients"]],
        load_products: [tables["raw_products"], tables["ops_categories"]],
        load_methods: [tables["ops_payments"]],
        load_regions: [tables["ops_regions"]],
    }
    tasks = [
        partial(loader, warehouse, model, *inputs)
        for loader, inputs in inputs_by_loader.items()
    ]
    run_concurrently(warehouse.spark, tasks)


def dim_date_load(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Load ``star/dim_date`` with every sale, sign-up, payment and inventory date."""
    warehouse = (run or Run.start(spark)).warehouse
    timestamps = extract_timestamps(read_tables(spark, source, TIMESTAMP_COLUMNS))
    load_dates(warehouse, STAR, extract_calendar_values(timestamps))
    return warehouse.read("star/dim_date")


def dim_time_load(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Load ``star/dim_time`` with every time of day found in the source timestamps."""
    warehouse = (run or Run.start(spark)).warehouse
    timestamps = extract_timestamps(read_tables(spark, source, TIMESTAMP_COLUMNS))
    load_times(warehouse, STAR, extract_calendar_values(timestamps))
    return warehouse.read("star/dim_time")


def dim_customer_load(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Load ``star/dim_customer`` with one row and one surrogate key per client."""
    warehouse = (run or Run.start(spark)).warehouse
    load_customers(warehouse, STAR, read_table(spark, source, "raw_clients"))
    return warehouse.read("star/dim_customer").select(
        "client_id", "customer_key", "full_name", "email", "signup_date"
    )


def dim_product_load(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Load ``star/dim_product``, including category names and cleaned prices."""
    warehouse = (run or Run.start(spark)).warehouse
    products = read_table(spark, source, "raw_products")
    load_products(
        warehouse, STAR, products, read_table(spark, source, "ops_categories")
    )
    return warehouse.read("star/dim_product").select(
        "product_id",
        "product_key",
        "product_name",
        "category_id",
        "category_name",
        "price",
    )


def dim_payment_method_load(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Load payment methods from ``ops_payments`` (run 1), then new ones from payment files (run 2)."""
    warehouse = (run or Run.start(spark)).warehouse
    load_methods(warehouse, STAR, read_table(spark, source, "ops_payments"))
    previous_max_key = warehouse.table("star/dim_payment_method").highest_key(
        "payment_method_key"
    )
    file_lines = files.split_lines(read_table(spark, source, "payment_file_lines"))
    load_methods(warehouse, STAR, files.select_records(file_lines))
    return warehouse.read("star/dim_payment_method").select(
        "method",
        F.when(F.col("payment_method_key") <= previous_max_key, 1)
        .otherwise(2)
        .alias("loaded_in_run"),
        "payment_method_key",
    )
