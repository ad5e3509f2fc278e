"""Load raw sales into fact tables, quarantining invalid rows with a reject reason."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.parsing import first_parse_error, parse_integer
from tillhouse.functions.text import normalized_or_null
from tillhouse.operators.columns import (
    parse_columns,
    parse_valid_rows,
    filter_after_parsing,
)
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.figures import union_tables
from tillhouse.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    join_lookups,
    filter_to_key_range,
)
from tillhouse.operators.merge import insert_absent, compute_merge_scope
from tillhouse.plans.loads.dimensions import read_region_keys
from tillhouse.plans.loads.models import StarModel
from tillhouse.plans.raw_rows import REQUIRED_SALE_COLUMNS
from tillhouse.run import Run
from tillhouse.session import run_concurrently, get_shuffle_partitions
from tillhouse.sources.scratch import cached, staged
from tillhouse.sources.tables import Source, read_table
from tillhouse.sources.warehouse import Table, Warehouse

# True for rejected sales that can be retried once their client or product arrives.
_IS_PENDING = "startswith(reason, 'unknown_')"
_SURROGATE_KEY_BY_ID = {"client_id": "customer_key", "product_id": "product_key"}


def validate_sales(
    raw_sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Parse raw sales, look up customer and product keys, and set ``reason`` on invalid rows.

    ``customers`` and ``products`` must have one row per id. If they have no surrogate key, the
    natural key is used instead. Invalid rows retain their raw values in ``text``.
    """
    return _with_reject_reason(
        join_lookups(
            _parse_sales(raw_sales), _select_dimension_keys(customers, products)
        )
    )


def _parse_sales(raw_sales: DataFrame) -> DataFrame:
    return parse_columns(
        raw_sales.withColumn("text", F.struct(*schemas.SALES.names)), schemas.SALES
    )


def _with_reject_reason(sales_with_keys: DataFrame) -> DataFrame:
    reject_reason = F.coalesce(
        first_parse_error(REQUIRED_SALE_COLUMNS),
        F.when(F.isnull("customer_key"), "unknown_client"),
        F.when(F.isnull("product_key"), "unknown_product"),
    )
    validated_sales = sales_with_keys.withColumn("reason", reject_reason)
    return validated_sales.withColumn(
        "text", F.when(F.isnotnull("reason"), F.col("text"))
    )


def _join_dimension_keys(
    raw_sales: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Parse sales and join dimension keys, keeping ``text`` only where a value or key is missing.

    The raw ``text`` makes up most of a row's size. If a lookup needs a shuffle join, unmatched ids
    are found first. If they are few enough to broadcast, ``text`` is set to null on valid rows
    before the shuffle.
    """
    sales = _parse_sales(raw_sales)
    has_parse_error = first_parse_error(REQUIRED_SALE_COLUMNS).isNotNull()
    if not all(map(fits_broadcast, lookups.values())):
        flagged = sales.withColumn("_refused", has_parse_error)
        for id_column, lookup in lookups.items():
            unmatched_ids = staged(
                sales.select(id_column)
                .distinct()
                .join(lookup.dropna(), id_column, "anti")
            )
            if not fits_broadcast(unmatched_ids):
                break
            flagged = flagged.join(
                F.broadcast(unmatched_ids.selectExpr("*", "true _absent")),
                id_column,
                "left",
            )
            flagged = flagged.withColumn(
                "_refused", F.expr("_refused OR _absent")
            ).drop("_absent")
        else:
            raw_text = F.when(F.col("_refused"), F.col("text"))
            sales = flagged.withColumn("text", raw_text).select(*sales.columns)
    key_columns = [
        name
        for id_column, lookup in lookups.items()
        for name in lookup.drop(id_column).columns
    ]
    is_rejected = first_parse_error([*REQUIRED_SALE_COLUMNS, *key_columns]).isNotNull()
    return join_lookups(sales, lookups).withColumn(
        "text", F.when(is_rejected, F.col("text"))
    )


def _read_dimension_keys(
    warehouse: Warehouse, model: StarModel
) -> dict[str, DataFrame]:
    dimensions = [
        model.table(warehouse, name).read() for name in ("dim_customer", "dim_product")
    ]
    return _select_dimension_keys(*dimensions)


def _select_dimension_keys(
    customers: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    dimensions = {"client_id": customers, "product_id": products}
    return {
        id_column: _keys(dimensions[id_column], id_column, key)
        for id_column, key in _SURROGATE_KEY_BY_ID.items()
    }


def _keys(dimension: DataFrame, natural_key: str, surrogate: str) -> DataFrame:
    key_column = surrogate if surrogate in dimension.columns else natural_key
    return dimension.select(natural_key, F.col(key_column).alias(surrogate))


def select_valid_sales(validated_sales: DataFrame) -> DataFrame:
    """Return the rows that passed validation. A sale may have multiple valid rows."""
    return filter_after_parsing(validated_sales, F.isnull("reason")).drop(
        "text", "reason"
    )


def select_rejected_sales(validated_sales: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their raw values and reject reason."""
    return validated_sales.filter(F.isnotnull("reason")).select(
        "row_no", "load_date", "text.*", "reason"
    )


def get_first_payment_methods(
    payments: DataFrame, method_dimension: DataFrame | None = None
) -> DataFrame:
    """Return the first payment's method, one row per paid sale, to avoid join fan-out.

    The column is ``payment_method``, or ``payment_method_key`` if ``method_dimension`` is given.
    """
    id_columns = ["payment_id", "sale_id"]
    payments = payments.select(
        *id_columns, normalized_or_null("method").alias("method")
    )
    payments = parse_valid_rows(payments, schemas.PAYMENTS, id_columns)
    if method_dimension is None:
        first_method = F.min_by("method", "payment_id").alias("payment_method")
    else:
        payments = join_lookups(payments, {"method": method_dimension})
        first_method = F.min_by("payment_method_key", "payment_id").alias(
            "payment_method_key"
        )
    return payments.groupBy("sale_id").agg(first_method)


def nullify_unknown_regions(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Set ``region_id`` to null in ``sales`` where it has no match in ``regions``."""
    region_lookup = regions.select(
        "region_id", F.col("region_id").alias("known_region")
    )
    joined = join_lookups(sales, {"region_id": region_lookup})
    return joined.drop("region_id").withColumnRenamed("known_region", "region_id")


def load_facts(
    warehouse: Warehouse, model: StarModel, raw_sales: DataFrame, payments: DataFrame
) -> None:
    """Append a fact for each sale not yet loaded, using its earliest valid row.

    The dimensions must be loaded first. Rejected rows are quarantined. Sales with a late-arriving
    client or product stay pending in the quarantine and are retried on every subsequent load.
    """
    table = model.table(warehouse, "fact_sales")
    quarantine = SalesQuarantine(warehouse, model)
    is_incremental = not (table.is_empty() and quarantine.is_empty())
    if is_incremental:
        raw_sales = staged(
            _exclude_loaded_sales(quarantine.with_waiting(raw_sales), table)
        )
    validated_sales = validate_sales_for_model(warehouse, model, raw_sales)
    valid_sales = select_valid_sales(validated_sales)
    if is_incremental:
        payments = filter_to_key_range(payments, valid_sales, "sale_id")
    payment_methods = get_first_payment_methods(
        payments, model.table(warehouse, "dim_payment_method").read()
    )
    deduplicated = first_per_key(
        build_fact_rows(warehouse, model, valid_sales), ["sale_id"], ["row_no"]
    )
    facts = deduplicated.join(payment_methods, "sale_id", "left")

    append_facts = partial(
        insert_absent,
        table,
        facts,
        ["sale_id"],
        surrogate="sale_key",
        scope=valid_sales,
    )
    if is_incremental:
        append_facts()  # Write facts first so a failure between the two writes cannot lose a sale.
        quarantine.update(validated_sales)
    else:
        run_concurrently(
            warehouse.spark, [append_facts, partial(quarantine.update, validated_sales)]
        )


def validate_sales_for_model(
    warehouse: Warehouse, model: StarModel, raw_sales: DataFrame
) -> DataFrame:
    """Apply the ``validate_sales`` checks using the model's dimensions and materialize the result."""
    return staged(
        _with_reject_reason(
            _join_dimension_keys(raw_sales, _read_dimension_keys(warehouse, model))
        )
    )


@contextmanager
def screened_by_sale(
    warehouse: Warehouse, models: Collection[StarModel], raw_sales: DataFrame
) -> Iterator[dict[str, DataFrame]]:
    """Yield ``validate_sales`` results by layer for ``raw_sales`` plus each model's pending rows.

    Rows are parsed, joined to dimensions and partitioned by ``sale_id`` once for all models, so
    grouping or joining on that key inside the context needs no further shuffle. If there is a hot
    key, repartitioning is skipped so that each task can partially aggregate its rows first.
    """
    inputs = [raw_sales.withColumn("waits_for", F.lit(None).cast(schemas.TEXT))]
    for model in models:
        pending = SalesQuarantine(warehouse, model).waiting_beside(raw_sales)
        inputs.append(pending.withColumn("waits_for", F.lit(model.layer)))
    keys_by_layer = {
        model.layer: _read_dimension_keys(warehouse, model) for model in models
    }
    lookups = {
        id_column: union_tables(
            keys[id_column].toDF(id_column, f"{layer}_{key}")
            for layer, keys in keys_by_layer.items()
        )
        .groupBy(id_column)
        .agg(
            *[
                F.max(f"{layer}_{key}").alias(f"{layer}_{key}")
                for layer in keys_by_layer
            ]
        )
        for id_column, key in _SURROGATE_KEY_BY_ID.items()
    }
    # Fall back to the row number for null ids, which would otherwise skew a single partition.
    sales = union_tables(inputs)
    partition_key = F.coalesce("sale_id", "row_no").alias("place")
    sales_with_keys = _join_dimension_keys(sales, lookups).withColumn(
        "has_id", F.isnotnull("sale_id")
    )
    prepared_sales = sales_with_keys.withColumn("place", partition_key).drop("sale_id")
    if not find_hot_keys(_parse_sales(sales).select(partition_key), ["place"])["place"]:
        prepared_sales = prepared_sales.repartition(
            get_shuffle_partitions(warehouse.spark), "place"
        )
    with cached(prepared_sales) as cached_sales:
        # Materialize the cache: Spark only knows its partitioning once it has been computed.
        cached_sales.count()
        yield {
            layer: _validate_sales_in_layer(layer, cached_sales)
            for layer in keys_by_layer
        }


def _validate_sales_in_layer(layer: str, sales: DataFrame) -> DataFrame:
    layer_sales = sales.filter(F.isnull("waits_for") | (F.col("waits_for") == layer))
    sales_with_keys = layer_sales.withColumnsRenamed(
        {f"{layer}_{key}": key for key in _SURROGATE_KEY_BY_ID.values()}
    )
    validated_sales = _with_reject_reason(
        sales_with_keys.withColumn("sale_id", F.when(F.col("has_id"), F.col("place")))
    )
    # sale_id must alias the partition key to preserve partitioning. Only valid rows are read by id.
    return validated_sales.withColumn("sale_id", F.col("place"))


def build_fact_rows(
    warehouse: Warehouse, model: StarModel, valid_sales: DataFrame
) -> DataFrame:
    """Build fact rows from valid sales, without ``sale_key`` and ``payment_method_key``."""
    return join_lookups(
        valid_sales, {"region_id": read_region_keys(warehouse, model)}
    ).select(
        "sale_id",
        "row_no",
        model.date_key("sale_date_time").alias("date_key"),
        model.time_key("sale_date_time").alias("time_key"),
        "product_key",
        "customer_key",
        "region_key",
        "quantity",
        "total_amount",
    )


class SalesQuarantine:
    """A model's rejected sales, partitioned so that a load rewrites only the pending rows."""

    def __init__(self, warehouse: Warehouse, model: StarModel):
        schema = schemas.with_columns(schemas.INPUTS["raw_sales"], reason=schemas.TEXT)
        self._table = warehouse.create(
            f"quarantine/{model.layer}_fact_sales", schema, _IS_PENDING
        )

    def is_empty(self) -> bool:
        """Return whether the quarantine table is empty."""
        return self._table.is_empty()

    def with_waiting(self, raw_sales: DataFrame) -> DataFrame:
        """Union ``raw_sales`` with the pending rows it does not already contain."""
        return raw_sales.unionByName(self.waiting_beside(raw_sales))

    def waiting_beside(self, raw_sales: DataFrame) -> DataFrame:
        """Return the pending rows whose ``row_no`` is not in ``raw_sales``."""
        pending = self._table.read({"true"}).drop("reason")
        if pending.isEmpty():
            return raw_sales.limit(0)
        incoming_row_numbers = (
            filter_to_key_range(raw_sales, pending, "row_no")
            .select("row_no")
            .distinct()
        )
        return join_lookups(pending, {"row_no": incoming_row_numbers}, "anti")

    def update(self, validated_sales: DataFrame) -> None:
        """Overwrite the pending partition and append new malformed rows.

        ``validated_sales`` must include the previously pending rows (see ``with_waiting``).
        """
        rejected = select_rejected_sales(validated_sales)
        existing_malformed = self._table.read({"false"})
        if not existing_malformed.isEmpty():
            rejected = rejected.exceptAll(
                filter_to_key_range(existing_malformed, rejected, "row_no")
            )
        self._table.replace(rejected, {"true"})


def _exclude_loaded_sales(raw_sales: DataFrame, fact_table: Table) -> DataFrame:
    """Drop already loaded sales early, as they make up most of an incremental load's input."""
    sales_with_id = raw_sales.withColumn("id", parse_integer("sale_id"))
    existing = compute_merge_scope(
        fact_table, sales_with_id.select(F.col("id").alias("sale_id")), "sale_id"
    ).stored
    return join_lookups(
        sales_with_id, {"id": existing.selectExpr("sale_id AS id")}, "anti"
    ).drop("id")


def fact_sales_rejects(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Report each raw sales row that produces no fact, with its raw values and reject reason.

    This covers invalid rows and duplicates after a sale's first valid row. Clients and products
    are read directly from the raw layer, so the star schema does not need to be loaded.
    """
    warehouse = (run or Run.start(spark)).warehouse

    def read_distinct_ids(table_name: str, id_column: str) -> DataFrame:
        ids = read_table(spark, source, table_name).select(id_column)
        return parse_valid_rows(ids, schemas.SALES, [id_column]).distinct()

    validated_sales = validate_sales(
        read_table(spark, source, "raw_sales").withColumn("landed", F.struct("*")),
        read_distinct_ids("raw_clients", "client_id"),
        read_distinct_ids("raw_products", "product_id"),
    )
    validated_sales = staged(validated_sales.select("sale_id", "landed", "reason"))
    rejects = (
        validated_sales.filter(F.isnotnull("reason"))
        .unionByName(_find_duplicate_sales(validated_sales.filter(F.isnull("reason"))))
        .select("landed.*", "reason")
    )
    reject_counts = rejects.groupBy(*rejects.columns).agg(F.count("*").alias("copies"))
    return warehouse.save("quarantine/raw_sales", reject_counts).select(
        "row_no",
        "load_date",
        F.col("sale_id").alias("sale_id_text"),
        "reason",
        "copies",
    )


def _find_duplicate_sales(valid_sales: DataFrame) -> DataFrame:
    row_no = F.col("landed.row_no")
    duplicate_ids = (
        valid_sales.groupBy("sale_id")
        .agg(F.min(row_no).alias("first_row"), F.max(row_no).alias("last_row"))
        .filter("first_row < last_row")
    )
    duplicates = join_lookups(valid_sales, {"sale_id": duplicate_ids}, "inner").filter(
        row_no > F.col("first_row")
    )
    return duplicates.select(
        "sale_id", "landed", F.lit("repeated_sale").alias("reason")
    )
