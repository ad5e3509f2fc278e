"""Merge corrected sales, late-arriving payments and pending sales into an existing star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.text import normalized_or_null
from tillhouse.operators.columns import parse_valid_rows
from tillhouse.operators.dedup import first_per_key, last_per_key
from tillhouse.operators.joins import join_lookups
from tillhouse.operators.merge import compute_merge_scope, read_matching_rows, upsert
from tillhouse.plans.loads.facts import (
    SalesQuarantine,
    build_fact_rows,
    select_valid_sales,
)
from tillhouse.plans.loads.models import StarModel
from tillhouse.schemas import BIGINT, TEXT
from tillhouse.sources.warehouse import Table, Warehouse, by_id_range

FIRST_PAYMENTS_TABLE = "current/first_payments"


def record_first_payments(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Persist each sale's first payment (lowest id), which may arrive days before the sale loads.

    Returns the ``sale_id`` of the given payments.
    """
    id_columns = ["sale_id", "payment_id"]
    incoming = payments.select(
        *id_columns, normalized_or_null("method").alias("method")
    )
    incoming = parse_valid_rows(incoming, schemas.PAYMENTS, id_columns)
    table = _get_first_payments_table(warehouse)
    existing = compute_merge_scope(table, incoming, "sale_id").stored.toDF(
        "sale_id", "known_id", "known_method"
    )
    is_new_or_changed = (
        "known_id IS NULL OR payment_id < known_id"
        " OR payment_id = known_id AND method IS DISTINCT FROM known_method"
    )
    first_payments = first_per_key(incoming, ["sale_id"], ["payment_id"]).join(
        existing, "sale_id", "left"
    )
    changes = first_payments.filter(is_new_or_changed).select(
        *incoming.columns, "known_id"
    )
    upsert(table, changes, ["sale_id"], is_new=F.isnull("known_id"))
    return incoming.select("sale_id")


def has_completed_merge(warehouse: Warehouse, model: StarModel) -> bool:
    """Return whether a completed merge has populated the model, so the next can build on it."""
    marker_tables = (FIRST_PAYMENTS_TABLE, f"quarantine/{model.layer}_fact_sales")
    has_facts = not warehouse.table(f"{model.layer}/fact_sales").is_empty()
    return has_facts and all(
        warehouse.table(name).has_been_written() for name in marker_tables
    )


def merge_facts(
    warehouse: Warehouse,
    model: StarModel,
    validated_sales: DataFrame,
    paid_sale_ids: DataFrame,
    *,
    is_full_copy: bool = False,
) -> None:
    """Upsert the latest valid row per sale into the fact table, preserving surrogate keys.

    ``validated_sales`` comes from ``screened_by_sale``, and ``paid_sale_ids`` from
    ``record_first_payments``. Only facts matching the batch's sales and payments are read, and only
    changed facts are written, in a single upsert. Sales that cannot be loaded yet are quarantined.

    Rows from a full source snapshot (``is_full_copy``) have no position in the ingestion order.
    They overwrite any existing fact and are overwritten by any row that arrives later.
    """
    table = model.table(warehouse, "fact_sales")
    quarantine = SalesQuarantine(warehouse, model)
    table.add_column("row_no", BIGINT)
    valid_sales = select_valid_sales(validated_sales)
    incoming = last_per_key(
        build_fact_rows(warehouse, model, valid_sales), ["sale_id"], ["row_no"]
    )
    if is_full_copy:
        incoming = incoming.withColumn("row_no", F.lit(None).cast(BIGINT))

    affected_sale_ids = valid_sales.select("sale_id").union(paid_sale_ids)
    existing = read_matching_rows(table, affected_sale_ids, "sale_id")
    fact_struct = F.struct(*incoming.drop("sale_id").columns)
    old_facts = existing.select(
        "sale_id",
        "sale_key",
        fact_struct.alias("old"),
        F.col("payment_method_key").alias("old_method"),
    )
    # Join payments to each side first; doing so after the full join would add a shuffle.
    payments = _lookup_payment_method_keys(warehouse, model, affected_sale_ids)
    old_facts = old_facts.join(
        payments.toDF("sale_id", "old_payment"), "sale_id", "left"
    )
    new_facts = incoming.select("sale_id", fact_struct.alias("new")).join(
        payments, "sale_id", "left"
    )
    payment = F.coalesce("payment", "old_payment")
    keep_existing = F.isnull("new") | (F.col("old.row_no") > F.col("new.row_no"))
    changes = (
        old_facts.join(new_facts, "sale_id", "full")
        .withColumn("new", F.when(keep_existing, F.col("old")).otherwise(F.col("new")))
        .withColumn(
            "payment_method_key",
            F.nvl2(payment, payment.payment_method_key, "old_method"),
        )
        .filter(
            "new IS DISTINCT FROM old OR payment_method_key IS DISTINCT FROM old_method"
        )
        .select("sale_id", "sale_key", "new.*", "payment_method_key")
    )
    upsert(
        table, changes, ["sale_id"], surrogate="sale_key", is_new=F.isnull("sale_key")
    )
    quarantine.update(validated_sales)


def _get_first_payments_table(warehouse: Warehouse) -> Table:
    schema = schemas.columns(sale_id=BIGINT, payment_id=BIGINT, method=TEXT)
    return warehouse.create(FIRST_PAYMENTS_TABLE, schema, by_id_range("sale_id"))


def _lookup_payment_method_keys(
    warehouse: Warehouse, model: StarModel, sale_ids: DataFrame
) -> DataFrame:
    payments = compute_merge_scope(
        _get_first_payments_table(warehouse), sale_ids, "sale_id"
    ).stored
    lookups = {"method": model.table(warehouse, "dim_payment_method").read()}
    payments_with_keys = join_lookups(payments, lookups, row_id="sale_id")
    return payments_with_keys.select(
        "sale_id", F.struct("payment_method_key").alias("payment")
    )
