"""Stream raw sales into the live fact table."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import date_key, time_key
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.merge import compute_merge_scope, upsert
from tillhouse.plans.loads.dimensions import load_calendar
from tillhouse.plans.loads.facts import (
    select_valid_sales,
    select_rejected_sales,
    validate_sales,
    nullify_unknown_regions,
)
from tillhouse.plans.loads.models import STAR
from tillhouse.schemas import BIGINT, INT, MONEY, columns
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import cached
from tillhouse.sources.tables import Source, read_tables
from tillhouse.sources.warehouse import Batch, Warehouse, by_id_range
from tillhouse.streaming.batches import start_foreach_batch

FACTS_TABLE = "live/fact_sales"
REJECTS_TABLE = "quarantine/live_fact_sales"

_STREAM_NAME = "facts"
_LIVE_STAR = replace(STAR, layer="live")
_SCHEMA = columns(
    sale_id=BIGINT,
    row_no=BIGINT,
    date_key=INT,
    time_key=INT,
    client_id=BIGINT,
    product_id=BIGINT,
    quantity=BIGINT,
    total_amount=MONEY,
    region_id=BIGINT,
)


def append_facts(
    raw_sales_df: DataFrame,
    source: Source,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append each sale to ``live/fact_sales`` exactly once, keeping its first valid row.

    The date and time dimensions are loaded first. Rows that fail to parse, or whose client or
    product is missing from ``source``, are quarantined. Duplicates are detected however late they
    arrive. If a split backlog delivers a sale's rows out of order, the row with the lower
    ``row_no`` replaces the existing one.
    """
    spark = warehouse.spark
    facts_table = warehouse.create(FACTS_TABLE, _SCHEMA, by_id_range("sale_id"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table_names = ["ops_clients", "ops_products", "ops_regions"]
        clients_df, products_df, regions_df = read_tables(
            spark, source, table_names
        ).values()
        with cached(validate_sales(batch_df, clients_df, products_df)) as validated_df:
            valid_df = select_valid_sales(validated_df)
            timestamps_df = valid_df.select(F.col("sale_date_time").alias("moment"))
            rejected_df = select_rejected_sales(validated_df)
            rejects_table = warehouse.create(REJECTS_TABLE, rejected_df.schema)
            run_concurrently(
                spark,
                [
                    partial(load_calendar, warehouse, _LIVE_STAR, timestamps_df),
                    partial(
                        rejects_table.append, rejected_df, Batch(_STREAM_NAME, batch_id)
                    ),
                ],
            )
            keyed_df = nullify_unknown_regions(valid_df, regions_df).withColumns(
                {
                    "date_key": date_key("sale_date_time"),
                    "time_key": time_key("sale_date_time"),
                }
            )
            deduped_df = first_per_key(
                keyed_df.select(*_SCHEMA.names), ["sale_id"], ["row_no"]
            )
            row_counts, existing_df = compute_merge_scope(
                facts_table, valid_df, "sale_id"
            )
            existing_df = existing_df.select(
                "sale_id", F.col("row_no").alias("stored_row")
            )
            joined_df = deduped_df.join(existing_df, "sale_id", "left")
            with cached(
                joined_df.filter("stored_row IS NULL OR row_no < stored_row")
            ) as changes_df:
                if changes_df.agg(F.count("stored_row")).first()[0]:
                    upsert(facts_table, changes_df.drop("stored_row"), ["sale_id"])
                else:
                    facts_table.append(facts_table.clustered(changes_df, row_counts))

    return start_foreach_batch(
        raw_sales_df, process_batch, warehouse, _STREAM_NAME, every
    )
