"""Idempotent inserts and upserts whose cost is roughly proportional to the batch size.

Reads are pruned by the batch's keys, so the table's partitioning must be derived from the key.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import align_to_schema
from tillhouse.operators.dedup import last_per_key
from tillhouse.operators.joins import in_ranges, anti_join
from tillhouse.operators.keys import (
    assign_surrogate_keys,
    assign_surrogate_keys_without_shuffle,
)
from tillhouse.schemas import BIGINT
from tillhouse.sources.scratch import cached
from tillhouse.sources.warehouse import Table

# Deferring rewrites until this fraction has changed bounds write amplification at any table size.
_REWRITE_THRESHOLD = 0.5


class MergeScope(NamedTuple):
    """A batch's row count per partition, and the existing rows that may match its keys."""

    sizes: dict[str, int] | None
    stored: DataFrame


def compute_merge_scope(
    table: Table, rows: DataFrame, key: str, keys_df: DataFrame | None = None
) -> MergeScope:
    """Find the partitions and existing rows a batch may affect, skipping files by ID range.

    If ``keys_df`` is given, only existing rows with one of those keys are included.
    """
    partition_expr = table.partition()
    if partition_expr is None:
        return MergeScope(None, table.read(keys=keys_df))
    partition_stats = (
        rows.groupBy(partition_expr).agg(F.count("*"), F.min(key), F.max(key)).collect()
    )
    partition_sizes = {name: size for name, size, _, _ in partition_stats}
    existing_df = table.read(partition_sizes, keys_df)
    if existing_df.schema[key].dataType == BIGINT:
        existing_df = existing_df.filter(
            in_ranges(key, [stats[2:] for stats in partition_stats])
        )
    return MergeScope(partition_sizes, existing_df)


def read_matching_rows(table: Table, rows: DataFrame, key: str) -> DataFrame:
    """Read the existing rows whose key appears in ``rows``."""
    return compute_merge_scope(table, rows, key).stored.join(
        rows.select(key).distinct(), key, "semi"
    )


def insert_absent(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    *,
    surrogate: str | None = None,
    scope: DataFrame | None = None,
) -> None:
    """Append the rows whose key is not in the table. Keys in ``rows`` must be unique and non-null.

    New rows get a ``surrogate`` key above the current maximum. If ``rows`` is expensive to compute,
    pass a cheaper DataFrame with a superset of its keys as ``scope`` for partition pruning.
    """
    partition_sizes, existing_df = compute_merge_scope(
        table, rows if scope is None else scope, key[0]
    )
    new_df = rows.join(existing_df.select(*key), list(key), "anti")
    if surrogate:
        table.append(_assign_new_keys(table, new_df, key, surrogate, partition_sizes))
    else:
        table.append(table.clustered(new_df, partition_sizes))


def append_missing(
    table: Table, rows: DataFrame, *, scope: DataFrame | None = None
) -> None:
    """Like ``insert_absent``, but compare whole rows and preserve duplicate counts in ``rows``."""
    partitions = table.partitions_of(rows if scope is None else scope)
    existing_df = table.read(partitions)
    if not existing_df.isEmpty():
        rows = align_to_schema(rows, existing_df.schema).exceptAll(existing_df)
    table.append(table.clustered(rows, partitions))


def upsert(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    *,
    surrogate: str | None = None,
    is_new: Column | None = None,
) -> None:
    """Upsert ``rows``, replacing all existing rows with a matching key and inserting the rest.

    Updated rows keep their ``surrogate`` key; inserted rows get a new one. If ``rows`` already has
    that column, it is assumed to hold the existing values.

    Callers that have already joined the existing rows and their surrogate keys can flag inserts
    with ``is_new``. Large batches then append those rows so they do not trigger a rewrite.
    """
    with cached(rows):
        partition_sizes, existing_df = compute_merge_scope(table, rows, key[0])
        if (
            is_new is not None
            and partition_sizes
            and not table.has_room_for(partition_sizes)
        ):
            inserts_df, updates_df = rows.filter(is_new), rows.filter(~is_new)
            if surrogate:
                inserts_df = assign_surrogate_keys_without_shuffle(
                    inserts_df, surrogate, key, table.highest_key(surrogate)
                )
            inserts_df = table.clustered(inserts_df, partition_sizes)
            if affected_partitions := table.partitions_of(updates_df):
                _write_changes(
                    table,
                    updates_df,
                    updates_df.select(*key),
                    affected_partitions,
                    added=inserts_df,
                )
            else:
                table.append(inserts_df)
            return
        incoming_df = rows
        if surrogate and surrogate not in rows.columns:
            incoming_df = rows.join(
                existing_df.select(*key, surrogate), list(key), "left"
            )
        if surrogate:
            incoming_df = _assign_new_keys(
                table, incoming_df, key, surrogate, partition_sizes
            )
        _write_changes(table, incoming_df, rows.select(*key), partition_sizes)


def upsert_newest(
    table: Table, rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> None:
    """Keep the latest existing or incoming row per key, by ``order``. Keys must be non-null.

    The result does not depend on the order in which batches arrive.
    """
    keys_df = rows.select(*key)
    partition_sizes, existing_df = compute_merge_scope(table, rows, key[0], keys_df)
    # Existing rows whose ordering columns are all null never take precedence, so skip them on read.
    orderable_df = existing_df.filter(
        " OR ".join(f"{name} IS NOT NULL" for name in order)
    )
    candidates_df = orderable_df.unionByName(align_to_schema(rows, existing_df.schema))
    _write_changes(
        table,
        last_per_key(candidates_df, key, order),
        keys_df.distinct(),
        partition_sizes,
        _REWRITE_THRESHOLD,
    )


def _write_changes(
    table: Table,
    rows: DataFrame,
    keys_df: DataFrame,
    partition_sizes: dict[str, int] | None,
    rewrite_threshold: float = 0,
    added: DataFrame | None = None,
) -> None:
    """Amend the table if possible; otherwise rewrite affected and previously amended partitions."""
    if partition_sizes is not None and (
        not partition_sizes
        or table.amend(rows, keys_df.columns, partition_sizes, rewrite_threshold, added)
    ):
        return
    partitions = partition_sizes and partition_sizes.keys() | table.amended_partitions()
    existing_df = table.read(partitions)
    merged_df = anti_join(existing_df, keys_df, keys_df.columns).union(
        align_to_schema(rows, existing_df.schema)
    )
    merged_df = table.clustered(merged_df, partitions)
    if added is not None:
        merged_df = merged_df.union(align_to_schema(added, existing_df.schema))
    table.replace(merged_df, partitions)


def _assign_new_keys(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    surrogate: str,
    partition_sizes: dict[str, int] | None,
) -> DataFrame:
    group_kwargs = {}
    if partition_sizes and all(map(str.isdigit, partition_sizes)):
        group_sizes = {int(name): size for name, size in partition_sizes.items()}
        group_kwargs = {
            "group": table.partition().cast("int"),
            "group_sizes": group_sizes,
        }
    return assign_surrogate_keys(
        rows, surrogate, key, table.highest_key(surrogate), **group_kwargs
    )
