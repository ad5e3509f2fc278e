"""Shared helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def array_literal(numbers: Iterable, element_type: str) -> Column:
    """Build a constant array from a single literal, which keeps planning fast for large arrays."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        f"array<{element_type}>"
    )


def task_group_id() -> Column:
    """Return a group ID shared by 64 consecutive partitions.

    Each scan task produces a sketch, and a large scan produces too many for one task to merge.
    Grouping by this ID first merges them in a two-stage aggregation.
    """
    return (F.spark_partition_id() / 64).cast("int")
