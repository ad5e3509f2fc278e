"""Deduplication and top-N selection per key. Rows are reduced map-side, so large groups are safe."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.common import ColumnOrName


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key."""
    return _deduplicate_by_key(df, key_cols, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest."""
    return _deduplicate_by_key(df, key_cols, order_by, F.max_by)


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name not in key_cols])
    deduplicated = df.groupBy(*key_cols).agg(
        agg_func(values, F.struct(*order_by)).alias("chosen")
    )
    return deduplicated.select(*key_cols, "chosen.*")


def top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by`` and numbered in ``position``."""
    position = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)
