"""Combine metrics from several tables into one row with a single Spark query."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.common import ColumnOrName, to_column


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def combine_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row into a single row, with nulls for empty inputs."""
    combined = union_tables(metric_dfs)
    return combined.selectExpr(
        *[f"any_value({name}, true) AS {name}" for name in combined.columns]
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with each table's row count in a column named after the table."""
    labels = union_tables(
        df.select(F.lit(index).alias("label"))
        for index, df in enumerate(tables.values())
    )
    return labels.selectExpr(
        *[f"count_if(label = {index}) AS {name}" for index, name in enumerate(tables)]
    )


def unpivot_metrics(
    df: DataFrame, metrics: Mapping[str, ColumnOrName], name_col: str, value_col: str
) -> DataFrame:
    """Unpivot a single-row DataFrame into one (name, value) row per entry in ``metrics``."""
    wide_df = df.select(
        *[to_column(metric).alias(name) for name, metric in metrics.items()]
    )
    return wide_df.unpivot([], None, name_col, value_col)
