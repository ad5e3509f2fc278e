"""Bulk column conversions: casting to strings, parsing strings and aligning to a schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse import schemas
from tillhouse.functions.dates import timestamp_text
from tillhouse.functions.parsing import parse_amount, parse_integer, parse_timestamp
from tillhouse.functions.text import is_blank

_PARSERS = {
    schemas.BIGINT: parse_integer,
    schemas.INT: parse_integer,
    schemas.MONEY: parse_amount,
    schemas.TIMESTAMP: parse_timestamp,
}


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return df.selectExpr(
        *[
            f"cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast every column to the raw layer's string format. Nulls become empty strings."""

    def to_string(field: StructField) -> Column:
        if field.dataType == schemas.TIMESTAMP:
            return timestamp_text(field.name)
        return F.col(field.name).cast("string")

    return df.select(
        *[F.coalesce(to_string(f), F.lit("")).alias(f.name) for f in df.schema]
    )


def parse_columns(
    df: DataFrame, schema: StructType, *, strict: bool = False
) -> DataFrame:
    """Parse each string column of ``df`` into its type in ``schema``.

    Integers are parsed as 64-bit, and already typed columns are unchanged. Unparseable values
    become null; with ``strict`` they fail the job instead, unless they are blank.
    """
    string_columns = {
        field.name for field in df.schema if field.dataType == schemas.TEXT
    }
    parsed = {
        field.name: _PARSERS[field.dataType](field.name)
        for field in schema
        if field.name in string_columns and field.dataType in _PARSERS
    }
    if strict:
        parsed = {
            name: F.coalesce(expr, _raise_unless_blank(name))
            for name, expr in parsed.items()
        }
    return df.withColumns(parsed)


def _raise_unless_blank(name: str) -> Column:
    return F.when(
        ~is_blank(name), F.raise_error(F.concat(F.lit(f"Unreadable {name}: "), name))
    )


def filter_after_parsing(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on newly parsed columns without triggering predicate pushdown.

    Spark pushes a plain filter below the parsing projection, which parses each value twice.
    Exploding a one-element array or null keeps the same rows and is not pushed down.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(1))))).drop(
        "_kept"
    )


def parse_valid_rows(
    df: DataFrame, schema: StructType, required_cols: list[str]
) -> DataFrame:
    """Parse ``df`` and keep the rows in which all ``required_cols`` are non-null."""
    condition = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))
    return filter_after_parsing(parse_columns(df, schema), condition)
