"""Parse raw strings into typed values, returning null for unsupported formats.

Each value is validated against its expected format before casting, because Spark's casts are more
permissive (they accept tabs, exponents and time zones).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.functions.common import ColumnOrName, to_column
from tillhouse.schemas import BIGINT, TIMESTAMP, MONEY

_INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"
_AMOUNT_CHARS_PATTERN = r"^[\d., +-]++\z"
_TIME_PATTERN = r"(?: \d\d:\d\d(?::\d\d)?)?\z"
_YEAR_FIRST_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d" + _TIME_PATTERN
_DAY_FIRST_PATTERN = r"^\d\d/\d\d/(?!0000)\d{4}" + _TIME_PATTERN
_TIMESTAMP_WIDTH = len("yyyy-MM-dd HH:mm:ss")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer with an optional sign: ``' 007'`` is 7, ``'7.0'`` is null."""
    text = to_column(text)
    value = text.try_cast(BIGINT)
    # Fast path: most values are in canonical form, and a round-trip cast is cheaper than the regex.
    return F.when((value.cast("string") == text) | text.rlike(_INTEGER_PATTERN), value)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``dd/MM/yyyy`` or ``yyyy-MM-dd``, optionally followed by ``HH:mm`` or ``HH:mm:ss``.

    A fraction or time zone after the seconds is ignored: shop times are local and never converted.
    """
    text = F.substring(F.trim(text), 1, _TIMESTAMP_WIDTH)
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return (
        F.when(text.rlike(_YEAR_FIRST_PATTERN), text)
        .when(text.rlike(_DAY_FIRST_PATTERN), F.concat(iso_date, text.substr(11, 9)))
        .try_cast(TIMESTAMP)
    )


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount with a decimal point or comma, ignoring spaces and rounding to cents."""
    amount = _parse_number(F.replace(text, F.lit(" ")), MONEY)
    return F.when(to_column(text).rlike(_AMOUNT_CHARS_PATTERN), amount)


def parse_loose_amount(text: ColumnOrName, kind: DataType = MONEY) -> Column:
    """Parse a payment file amount using only its digits, commas and periods.

    Currency symbols and the sign are dropped. A comma is always a decimal separator, so
    ``'3,998'`` is 3.998. Misplaced separators are deliberately left for reconciliation to detect.
    """
    return _parse_number(F.regexp_replace(text, "[^0-9,.]+", ""), kind)


def _parse_number(text: Column, kind: DataType) -> Column:
    return F.replace(text, F.lit(","), F.lit(".")).try_cast(kind)


def first_parse_error(column_names: list[str]) -> Column:
    """Return ``bad_<name>`` for the first parsed column that is null; null if all are valid."""
    return F.coalesce(*[F.when(F.isnull(name), f"bad_{name}") for name in column_names])
