"""Normalization functions for user-entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.common import ColumnOrName


def normalized(text: ColumnOrName) -> Column:
    """Trim spaces and convert to uppercase, preserving accents, tabs and inner spaces."""
    return F.upper(F.trim(text))


def normalized_or_null(text: ColumnOrName) -> Column:
    """Apply ``normalized`` and convert empty strings to null."""
    return F.nullif(normalized(text), F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Join the normalized first and last names with a space; null if either is null."""
    return F.concat(normalized(first_name), F.lit(" "), normalized(last_name))


def to_fixed_width(text: ColumnOrName, width: int) -> Column:
    """Truncate or right-pad the text to exactly ``width`` characters."""
    return F.rpad(text, width, " ")
