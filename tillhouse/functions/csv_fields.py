"""Strict CSV line parsing.

Spark's CSV reader repairs stray quotes and applies one header to all files. Each payment file has
its own column order, and malformed lines must be quarantined rather than repaired.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.common import ColumnOrName, to_column

_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r'[^",]*+'
_FIELD_PATTERN = f'(?>"{_QUOTED_PATTERN}"|{_UNQUOTED_PATTERN})'
_LINE_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = f'"?+((?<="){_QUOTED_PATTERN}|{_UNQUOTED_PATTERN})"?,'


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields without enclosing quotes; null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN)
    )
    return F.when(to_column(line).rlike(_LINE_PATTERN), fields)


def field_value(field: Column) -> Column:
    """Unescape doubled quotes in a field from ``split_fields``; null if the field is empty."""
    return F.when(field != "", F.replace(field, F.lit('""'), F.lit('"')))
