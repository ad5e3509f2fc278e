"""Read incoming CSV files as numbered lines and write cleaned rows as CSV."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_integer
from tillhouse.sources.scratch import staged

log = logging.getLogger(__name__)


def read_lines(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Read ``location`` into ``file_id``, ``line_no`` and ``line`` (null for invalid UTF-8).

    The file id is parsed from the digits in the file name, as in ``payments_20250701_002.csv``;
    later files must have higher ids. A file without a unique number gets a null id and is rejected
    by loads. Large files are read in parallel blocks, with line numbers offset by the line counts
    of the preceding blocks.
    """
    lines = staged(
        spark.read.text(location).select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.try_validate_utf8("value").alias("line"),
        )
    )
    blocks = staged(_build_block_index(lines))
    unnumbered_block = blocks.filter(F.isnull("file_id")).first()
    if unnumbered_block:
        log.warning(
            "Not every file has a number of its own, for example %s",
            unnumbered_block.path,
        )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    return lines.join(blocks, ["path", "block"]).select("file_id", line_no, "line")


def _build_block_index(lines: DataFrame) -> DataFrame:
    """Compute each block's file id and the offset that converts ``serial`` to a line number."""
    file_name = F.substring_index("path", "/", -1)
    file_id = parse_integer(F.regexp_replace(file_name, r"%\p{XDigit}{2}|(?!^-)\D", ""))
    file_id_window = Window.partitionBy(file_id)
    is_unique = F.min("path").over(file_id_window) == F.max("path").over(file_id_window)
    cumulative_lines = F.sum("size").over(
        Window.partitionBy(file_id, "path").orderBy("block")
    )
    return (
        lines.groupBy("path", "block")
        .agg(F.count("*").alias("size"), F.max("serial").alias("last"))
        .withColumns(
            {
                "file_id": F.when(is_unique, file_id),
                "shift": cumulative_lines - F.col("last"),
            }
        )
    )


def write_csv(df: DataFrame, location: str) -> None:
    """Write CSV files with headers to a new folder, preserving whitespace and doubling quotes."""
    df.write.csv(
        location,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
