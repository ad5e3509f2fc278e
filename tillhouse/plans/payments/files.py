"""Validate, parse and clean the lines of incoming payment files.

Every line gets an ``outcome``: ``header``, ``record``, or a rejection reason. Each line is parsed
independently against its file's header, so a large file can be split across many tasks.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillhouse import schemas
from tillhouse.functions.csv_fields import field_value, split_fields
from tillhouse.functions.dates import timestamp_text
from tillhouse.functions.parsing import first_parse_error, parse_loose_amount
from tillhouse.functions.text import is_blank
from tillhouse.operators.columns import parse_columns, filter_after_parsing
from tillhouse.operators.joins import (
    join_lookups,
    materialize_for_size_stats,
    anti_join,
)
from tillhouse.run import Run
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import Source, read_table
from tillhouse.sources.warehouse import Warehouse

FIELDS = schemas.PAYMENTS.names
POSITION_COLUMNS = ["file_id", "line_no"]
QUARANTINE_TABLE = "quarantine/payment_file_lines"

HEADER = "header"
RECORD = "record"
INVALID_FILE = "invalid_file"
BLANK_LINE = "blank_line"
MALFORMED_LINE = "malformed_line"


def split_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Assign each line an outcome and extract the seven payment fields as strings, by header name.

    Pass the first line of each file as ``headers`` when ``lines`` contains only partial files.
    """
    headers = lines.filter("line_no = 1") if headers is None else headers
    headers = headers.select("file_id", _parse_header("line").alias("names"))
    layouts = headers.filter(F.size(_missing_fields("names")) == 0).select(
        "file_id",
        F.size("names").alias("width"),
        *[
            (F.array_position("names", name).cast("int") - 1).alias(f"{name}_at")
            for name in FIELDS
        ],
    )
    outcome = (
        F.when(F.isnull("width"), INVALID_FILE)
        .when(F.col("line_no") <= 1, HEADER)
        .when(is_blank("line"), BLANK_LINE)
        .when(F.size("fields") == F.col("width"), RECORD)
        .otherwise(MALFORMED_LINE)
    )
    return (
        join_lookups(
            lines, {"file_id": materialize_for_size_stats(layouts)}, row_id="line_no"
        )
        .withColumn("fields", split_fields("line"))
        .select(
            *lines.columns,
            outcome.alias("outcome"),
            *[
                field_value(F.get("fields", f"{name}_at")).alias(name)
                for name in FIELDS
            ],
        )
    )


def _parse_header(line: str) -> Column:
    return F.coalesce(F.transform(split_fields(line), field_value), F.array())


def _missing_fields(header_names: Column | str) -> Column:
    return F.array_except(F.lit(FIELDS), header_names)


def clean_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Apply ``split_lines`` and parse the ids, date and amount, rejecting records missing any of them.

    ``amount`` is not rounded. ``rounded_amount`` is rounded to cents, or null on overflow.
    """
    amount_columns = {
        "amount": parse_loose_amount("amount", DoubleType()),
        "rounded_amount": parse_loose_amount("amount"),
    }
    parsed = parse_columns(
        split_lines(lines, headers).withColumns(amount_columns), schemas.PAYMENTS
    )
    return _flag_missing_values(
        parsed, ["payment_id", "sale_id", "client_id", "payment_date", "amount"]
    )


def apply_load_rules(cleaned: DataFrame) -> DataFrame:
    """Apply the payment table's rules to cleaned lines: require a rounded amount, method and status."""
    rounded = cleaned.withColumn("amount", F.col("rounded_amount"))
    return _flag_missing_values(rounded, ["amount", "method", "status"])


def _flag_missing_values(lines: DataFrame, required_fields: list[str]) -> DataFrame:
    rejection_reason = F.when(
        F.col("outcome") == RECORD, first_parse_error(required_fields)
    )
    return lines.withColumn("outcome", F.coalesce(rejection_reason, "outcome"))


def select_records(lines: DataFrame) -> DataFrame:
    """Return the valid records from split or cleaned lines."""
    return filter_after_parsing(lines, F.col("outcome") == RECORD).select(
        *POSITION_COLUMNS, *FIELDS
    )


def select_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their original text and rejection reason."""
    rejected = lines.filter(~F.col("outcome").isin(HEADER, RECORD))
    return rejected.select(*POSITION_COLUMNS, "line", F.col("outcome").alias("reason"))


def quarantine(warehouse: Warehouse, lines: DataFrame) -> None:
    """Quarantine a delivery's rejected lines, replacing existing rows for the same files only."""
    rejected = select_rejected_lines(lines)
    table = warehouse.create(QUARANTINE_TABLE, rejected.schema)
    other_file_lines = anti_join(
        table.read(), lines.select("file_id").distinct(), ["file_id"]
    )
    table.replace(other_file_lines.unionByName(rejected))


def export_cleaned(run: Run, cleaned: DataFrame) -> DataFrame:
    """Write the cleaned records as CSV to a new folder under ``exports``, and return them."""
    records = select_records(cleaned).withColumn(
        "payment_date", timestamp_text("payment_date")
    )
    export_dir = (
        run.warehouse.root
        / "exports"
        / "cleaned_payments"
        / f"{run.id}-{uuid4().hex[:8]}"
    )
    write_csv(records, export_dir.location)
    return records


def validate_files(cleaned: DataFrame) -> DataFrame:
    """Return data quality counts and a pass/warn/fail verdict for each file with a valid header."""
    outcome = F.col("outcome")
    valid_payment_id = F.when(outcome == RECORD, F.col("payment_id"))
    counts_by_id = (
        filter_after_parsing(cleaned, outcome != INVALID_FILE)
        .groupBy("file_id", "outcome", valid_payment_id.alias("payment_id"))
        .count()
    )

    def count_lines(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    valid_count = count_lines(outcome == RECORD)
    malformed_count = count_lines(outcome == MALFORMED_LINE)
    data_line_count = count_lines(~outcome.isin(HEADER, BLANK_LINE))
    duplicate_count = valid_count - F.count("payment_id")
    return counts_by_id.groupBy("file_id").agg(
        data_line_count.alias("data_lines"),
        malformed_count.alias("malformed_lines"),
        valid_count.alias("kept_records"),
        (data_line_count - malformed_count - valid_count).alias("dropped_records"),
        duplicate_count.alias("duplicate_ids"),
        F.when(valid_count == 0, "fail")
        .when(duplicate_count > 0, "warn")
        .otherwise("pass")
        .alias("verdict"),
    )


def payment_file_header_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check each incoming file's header for the seven payment columns, in any order."""
    line_no = F.col("line_no")
    file_summaries = (
        read_table(spark, source, "payment_file_lines")
        .groupBy("file_id")
        .agg(
            F.max(F.when(line_no == 1, F.col("line"))).alias("header"),
            F.count_if((line_no > 1) & ~is_blank("line")).alias("data_lines"),
        )
    )
    missing_columns = F.array_join(_missing_fields(_parse_header("header")), ",")
    return file_summaries.select(
        "file_id",
        (missing_columns == "").alias("valid"),
        missing_columns.alias("missing_columns"),
        "data_lines",
    )


def payment_file_clean(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Clean payment ids, dates and amounts, export valid records as CSV, and quarantine the rest."""
    run = run or Run.start(spark)
    lines = read_table(spark, source, "payment_file_lines")
    cleaned = staged(clean_lines(lines).drop("rounded_amount"))
    quarantine_task = partial(quarantine, run.warehouse, cleaned)
    return run_concurrently(
        spark, [partial(export_cleaned, run, cleaned), quarantine_task]
    )[0]


def payment_file_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Check each file with a valid header: fail on no valid records, warn on duplicate payment ids."""
    return validate_files(clean_lines(read_table(spark, source, "payment_file_lines")))
