"""Expose the cleaning rules as SQL functions for use in Spark SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import dates, money, parsing, text

# Maps each function to the SQL type of its argument.
_FUNCTIONS = {
    parsing.parse_integer: "STRING",
    parsing.parse_timestamp: "STRING",
    parsing.parse_amount: "STRING",
    parsing.parse_loose_amount: "STRING",
    text.normalized: "STRING",
    dates.date_key: "DATE",
    dates.time_key: "TIMESTAMP_NTZ",
    dates.day_part: "TIMESTAMP_NTZ",
    dates.date_from_key: "INT",
    dates.clock_from_key: "INT",
    money.price_tier: "DECIMAL(10, 2)",
}


def register_functions(spark: SparkSession) -> None:
    """Register each rule by name as a temporary SQL function. Spark inlines them into queries."""
    for function, arg_type in _FUNCTIONS.items():
        ddl_prefix = f"CREATE OR REPLACE TEMPORARY FUNCTION {function.__name__}(value {arg_type})"
        expr_df = spark.sql(f"SELECT CAST(NULL AS {arg_type}) AS value").select(
            function("value")
        )
        spark.sql(f"{ddl_prefix} RETURN {_extract_expression_sql(expr_df)}")


def _extract_expression_sql(df: DataFrame) -> str:
    """Extract the SQL for a DataFrame's only column, so each rule is defined only once."""
    return df._jdf.queryExecution().analyzed().projectList().head().child().sql()
