"""Read a job's input tables using their declared schemas."""

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.errors import MissingTableError
from tillhouse.sources.folders import Folder

# A folder with one ``<table>.parquet`` per table, or a mapping of table name to DataFrame.
Source = str | Mapping[str, DataFrame]


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read the declared columns of an input table."""
    schema = schemas.INPUTS[name]
    if isinstance(source, Mapping):
        if name not in source:
            raise MissingTableError(f"The source has no table {name}")
        return source[name].select(*schema.names)
    try:
        return spark.read.schema(schema).parquet(f"{source}/{name}.parquet")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingTableError(f"{source} has no table {name}") from error
        raise


def read_tables(
    spark: SparkSession, source: Source, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the given input tables, keyed by name. Fails fast if any is missing."""
    return {name: read_table(spark, source, name) for name in names}


def read_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all input tables found in ``folder``, keyed by name."""
    file_names = Folder(spark, folder).names()
    table_names = [name for name in schemas.INPUTS if f"{name}.parquet" in file_names]
    return read_tables(spark, folder, table_names)
