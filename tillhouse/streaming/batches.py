"""Helpers for streaming files from a folder and writing each micro-batch to the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse import schemas
from tillhouse.sources.scratch import staging_scope
from tillhouse.sources.warehouse import Warehouse

MAX_BATCH_BYTES = 256 * 1024**3

# Raise maxFileAge: by default Spark ignores files more than a week older than the newest one.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
_FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"


def read_inbox_stream(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream the Parquet files under ``<inbox>/<table>`` using the table's declared schema.

    Move each delivery into the inbox as a single file or folder so it appears atomically. A large
    backlog is split into micro-batches, possibly mid-delivery; no job depends on batch boundaries.
    """
    reader = spark.readStream.schema(schemas.INPUTS[table]).options(
        **_FILE_SOURCE_OPTIONS
    )
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(
        f"{inbox}/{table}"
    )


def read_inbox_batch(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Read all of a table's inbox files, whether or not ``read_inbox_stream`` has consumed them."""
    return (
        spark.read.schema(schemas.INPUTS[table])
        .options(**_FILE_SOURCE_OPTIONS)
        .parquet(f"{inbox}/{table}")
    )


def stream_file_paths(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the ``path`` of each new file under ``folder`` without opening the files."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_COLUMNS)
        .options(**_FILE_SOURCE_OPTIONS)
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch).load(folder).select("path")
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    stream_name: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, checkpointed in the warehouse so it resumes on restart.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the query processes the
    available data and stops. Files staged by a micro-batch are removed when that batch ends.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(staging_scope()(process_batch))
        .outputMode(output_mode)
        .option(
            "checkpointLocation", (warehouse.root / "_streams" / stream_name).location
        )
        .trigger(**trigger)
        .start()
    )
