"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow blocks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from math import ceil
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, is_run_start
from tillhouse.operators.joins import join_lookups
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import new_scratch_path

# Small enough that a block's temporary arrays roughly fit in the CPU cache.
BLOCK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
MAX_BROADCAST_BYTES = 64 << 20

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Hash table overhead per entry, excluding the key.
_ENTRY_BYTES = 56

Batches = Iterator[pa.RecordBatch]


def utf8_text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(F.col("doc_id").cast("long"), utf8_text_or_empty().alias("text"))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _configure_session(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # The Python worker outlives this task, so release memory that other tasks may need.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    by: str = "text",
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of rows. It must return a dict of columns keyed by name."""

    def process_partition(batches: Batches) -> Batches:
        for block in blocks(batches, by, size):
            yield pa.record_batch(func(block))

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The grouping keys must keep group sizes bounded."""
    _configure_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: pa.table(func(group)), schema)


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows by a text predicate without a shuffle. Only the text column is sent to Python."""
    _configure_session(docs.sparkSession)

    def evaluate_predicate(texts: pa.Array) -> pa.Array:
        text_blocks = blocks([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([predicate(block["text"]) for block in text_blocks])
        )

    return docs.filter(F.arrow_udf(evaluate_predicate, "boolean")(utf8_text_or_empty()))


def blocks(
    batches: Iterable[pa.RecordBatch], by: str = "text", size: int = BLOCK_BYTES
) -> Batches:
    """Split batches at row boundaries, about every ``size`` bytes or list elements of ``by``."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[by].type)
            else pc.binary_length
        )
        row_offsets = lengths_to_offsets(length_func(batch[by]).to_numpy())[:-1]
        block_starts = np.flatnonzero(is_run_start(row_offsets // size)).tolist()
        for start, end in pairwise([*block_starts, len(batch)]):
            yield batch.slice(start, end - start)


def estimate_task_count(spark: SparkSession, total_work: int, max_per_task: int) -> int:
    """Return enough tasks to stay within ``max_per_task`` work each, or more to use idle cores."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(64 * total_work / max_per_task)
    )
    return max(1, parallelism, ceil(total_work / max_per_task))


def filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter a large or wide DataFrame by a ``semi`` or ``anti`` join on a materialised key column.

    The keys are broadcast if their measured size allows, which avoids shuffling ``df``.
    Otherwise this falls back to a shuffle join that splits hot keys to handle skew.
    """
    (join_key,) = keys_df.columns
    (estimated_bytes,) = keys_df.agg(
        F.sum(F.octet_length(F.col(join_key).cast("string")) + _ENTRY_BYTES)
    ).first()
    if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(keys_df), join_key, how)
    return join_lookups(df, {join_key: keys_df}, how)


def _configure_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship the package to executors.

    Batches are kept small because both the JVM and the Python worker buffer them in full.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, BATCH_BYTES)
    _ship_package(spark.sparkContext)


@cache
def _ship_package(context: SparkContext) -> None:
    """Make the library importable on executors that do not have it installed."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Running from an archive that spark-submit has already distributed.
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for path in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(path.relative_to(package_dir.parent)), path.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, new_scratch_path(spark, "code"))
    name = f"tillhouse-{uuid4().hex}.zip"
    folder.write_bytes(name, archive.getvalue())
    folder.remove_at_exit()
    context.addPyFile(f"{folder.location}/{name}")
