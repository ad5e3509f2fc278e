"""Materialize intermediate results so they are computed once and survive executor loss."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import session_setting, get_shuffle_partitions
from tillhouse.sources.folders import Folder

# Staged columns are mostly IDs, for which dictionary encoding costs time and saves no space.
_FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v2",
}

_ROWS_PER_FILE = 250_000
_COALESCE_THRESHOLD = 32

_ADAPT_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_PERSIST_LOCK = threading.Lock()
_STAGED_IN_SCOPE: ContextVar[list[Folder]] = ContextVar("staged_in_scope")


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long as
    the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/tillhouse/{purpose}/{uuid4().hex}"


def staged(rows: DataFrame, about: int | None = None) -> DataFrame:
    """Write ``rows`` to the scratch directory as Parquet and read them back.

    This truncates the lineage like a checkpoint and allows column pruning in downstream reads.
    The files are removed when Spark stops or the enclosing ``staging_scope`` exits.

    ``about`` is the estimated row count of a narrow table. If it is small relative to the number
    of shuffle partitions, the data is first repartitioned into fewer files, since each file has a
    fixed cost to commit and open.
    """
    if about is not None:
        num_files = about // _ROWS_PER_FILE + 1
        if num_files * _COALESCE_THRESHOLD <= get_shuffle_partitions(rows.sparkSession):
            rows = rows.repartition(num_files)
    location = new_scratch_path(rows.sparkSession, "staging")
    rows.write.options(**_FAST_PARQUET_OPTIONS).parquet(location)
    folder = Folder(rows.sparkSession, location)
    folder.remove_at_exit()
    _STAGED_IN_SCOPE.get([]).append(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete files staged in the block on exit, so long-running jobs do not accumulate them."""
    staged_folders = []
    token = _STAGED_IN_SCOPE.set(staged_folders)
    try:
        yield
    finally:
        _STAGED_IN_SCOPE.reset(token)
        for folder in staged_folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    # Let AQE optimize the cached plan; otherwise it keeps small or skewed shuffle partitions.
    with _PERSIST_LOCK, session_setting(rows.sparkSession, _ADAPT_CACHED_PLANS, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
