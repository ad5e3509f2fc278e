"""Binary file I/O for Spark tasks on a shared file system.

Each task attempt writes to a unique file name, and only names returned by successful attempts are
added to the directory's manifest. Partial files left by a lost executor are therefore never read.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession


def unique_file_name(suffix: str) -> str:
    """Return a file name unique to the current task attempt."""
    return f"part-{TaskContext.get().partitionId():07d}-{uuid4().hex}{suffix}"


@contextmanager
def create(location: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a new file for writing in a directory, given as an absolute path or a URI."""
    fs, directory = _resolve_location(location)
    fs.create_dir(directory)
    with fs.open_output_stream(
        f"{directory}/{name}", None, buffer_size=1 << 20
    ) as stream:
        yield stream


def open_file(location: str) -> pa.NativeFile:
    """Open a file, given as an absolute path or a URI, for reading without decompression."""
    fs, path = _resolve_location(location)
    return fs.open_input_stream(path, compression=None)


def write_manifest(files: DataFrame, location: str) -> None:
    """Write the manifest that publishes a directory's files. Fails if one already exists."""
    files.write.parquet(f"{location}/manifest")


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read the manifest of a directory's published files."""
    return spark.read.parquet(f"{location}/manifest")


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a file listing into as many partitions as it has rows."""
    return files.repartition(max(1, files.count()))


def _resolve_location(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        location if location.startswith("/") else quote(location, ":/@")
    )
