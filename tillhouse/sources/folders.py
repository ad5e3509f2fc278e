"""Small-file I/O and directory listings on any Hadoop file system configured in Spark."""

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder on HDFS, an object store or the local disk. It need not exist yet."""

    spark: SparkSession
    location: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.location}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of the non-hidden entries."""
        if not self._files.exists(self._path):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the total size of the folder's files in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file."""
        stream = self._files.create(self._child(name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a small file via a rename. Return False if it already exists."""
        temp_name = f"_{uuid4().hex}"
        self.write_text(temp_name, text)
        return self.move(temp_name, self / name)

    def move(self, name: str, target: "Folder") -> bool:
        """Rename an entry to the location of ``target``. Return False if the target exists."""
        if self._files.exists(target._path):
            return False
        self._files.mkdirs(target._path.getParent())
        return self._files.rename(self._child(name), target._path)

    def remove(self) -> None:
        """Delete the folder immediately. Use only on folders created by this process."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when Spark exits. Use only on folders this process has just created."""
        self._files.deleteOnExit(self._path)

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")
