"""Versioned Parquet tables with atomic writes.

Spark writes each change to a new folder. A small version file listing the table's folders is then
committed with an atomic rename. As a result, an interrupted job never exposes a partial write, a
table can be overwritten from its own data, and a DataFrame keeps the snapshot it was read from.
This module never deletes data: ``Table.unused_folders`` lists the folders that can be expired.

Small updates are written as amendments: delta files that are merged with the base rows on read.
Their partitions are rewritten only once enough amendments have accumulated.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillhouse.errors import ConcurrentWriteError, MissingTableError
from tillhouse.operators.columns import align_to_schema
from tillhouse.operators.joins import anti_join
from tillhouse.operators.key_sets import KeySet
from tillhouse.sources.folders import Folder

IDS_PER_PARTITION = 10_000_000
MAX_ID_PARTITIONS = 4096
MAX_FOLDERS_PER_PARTITION = 64
# Reads broadcast the amended keys up to this row count. Above it, they use a ``KeySet``.
MAX_AMENDED_ROWS = 1_000_000

_PARTITION_COLUMN = "part"
_FILES_PER_TASK = 8


def by_month(column: str) -> str:
    """Return a partition expression for the month of a date or timestamp column."""
    return f"trunc(to_date({column}), 'month')"


def by_id_range(column: str, width: int = IDS_PER_PARTITION) -> str:
    """Return a partition expression for ID ranges, so recent IDs fall into few partitions.

    The ranges wrap around, which bounds the partition count however sparse the IDs are.
    """
    return f"pmod({column} div {width}, {MAX_ID_PARTITIONS})"


class Batch(NamedTuple):
    """Identifier of a batch within a feed, such as a stream. Committed atomically with its rows."""

    feed: str
    number: int


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    made_by: str | None = None
    # Row counts of the amendment folders (a subset of ``folders``), and their merge key columns.
    amendments: dict[str, int] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    highest_keys: dict[str, tuple[int, str]] = field(default_factory=dict)

    @property
    def stamp(self) -> str:
        """Folder name prefix for writes based on this version, so they sort chronologically."""
        return f"{self.number:010d}"

    def partition(self) -> Column | None:
        if self.partition_by is None:
            return None
        return F.expr(f"coalesce(cast({self.partition_by} AS string), 'none')")


def _version_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2]


def _filter_by_keys(df: DataFrame, key_set: KeySet | None) -> DataFrame:
    return df if key_set is None else key_set.inside(df)


class Table:
    """A versioned table that supports a single writer and any number of concurrent readers."""

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.location = folder.location
        self._data = folder / "data"
        self._versions = folder / "versions"

    def exists(self) -> bool:
        """Return whether the table has been created and not dropped."""
        return self._latest().schema is not None

    def has_been_written(self) -> bool:
        """Return whether the table has been written to since creation, even by an empty load."""
        latest = self._latest()
        return latest.number > 1 or bool(latest.folders)

    def is_empty(self) -> bool:
        """Return whether the table has no rows or does not exist."""
        return not self._latest().folders or self.read().isEmpty()

    def create(self, schema: StructType, partition_by: str | None = None) -> "Table":
        """Create an empty table if it does not already exist."""
        latest = self._latest()
        if latest.schema is None:
            self._publish(latest, schema=schema.jsonValue(), partition_by=partition_by)
        return self

    def read(
        self, partitions: Collection[str] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current version, optionally filtered by ``partitions`` and ``keys``."""
        version = self._current()
        folders = version.folders
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        if keys is None:
            return self._rows(version, folders)
        schema = StructType.fromJson(version.schema)
        key_set = KeySet(
            align_to_schema(keys, StructType([schema[name] for name in keys.columns]))
        )
        # Amendments only replace rows with the same key, so the filter can run before any shuffle.
        if version.amendments and set(keys.columns) <= set(version.key):
            return self._rows(version, folders, key_set)
        return key_set.inside(self._rows(version, folders))

    def read_since(self, version_number: int) -> tuple[DataFrame, DataFrame]:
        """Split the current rows into those untouched since the given version and the rest."""
        version = self._current()
        previous = self._version(_version_file_name(version_number))
        shared = set(previous.folders) - version.amendments.keys()
        unchanged_df = self._scan(
            version, [name for name in version.folders if name in shared]
        )
        if version.amendments:
            unchanged_df = self._unamended(
                version, unchanged_df, list(version.amendments)
            )
        return unchanged_df, self._rows(
            version, [f for f in version.folders if f not in shared]
        )

    def highest_key(self, surrogate: str) -> int:
        """Return a surrogate key's high-water mark since the table was last empty, or 0.

        Only the table's writer may call this. The result is committed to the table metadata, so
        the next call scans only new rows.
        """
        version = self._current()
        if not version.folders:
            return 0
        max_key, last_stamp = version.highest_keys.get(surrogate, (0, ""))
        if new_folders := [
            folder for folder in version.folders if folder >= last_stamp
        ]:
            max_key = max(
                max_key,
                self._scan(version, new_folders).agg(F.max(surrogate)).first()[0] or 0,
            )
            self._publish(version, highest_keys={surrogate: (max_key, version.stamp)})
        return max_key

    def partition(self) -> Column | None:
        """Return the partition value expression, or None if the table is unpartitioned."""
        return self._current().partition()

    def partitions_of(self, df: DataFrame) -> dict[str, int] | None:
        """Return the row count of ``df`` per partition, or None if the table is unpartitioned."""
        partition_expr = self.partition()
        if partition_expr is None:
            return None
        return dict(df.groupBy(partition_expr).count().collect())

    def clustered(self, df: DataFrame, partitions: Collection[str] | None) -> DataFrame:
        """Rebalance ``df`` by partition if each task would otherwise write many small files."""
        if partitions is None or len(partitions) <= _FILES_PER_TASK:
            return df
        with_partition_df = df.withColumn(_PARTITION_COLUMN, self.partition())
        return with_partition_df.hint("rebalance", _PARTITION_COLUMN).drop(
            _PARTITION_COLUMN
        )

    def changes_since(self, version_number: int | None) -> tuple[int, set[str]]:
        """Return the current version number and the partitions changed since the given version."""
        current = self._current()
        previous = (
            _TableVersion()
            if version_number is None
            else self._version(_version_file_name(version_number))
        )
        changed_folders = set(current.folders) ^ set(previous.folders)
        return current.number, {
            _parse_partition_value(folder) for folder in changed_folders
        }

    def last_batch(self, feed: str) -> int | None:
        """Return the feed's last batch ID, or None if the feed did not make the latest commit."""
        version = self._current()
        return version.batches.get(feed) if version.made_by == feed else None

    def append(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Append ``df``, aligned to the table schema, and return the written rows.

        Replaying an already committed batch is a no-op.
        """
        version = self._current()
        if batch and batch.number <= version.batches.get(batch.feed, -1):
            return self._scan(version, [])
        new_folders = self._write(version, df)
        self._publish(version, batch, folders=self._compacted(version) + new_folders)
        return self._scan(version, new_folders)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the table, or only the given partitions, with ``df``.

        A listed partition with no rows in ``df`` becomes empty. Other partitions keep their
        existing files, and any rows for them are appended.
        """
        version = self._current()
        retained_folders = []
        if partitions is not None:
            retained_folders = [
                folder
                for folder in version.folders
                if _parse_partition_value(folder) not in partitions
            ]
        self._publish(
            version, batch, folders=retained_folders + self._write(version, df)
        )

    def has_room_for(self, row_counts: Mapping[str, int], max_ratio: float = 0) -> bool:
        """Return whether ``row_counts`` more rows per partition fit within the amendment limit.

        The total may exceed ``MAX_AMENDED_ROWS`` if it is at most ``max_ratio`` of the base rows
        that compacting the amendments would rewrite.
        """
        version = self._current()
        amended_count = sum(version.amendments.values()) + sum(row_counts.values())
        if amended_count <= MAX_AMENDED_ROWS:
            return True
        partitions = row_counts.keys() | self.amended_partitions()
        folders = [
            name
            for name in version.folders
            if _parse_partition_value(name) in partitions
        ]
        base_folders = [name for name in folders if name not in version.amendments]
        return (
            max_ratio > 0
            and amended_count <= max_ratio * self._scan(version, base_folders).count()
        )

    def amend(
        self,
        df: DataFrame,
        key: Sequence[str],
        row_counts: Mapping[str, int],
        max_ratio: float = 0,
        inserts_df: DataFrame | None = None,
    ) -> bool:
        """Upsert ``df`` as an amendment, superseding all rows with its keys without a rewrite.

        ``row_counts`` is an upper bound on the rows per partition. Returns False without writing
        if they exceed the amendment limit for ``max_ratio``, or if existing amendments use a
        different key. ``inserts_df`` holds rows with new keys, which are appended in the same
        commit and do not count toward the limit.
        """
        version = self._current()
        folders, amendments = version.folders, version.amendments
        if inserts_df is None and row_counts.keys().isdisjoint(
            map(_parse_partition_value, folders)
        ):
            self.append(self.clustered(df, row_counts))
            return True
        if (amendments and version.key != list(key)) or not self.has_room_for(
            row_counts, max_ratio
        ):
            return False
        df = align_to_schema(df, StructType.fromJson(version.schema))
        if (
            len({folder.partition("/")[0] for folder in amendments})
            >= MAX_FOLDERS_PER_PARTITION
        ):
            prior_amendments_df = self._amended(version, list(amendments))
            df = anti_join(prior_amendments_df, df, key).union(df).hint("rebalance")
            folders = [folder for folder in folders if folder not in amendments]
            amendments, row_counts = {}, self.partitions_of(df)
        new_folders = self._write(version, self.clustered(df, row_counts))
        amendments = amendments | {
            folder: row_counts[_parse_partition_value(folder)] for folder in new_folders
        }
        if inserts_df is not None:
            new_folders += self._write(version, inserts_df)
        self._publish(
            version, folders=folders + new_folders, amendments=amendments, key=list(key)
        )
        return True

    def amended_partitions(self) -> set[str]:
        """Return the partitions with amendments. Overwriting one with its own rows compacts it."""
        return set(map(_parse_partition_value, self._current().amendments))

    def save(self, df: DataFrame) -> DataFrame:
        """Atomically create or replace the table from ``df`` and return the written rows."""
        version = replace(
            self._latest(), schema=df.schema.jsonValue(), partition_by=None
        )
        new_folders = self._write(version, df)
        self._publish(version, folders=new_folders)
        return self._scan(version, new_folders)

    def add_column(self, name: str, data_type: DataType) -> None:
        """Add a column if it does not already exist. Its value is null for existing rows."""
        version = self._current()
        schema = StructType.fromJson(version.schema)
        if name not in schema.names:
            self._publish(version, schema=schema.add(name, data_type).jsonValue())

    def truncate(self) -> None:
        """Remove all rows from the table, if it exists."""
        version = self._latest()
        if version.folders:
            self._publish(version, folders=[], highest_keys={})

    def retire(self) -> None:
        """Drop the table from the warehouse, leaving all its data folders unreferenced."""
        self._publish(_TableVersion(self._current().number))

    def unused_folders(self) -> list[str]:
        """List folders orphaned by old versions and aborted writes. Do not call during a write."""
        referenced = set(self._latest().folders)
        partitioned_writes = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        candidates = []
        for write_id in self._data.names():
            if write_id in partitioned_writes:
                candidates += [
                    f"{write_id}/{name}" for name in (self._data / write_id).names()
                ]
            else:
                candidates.append(write_id)
        return [
            (self._data / folder).location
            for folder in candidates
            if folder not in referenced
        ]

    def _rows(
        self, version: _TableVersion, folders: list[str], key_set: KeySet | None = None
    ) -> DataFrame:
        amended_partitions = {
            _parse_partition_value(folder)
            for folder in folders
            if folder in version.amendments
        }
        unamended_df = self._scan(
            version,
            [f for f in folders if _parse_partition_value(f) not in amended_partitions],
        )
        unamended_df = _filter_by_keys(unamended_df, key_set)
        if not amended_partitions:
            return unamended_df
        folders_to_merge = [
            folder
            for folder in folders
            if _parse_partition_value(folder) in amended_partitions
        ]
        return unamended_df.union(self._amended(version, folders_to_merge, key_set))

    def _unamended(
        self,
        version: _TableVersion,
        base_df: DataFrame,
        amendment_folders: list[str],
        key_set: KeySet | None = None,
    ) -> DataFrame:
        keys_df = _filter_by_keys(
            self._scan(version, amendment_folders), key_set
        ).select(*version.key)
        if (
            sum(version.amendments[folder] for folder in amendment_folders)
            <= MAX_AMENDED_ROWS
        ):
            return anti_join(base_df, F.broadcast(keys_df), version.key)
        return KeySet(keys_df).outside(base_df)

    def _amended(
        self, version: _TableVersion, folders: list[str], key_set: KeySet | None = None
    ) -> DataFrame:
        """Return each key's rows from its latest amendment, falling back to the base rows."""
        amendment_folders = [
            folder for folder in folders if folder in version.amendments
        ]
        base_df = self._scan(
            version, [name for name in folders if name not in version.amendments]
        )
        changes_df = self._scan(version, amendment_folders)
        unchanged_df = self._unamended(
            version, _filter_by_keys(base_df, key_set), amendment_folders, key_set
        )
        if len(amendment_folders) > len(
            set(map(_parse_partition_value, amendment_folders))
        ):
            write_id = F.element_at(F.split("_metadata.file_path", "/"), -3)
            recency_rank = F.rank().over(
                Window.partitionBy(*version.key).orderBy(F.desc("_write"))
            )
            changes_df = _filter_by_keys(
                changes_df.withColumn("_write", write_id), key_set
            )
            changes_df = changes_df.withColumn("_age", recency_rank).filter("_age = 1")
        else:
            changes_df = _filter_by_keys(changes_df, key_set)
        return unchanged_df.union(changes_df.select(*base_df.columns))

    def _compacted(self, version: _TableVersion) -> list[str]:
        """Compact the smaller half of each fragmented partition's folders; return the new list."""
        folders_by_partition = defaultdict(list)
        for folder in version.folders:
            if folder not in version.amendments:
                folders_by_partition[_parse_partition_value(folder)].append(folder)
        to_compact = set()
        for folders in folders_by_partition.values():
            if len(folders) >= MAX_FOLDERS_PER_PARTITION:
                folders.sort(key=lambda folder: (self._data / folder).size())
                to_compact.update(folders[: len(folders) // 2 + 1])
        if not to_compact:
            return version.folders
        df = self.clustered(
            self._scan(version, list(to_compact)),
            set(map(_parse_partition_value, to_compact)),
        )
        return [
            name for name in version.folders if name not in to_compact
        ] + self._write(version, df)

    def _write(self, version: _TableVersion, df: DataFrame) -> list[str]:
        df = align_to_schema(df, StructType.fromJson(version.schema))
        write_id = f"{version.stamp}-{uuid4().hex}"
        target = self._data / write_id
        if version.partition_by is None:
            df.write.parquet(target.location)
            return [write_id]
        with_partition_df = df.withColumn(_PARTITION_COLUMN, version.partition())
        with_partition_df.write.partitionBy(_PARTITION_COLUMN).parquet(target.location)
        return [f"{write_id}/{name}" for name in target.names()]

    def _scan(self, version: _TableVersion, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        locations = [(self._data / folder).location for folder in folders]
        return self.spark.read.schema(schema).parquet(*locations)

    def _latest(self) -> _TableVersion:
        file_name = self._versions.last_name("*.json")
        return self._version(file_name) if file_name else _TableVersion()

    def _version(self, file_name: str) -> _TableVersion:
        return _TableVersion(**json.loads(self._versions.read_text(file_name)))

    def _current(self) -> _TableVersion:
        version = self._latest()
        if version.schema is None:
            raise MissingTableError(f"There is no table at {self.location}")
        return version

    def _publish(
        self, base: _TableVersion, batch: Batch | None = None, **changes
    ) -> None:
        batches = base.batches | ({batch.feed: batch.number} if batch else {})
        version = replace(base, number=base.number + 1, batches=batches, **changes)
        referenced = set(version.folders)
        amendments = {
            name: count
            for name, count in version.amendments.items()
            if name in referenced
        }
        version = replace(version, made_by=batch and batch.feed, amendments=amendments)
        if not self._versions.publish_text(
            _version_file_name(version.number), json.dumps(asdict(version))
        ):
            raise ConcurrentWriteError(
                f"{self.location} changed while it was being written"
            )


class Warehouse:
    """A folder of tables named ``<layer>/<table>``, such as ``star/fact_sales``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, str(location).rstrip("/"))

    def table(self, name: str) -> Table:
        """Return a handle to the named table, whether or not it exists."""
        return Table(self.root / name)

    def create(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> Table:
        """Return the named table, creating an empty one if it does not exist."""
        return self.table(name).create(schema, partition_by)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace the named table from ``df`` and return the written rows."""
        return self.table(name).save(df)

    def tables(self, layer: str) -> list[str]:
        """Return the sorted names of the tables in a layer."""
        names = (self.root / layer).names()
        return [name for name in names if self.table(f"{layer}/{name}").exists()]

    def read_layer(self, layer: str) -> dict[str, DataFrame]:
        """Read all tables in a layer, keyed by name."""
        return {name: self.read(f"{layer}/{name}") for name in self.tables(layer)}

    def register_views(self, layer: str, prefix: str = "") -> None:
        """Register the current snapshot of each table in a layer as a temporary view."""
        for name, df in self.read_layer(layer).items():
            df.createOrReplaceTempView(prefix + name)
