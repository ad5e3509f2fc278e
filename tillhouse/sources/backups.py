"""Timestamped full-table backups with count-based retention."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.sources.warehouse import Warehouse

MAX_BACKUPS = 7


@dataclass(frozen=True)
class BackupStore:
    """Backups of one table, each stored as a separate table at ``backups/<name>/yyyyMMdd_HHmmss``."""

    warehouse: Warehouse
    name: str
    keep: int = MAX_BACKUPS

    def take(self, df: DataFrame, backup_time: datetime) -> None:
        """Save a backup and retire all but the latest ``keep``. A rerun keeps its original backup."""
        name = f"{self._layer}/{backup_time:%Y%m%d_%H%M%S}"
        if not self.warehouse.table(name).exists():
            self.warehouse.save(name, df)
        for timestamp in self.warehouse.tables(self._layer)[: -self.keep]:
            self.warehouse.table(f"{self._layer}/{timestamp}").retire()

    def copies(self) -> dict[str, DataFrame]:
        """Return the retained backups keyed by timestamp, oldest first."""
        return self.warehouse.read_layer(self._layer)

    @property
    def _layer(self) -> str:
        return f"backups/{self.name}"
