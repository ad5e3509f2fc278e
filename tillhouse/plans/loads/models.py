"""The star and OLAP models, which share load logic but differ in keys and validation rules."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.common import ColumnOrName
from tillhouse.functions.dates import clock_text, date_key, time_key
from tillhouse.sources.warehouse import Table, Warehouse, by_id_range


@dataclass(frozen=True)
class StarModel:
    """A star schema in one layer of the warehouse.

    If ``complete_members`` is set, a customer or product is loaded into its dimension only when
    all of its attributes are non-null.
    """

    layer: str
    schemas: Mapping[str, StructType]
    date_key: Callable[[ColumnOrName], Column]
    time_key: Callable[[ColumnOrName], Column]
    complete_members: bool

    def table(self, warehouse: Warehouse, name: str) -> Table:
        """Return one of the model's tables, creating it if it does not exist.

        The fact table also stores the source ``row_no``, so that a fact can only be overwritten
        by a later row.
        """
        if name != "fact_sales":
            return warehouse.create(f"{self.layer}/{name}", self.schemas[name])
        schema = schemas.with_columns(self.schemas[name], row_no=schemas.BIGINT)
        return warehouse.create(f"{self.layer}/{name}", schema, by_id_range("sale_id"))

    def empty(self, warehouse: Warehouse) -> None:
        """Truncate facts, then dimensions, along with their quarantines. Resets surrogate keys."""
        for name in reversed(self.schemas):
            for table_name in (
                f"quarantine/{self.layer}_{name}",
                f"{self.layer}/{name}",
            ):
                warehouse.table(table_name).truncate()


STAR = StarModel("star", schemas.STAR, date_key, time_key, complete_members=False)
OLAP = StarModel("olap", schemas.OLAP, F.to_date, clock_text, complete_members=True)
MODELS = {model.layer: model for model in (STAR, OLAP)}
