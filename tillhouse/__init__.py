"""A retail data warehouse on Spark: ingestion, cleaning, star schemas, checks and sales reports."""

from tillhouse.errors import MissingTableError, QualityError
from tillhouse.run import Run
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse

__all__ = ["MissingTableError", "QualityError", "Run", "Warehouse", "build_session"]
