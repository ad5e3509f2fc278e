"""Job run context: the target warehouse, run time and step outcomes."""

import logging
from dataclasses import dataclass
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import QualityError
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PASSED = "passed"
FAILED = "failed"


@dataclass(frozen=True)
class Run:
    """Execution context for a job that writes to the warehouse.

    The outcome of each check and stage is persisted in the warehouse under the run id, so a
    scheduler can read it and a restart with the same id can resume. A failed check marks the run
    as failed and lets the job finish; in a ``strict`` run it raises instead.
    """

    warehouse: Warehouse
    id: str
    time: datetime
    strict: bool = False

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        location: str | None = None,
        *,
        run_id: str | None = None,
        time: datetime | None = None,
        strict: bool = False,
    ) -> "Run":
        """Start a run on the warehouse at ``location``, or a new one in the shared scratch folder."""
        time = time or datetime.now(timezone.utc).replace(tzinfo=None)
        run_id = run_id or f"{time:%Y%m%d_%H%M%S}_{uuid4().hex[:8]}"
        if location is None:
            location = new_scratch_path(spark, "warehouse")
            log.info("Run %s writes to a new warehouse at %s", run_id, location)
        return cls(Warehouse(spark, location), run_id, time, strict)

    @property
    def spark(self) -> SparkSession:
        """The Spark session used by this run."""
        return self.warehouse.spark

    def report(
        self, name: str, df: DataFrame, failed: Column | None = None
    ) -> DataFrame:
        """Append ``df`` to ``reports/<name>``, tagged with the run id and time, and return its rows.

        The run fails if ``failed`` is true for any row.
        """
        audit_cols = {
            "run_id": F.lit(self.id),
            "run_time": timestamp_ntz_literal(self.time),
        }
        report_df = df.withColumns(audit_cols)
        saved_df = self.warehouse.create(f"reports/{name}", report_df.schema).append(
            report_df
        )
        if failed is not None:
            self.check(name, passed=saved_df.filter(failed).isEmpty())
        return saved_df.drop(*audit_cols)

    def check(self, name: str, passed: bool) -> None:
        """Record the outcome of a check."""
        self.record(name, PASSED if passed else FAILED)
        if not passed:
            message = f"Run {self.id} failed the check {name}"
            if self.strict:
                raise QualityError(message)
            log.warning(message)

    def record(self, step: str, outcome: str) -> None:
        """Persist the outcome of a step, overwriting any previous one."""
        self._folder.write_text(step, outcome)

    def outcomes(self) -> dict[str, str]:
        """Return the outcomes recorded so far, keyed by step."""
        return {step: self._folder.read_text(step) for step in self._folder.names()}

    def failures(self) -> list[str]:
        """Return the names of the failed steps."""
        return [step for step, outcome in self.outcomes().items() if outcome == FAILED]

    @property
    def _folder(self) -> Folder:
        return self.warehouse.root / "_runs" / self.id
