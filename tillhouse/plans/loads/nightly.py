"""Nightly pipeline that loads source data through the raw, star and OLAP layers."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import MissingTableError, QualityError
from tillhouse.plans.loads.conform import star_to_olap_copy
from tillhouse.plans.loads.dimensions import load_dimensions
from tillhouse.plans.loads.fact_merge import merge_facts, record_first_payments
from tillhouse.plans.loads.facts import screened_by_sale
from tillhouse.plans.loads.landing import land_source, landing_as_source
from tillhouse.plans.loads.models import STAR
from tillhouse.plans.quality.layers import warehouse_table_sizes
from tillhouse.plans.quality.stars import stored_star_validation
from tillhouse.run import FAILED, PASSED, Run
from tillhouse.sources.tables import Source

log = logging.getLogger(__name__)

MAX_RETRIES = 2


def nightly_run(
    spark: SparkSession,
    source: Source,
    run: Run | None = None,
    *,
    stop_after: str | None = None,
) -> DataFrame:
    """Ingest the source, load the star schema, copy it to the OLAP layer and return table sizes.

    Sales corrected or paid since the previous run are updated in both layers and keep their keys.

    Restarting with the same run id skips completed stages. Every stage is idempotent, and a failed
    stage is retried up to ``MAX_RETRIES`` times, except on missing-table or data quality errors.
    """
    run = run or Run.start(spark)
    stages = {
        "landing": lambda: land_source(run, source),
        "star_dimensions": lambda: load_dimensions(
            run.warehouse, STAR, landing_as_source(run)
        ),
        "star_facts": lambda: _load_star_facts(run),
        "olap": lambda: star_to_olap_copy(run),
    }
    if stop_after is not None and stop_after not in stages:
        raise ValueError(f"stop_after must be one of {', '.join(stages)}")
    outcomes = run.outcomes()
    for name, stage in stages.items():
        if outcomes.get(name) != PASSED:
            _run_stage(run, name, stage)
        if name == stop_after:
            break
    return warehouse_table_sizes(run)


def nightly_run_resume(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Simulate recovery by stopping the nightly run after ``star_dimensions`` and resuming it."""
    run = run or Run.start(spark)
    nightly_run(spark, source, run, stop_after="star_dimensions")
    return nightly_run(spark, source, run)


def _run_stage(run: Run, name: str, stage: Callable[[], object]) -> None:
    for retries_left in range(MAX_RETRIES, -1, -1):
        try:
            stage()
        except Exception as error:
            if not retries_left or isinstance(error, (MissingTableError, QualityError)):
                run.record(name, FAILED)
                raise
            log.warning("Stage %s failed and is tried again: %s", name, error)
        else:
            run.record(name, PASSED)
            return


def _load_star_facts(run: Run) -> None:
    landing_tables = landing_as_source(run)
    paid_sale_ids = record_first_payments(run.warehouse, landing_tables["ops_payments"])
    with screened_by_sale(
        run.warehouse, [STAR], landing_tables["raw_sales"]
    ) as validated_by_layer:
        merge_facts(
            run.warehouse,
            STAR,
            validated_by_layer[STAR.layer],
            paid_sale_ids,
            is_full_copy=True,
        )
    stored_star_validation(run, layer=STAR.layer)
