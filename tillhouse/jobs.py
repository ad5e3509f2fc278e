"""Job discovery and invocation.

A job is a public function that returns a DataFrame and whose positional parameters are a subset of
``spark``, ``source`` and ``run``. Its keyword-only parameters are its settings.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillhouse import plans, streaming
from tillhouse.run import Run
from tillhouse.sources.tables import Source

Job = Callable[..., DataFrame]

_CONTEXT_PARAMS = ("spark", "source", "run")


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by module and then by name."""
    return {
        name: function
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    positional_params = signature.parameters.keys() - get_job_settings(function).keys()
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and signature.return_annotation is DataFrame
        and positional_params <= set(_CONTEXT_PARAMS)
    )


def get_job_settings(job: Job) -> dict[str, inspect.Parameter]:
    """Return a job's settings (its keyword-only parameters), keyed by name."""
    parameters = inspect.signature(job).parameters
    return {
        name: param
        for name, param in parameters.items()
        if param.kind == param.KEYWORD_ONLY
    }


def uses_warehouse(job: Job) -> bool:
    """Check whether a job takes a ``run`` parameter and therefore needs a warehouse."""
    return "run" in inspect.signature(job).parameters


def invoke_job(
    job: Job, spark: SparkSession, source: Source, run: Run | None, **settings
) -> DataFrame:
    """Call a job with its settings and whichever of ``spark``, ``source`` and ``run`` it takes."""
    parameters = inspect.signature(job).parameters
    context = {
        name: value
        for name, value in zip(_CONTEXT_PARAMS, (spark, source, run))
        if name in parameters
    }
    return job(**context, **settings)
