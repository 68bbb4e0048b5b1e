"""Registry of the jobs available from the command line."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from cellweek.plans import (
    checks,
    drift,
    evaluation,
    experiments,
    exploration,
    features,
    hotspots,
    importances,
    ingest,
    maintenance,
    predictions,
    profiling,
    promotion,
    scoring,
    spatial,
    stages,
    steps,
    training,
    trends,
)
from cellweek.streaming import predictions as prediction_streams
from cellweek.streaming import reports as report_streams

JOB_MODULES = [
    stages,
    ingest,
    profiling,
    hotspots,
    spatial,
    trends,
    exploration,
    features,
    training,
    experiments,
    promotion,
    evaluation,
    importances,
    scoring,
    predictions,
    drift,
    checks,
    maintenance,
    report_streams,
    prediction_streams,
    steps,
]


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
