"""Discovery and introspection of the built-in jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from panelcast.plans import (
    backtests,
    blending,
    diagnostics,
    features,
    forecasts,
    ingestion,
    lookups,
    maintenance,
    profiles,
    training,
)
from panelcast.streaming import feed, intake, requests

Job = Callable[..., DataFrame]

_BATCH_MODULES = (forecasts, lookups, ingestion, profiles, features, training, blending)
_JOB_MODULES = (
    *_BATCH_MODULES,
    backtests,
    diagnostics,
    maintenance,
    intake,
    feed,
    requests,
)


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions that take ``(spark, data_dir, ...)``, by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and get_job_parameters(function)[:2] == ["spark", "data_dir"]
    }


def get_job_parameters(job: Job) -> list[str]:
    """Return the job's parameter names."""
    return list(inspect.signature(job).parameters)


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
