"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType
from typing import get_type_hints

from pyspark.sql import DataFrame

from docketry.plans import (
    cases,
    imports,
    modelling,
    pages,
    people,
    publishing,
    releases,
    routines,
    snapshots,
    storage,
    streams,
    studies,
    updates,
)

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs that require only ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: job
        for name, job in discover_commands().items()
        if not _requires_extra_args(job)
    }


def discover_commands() -> dict[str, Job]:
    """Return all jobs by name, including those that require a source or an output directory."""
    return _find_jobs(
        publishing,
        routines,
        updates,
        releases,
        cases,
        pages,
        snapshots,
        storage,
        imports,
        studies,
        people,
        modelling,
        streams,
    )


def _requires_extra_args(job: Job) -> bool:
    extra_params = list(inspect.signature(job).parameters.values())[2:]
    return any(parameter.default is parameter.empty for parameter in extra_params)


def _find_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find the public functions that take ``(spark, data_dir, ...)`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and get_type_hints(function)["return"] is DataFrame
    }
