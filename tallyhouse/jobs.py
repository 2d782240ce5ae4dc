"""Discovery of jobs that take a SparkSession and a directory of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans.refresh",
    "plans.ingest",
    "plans.cleaning",
    "plans.star",
    "plans.reports",
    "plans.quality",
    "plans.operations",
    "plans.incremental",
    "plans.masterdata",
    "plans.governance",
    "plans.insights",
    "plans.models",
    "streaming",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Collect the public DataFrame-returning functions of each package's ``queries`` module, keyed by name."""
    modules = (import_module(f"tallyhouse.{package}.queries") for package in _PACKAGES)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and job.__annotations__["return"] == "DataFrame"
    }
