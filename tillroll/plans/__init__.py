"""Predefined jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that write data use a fresh warehouse in the cluster's shared scratch directory, so ``data_dir``
is never modified. The ``*_sql`` modules provide equivalent DuckDB queries for the tests.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_MODULES = (
    "profiling",
    "cleaning",
    "normalize",
    "quality",
    "warehouse",
    "customers",
    "demand",
    "products",
    "sales",
    "models",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name. Every public function defined in ``JOB_MODULES`` is a job."""
    modules = (
        import_module(f"{__name__}.{module_name}") for module_name in JOB_MODULES
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
