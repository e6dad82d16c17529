"""Runnable jobs. Each reads a data directory, applies operators, writes any outputs, and returns its result.

A job is a function of ``(spark, data_dir)`` whose other parameters are keyword-only with defaults. Where the result
can be expressed in SQL, a ``JOB_NAME_SQL`` constant next to the job holds the query; see :mod:`tracetide.plans.sql`.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in this package, keyed by name and ordered by module."""
    return discover_jobs(
        *[
            importlib.import_module(module_info.name)
            for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
        ]
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }
