"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from stockwright import maintenance
from stockwright.plans import (
    catalogue,
    files,
    inspection,
    inventory,
    models,
    orders,
    quality,
    recovery,
    relations,
    reports,
    responses,
    routines,
    summaries,
)
from stockwright.streaming import live_sales, tables

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    inspection,
    files,
    responses,
    quality,
    catalogue,
    recovery,
    inventory,
    orders,
    summaries,
    reports,
    routines,
    relations,
    models,
    tables,
    live_sales,
    maintenance,
)


def _is_job(name: str, member: object) -> bool:
    """Check whether ``member`` is a public function whose first two parameters are ``spark`` and ``data_dir``."""
    is_public_function = inspect.isfunction(member) and not name.startswith("_")
    return is_public_function and list(inspect.signature(member).parameters)[:2] == [
        "spark",
        "data_dir",
    ]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(name, member)
    }


JOBS = discover_jobs(*_JOB_MODULES)
