"""Job discovery for the command line."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from rollcall import models, plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in the job packages that take ``(spark, data_dir)``, by name."""
    jobs = {}
    for package in (plans, models, streaming):
        for info in pkgutil.iter_modules(
            package.__path__, prefix=f"{package.__name__}."
        ):
            module = importlib.import_module(info.name)
            for name, member in vars(module).items():
                if (
                    not name.startswith("_")
                    and _is_job(member)
                    and member.__module__ == info.name
                ):
                    jobs[name] = member
    return jobs


def stores_tables(job: Job) -> bool:
    return "warehouse_dir" in inspect.signature(job).parameters


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
