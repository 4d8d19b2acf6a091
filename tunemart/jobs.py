"""Discovery of built-in jobs: functions that take a SparkSession and a data directory and return a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOB_PACKAGES = (
    "sources",
    "staging",
    "plans",
    "quality",
    "analytics",
    "streaming",
    "learning",
)
# Readers match the job signature but only load a job's input, so they are excluded.
_READER_MODULES = ("tunemart.sources.inputs", "tunemart.plans.records")


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. Any job parameters after ``spark`` and ``data_dir`` are optional."""
    jobs = {}
    for package in (
        importlib.import_module(f"tunemart.{name}") for name in _JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name in _READER_MODULES:
                continue
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and _has_job_signature(member)
                ):
                    jobs[name] = member
    return jobs


def _has_job_signature(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]
