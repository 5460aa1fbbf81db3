"""Registry of all jobs by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from tallyhouse import presets

Job = Callable[..., DataFrame]

AREAS = (
    "medallion",
    "marts",
    "analysis",
    "trends",
    "nested",
    "views",
    "loads",
    "metrics",
    "dashboards",
    "usage",
    "discovery",
    "layout",
    "streaming",
)


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return the public functions of an area's ``jobs`` module, in definition order."""
    module = import_module(f"tallyhouse.{area}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs by name. Each takes a SparkSession and a source directory and returns a DataFrame."""
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}


def get_deterministic_jobs() -> dict[str, Job]:
    """Return all jobs, substituting presets for those that need a parameter or depend on the current time."""
    return {name: getattr(presets, name, job) for name, job in get_all_jobs().items()}


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to a job or its preset, if one exists. The tests compare their results."""
    path = next(Path(__file__).parent.glob(f"*/sql/{job.__name__}.sql"), None)
    return path and path.read_text(encoding="utf-8")
