"""The jobs that can be run by name against a snapshot folder, and their SQL statements."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

import remitlake

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "quality", "analytics", "network", "models", "streaming", "steps")
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Offer a function of a session and a snapshot folder on the command line, under its name."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Every warehouse job, by name."""
    for name in _PACKAGES:
        package = importlib.import_module(f"{remitlake.__name__}.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def load_equivalent_sql(function: Job) -> str | None:
    """A DuckDB statement of what a job returns, over views named like the snapshot's tables.

    It lies in the ``sql`` folder beside the job and may use the relations of ``relations.sql``.
    Jobs that estimate or learn have none.
    """
    package = function.__module__.rpartition(".")[0]
    statement = resources.files(package) / "sql" / f"{function.__name__}.sql"
    return (
        with_relations(statement.read_text(encoding="utf-8"))
        if statement.is_file()
        else None
    )


def with_relations(statement: str) -> str:
    """A statement that uses the relations of ``relations.sql``, made whole."""
    relations = (resources.files(remitlake) / "relations.sql").read_text(
        encoding="utf-8"
    )
    return f"{relations}\nSELECT * FROM (\n{statement})"
