"""Discover the built-in jobs and their reference SQL queries."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources
from pathlib import Path

from pyspark.sql import DataFrame

from daywright import plans

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return the public functions of every subpackage's ``jobs`` module, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.ispkg:
            module = import_module(f"{plans.__name__}.{module_info.name}.jobs")
            for name, job in inspect.getmembers(module, inspect.isfunction):
                if job.__module__ == module.__name__ and not name.startswith("_"):
                    jobs[name] = job
    return jobs


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for ``job``, or ``None`` if it has none.

    The query reads views named after the input tables. It favors clarity and correctness over
    speed, and shares no logic with the job.
    """
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.is_file():
        return None
    shared_sql_path = resources.files(plans) / "shared_tables.sql"
    return f"{shared_sql_path.read_text('utf-8')}SELECT * FROM (\n{sql_path.read_text('utf-8')})"
