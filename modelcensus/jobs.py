"""Job catalog. A job is a public function whose first parameters are ``spark`` and ``source``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from modelcensus import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by package and module."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs |= {
                name: job
                for name, job in members.items()
                if _is_job(job, module_info.name)
            }
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    )


def get_job_description(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def load_equivalent_sql(job: Job) -> str | None:
    """Load the DuckDB query that reproduces a job's default result, if its directory has one."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
