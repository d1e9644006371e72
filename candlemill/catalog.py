"""Discovery and metadata lookup for the built-in jobs."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from candlemill import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs registered in ``JOBS`` by the ``plans`` and ``streaming`` modules, keyed by name."""
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in iter_modules(package.__path__)
    ]
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for the job's default output, or None if it has no exact SQL equivalent."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )
