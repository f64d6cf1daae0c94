"""Job discovery and reference SQL lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

from stocktide import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in ``stocktide.plans`` that require only a session and a source directory."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in vars(import_module(module.name)).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.name
                and _is_job(function)
            ):
                jobs[name] = function
    return jobs


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to the job with default settings, or None if there isn't one."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def _is_job(function: Callable[..., object]) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "source_dir"] and not function.__name__.startswith("_")
