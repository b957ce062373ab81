"""Discovery of the built-in jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from kinfold import jobs


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public `(spark, data_dir) -> DataFrame` job functions, keyed by name."""
    modules = (
        importlib.import_module(f"{jobs.__name__}.{module.name}")
        for module in pkgutil.iter_modules(jobs.__path__)
        if module.name != "shared"
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
