"""Query discovery. A query is a `query_<name>(spark, data_dir)` function in this package."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hourcast import jobs, models, plans, streaming

QueryFunction = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, QueryFunction]:
    """Return all query functions keyed by name, in module order."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (jobs, plans, streaming, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name.removeprefix("query_"): function
        for module in modules
        for name, function in vars(module).items()
        if name.startswith("query_")
    }
