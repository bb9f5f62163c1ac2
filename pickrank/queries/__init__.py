"""Reports and jobs, each exposed as a function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` holds the input tables as `<name>.parquet` and is treated as read-only. A query that runs a job
uses its own isolated trial store and returns the job's output from that store.

A `<QUERY>_SQL` constant next to a query is its reference implementation in DuckDB SQL, over views
named after the input tables. The tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }
