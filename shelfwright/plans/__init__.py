"""Predefined queries over a directory containing the shop's tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write to a
new scratch directory and return the written output. If a query can be expressed in SQL, an adjacent
``<NAME>_SQL`` constant holds the DuckDB reference query, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def get_all_plans() -> dict[str, Plan]:
    """Return all queries in this package, keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    modules = [
        importlib.import_module(module_info.name) for module_info in module_infos
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(plan: Plan) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
