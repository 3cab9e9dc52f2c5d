"""Discovery and lookup of the built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barwright import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_LEADING_PARAMETERS = (["spark", "source"], ["spark", "data_dir"])


def all_queries() -> dict[str, Query]:
    """Return the public ``plans`` and ``streaming`` functions that take a session and an input."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and not name.startswith("_")
                    and list(inspect.signature(member).parameters)[:2]
                    in _LEADING_PARAMETERS
                ):
                    queries[name] = member
    return queries


def get_query_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL from the query's module, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
