"""Registry of queries by name. A query is a function that takes `spark, source_dir` first."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = ("plans", "jobs", "streaming", "audits", "analytics", "graphs", "models")


def _discover_queries(package: str) -> Iterator[Query]:
    for module_info in pkgutil.iter_modules(
        import_module(package).__path__, f"{package}."
    ):
        for member in vars(import_module(module_info.name)).values():
            if inspect.isfunction(member) and member.__module__ == module_info.name:
                if list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "source_dir",
                ]:
                    yield member


QUERIES: dict[str, Query] = {
    query.__name__: query
    for name in _PACKAGES
    for query in _discover_queries(f"offermart.{name}")
}
