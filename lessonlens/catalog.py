"""Discovery of named queries: public functions that require only ``spark`` and ``data_dir``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "summaries", "streaming", "reports", "models")


def get_named_queries() -> dict[str, Query]:
    """Return all queries keyed by function name, in module order."""
    queries = {}
    for package in (import_module(f"{__package__}.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(import_module(module_info.name)).items()
            queries |= {name: member for name, member in members if _is_query(member)}
    return queries


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]
