"""Every query by name. A query takes a session and the folder of the input tables."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans",
    "star",
    "feeds",
    "quality",
    "reports",
    "analytics",
    "streaming",
    "models",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of each package's ``queries`` module."""
    modules = [
        importlib.import_module(f"matchmart.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
