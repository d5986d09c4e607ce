"""Discovery of queries and jobs: public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from docktide import jobs, learning, plans, streaming


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query and job functions, keyed and sorted by name."""
    queries = {}
    for package in (plans, jobs, streaming, learning):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            queries.update(
                inspect.getmembers(importlib.import_module(module.name), _is_query)
            )
    return dict(sorted(queries.items()))
