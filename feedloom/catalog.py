"""Job discovery and registry."""

from __future__ import annotations

import functools
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

import feedloom.plans
import feedloom.streaming


@functools.cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in the ``plans`` subpackages and in ``streaming``, keyed by name."""
    packages = [
        package
        for package in _iter_modules(feedloom.plans)
        if hasattr(package, "__path__")
    ]
    modules = (
        module
        for package in (*packages, feedloom.streaming)
        for module in _iter_modules(package)
    )
    return {
        name: function
        for module in modules
        for name, function in discover_jobs(module).items()
    }


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module`` that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def _iter_modules(package: ModuleType) -> Iterator[ModuleType]:
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        yield importlib.import_module(module_info.name)


def _is_job(function: Callable) -> bool:
    return not function.__name__.startswith("_") and inspect.getfullargspec(
        function
    ).args == ["spark", "data_dir"]
