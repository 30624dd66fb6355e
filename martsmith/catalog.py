"""Discover the built-in jobs by name, for the CLI and for schedulers."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame

from martsmith.streaming.job import StreamJob

_PACKAGES = (
    "staging",
    "mart",
    "incremental",
    "quality",
    "privacy",
    "identity",
    "reports",
    "learning",
    "streaming",
)


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch jobs by name: public functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: member
        for name, member in _iter_public_members()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_stream_jobs() -> dict[str, type[StreamJob]]:
    return {
        name: member
        for name, member in _iter_public_members()
        if inspect.isclass(member)
        and issubclass(member, StreamJob)
        and not inspect.isabstract(member)
    }


def _iter_public_members() -> Iterator[tuple[str, Any]]:
    for package in (importlib.import_module(f"martsmith.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    not name.startswith("_")
                    and getattr(member, "__module__", None) == module_info.name
                ):
                    yield name, member
