"""Discovery of the predefined queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clicksieve.plans import (
    estimates,
    evaluation,
    experiments,
    exploration,
    features,
    ingestion,
    sampling,
    serving,
    streams,
    training,
)

_MODULES = (
    ingestion,
    exploration,
    features,
    sampling,
    estimates,
    training,
    experiments,
    evaluation,
    serving,
    streams,
)


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
