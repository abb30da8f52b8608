"""Look up the named queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattlake.queries import (
    curated,
    extraction,
    history,
    markets,
    outlook,
    patterns,
    quality,
    reports,
    risk,
    streams,
)

TOPIC_MODULES = [
    history,
    curated,
    extraction,
    streams,
    reports,
    patterns,
    risk,
    quality,
    markets,
    outlook,
]


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all topic modules, keyed by name."""
    return {
        name: query
        for module in TOPIC_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
