"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from mailgauge.plans import (
    comparisons,
    dashboard,
    estimates,
    files,
    maintenance,
    network,
    predictions,
    quality,
    raw_lines,
    service,
    streams,
    summaries,
    trends,
)

TOPICS = (
    summaries,
    dashboard,
    files,
    raw_lines,
    quality,
    comparisons,
    service,
    network,
    trends,
    estimates,
    predictions,
    maintenance,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
