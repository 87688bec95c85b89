"""Query registry for the CLI."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from reelsync.queries import (
    audits,
    bulk,
    changes,
    documents,
    enrichment,
    estimates,
    indexes,
    source,
    streams,
    sync,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            documents,
            source,
            changes,
            sync,
            indexes,
            audits,
            bulk,
            streams,
            enrichment,
            estimates,
        )
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
