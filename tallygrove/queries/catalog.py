"""Catalog of all named queries, used by the CLI and by tests that iterate over every query."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallygrove.queries import (
    boards,
    csv_folders,
    forests,
    game_logs,
    graphs,
    learning,
    typed_tables,
    word_games,
)

QUERY_MODULES = (
    typed_tables,
    forests,
    csv_folders,
    game_logs,
    boards,
    learning,
    graphs,
    word_games,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in a query module, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
