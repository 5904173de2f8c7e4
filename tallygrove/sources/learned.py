"""Load learned value tables written by batch or streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrove.sources.filesystem import Location
from tallygrove.sources.store import Store
from tallygrove.sources.tables import STATE_VALUES, Table


def load_learned_values(
    spark: SparkSession, table: Table, path: str | None
) -> DataFrame:
    """Load state values or Q-values from a store or a plain Parquet table. Return an empty DataFrame if none exist."""
    if path is None or not Location(spark, path).exists():
        return table.empty(spark)
    store = Store(spark, path)
    if not store.was_started():
        return table.read(spark, path)
    if table is STATE_VALUES and "value_totals" in store.tables:
        return store.read("value_totals").selectExpr(
            "player_id", "state", "total / visits AS value", "visits"
        )
    return store.read(table.name, table.empty(spark)).select(*table.columns)
