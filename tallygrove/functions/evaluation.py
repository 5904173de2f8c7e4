"""Avoid repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters on ``columns`` from being pushed below the expressions that compute them.

    Spark pushes a filter down by inlining the whole expression once per reference. Passing the columns
    through a single-row generator prevents that without a shuffle. Filters on other columns still reach the scan.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.selectExpr(*other_columns, f"inline(array(struct({', '.join(columns)})))")
