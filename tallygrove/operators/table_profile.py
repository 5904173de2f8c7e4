"""Data profiling for typed tables: column roles, missing values, histograms and most frequent values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrove.functions.missing import to_category_string, finite, is_present
from tallygrove.operators.distributions import N_BINS, count_bins
from tallygrove.operators.roles import (
    count_classes,
    detect_spec,
    detect_target,
    has_values,
    infer_task_type,
    get_column_role,
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its role and missing value counts, computed in a single pass.

    ``n_only_missing`` counts the rows excluded from training solely because this column is missing.
    """
    fields = list(enumerate(df.schema))
    target = detect_target(df.schema)
    missing_flags = df.select(
        *((~is_present(field)).alias(f"gap_{i}") for i, field in fields)
    )
    used_indices = [
        i for i, field in fields if get_column_role(field.dataType) != "other"
    ]
    n_missing_expr = " + ".join(["0", *(f"int(gap_{i})" for i in used_indices)])
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.expr(f"{i} AS ordinal"),
            F.expr(f"'{get_column_role(field.dataType)}' AS role"),
            F.expr(f"{field.name == target} AS is_target"),
            F.expr(f"count_if(gap_{i}) AS n_missing"),
            F.expr(
                f"count_if({i in used_indices} AND gap_{i} AND n_gaps = 1) AS n_only_missing"
            ),
        )
        for i, field in fields
    ]
    aggregated = missing_flags.withColumn("n_gaps", F.expr(n_missing_expr)).agg(
        F.array(*column_stats).alias("columns")
    )
    return aggregated.select(F.inline_outer("columns"))


def build_training_plan(df: DataFrame) -> DataFrame:
    """Return one row with the detected target and features, total and complete row counts, and inferred task type."""
    spec = detect_spec(df.schema)
    is_complete = has_values(df, [*spec.features, spec.target])
    target = F.when(
        is_complete, finite(spec.target) + 0.0 if spec.has_numeric_target else 0
    )
    return (
        df.select(target.alias("target"))
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count(target) AS n_training"),
            count_classes("target").alias("n_distinct"),
        )
        .select(
            F.lit(spec.target).alias("target"),
            F.lit(", ".join(spec.numeric_features)).alias("numeric_features"),
            F.lit(", ".join(spec.categorical_features)).alias("categorical_features"),
            "n_records",
            "n_training",
            infer_task_type(str(len(spec.features)), "n_training", "n_distinct").alias(
                "task"
            ),
        )
    )


def compute_column_histograms(
    df: DataFrame, column_names: Sequence[str], bins: int = N_BINS
) -> DataFrame:
    """Compute a histogram for each of the given numeric columns, keyed by ``column_name``."""
    numeric_cols = [finite(name) for name in column_names]
    min_max = df.agg(
        *(F.struct(F.min(col), F.max(col)) for col in numeric_cols)
    ).first()
    bounds = [
        [
            F.lit(name).alias("column_name"),
            _double_literal(lo).alias("lo"),
            _double_literal(hi).alias("hi"),
        ]
        for name, (lo, hi) in zip(column_names, min_max)
    ]
    value_structs = (
        F.struct(*bound, col.alias("value")) for bound, col in zip(bounds, numeric_cols)
    )
    values = df.select(F.inline(F.array(*value_structs))).filter("value IS NOT NULL")
    ranges = df.sparkSession.range(0, 1, 1, 1).select(
        F.inline(F.array(*map(F.struct, bounds)))
    )
    return count_bins(values, ranges, ["column_name"], bins)


def unpivot_categorical_columns(
    df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Unpivot the given categorical columns into ``(column_name, value)`` rows, dropping nulls."""
    value_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            to_category_string(df.schema[name]).alias("value"),
        )
        for name in column_names
    )
    return df.select(F.inline(F.array(*value_structs))).filter("value IS NOT NULL")


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")
