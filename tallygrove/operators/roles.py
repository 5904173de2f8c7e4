"""Infer a model's column roles, target, features and task type."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType, StructType

from tallygrove.functions.missing import is_present

# Name of the target column, matched ignoring case and surrounding whitespace.
TARGET_NAME = "target"

# Numeric targets with more distinct values than this use regression; all other targets use classification.
MAX_NUMERIC_CLASSES = 10

# Defaults for feature columns absent from the input. Missing values in existing columns are not filled.
DEFAULT_NUMERIC_VALUE = 0.0
DEFAULT_CATEGORICAL_VALUE = "missing"

REGRESSION = "regression"
CLASSIFICATION = "classification"


@dataclass(frozen=True)
class ModelSpec:
    """A model's target and feature columns. ``target_type`` is ``long``, ``double``, ``boolean`` or ``string``.

    If ``task`` is None, training infers it from the target values of the complete rows.
    """

    task: str | None
    target: str
    target_type: str
    numeric_features: list[str]
    categorical_features: list[str]

    @property
    def features(self) -> list[str]:
        return [*self.numeric_features, *self.categorical_features]

    @property
    def has_numeric_target(self) -> bool:
        return self.target_type in ("long", "double")


def get_column_role(data_type: DataType) -> str:
    """Return ``numeric`` for numbers, ``categorical`` for strings and booleans, or ``other`` if unsupported."""
    if isinstance(data_type, NumericType):
        return "numeric"
    return (
        "categorical" if isinstance(data_type, (StringType, BooleanType)) else "other"
    )


def get_columns_by_role(schema: StructType, *roles: str) -> list[str]:
    return [field.name for field in schema if get_column_role(field.dataType) in roles]


def detect_target(schema: StructType) -> str:
    """Return the first column named "target", falling back to the last numeric column, then the last column."""
    matches = [name for name in schema.names if name.strip().lower() == TARGET_NAME]
    return (
        matches[0]
        if matches
        else (get_columns_by_role(schema, "numeric") or schema.names)[-1]
    )


def has_values(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate that is true when none of ``columns`` is null, NaN or infinite."""
    return reduce(
        lambda a, b: a & b,
        (is_present(df.schema[name]) for name in columns),
        F.lit(True),
    )


def detect_spec(schema: StructType, exclude: Sequence[str] = ()) -> ModelSpec:
    """Infer the target and features from a schema, ignoring the columns in ``exclude``."""
    candidate_schema = StructType(
        [field for field in schema if field.name not in exclude]
    )
    target = candidate_schema[detect_target(candidate_schema)]
    feature_schema = StructType(
        [field for field in candidate_schema if field is not target]
    )
    if get_column_role(target.dataType) == "numeric":
        target_type = "double"
    else:
        target_type = (
            "boolean" if isinstance(target.dataType, BooleanType) else "string"
        )
    features = (
        get_columns_by_role(feature_schema, role) for role in ("numeric", "categorical")
    )
    return ModelSpec(None, target.name, target_type, *features)


def count_classes(target: Column | str) -> Column:
    """Count distinct non-null targets with a Theta sketch, which avoids shuffling the values.

    The sketch retains all of the first 64 distinct 63-bit hashes, so it is exact well past :data:`MAX_NUMERIC_CLASSES`.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(target, 6))


def infer_task_type(
    n_features: str, n_training_rows: str, n_distinct_numeric: str
) -> Column:
    """Return ``regression`` or ``classification``, or ``no_features`` or ``no_rows`` if training is not possible."""
    return F.expr(f"""CASE WHEN {n_features} = 0 THEN 'no_features'
                 WHEN {n_training_rows} = 0 THEN 'no_rows'
                 WHEN {n_distinct_numeric} > {MAX_NUMERIC_CLASSES} THEN '{REGRESSION}'
                 ELSE '{CLASSIFICATION}' END""")
