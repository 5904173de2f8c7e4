"""Convert typed tables to model input and build lookup tables for feature and label encoding.

*Model input* has a fixed schema regardless of its source: ``numbers`` and ``categories``, arrays in the order of
the model's feature lists; ``label``, the target as a string; ``scorable``, true if no feature is missing; and
``trainable``, true if the label is also present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.functions.missing import to_category_string, finite
from tallygrove.operators.ordered import with_row_number
from tallygrove.operators.roles import ModelSpec, has_values
from tallygrove.operators.skew import skew_join


def to_model_input(
    df: DataFrame, spec: ModelSpec, passthrough_cols: list[str]
) -> DataFrame:
    """Convert a typed table to model input, retaining ``passthrough_cols``. The target column is optional."""
    schema = df.schema
    if spec.target not in schema.names:
        label = F.expr("string(NULL)")
    elif spec.has_numeric_target:
        label = (finite(spec.target) + 0.0).cast("string")
    else:
        label = to_category_string(schema[spec.target])
    categories = (
        to_category_string(schema[name]) for name in spec.categorical_features
    )
    model_input = df.select(
        *passthrough_cols,
        F.array(*map(finite, spec.numeric_features))
        .cast("array<double>")
        .alias("numbers"),
        F.array(*categories).cast("array<string>").alias("categories"),
        label.alias("label"),
        has_values(df, spec.features).alias("scorable"),
    )
    return model_input.withColumn("trainable", F.expr("scorable AND label IS NOT NULL"))


def fit_class_codes(model_input: DataFrame) -> DataFrame:
    """Assign a zero-based ``code`` to each distinct label of the trainable rows, in code point order."""
    labels = model_input.filter("trainable").select("label").distinct()
    return with_row_number(labels, [], ["label"], "code").selectExpr(
        "int(code - 1) AS code", "label"
    )


def with_class_code(
    model_input: DataFrame, class_codes: DataFrame, id_col: str
) -> DataFrame:
    """Add each label's ``code`` from :func:`fit_class_codes`, or null for an unseen label."""
    return skew_join(model_input, class_codes, ["label"], [id_col], "left")


def fit_feature_slots(model_input: DataFrame, spec: ModelSpec) -> DataFrame:
    """Assign feature vector slots: one per numeric feature, then one per categorical level in the scorable rows.

    A slot has the ``position`` of its column among the features, its ``level``, and a readable ``feature`` name.
    """
    n_numeric = len(spec.numeric_features)
    levels = model_input.filter("scorable").selectExpr(
        "posexplode_outer(categories) AS (position, level)"
    )
    one_hot = with_row_number(
        levels.filter("level IS NOT NULL").distinct(), [], ["position", "level"], "rank"
    )
    slots = (
        model_input.sparkSession.range(0, n_numeric, 1, 1)
        .selectExpr("int(id) AS slot", "int(id) AS position", "string(NULL) AS level")
        .union(
            one_hot.selectExpr(
                f"int(rank - 1 + {n_numeric})", f"position + {n_numeric}", "level"
            )
        )
    )
    return slots.withColumn(
        "feature", F.concat_ws("=", F.get(F.lit(spec.features), "position"), "level")
    )


def encode_features(
    model_input: DataFrame, slots: DataFrame, spec: ModelSpec, id_col: str
) -> DataFrame:
    """Encode scorable rows in sparse format, with one row per slot with a non-zero ``value``. Drop unseen levels."""
    numbers = [
        f"string(NULL) AS level, numbers[{i}] AS value"
        for i in range(len(spec.numeric_features))
    ]
    levels = [
        f"categories[{i}] AS level, 1D AS value"
        for i in range(len(spec.categorical_features))
    ]
    structs = ", ".join(
        f"struct({position} AS position, {fields})"
        for position, fields in enumerate(numbers + levels)
    )
    non_zero = (
        model_input.filter("scorable")
        .selectExpr(id_col, f"inline(array({structs}))")
        .filter("value != 0")
    )
    encoded = skew_join(
        non_zero, slots, ["position", "level"], [id_col], null_safe=True
    )
    return encoded.select(id_col, "slot", "feature", "value")
