"""Schema and category drift detection between new CSV files and a model's training folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrove.functions.csv_fields import normalise_boolean
from tallygrove.functions.text import string_array_literal
from tallygrove.operators.csv_folders import CsvFolders
from tallygrove.operators.skew import skew_join

_COLUMN_KEYS = ["file_path", "column_name"]


def detect_drift(
    folders: CsvFolders, training_folder: str, new_folder: str
) -> DataFrame:
    """Return one row per file in ``new_folder`` and column found in either that file or ``training_folder``.

    ``status`` is ``absent``, ``extra``, ``empty``, ``role_changed`` or ``same``. For a categorical column with status
    ``same``, ``n_unseen`` counts the values that never appear in that column of the training records.
    """
    is_training = F.col("folder") == training_folder
    is_new = F.col("folder") == new_folder
    schema = dict(
        folders.columns.filter(is_training).select("column_name", "role").collect()
    )
    training_roles = F.map_from_arrays(
        string_array_literal(schema.keys()), string_array_literal(schema.values())
    )
    expected = folders.csv.headers.filter(is_new).select(
        "file_path", F.explode(training_roles).alias("column_name", "trained_role")
    )
    actual = folders.csv.columns.filter(is_new)
    status = """CASE WHEN role IS NULL THEN 'absent'
                     WHEN trained_role IS NULL THEN 'extra'
                     WHEN n_values = 0 THEN 'empty'
                     WHEN role != trained_role THEN 'role_changed'
                     ELSE 'same' END"""
    return (
        actual.join(expected, _COLUMN_KEYS, "full")
        .join(
            _count_unseen_values(folders, is_training, actual, training_roles),
            _COLUMN_KEYS,
            "left",
        )
        .withColumn("status", F.expr(status))
        .selectExpr(
            *_COLUMN_KEYS,
            "status",
            "if(status = 'same' AND role = 'categorical', coalesce(n_unseen, 0), NULL) AS n_unseen",
        )
    )


def _count_unseen_values(
    folders: CsvFolders, is_training: Column, actual: DataFrame, training_roles: Column
) -> DataFrame:
    # Use the folder-level role, since a string column may contain only numbers in an individual file.
    is_categorical = (
        F.try_element_at(training_roles, F.col("column_name")) == "categorical"
    )

    def get_categories(columns: DataFrame) -> DataFrame:
        values = folders.csv.values_of(
            columns.filter(is_categorical).select(*_COLUMN_KEYS, "ordinal")
        )
        return values.withColumn("value", normalise_boolean("value"))

    keys = ["column_name", "value"]
    seen = (
        get_categories(folders.training_columns.filter(is_training))
        .filter("is_complete")
        .select(*keys)
        .distinct()
    )
    value_counts = (
        get_categories(actual).groupBy("file_path", *keys).agg(F.expr("count(*) AS n"))
    )
    unseen = skew_join(value_counts, seen, keys, ["file_path"], "left_anti")
    return unseen.groupBy(*_COLUMN_KEYS).agg(F.expr("sum(n) AS n_unseen"))
