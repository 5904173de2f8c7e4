"""Queries on typed tables: profiling, encoding and evaluation of a teacher's forecasts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.functions.missing import finite
from tallygrove.operators import diagnostics, encoding, sketches, table_profile
from tallygrove.operators.distributions import top_values
from tallygrove.operators.roles import (
    CLASSIFICATION,
    REGRESSION,
    ModelSpec,
    detect_target,
    has_values,
    get_columns_by_role,
)
from tallygrove.sources.scratch import new_scratch_path
from tallygrove.sources.store import publish
from tallygrove.sources.tables import STUDENT_RECORDS, load_with_inferred_schema

# Student feature columns, model specs for the two targets, and the date-based train/holdout split.
STUDENT_NUMBERS = ["hours", "attendance", "absences", "prior_grade"]
STUDENT_CATEGORIES = ["school", "programme", "tutored"]
SCORE_MODEL = ModelSpec(
    REGRESSION, "score", "double", STUDENT_NUMBERS, STUDENT_CATEGORIES
)
STANDING_MODEL = ModelSpec(
    CLASSIFICATION, "standing", "string", STUDENT_NUMBERS, STUDENT_CATEGORIES
)
FIRST_HELD_OUT_DAY = "2025-03-24"
IS_EARLY_RECORD = f"recorded_on < DATE '{FIRST_HELD_OUT_DAY}'"

TYPED_TABLES = ("student_records", "orders", "lineitem")
ERROR_PERCENTILES = (5, 25, 50, 75, 95)
POINTS_PER_PLOT = 200


def order_total_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the inferred target of ``orders`` over its trainable rows."""
    orders = load_with_inferred_schema(spark, data_dir, "orders")
    complete_rows = orders.filter(
        has_values(orders, get_columns_by_role(orders.schema, "numeric", "categorical"))
    )
    return table_profile.compute_column_histograms(
        complete_rows, [detect_target(orders.schema)]
    )


def numeric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram for each numeric column of the student records."""
    students = load_with_inferred_schema(spark, data_dir, STUDENT_RECORDS.name)
    return table_profile.compute_column_histograms(
        students, get_columns_by_role(students.schema, "numeric")
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values in each categorical column of the student records, with exact counts."""
    students = load_with_inferred_schema(spark, data_dir, STUDENT_RECORDS.name)
    values = table_profile.unpivot_categorical_columns(
        students, get_columns_by_role(students.schema, "categorical")
    )
    return top_values(values, ["column_name"])


def approx_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ten most frequent schools, programmes and mentors without shuffling the values."""
    students = STUDENT_RECORDS.load(spark, data_dir)
    values = table_profile.unpivot_categorical_columns(
        students, ["school", "programme", "mentor"]
    )
    return sketches.approx_top_values(values, ["column_name"])


def table_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each student column: its role, whether it is the target, and the rows lost to its missing values."""
    return table_profile.profile_columns(
        load_with_inferred_schema(spark, data_dir, STUDENT_RECORDS.name)
    )


def task_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each typed table's target, features, training row count and task."""
    plans = (
        table_profile.build_training_plan(
            load_with_inferred_schema(spark, data_dir, name)
        ).select(F.lit(name).alias("table_name"), "*")
        for name in TYPED_TABLES
    )
    return reduce(DataFrame.union, plans)


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student records with no missing features, flagging those with a finite score as trainable."""
    students = STUDENT_RECORDS.load(spark, data_dir)
    return (
        students.filter(has_values(students, SCORE_MODEL.features))
        .select("record_id", *SCORE_MODEL.features, finite("score").alias("score"))
        .withColumn("trainable", F.isnotnull("score"))
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the class mapping, then label-encode each trainable record's standing."""
    model_input = encoding.to_model_input(
        STUDENT_RECORDS.load(spark, data_dir), STANDING_MODEL, ["record_id"]
    )
    classes = publish(
        spark,
        new_scratch_path(spark, "classes"),
        classes=encoding.fit_class_codes(model_input),
    ).read("classes")
    encoded = encoding.with_class_code(
        model_input.filter("trainable"), classes, "record_id"
    )
    return encoded.selectExpr("record_id", "label AS standing", "code")


def feature_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorable record's non-zero feature slots, using a saved mapping fitted on the training split."""
    students = STUDENT_RECORDS.load(spark, data_dir)
    model_input = encoding.to_model_input(
        students, SCORE_MODEL, ["record_id", "recorded_on"]
    )
    fitted_slots = encoding.fit_feature_slots(
        model_input.filter(IS_EARLY_RECORD), SCORE_MODEL
    )
    slots = publish(spark, new_scratch_path(spark, "slots"), slots=fitted_slots).read(
        "slots"
    )
    return encoding.encode_features(model_input, slots, SCORE_MODEL, "record_id")


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast scores with their residuals, for an actual-versus-predicted plot."""
    students = STUDENT_RECORDS.load(spark, data_dir)
    return diagnostics.residuals(
        students, ["record_id", "sheet"], "score", "forecast_score"
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of forecast errors for each sheet."""
    return diagnostics.error_histograms(
        prediction_residuals(spark, data_dir), "sheet", "record_id"
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate forecast error quantiles per sheet, for cases where outliers make equal-width bins uninformative."""
    errors = prediction_residuals(spark, data_dir).selectExpr("sheet", "error AS value")
    quantiles = sketches.approx_quantiles(errors, ["sheet"], ERROR_PERCENTILES)
    return quantiles.selectExpr("sheet", "pct", "n", "value AS approx_error")


def prediction_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a small uniform sample of each sheet's actual and forecast scores for a scatter plot."""
    residuals = prediction_residuals(spark, data_dir)
    return diagnostics.sample_per_group(
        residuals, "sheet", "record_id", POINTS_PER_PLOT
    ).selectExpr(
        "sheet", "draw", "n_rows AS n_pairs", "record_id", "actual", "predicted"
    )


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sheet's forecast standings and rank them by descending frequency."""
    return diagnostics.prediction_counts(
        STUDENT_RECORDS.load(spark, data_dir), "sheet", "forecast_standing"
    )
