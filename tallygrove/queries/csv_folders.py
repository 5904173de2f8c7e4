"""Queries on folders of CSV files stored as a table with one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrove.operators import csv_reports
from tallygrove.operators.csv_alignment import align_features
from tallygrove.operators.csv_drift import detect_drift
from tallygrove.operators.csv_folders import CsvFolders
from tallygrove.operators.csv_parsing import CsvFiles, summarise_files
from tallygrove.operators.ordered import with_row_number
from tallygrove.operators.skew import skew_join
from tallygrove.plans.folder_models import score_folders, train_folder_models
from tallygrove.sources.csv_files import filter_csv_lines, load_csv_lines
from tallygrove.sources.scratch import new_scratch_path
from tallygrove.sources.store import publish
from tallygrove.sources.tables import CSV_LINES

# The exam model's training folder, the intake folder of newer files, and its numeric and categorical features.
TRAINING_FOLDER = "data"
INTAKE_FOLDER = "intake"
EXAM_NUMBERS = ["student_no", "hours", "attendance", "absences", "prior_grade"]
EXAM_CATEGORIES = ["school", "programme", "tutored", "transport"]


def csv_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV files in each folder in read order."""
    line_numbers = (
        filter_csv_lines(CSV_LINES.load(spark, data_dir))
        .select("file_path", "line_no")
        .distinct()
    )
    files = with_row_number(
        summarise_files(line_numbers), ["folder"], ["file_path"], "file_rank"
    )
    return files.selectExpr("file_path", "folder", "int(file_rank)", "n_lines")


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed lines to a quarantine table and return them."""
    # Duplicate lines validate identically, so deduplicate after filtering to shuffle only the few malformed lines.
    bad_lines = CsvFiles(
        filter_csv_lines(CSV_LINES.load(spark, data_dir)), keep_lines=False
    ).bad_lines.distinct()
    return publish(
        spark, new_scratch_path(spark, "quarantine"), bad_lines=bad_lines
    ).read("bad_lines")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column names, types and roles from a full scan of its values."""
    csv = _files(spark, data_dir, keep_lines=False)
    return csv.columns.select(
        "file_path", "ordinal", "column_name", "column_type", "role", "n_values"
    )


def folder_schema_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each folder's schemas by column name, widening types and counting missing data."""
    return CsvFolders(_files(spark, data_dir, keep_lines=False)).columns.drop(
        "n_values"
    )


def folder_training_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each folder's target, features, training row count and task."""
    return _load_folders(spark, data_dir).plans.selectExpr(
        "folder",
        "target",
        "array_join(numeric_features, ', ') AS numeric_features",
        "array_join(categorical_features, ', ') AS categorical_features",
        "n_records",
        "n_training",
        "task",
    )


def file_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each file's report overview: row count, task, target and columns by role."""
    folders = _load_folders(spark, data_dir)
    plans = folders.plans.select("folder", "task", "target")
    files = skew_join(
        folders.csv.headers,
        plans,
        ["folder"],
        ["file_path"],
        "left",
        no_larger_than=folders.roles,
    )
    return csv_reports.overview(folders.csv, files)


def file_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trainable and scorable records in each file."""
    folders = _load_folders(spark, data_dir)
    return csv_reports.completeness(folders.csv, folders.files)


def file_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms for the first four numeric columns of each file."""
    csv = _files(spark, data_dir)
    columns = csv_reports.histogram_columns(csv)
    return csv_reports.numeric_histograms(csv.join_files(csv.records, columns), columns)


def file_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values for the first three categorical columns of each file."""
    csv = _files(spark, data_dir)
    return csv_reports.top_categories(
        csv.join_files(csv.records, csv_reports.category_columns(csv))
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each folder's categorical columns."""
    return _load_folders(spark, data_dir).cardinalities()


def schema_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align intake files to the exam model's features, filling missing columns with defaults and preserving nulls."""
    return align_features(
        _files(spark, data_dir, INTAKE_FOLDER), EXAM_NUMBERS, EXAM_CATEGORIES
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between each intake file and the training folder, for review before reusing a model."""
    return detect_drift(
        _load_folders(spark, data_dir, TRAINING_FOLDER, INTAKE_FOLDER),
        TRAINING_FOLDER,
        INTAKE_FOLDER,
    )


def model_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one model per folder, and compare its error with a constant baseline."""
    return train_folder_models(
        spark, CSV_LINES.path(data_dir), new_scratch_path(spark, "models")
    ).read("summary")


def folder_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one model per folder, then score each record with its folder's model."""
    lines_path = CSV_LINES.path(data_dir)
    models = train_folder_models(spark, lines_path, new_scratch_path(spark, "models"))
    scored = score_folders(
        spark, lines_path, models.root, new_scratch_path(spark, "scores")
    ).read("scored")
    return scored.drop("folder", "record")


def _files(
    spark: SparkSession, data_dir: str, *folders: str, keep_lines: bool = True
) -> CsvFiles:
    return load_csv_lines(
        CSV_LINES.load(spark, data_dir), *folders, keep_lines=keep_lines
    )


def _load_folders(spark: SparkSession, data_dir: str, *folders: str) -> CsvFolders:
    return CsvFolders(_files(spark, data_dir, *folders))
