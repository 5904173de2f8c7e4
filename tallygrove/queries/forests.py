"""Queries that train a random forest on earlier rows, save it, and predict with the reloaded model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.functions.boards import CELLS, state_at_ply
from tallygrove.operators.roles import CLASSIFICATION, ModelSpec
from tallygrove.plans.table_models import analyse_table, score_table, train_on_table
from tallygrove.queries.inputs import load_games_with_engine
from tallygrove.queries.typed_tables import (
    FIRST_HELD_OUT_DAY,
    IS_EARLY_RECORD,
    SCORE_MODEL,
    STANDING_MODEL,
)
from tallygrove.sources.scratch import materialize, new_scratch_path
from tallygrove.sources.tables import STUDENT_RECORDS

OPENING_PLIES = 4
OUTCOME_MODEL = ModelSpec(
    CLASSIFICATION,
    "outcome",
    "string",
    [],
    ["engine", "first_mark", *(f"cell_{cell}" for cell in CELLS)],
)


def forest_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each student record's score with a random forest trained on records before the holdout date."""
    return _predict_students(spark, data_dir, SCORE_MODEL).select(
        "record_id", "trained_on", "scored", "prediction"
    )


def forest_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each student record's standing with a random forest trained on records before the holdout date."""
    return _predict_students(spark, data_dir, STANDING_MODEL).select(
        "record_id", "trained_on", "scored", "predicted"
    )


def table_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the student records with a model whose target, features and task are inferred."""
    reports = analyse_table(
        spark,
        STUDENT_RECORDS.path(data_dir),
        new_scratch_path(spark, "model"),
        new_scratch_path(spark, "report"),
    )
    return reports.read("scored").selectExpr(
        "record.record_id",
        "target",
        "task",
        "actual",
        "is_complete AS trained_on",
        "scored",
        "prediction",
    )


def episode_outcome_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier games to predict each holdout game's outcome, finished or not, from its first four moves."""
    openings = materialize(
        load_games_with_engine(spark, data_dir)
        .filter(f"n_plies >= {OPENING_PLIES}")
        .select(
            "episode_id",
            "first_mark",
            "outcome",
            # Quote engine names so that none can collide with the 'unknown' category used for nulls.
            F.expr("""coalesce(concat('"', engine, '"'), 'unknown') AS engine"""),
            state_at_ply("cell_plies", "first_mark", str(OPENING_PLIES)).alias("state"),
            F.expr(f"started_at < TIMESTAMP_NTZ '{FIRST_HELD_OUT_DAY}' AS is_early"),
        ),
        "openings",
    ).selectExpr(
        "*", *(f"substr(state, {cell + 1}, 1) AS cell_{cell}" for cell in CELLS)
    )
    model_path = new_scratch_path(spark, "model")
    train_on_table(
        openings.filter("is_early AND outcome != 'open'"), model_path, OUTCOME_MODEL
    )
    passthrough_cols = ["episode_id", "state", "outcome"]
    return score_table(
        openings.filter("NOT is_early"), model_path, passthrough_cols
    ).select(*passthrough_cols, "predicted")


def _predict_students(spark: SparkSession, data_dir: str, spec: ModelSpec) -> DataFrame:
    students = STUDENT_RECORDS.load(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    train_on_table(students.filter(IS_EARLY_RECORD), model_path, spec)
    scored = score_table(students, model_path, ["record_id", "recorded_on"])
    return scored.withColumn(
        "trained_on", F.expr(f"trainable AND coalesce({IS_EARLY_RECORD}, false)")
    )
