"""Jobs that train a random forest on a typed table and score typed tables with a saved model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.functions.missing import quoted
from tallygrove.operators.diagnostics import (
    error_histograms,
    prediction_counts,
    residuals,
)
from tallygrove.operators.distributions import top_values
from tallygrove.operators.encoding import to_model_input
from tallygrove.operators.forest import Forest, ForestSettings, train_forest
from tallygrove.operators.roles import (
    DEFAULT_CATEGORICAL_VALUE,
    DEFAULT_NUMERIC_VALUE,
    REGRESSION,
    ModelSpec,
    detect_spec,
    get_columns_by_role,
)
from tallygrove.operators.table_profile import (
    unpivot_categorical_columns,
    compute_column_histograms,
    profile_columns,
)
from tallygrove.sources.models import has_model, load_model, save_model
from tallygrove.sources.scratch import scratch_scope
from tallygrove.sources.store import Store


def analyse_table(
    spark: SparkSession,
    table_path: str,
    model_path: str,
    report_path: str,
    retrain: bool = False,
    exclude: Sequence[str] = (),
    settings: ForestSettings = ForestSettings(),
) -> Store:
    """Score a Parquet table, first training a model on it if none is saved, and replace its report.

    The target, features and task are inferred. ``exclude`` lists columns to ignore, such as IDs. ``scored`` holds each
    input ``record`` with its prediction. The report tables are ``overview``, ``columns``, ``histograms`` (if there are
    numeric columns) and ``top_categories`` (if there are categorical columns). A regression on a table that contains
    the target adds ``residual_histogram``; all other cases add ``prediction_counts``.
    """
    df = spark.read.parquet(str(table_path))
    if retrain or not has_model(spark, model_path):
        forest = train_on_table(
            df, model_path, detect_spec(df.schema, exclude), settings
        )
    else:
        forest = load_model(spark, model_path)
    spec = forest.spec
    report_store = Store(spark, report_path)
    scored = _score(
        df.withColumn("_record", F.struct(*map(quoted, df.columns))),
        forest,
        ["_record"],
    ).select(
        F.col("_record").alias("record"),
        F.lit(spec.target).alias("target"),
        F.lit(spec.task).alias("task"),
        F.expr(f"if({spec.has_numeric_target}, double(label), NULL) AS actual"),
        F.col("trainable").alias("is_complete"),
        "scored",
        "prediction",
        "predicted",
    )
    with scratch_scope(), report_store.commit(**asdict(spec)) as draft:
        draft.clear()
        written_tables = draft.append(
            scored=scored, **_build_column_reports(df.drop(*exclude))
        )
        has_actuals = spec.task == REGRESSION and spec.target in df.columns
        draft.append(
            **_build_prediction_reports(written_tables["scored"], spec, has_actuals)
        )
    return report_store


def train_on_table(
    df: DataFrame,
    model_path: str,
    spec: ModelSpec,
    settings: ForestSettings = ForestSettings(),
) -> Forest:
    """Train on the table's complete rows and save the model."""
    with scratch_scope():
        return save_model(
            df.sparkSession,
            train_forest(to_model_input(df, spec, []), spec, settings),
            model_path,
        )


def score_table(
    df: DataFrame, model_path: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_cols`` and the saved model's predictions per row. Missing feature columns get defaults."""
    return _score(df, load_model(df.sparkSession, model_path), passthrough_cols)


def _score(df: DataFrame, forest: Forest, passthrough_cols: Sequence[str]) -> DataFrame:
    spec = forest.spec
    defaults = {
        name: F.lit(
            DEFAULT_NUMERIC_VALUE
            if name in spec.numeric_features
            else DEFAULT_CATEGORICAL_VALUE
        )
        for name in spec.features
        if name not in df.columns
    }
    return forest.score(
        to_model_input(df.withColumns(defaults), spec, list(passthrough_cols))
    )


def _build_column_reports(df: DataFrame) -> dict[str, DataFrame]:
    reports = {"columns": profile_columns(df)}
    if numeric_cols := get_columns_by_role(df.schema, "numeric"):
        reports["histograms"] = compute_column_histograms(df, numeric_cols)
    if categorical_cols := get_columns_by_role(df.schema, "categorical"):
        reports["top_categories"] = top_values(
            unpivot_categorical_columns(df, categorical_cols), ["column_name"]
        )
    return reports


def _build_prediction_reports(
    scored: DataFrame, spec: ModelSpec, has_actuals: bool
) -> dict[str, DataFrame]:
    error = f"if({has_actuals}, prediction - actual, NULL)"
    overview = scored.agg(
        F.lit(spec.target).alias("target"),
        F.lit(spec.task).alias("task"),
        F.lit(", ".join(spec.numeric_features)).alias("numeric_features"),
        F.lit(", ".join(spec.categorical_features)).alias("categorical_features"),
        F.expr("count(*) AS n_records"),
        F.expr("count_if(is_complete) AS n_complete"),
        F.expr("count_if(scored) AS n_scored"),
        F.expr(f"avg({error}) AS mean_error"),
        F.expr(f"sqrt(avg(pow({error}, 2))) AS rmse"),
    )
    if has_actuals:
        residuals_df = residuals(scored, ["target"], "actual", "prediction")
        return {
            "overview": overview,
            "residual_histogram": error_histograms(residuals_df, "target", "predicted"),
        }
    labels = scored.selectExpr(
        "target", "coalesce(predicted, string(prediction)) AS predicted"
    )
    return {
        "overview": overview,
        "prediction_counts": prediction_counts(labels, "target", "predicted"),
    }
