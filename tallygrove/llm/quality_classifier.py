"""Score document quality by similarity to trusted documents, without negative labels.

Scores depend only on text shape features. Texts that are null or have no words score 0 and are excluded from training.
If no document is trusted, all other texts score 0.5. Duplicate rows are each counted, and a null id is never trusted.
Empty input returns no rows, and ``score`` overwrites an existing column of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrove.llm.pu_learning import PuModel, fit_pu_model
from tallygrove.llm.text_shape import FEATURES, extract_shape_features
from tallygrove.operators.skew import SOURCE_TASK, skew_join
from tallygrove.sources.scratch import materialize, scratch_scope


def train_quality_model(
    documents: DataFrame,
    trusted_ids: DataFrame,
    prior: float | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> tuple[PuModel, DataFrame]:
    """Train a quality model and return it with the id and ``score`` of each input document. The texts are read once.

    ``trusted_ids`` holds the ids of known good documents and need not be sorted or deduplicated. ``prior`` is the
    fraction of all documents that are good, and is estimated if not provided.
    """
    features = documents.select(
        F.col(doc_id).alias("id"),
        extract_shape_features(documents.sparkSession, text).alias("features"),
    )
    features = materialize(features, "text-shapes")
    labels = trusted_ids.select(
        F.col(doc_id).alias("id"), F.lit(True).alias("trusted")
    ).distinct()
    with scratch_scope():
        examples = skew_join(
            features.filter("features IS NOT NULL"),
            labels,
            ["id"],
            ["features", SOURCE_TASK],
            "left",
        )
        examples = materialize(
            examples.selectExpr("features", "trusted IS NOT NULL AS trusted"),
            "examples",
        )
        model = fit_pu_model(examples, len(FEATURES), prior)
    return model, features.select(
        F.col("id").alias(doc_id), _score(model, F.col("features")).alias("score")
    )


def score_quality(
    documents: DataFrame, model: PuModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is of good quality. Requires no shuffle."""
    return documents.withColumn(
        "score", _score(model, extract_shape_features(documents.sparkSession, text))
    )


def filter_by_quality(
    documents: DataFrame, model: PuModel, min_score: float, text: str = "text"
) -> DataFrame:
    """Return the documents that score at least ``min_score``, unchanged. Requires no shuffle."""
    return documents.filter(
        _score(model, extract_shape_features(documents.sparkSession, text)) >= min_score
    )


def _score(model: PuModel, features: Column) -> Column:
    return F.coalesce(model.probability(features), F.lit(0.0))
