"""Five-stage pipeline that turns raw documents into a tokenised training sequence.

Each stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output, and the data directory, which
also holds the quality labels. Every stage except the last preserves its input columns, including any extra ones.
Empty input produces empty output. Each stage documents how it handles null, empty and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.llm import bpe, recipe
from tallygrove.llm.columns import pack_columns, unpack_columns, parquet_row_order
from tallygrove.llm.curriculum import SourceQueues, mix_sources
from tallygrove.llm.language_id import filter_by_language
from tallygrove.llm.language_profiles import fit_profiles
from tallygrove.llm.quality_classifier import filter_by_quality, train_quality_model
from tallygrove.llm.simhash import drop_near_duplicates
from tallygrove.llm.tables import DOCUMENTS
from tallygrove.operators.skew import repartition_across_cores
from tallygrove.session import build_session
from tallygrove.sources.scratch import drop_materialized, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently matched to a corpus language, including all those without letters.

    Language profiles are fitted on the documents whose ``lang`` is set, falling back to those in the data directory
    if there are none. Each document is then classified using only its text and source.
    """
    docs = repartition_across_cores(docs)
    profiles = fit_profiles(docs)
    if not profiles.languages:
        profiles = fit_profiles(DOCUMENTS.load(spark, sf_dir))
    return filter_by_language(
        docs, profiles, min_confidence=recipe.MIN_LANGUAGE_CONFIDENCE, host="source"
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or a low quality score. Without positive labels, drop only those with no words."""
    model, _ = train_quality_model(docs, recipe.load_trusted_ids(spark, sf_dir))
    return filter_by_quality(docs, model, recipe.MIN_QUALITY_SCORE)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id from each group."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def mix_in_training_order(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per use of a document, in training order. Documents without words are excluded."""
    queues = SourceQueues(
        pack_columns(
            docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
        )
    )
    return unpack_columns(
        mix_sources(
            queues,
            recipe.assign_source_schedules(queues.sources()),
            max_epochs=recipe.MAX_EPOCHS,
        )
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's id, source and token ids, and whether the round trip is lossless. Null text has no tokens.

    Sorting by ``sequence`` restores the order in which the previous stage wrote the rows.
    """
    ordered_df = docs.select(
        "doc_id", "source", "text", parquet_row_order(docs).alias("sequence")
    )
    encoded_df = bpe.round_trip(
        ordered_df, recipe.tokenizer_file(recipe.MULTILINGUAL_RANKS)
    )
    check_exprs = (
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS lossless",
    )
    return encoded_df.selectExpr(
        "doc_id", "source", "sequence", "token_ids", *check_exprs
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_documents),
    ("simhash_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_in_training_order),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        drop_materialized(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenised rows")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
