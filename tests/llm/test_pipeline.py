"""Test the corpus pipeline stage by stage and end to end."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tallygrove.llm.tables import DOCUMENTS
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    with_conflicting_columns,
    split_words,
)


def collect_stage_results(spark, docs_df, data_dir, output_dir):
    """Run the stages in sequence and return each stage's rows in output file order."""
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(str(output_dir / name))
        docs_df = spark.read.parquet(str(output_dir / name))
        results.append(
            [
                row
                for path in sorted(output_dir.glob(f"{name}/*.parquet"))
                for row in pq.read_table(path).to_pylist()
            ]
        )
    return results


def ids(rows):
    return [row["doc_id"] for row in rows]


def test_each_stage_takes_effect_and_retains_clean_documents(spark, medium, tmp_path):
    docs_df = DOCUMENTS.load(spark, medium.data_dir)
    # Synthetic texts that match none of the corpus languages.
    unknown_language_df = spark.createDataFrame(
        [(-1, "совсем другой язык " * 30), (-2, "4 8 15 16")],
        "doc_id bigint, text string",
    )
    docs_df = docs_df.unionByName(
        unknown_language_df.coalesce(1), allowMissingColumns=True
    )
    language_filtered, quality_filtered, deduplicated, mixed, encoded = (
        collect_stage_results(spark, docs_df, medium.data_dir, tmp_path)
    )

    assert (
        sorted(language_filtered, key=lambda row: row["doc_id"]) == medium["documents"]
    )
    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in ids(quality_filtered))
        for row in medium["labels"]
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
    )
    assert (
        len({row["text"] for row in deduplicated})
        == len(deduplicated)
        > 0.85 * len(quality_filtered)
    )
    assert set(ids(mixed)) < set(ids(deduplicated)) < set(
        ids(quality_filtered)
    ) and max(Counter(ids(mixed)).values()) in (2, 3)
    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert abs(words_after / words_before - 1) < 0.03
    assert ids(sorted(encoded, key=lambda row: row["sequence"])) == ids(mixed)
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in encoded
    )


def test_stages_pass_through_edge_case_rows_and_conflicting_columns(
    spark, odd_corpus, tmp_path
):
    docs_df = with_conflicting_columns(DOCUMENTS.load(spark, odd_corpus.data_dir))
    *intermediate_results, encoded = collect_stage_results(
        spark, docs_df, odd_corpus.data_dir, tmp_path
    )
    input_rows = [
        row | {name: name for name in CONFLICTING_COLUMN_NAMES}
        for row in odd_corpus["documents"]
    ]
    for rows in intermediate_results:
        assert rows and all(
            row in input_rows
            and list(row) == docs_df.columns
            and split_words(row["text"])
            for row in rows
        )
    assert Counter(ids(encoded)) == Counter(ids(intermediate_results[-1]))


def test_unlabelled_documents_use_language_profiles_from_data_dir(spark, small):
    docs_df = DOCUMENTS.load(spark, small.data_dir).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert corpus_pipeline.keep_known_languages(
        spark, docs_df, small.data_dir
    ).count() == len(small["documents"])


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
