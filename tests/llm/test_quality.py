"""Test the quality voting rules and the positive-unlabelled (PU) classifier."""

import math
import re
import zlib
from itertools import product

import numpy as np
import pytest

from tallygrove.llm import queries
from tallygrove.llm.label_model import ABSTAIN, BAD, GOOD, maximise_likelihood
from tallygrove.llm.pu_learning import fit_pu_model
from tallygrove.llm.quality_classifier import (
    filter_by_quality,
    train_quality_model,
    score_quality,
)
from tallygrove.llm.quality_rules import apply_quality_rules, with_quality_signals
from tallygrove.llm.queries_sql import BASE_QUALITY_COUNTS
from tallygrove.llm.tables import DOCUMENTS, LABELS
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, write_table


def get_quality_labels(tables):
    return {row["doc_id"]: row["quality"] for row in tables["labels"]}


def test_base_counts_match_reference_sql(spark, odd_corpus, small):
    for tables in odd_corpus, small:
        columns, rows = tables.sql(BASE_QUALITY_COUNTS)
        assert_same_rows(
            queries.rule_quality(spark, tables.data_dir).select(columns), rows
        )


def test_signals_use_single_scan_without_python_udfs_or_shuffle(spark, small, capsys):
    with_quality_signals(DOCUMENTS.load(spark, small.data_dir)).explain(
        mode="formatted"
    )
    plan = capsys.readouterr().out
    assert (
        not re.search("Exchange|Python|Arrow|Pandas", plan)
        and plan.count("sort_array") == 1
    )


def test_em_recovers_class_prior_and_rule_accuracies():
    good_prior = 0.8
    accuracies = (0.95, 0.85, 0.7, 0.6)
    coverages = (0.5, 0.9, 0.8, 1.0)

    def compute_likelihood(pattern, label):
        rules = zip(pattern, accuracies, coverages)
        return math.prod(
            (
                1 - coverage
                if vote == ABSTAIN
                else coverage * (accuracy if vote == label else 1 - accuracy)
            )
            for vote, accuracy, coverage in rules
        )

    counts = {
        pattern: 1e7
        * (
            good_prior * compute_likelihood(pattern, GOOD)
            + (1 - good_prior) * compute_likelihood(pattern, BAD)
        )
        for pattern in product((GOOD, ABSTAIN, BAD), repeat=4)
    }
    model = maximise_likelihood(counts, 4)
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (good_prior, *accuracies), abs=1e-3
    )


def test_rules_agree_with_unseen_labels(spark, medium):
    labels = get_quality_labels(medium)
    rows = [
        row
        for row in queries.rule_quality(spark, medium.data_dir).collect()
        if row.doc_id in labels
    ]
    assert not any(row.kept for row in rows if row.base_failed)
    assert (
        np.mean([row.kept == labels[row.doc_id] for row in rows if not row.base_failed])
        > 0.99
    )


def test_rejection_requires_multiple_bad_votes(spark):
    texts = [generate_prose(seed, 150) for seed in range(30)]
    texts[0] += "\nNext page" * 6
    # Synthetic low-quality text.
    texts[1] = texts[1].replace(" ", "### ")
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
        )
    )
    result_df, _ = apply_quality_rules(docs_df)
    rows = sorted(result_df.collect())
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert BAD in rows[0].votes and [row.doc_id for row in rows if not row.kept] == [1]


def test_pu_model_recovers_prior_and_classes_without_negative_labels(spark):
    rng = np.random.default_rng(0)
    is_positive = rng.random(6_000) < 0.6
    features = rng.normal(size=(6_000, 2)) + np.outer(is_positive, [4, -2])
    is_labelled = is_positive & (rng.random(6_000) < 0.3)
    training_df = spark.createDataFrame(
        zip(features.tolist(), is_labelled.tolist()),
        "features array<float>, trusted boolean",
    )
    model = fit_pu_model(training_df.coalesce(2), 2)
    margins = features @ model.weights[:2] + model.weights[2]
    assert 0.55 < model.prior < 0.62
    assert np.mean((margins > 0) == is_positive) > 0.97


def test_pu_model_minimises_non_negative_risk_when_unbiased_risk_goes_negative(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(80, 3)) + np.outer(np.arange(80) < 40, [3, 0, 0])
    is_labelled = np.arange(80) < 10
    training_df = spark.createDataFrame(
        zip(features.tolist(), is_labelled.tolist()),
        "features array<double>, trusted boolean",
    )
    weights = np.array(
        fit_pu_model(training_df.coalesce(1), 3, prior=0.7, penalty=1e-3).weights
    )

    def compute_risk(weights, floor=0.0):
        margins = features @ weights[:3] + weights[3]
        negative_class_risk = (
            np.logaddexp(0, margins).mean()
            - 0.7 * np.logaddexp(0, margins[is_labelled]).mean()
        )
        return (
            0.7 * np.logaddexp(0, -margins[is_labelled]).mean()
            + max(floor, negative_class_risk)
            + 1e-3 * weights @ weights / 2
        )

    assert compute_risk(5 * weights, floor=-math.inf) < 0
    assert all(
        compute_risk(weights + rng.normal(size=4) * 0.2) > compute_risk(weights) - 1e-3
        for _ in range(300)
    )


def test_scores_generalise_to_held_out_data_without_label_leakage(
    spark, medium, tmp_path
):
    labels = get_quality_labels(medium)
    rows = queries.quality_scores(spark, medium.data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in labels
    }
    assert (
        np.mean([predicted == labels[doc_id] for doc_id, predicted in held_out.items()])
        > 0.97
    )

    write_table(
        tmp_path,
        DOCUMENTS,
        [row | {"lang": None, "source": "other"} for row in medium["documents"]],
    )
    write_table(
        tmp_path,
        LABELS,
        [
            (doc_id, 1 - label if doc_id in held_out else label)
            for doc_id, label in labels.items()
        ],
    )
    rerun_scores = dict(
        queries.quality_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert rerun_scores == pytest.approx(
        {row.doc_id: row.score for row in rows}, abs=1e-6
    )


def test_scores_every_edge_case_document(spark, odd_corpus):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    model, scores_df = train_quality_model(
        docs_df, LABELS.load(spark, odd_corpus.data_dir).where("quality = 1")
    )
    rows = score_quality(docs_df, model).collect()
    assert_same_rows(scores_df, [(row.doc_id, row.score) for row in rows])
    assert len(rows) == len(make_edge_case_rows()) and all(
        (row.score == 0) == (not split_words(row.text)) for row in rows
    )
    assert filter_by_quality(docs_df, model, 0.3).where(
        "score = 'score'"
    ).count() == sum(row.score >= 0.3 for row in rows)

    _, no_label_scores_df = train_quality_model(docs_df, LABELS.empty(spark))
    assert {row.score for row in no_label_scores_df.collect()} == {0.0, 0.5}


def test_empty_tables_return_no_rows(spark, empty_corpus):
    assert queries.rule_quality(spark, empty_corpus).collect() == []
    assert queries.quality_scores(spark, empty_corpus).collect() == []
