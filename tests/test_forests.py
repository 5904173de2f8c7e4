"""Tests for random forests on typed tables: holdout accuracy and model-independent invariants."""

import math
from dataclasses import replace

import pytest
from tallygrove.operators.encoding import to_model_input
from tallygrove.queries import forests
from tallygrove.sources.tables import STUDENT_RECORDS
from tests.brute_force.games import replay_games
from tests.brute_force.typed_tables import CATEGORIES, NUMBERS, has, is_early
from tests.support import assert_same_rows, accuracy_lift, relative_error


def check_and_get_holdout_pairs(tables, result_df, target_col):
    """Verify which rows were trained on and scored, and return (actual, predicted) pairs for the holdout set."""
    records = {row["record_id"]: row for row in tables["student_records"]}
    rows = result_df.collect()
    assert sorted(row.record_id for row in rows) == sorted(records)
    pairs = []
    for record_id, trained_on, scored, prediction in rows:
        record = records[record_id]
        assert scored == has(record, *NUMBERS, *CATEGORIES) == (prediction is not None)
        assert trained_on == (scored and has(record, target_col) and is_early(record))
        if scored and has(record, target_col) and not trained_on:
            pairs.append((record[target_col], prediction))
    return pairs


def test_regression_on_holdout_records(spark, medium):
    assert (
        relative_error(
            check_and_get_holdout_pairs(
                medium, forests.forest_regress(spark, medium.data_dir), "score"
            )
        )
        < 0.5
    )


def test_classification_on_holdout_records(spark, medium):
    assert (
        accuracy_lift(
            check_and_get_holdout_pairs(
                medium, forests.forest_classify(spark, medium.data_dir), "standing"
            )
        )
        > 0.2
    )


def test_outcome_prediction_on_holdout_games(spark, medium):
    rows = forests.episode_outcome_forest(spark, medium.data_dir).collect()
    holdout_games = [
        game
        for game in replay_games(medium)
        if str(game.started_at) >= "2025-03-24" and len(game.moves) >= 4
    ]
    assert_same_rows(
        [row[:3] for row in rows],
        [(game.id, game.moves[3].after, game.outcome) for game in holdout_games],
    )
    assert {row.predicted for row in rows} == {"X", "O", "draw"}
    assert (
        accuracy_lift(
            [(row.outcome, row.predicted) for row in rows if row.outcome != "open"]
        )
        > 0.15
    )


@pytest.fixture
def parts(spark):
    return spark.range(300).selectExpr(
        "id % 20 AS `size.cm`",
        "element_at(array('', 'a', 'B'), int(id % 3) + 1) AS kind",
        "3.0D * (id % 20) AS price",
    )


def get_predictions(forest, df):
    return forest.score(to_model_input(df, forest.spec, ["`size.cm`", "kind"])).drop(
        "label", "trainable"
    )
