"""Small test cases with hand-computed expected results."""

from datetime import datetime

import numpy as np
import pytest

from tallygrove.operators import graph_values
from tallygrove.operators.decision_graph import DecisionGraph
from tallygrove.operators.games import replay_games
from tallygrove.operators.q_batches import apply_batch, summarise_batches
from tallygrove.operators.q_learning import train_q_tables
from tallygrove.operators.roles import detect_spec, detect_target
from tallygrove.operators.table_profile import (
    compute_column_histograms,
    build_training_plan,
)
from tallygrove.operators.word_games import (
    with_display_state,
    collect_first_guesses,
    replay_sessions,
    with_normalized_letter,
)
from tallygrove.queries.typed_tables import task_infer
from tallygrove.sources.tables import GRAPH_EDGES, GRAPH_NODES, MOVES, Q_VALUES
from tests.support import assert_same_rows

NOON = datetime(2025, 3, 3, 12)

# X wins with the top row. The duplicate click on cell 3 and the click after the game ends are ignored.
TOP_ROW_WIN = [0, 3, 3, 1, 4, 2, 8]


def make_games(spark, *cell_lists):
    clicks = [
        (episode_id, seq, "X", cell, 1, "qtable", NOON, NOON)
        for episode_id, cells in enumerate(cell_lists)
        for seq, cell in enumerate(cells)
    ]
    return replay_games(spark.createDataFrame(clicks, MOVES.schema))


def get_q_values_by_ply(q_df):
    return [
        row.q for row in sorted(q_df.collect(), key=lambda row: -row.state.count("-"))
    ]


def test_replay_ignores_invalid_clicks_and_prioritizes_win_over_draw(spark):
    games_df = make_games(
        spark,
        TOP_ROW_WIN,
        [0, 1, 2, 4, 3, 5, 7, 6, 8],
        [0, 1, 2, 3, 4, 5, 7, 6, 8],
        [9, None],
    )
    assert_same_rows(
        games_df.select("n_plies", "final_state", "outcome", "end_seq"),
        [
            (5, "XXXOO----", "X", 5),
            (9, "XOXXOOOXX", "draw", 8),
            (9, "XOXOXOOXX", "X", 8),
            (0, "-" * 9, "open", None),
        ],
    )


def test_second_game_uses_updated_q_values_unless_in_same_batch(spark):
    games_df = make_games(spark, TOP_ROW_WIN, TOP_ROW_WIN)
    empty_q_df = Q_VALUES.empty(spark)
    assert get_q_values_by_ply(train_q_tables(games_df, empty_q_df)) == pytest.approx(
        [-0.199] * 4 + [-0.19]
    )
    batch_q_df = apply_batch(
        empty_q_df, summarise_batches(games_df, ["player_id"]), ["player_id"]
    )
    assert get_q_values_by_ply(batch_q_df) == pytest.approx([-0.19] * 5)


def test_sessions_end_on_completed_word_or_sixth_wrong_guess(spark):
    inputs_by_session = {1: [" p", "P", "7", "ab", *"zythonq"], 2: "fedcbap", 3: "po"}
    attempts_df = spark.createDataFrame(
        [
            (session_id, seq, text)
            for session_id, texts in inputs_by_session.items()
            for seq, text in enumerate(texts)
        ],
        "session_id bigint, seq bigint, raw_text string",
    )
    sessions_df = spark.createDataFrame(
        [(session_id, "python") for session_id in inputs_by_session],
        "session_id bigint, secret string",
    )
    display_df = with_display_state(
        replay_sessions(
            sessions_df, collect_first_guesses(with_normalized_letter(attempts_df))
        )
    )
    assert_same_rows(
        display_df.select("status", "remaining", "wrong_letters", "display", "end_seq"),
        [
            ("won", 5, "Z", "P Y T H O N", 9),
            ("lost", 0, "A, B, C, D, E, F", "P Y T H O N", 5),
            ("open", 6, "", "P _ _ _ O _", None),
        ],
    )


def test_computes_values_and_best_line_for_thousand_edge_chain(spark, monkeypatch):
    monkeypatch.setattr(graph_values, "MAX_UNMERGED_RESULTS", 4)
    nodes = [(node, node % 2 == 0, 4.5 if node == 0 else None) for node in range(1001)]
    edges = [(node, node % 3, node - 1) for node in range(1, 1001)]
    graph = DecisionGraph(
        spark.createDataFrame(nodes, GRAPH_NODES.schema),
        spark.createDataFrame(edges, GRAPH_EDGES.schema),
    )
    assert_same_rows(graph.values, [(node, 4.5, node) for node in range(1001)])
    expected_actions = ",".join(str(node % 3) for node in range(1000, 0, -1))
    assert_same_rows(graph.best_lines(), [(1000, 4.5, 1000, expected_actions, 0)])


@pytest.mark.parametrize(
    ("schema", "target"),
    [
        ("` Target ` string, x int", " Target "),
        ("x int, y double, z string", "y"),
        ("a string, b boolean", "b"),
    ],
)
def test_target_detection(spark, schema, target):
    assert detect_target(spark.createDataFrame([], schema).schema) == target


def test_features_omit_target_excluded_columns_and_dates(spark):
    schema = spark.createDataFrame(
        [], "id int, b boolean, x decimal(5, 1), d date, s string, y float"
    ).schema
    spec = detect_spec(schema, exclude=["id"])
    assert (spec.target, spec.numeric_features, spec.categorical_features) == (
        "y",
        ["x"],
        ["b", "s"],
    )


def test_infers_regression_from_eleven_distinct_targets_in_complete_rows(spark, odd):
    assert (
        build_training_plan(spark.range(10).selectExpr("'a' AS x", "id")).first().task
        == "classification"
    )
    assert (
        build_training_plan(spark.range(11).selectExpr("'a' AS x", "id")).first().task
        == "regression"
    )
    assert (
        build_training_plan(spark.range(11).selectExpr("string(NULL) AS x", "id"))
        .first()
        .task
        == "no_rows"
    )
    assert build_training_plan(spark.range(11)).first().task == "no_features"
    plans = {
        row.table_name: tuple(row)[1:]
        for row in task_infer(spark, odd.data_dir).collect()
    }
    # The eleventh distinct tax rate occurs only in the four rows where l_returnflag is missing.
    assert plans["lineitem"] == (
        "l_tax",
        "l_orderkey",
        "l_returnflag",
        40,
        36,
        "classification",
    )


@pytest.mark.parametrize(
    "values", [list(range(31)), [5, 5], [], [n / 100 for n in range(11)]]
)
def test_histogram_matches_numpy(spark, values):
    df = spark.createDataFrame([(float(value),) for value in values], "`a.b` double")
    bins = sorted(
        compute_column_histograms(df, ["a.b"]).collect(), key=lambda row: row.bin
    )
    counts, edges = np.histogram(values, 30)
    assert [row.n for row in bins] == counts.tolist()
    assert [row.bin_lo for row in bins] + [bins[-1].bin_hi] == edges.tolist()
