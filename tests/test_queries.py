"""Compare every query that has an exact result against DuckDB and brute-force reference implementations."""

import pytest

from tallygrove.queries import (
    boards_sql,
    csv_folders_sql,
    game_logs_sql,
    learning_sql,
    typed_tables_sql,
    word_games_sql,
)
from tallygrove.queries.catalog import discover_queries
from tests.brute_force import (
    boards,
    csv_folders,
    games,
    graphs,
    learning,
    typed_tables,
    word_games,
)
from tests.support import assert_same_rows

QUERIES = discover_queries()
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (
        boards_sql,
        csv_folders_sql,
        game_logs_sql,
        learning_sql,
        typed_tables_sql,
        word_games_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}
BRUTE_FORCE_QUERIES = {
    name: getattr(module, name)
    for module in (
        boards,
        csv_folders,
        games,
        graphs,
        learning,
        typed_tables,
        word_games,
    )
    for name in QUERIES
    if hasattr(module, name)
}

# Together, these queries cover every salted join and every range-sliced window.
QUERIES_WITH_LARGE_INPUT_PATH = [
    "advice_backtest",
    "classify_attempts",
    "csv_discover",
    "episode_log_ingest",
    "feature_encode",
    "file_overview",
    "graph_best_lines",
    "greedy_policy",
    "history_append",
    "label_encode",
    "minimax_rollup",
    "move_advice_run",
    "prediction_distribution",
    "puzzle_setup_run",
    "q_batch_update",
    "q_learning_run",
    "q_weekly_batches",
    "residual_histogram",
    "running_scoreboard",
    "schema_drift",
    "session_clues",
    "state_max_q",
    "state_value_history",
]


def check_against_brute_force(spark, tables, name):
    expected = list(BRUTE_FORCE_QUERIES[name](tables))
    assert expected
    assert_same_rows(
        QUERIES[name](spark, tables.data_dir).drop("chosen_action"), expected
    )


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, small, name):
    expected_columns, expected_rows = small.sql(REFERENCE_SQL[name])
    result_df = QUERIES[name](spark, small.data_dir)
    assert expected_rows and result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)


@pytest.mark.parametrize("name", sorted(BRUTE_FORCE_QUERIES))
def test_query_matches_brute_force_on_edge_cases(spark, odd, name):
    check_against_brute_force(spark, odd, name)


@pytest.mark.parametrize("name", QUERIES_WITH_LARGE_INPUT_PATH)
def test_large_input_path_matches_brute_force(spark, odd, as_if_large, name):
    check_against_brute_force(spark, odd, name)
