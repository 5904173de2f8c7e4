"""Tests that approximate aggregates and random samples stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tallygrove.operators.policy import choose_greedy_moves
from tallygrove.operators.sketches import approx_distinct, approx_top_values
from tallygrove.queries import boards, csv_folders, learning, typed_tables
from tallygrove.sources.tables import Q_VALUES, STUDENT_RECORDS
from tests.brute_force.boards import iter_valid_boards
from tests.brute_force.csv_folders import column_cardinality
from tests.brute_force.games import grouped
from tests.brute_force.learning import get_machine_visits
from tests.brute_force.typed_tables import group_residuals_by_sheet
from tests.support import assert_same_rows, write_table


@pytest.fixture(params=["odd", "medium"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_column_cardinality(spark, tables):
    estimates = {
        row[:3]: row[3]
        for row in csv_folders.approx_column_cardinality(
            spark, tables.data_dir
        ).collect()
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in column_cardinality(tables)}, rel=0.05, abs=2
    )


def test_state_reach(spark, tables):
    by_state = grouped(get_machine_visits(tables), lambda visit: visit[1])
    exact = {
        (state, len(visits)): len({game.player for game, _ in visits})
        for state, visits in by_state.items()
    }
    estimates = {
        row[:2]: row[2]
        for row in learning.approx_state_reach(spark, tables.data_dir).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=3)


def test_approx_distinct_at_high_cardinality(spark):
    assert spark.range(500_000).agg(approx_distinct("id")).first()[0] == pytest.approx(
        500_000, rel=0.03
    )


def test_top_categories(spark, tables):
    result = grouped(
        typed_tables.approx_top_categories(spark, tables.data_dir).collect(),
        lambda row: row.column_name,
    )
    assert result.keys() == {"school", "programme", "mentor"}
    for column, rows in result.items():
        exact = Counter(
            row[column] for row in tables["student_records"] if row[column] is not None
        )
        rows.sort(key=lambda row: row.rank)
        assert [row.approx_count for row in rows] == [
            n for _, n in exact.most_common(10)
        ]
        assert all(
            (row.approx_count, row.n_values) == (exact[row.value], exact.total())
            for row in rows
        )


def test_top_values_fill_every_rank_when_nearly_all_values_are_unique(spark):
    values_df = spark.range(0, 900_000, 1, 2).selectExpr(
        "'k' AS key", "string(if(id % 3 = 0, 0, id)) AS value"
    )
    rows = sorted(
        approx_top_values(values_df, ["key"]).collect(), key=lambda row: row.rank
    )
    assert len({row.value for row in rows}) == 10 and rows[0].value == "0"
    assert [row.approx_count for row in rows] == pytest.approx(
        [300_000] + [1] * 9, abs=0.002 * 900_000
    )


def test_error_quantiles(spark, tables):
    errors = {
        sheet: sorted(pair[4] for pair in pairs)
        for sheet, pairs in group_residuals_by_sheet(tables).items()
    }
    rows = typed_tables.approx_error_quantiles(spark, tables.data_dir).collect()
    assert Counter(row.sheet for row in rows) == dict.fromkeys(errors, 5)
    for sheet, pct, n, value in rows:
        min_rank = bisect_left(errors[sheet], value) + 1
        max_rank = bisect_right(errors[sheet], value)
        assert n == len(errors[sheet]) and min_rank <= max_rank
        assert min_rank - 0.01 * n - 1 <= pct * n / 100 <= max_rank + 0.01 * n + 1


def test_scatter_sample_is_unbiased_and_independent_of_row_order(
    spark, tables, tmp_path
):
    sample = typed_tables.prediction_scatter_sample(spark, tables.data_dir).collect()
    samples_by_sheet = grouped(sample, lambda row: row.sheet)
    for sheet, pairs in group_residuals_by_sheet(tables).items():
        sampled_rows = samples_by_sheet[sheet]
        assert sorted(row.draw for row in sampled_rows) == list(
            range(1, min(200, len(pairs)) + 1)
        )
        assert {row[2:] for row in sampled_rows} <= {
            (len(pairs), pair[0], *pair[2:4]) for pair in pairs
        }
        if len(pairs) > 200:
            median_id = sorted(pair[0] for pair in pairs)[len(pairs) // 2]
            assert sum(
                row.record_id < median_id for row in sampled_rows
            ) == pytest.approx(100, abs=30)

    write_table(tmp_path, STUDENT_RECORDS, reversed(tables["student_records"]))
    assert_same_rows(
        typed_tables.prediction_scatter_sample(spark, str(tmp_path)), sample
    )


def test_chosen_move_is_legal_and_greedy_when_board_is_known(spark, odd):
    states = {board_id: state for board_id, _, _, state in iter_valid_boards(odd)}
    for row in boards.greedy_policy(spark, odd.data_dir).collect():
        assert states[row.board_id][row.chosen_action] == "-"
        assert not row.known or row.chosen_action == row.best_action


def test_empty_cells_are_sampled_uniformly_for_unknown_boards(spark):
    boards_df = spark.range(6_000).selectExpr(
        "id AS board_id",
        "1L AS player_id",
        "'O' AS to_move",
        "'XO-XO-O-X' AS state",
        "'open' AS outcome",
    )
    counts_df = (
        choose_greedy_moves(boards_df, Q_VALUES.empty(spark))
        .groupBy("chosen_action")
        .count()
    )
    assert dict(counts_df.collect()) == pytest.approx(
        {2: 2_000, 5: 2_000, 7: 2_000}, rel=0.1
    )
