"""Backward induction over the graph of moves observed in a game log.

The log is first aggregated to its distinct moves, whose number is bounded by the board size. Every move adds a
mark, so values can be computed one ply at a time, from full boards back to the empty board.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.functions.boards import (
    N_CELLS,
    WIN_SCORE,
    opponent_mark,
    outcome_to_result,
)
from tallygrove.operators.games import get_accepted_moves, filter_finished_games
from tallygrove.operators.q_learning import QLearningParams

_MOVE_COLUMNS = ["ply", "mark", "state_before", "action", "state_after", "status"]


def solve_q_values(games: DataFrame, gamma: float = QLearningParams.gamma) -> DataFrame:
    """Compute a shared Q-table where each entry is the mean ``reward + gamma * future`` of its logged transitions."""
    moves = (
        get_accepted_moves(filter_finished_games(games))
        .groupBy(*_MOVE_COLUMNS)
        .agg(F.expr("count(*) AS n_visits"), F.expr("avg(result) AS value"))
    )
    solved = _run_backward_induction(moves, [], f"value + {gamma}D * highest_reply")
    return solved.selectExpr(
        "mark", "state_before AS state", "action", "n_visits", "value AS q"
    )


def logged_best_play(games: DataFrame) -> DataFrame:
    """Compute minimax values per opponent, restricting both sides to moves logged against that opponent."""
    moves = (
        get_accepted_moves(filter_finished_games(games))
        .groupBy("engine", *_MOVE_COLUMNS)
        .agg(F.expr("count(*) AS n_games"))
        .withColumn("value", WIN_SCORE * outcome_to_result("status"))
    )
    solved = _run_backward_induction(
        moves, ["engine"], "if(mark = 'X', highest_reply, lowest_reply)"
    )
    # Emit a row for each move's source state; a game-ending move also emits a row for the terminal state.
    state_rows_expr = """inline(slice(
        array(struct(mark AS to_move, state_before AS state, action AS choice),
              struct(next_mark AS to_move, state_after AS state, NULL AS choice)),
        1, if(status = 'open', 1, 2)))"""
    return (
        solved.withColumn("next_mark", opponent_mark("mark"))
        .selectExpr("engine", "value", "n_games", state_rows_expr)
        .groupBy("engine", "to_move", "state")
        .agg(
            F.expr(
                "min(struct(if(to_move = 'O', -value, value) AS cost, choice, value)) AS best"
            ),
            F.expr("sum(n_games) AS n_games"),
        )
        .selectExpr(
            "engine",
            "to_move",
            "state",
            "best.value",
            "best.choice AS best_action",
            "n_games",
        )
    )


def _run_backward_induction(
    moves: DataFrame, group_cols: Sequence[str], value_expr: str
) -> DataFrame:
    """Set each non-terminal move's ``value`` by evaluating the SQL ``value_expr`` over its successor moves.

    The expression can reference ``highest_reply`` and ``lowest_reply``. Partitioning a move and its successors by
    the state they share avoids a self-join, so the plan grows by one window per ply.
    """
    # Games started by X and games started by O form disjoint graphs. Each has at most 16,167 distinct moves, so a
    # single shuffle is enough for all plies.
    moves = moves.withColumn(
        "o_started", F.expr("(mark = 'O') = (ply % 2 = 1)")
    ).repartition(*group_cols, "o_started")
    for ply in range(N_CELLS - 1, 0, -1):
        partition_exprs = [
            *group_cols,
            "o_started",
            f"if(ply = {ply}, state_after, state_before)",
        ]
        successor_window = f"(if(ply = {ply + 1}, value, NULL)) OVER (PARTITION BY {', '.join(partition_exprs)})"
        moves = (
            moves.selectExpr(
                "*",
                f"max{successor_window} AS highest_reply",
                f"min{successor_window} AS lowest_reply",
            )
            .withColumn(
                "value",
                F.expr(f"if(ply = {ply} AND status = 'open', {value_expr}, value)"),
            )
            .drop("highest_reply", "lowest_reply")
        )
    return moves
