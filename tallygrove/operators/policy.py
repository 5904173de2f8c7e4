"""Policy queries over stored Q-tables: maximum Q-values, greedy actions and agreement with logged play."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.functions.boards import CELLS, empty_cells
from tallygrove.operators.games import get_accepted_moves
from tallygrove.operators.skew import skew_join


def best_stored_q(labelled_boards: DataFrame, q_values: DataFrame) -> DataFrame:
    """Return the player's stored action count and maximum Q-value for each valid board, both defaulting to 0."""
    boards = labelled_boards.filter(
        "state IS NOT NULL AND to_move IN ('X', 'O')"
    ).selectExpr("board_id", "player_id", "to_move AS mark", "state")
    join_keys = ["player_id", "mark", "state"]
    q_stats = q_values.groupBy(*join_keys).agg(
        F.expr("int(count(*)) AS n_stored"), F.expr("max(q) AS max_q")
    )
    return skew_join(
        boards, q_stats, join_keys, spread_by=["board_id"], how="left"
    ).selectExpr(
        "board_id", "coalesce(n_stored, 0) AS n_stored", "coalesce(max_q, 0) AS max_q"
    )


def greedy_actions(q_values: DataFrame) -> DataFrame:
    """Return the greedy action for each player and state stored for the agent (O).

    ``cell_q`` holds each empty cell's Q-value (0 if not stored) and null for occupied cells. ``best_q`` is the
    maximum and ``best_action`` is its cell, with ties going to the lowest index.
    """
    cell_q = ", ".join(
        f"if(substr(state, {cell + 1}, 1) = '-', coalesce(max(if(action = {cell}, q, NULL)), 0), NULL)"
        for cell in CELLS
    )
    return (
        q_values.filter("mark = 'O'")
        .groupBy("player_id", "state")
        .agg(F.expr(f"array({cell_q}) AS cell_q"))
        .withColumn("best_q", F.array_max("cell_q"))
        .withColumn("best_action", F.expr("int(array_position(cell_q, best_q)) - 1"))
    )


def choose_greedy_moves(
    labelled_boards: DataFrame, q_values: DataFrame, seed: int = 42
) -> DataFrame:
    """Choose the agent's move on each open board: greedy for known states, otherwise sampled by a seeded hash."""
    boards = labelled_boards.filter("outcome = 'open' AND to_move = 'O'").select(
        "board_id", "player_id", "state"
    )
    fallback_action = f"choices[int(pmod(xxhash64(board_id, {seed}), size(choices)))]"
    return (
        skew_join(
            boards,
            greedy_actions(q_values),
            ["player_id", "state"],
            ["board_id"],
            how="left",
        )
        .withColumn("choices", empty_cells("state"))
        .selectExpr(
            "board_id",
            "best_action IS NOT NULL AS known",
            "best_action",
            "best_q",
            f"coalesce(best_action, {fallback_action}) AS chosen_action",
        )
    )


def compute_policy_agreement(games: DataFrame, q_values: DataFrame) -> DataFrame:
    """Count the agent's total, known-state and greedy moves per player, with the mean regret on known states."""
    # Pre-aggregate identical moves to avoid skew: this leaves at most nine rows per join key for any player.
    move_counts = (
        get_accepted_moves(games)
        .filter("mark = 'O'")
        .groupBy("player_id", F.col("state_before").alias("state"), "action")
        .agg(F.expr("count(*) AS n"))
    )
    return (
        move_counts.join(greedy_actions(q_values), ["player_id", "state"], "left")
        .groupBy("player_id")
        .agg(
            F.expr("sum(n) AS n_moves"),
            F.expr("sum(if(best_action IS NULL, 0, n)) AS n_known"),
            F.expr("sum(if(action = best_action, n, 0)) AS n_agree"),
            F.expr("sum(n * (best_q - get(cell_q, action))) AS regret"),
        )
        .withColumn("mean_regret", F.try_divide("regret", "n_known"))
        .drop("regret")
    )
