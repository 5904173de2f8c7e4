"""Legal moves, move scoring and recommendations for submitted boards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.functions.boards import (
    CELLS,
    empty_cells,
    grid_to_state,
    place_mark,
    state_outcome,
)
from tallygrove.functions.evaluation import prevent_filter_pushdown
from tallygrove.operators.best_play import with_best_play
from tallygrove.operators.games import GAME_ORDER
from tallygrove.operators.ordered import with_running_sums
from tallygrove.operators.skew import repartition_across_cores, skew_join
from tallygrove.operators.state_values import VALUE_KEY, extract_state_visits

# Learned values are in [-1, 1] and minimax values are 10 apart, so at this weight learned values only break ties.
LEARNED_WEIGHT = 2.0

# Equal means can differ by floating-point error, so the backtest treats scores within this tolerance as tied.
TIE_TOLERANCE = 1e-9


def label_boards(boards: DataFrame) -> DataFrame:
    """Add each grid's ``state`` (null if the grid is invalid) and ``outcome``."""
    with_state = prevent_filter_pushdown(
        boards.withColumn("state", grid_to_state("grid")), "state"
    )
    return with_state.withColumn("outcome", state_outcome("state"))


def legal_moves(labelled_boards: DataFrame) -> DataFrame:
    """Return one row per empty cell of each open board, with the state and outcome after that move."""
    return (
        labelled_boards.filter("outcome = 'open' AND to_move IN ('X', 'O')")
        .withColumn("action", F.explode(empty_cells("state")))
        .select(
            "board_id",
            "action",
            F.col("to_move").alias("mark"),
            place_mark("state", "action", "to_move").alias("next_state"),
        )
        .withColumn("next_outcome", state_outcome("next_state"))
    )


def score_moves(
    labelled_boards: DataFrame, state_values: DataFrame, weight: float = LEARNED_WEIGHT
) -> DataFrame:
    """Score the legal moves on each valid board where the machine (O) is to move.

    ``score`` is the minimax ``base_score`` plus ``weight`` times the ``learned`` value of the resulting state for
    the board's player, which defaults to 0. A finished board yields one row with a null action.
    """
    positions = with_best_play(
        repartition_across_cores(labelled_boards.filter("to_move = 'O'"))
    )
    moves = positions.withColumn(
        "action",
        F.explode_outer(F.when(F.isnotnull("best_action"), empty_cells("state"))),
    ).select(
        "board_id",
        "player_id",
        "state",
        "action",
        place_mark("state", "action", "'O'").alias("next_state"),
        F.expr("get(move_values, action) AS base_score"),
    )
    learned_values = state_values.selectExpr(
        "player_id", "state AS next_state", "value"
    )
    return (
        skew_join(
            moves,
            learned_values,
            ["player_id", "next_state"],
            spread_by=["board_id"],
            how="left",
        )
        .withColumn("learned", F.expr("if(action IS NULL, NULL, coalesce(value, 0))"))
        .withColumn("score", F.col("base_score") + float(weight) * F.col("learned"))
        .select("board_id", "state", "action", "base_score", "learned", "score")
    )


def recommend_moves(
    labelled_boards: DataFrame, state_values: DataFrame, weight: float = LEARNED_WEIGHT
) -> DataFrame:
    """Return the highest-scoring row of :func:`score_moves` for each board, breaking ties by lowest cell."""
    best_move = F.expr(
        "min(struct(-score AS cost, action, base_score, learned, score)) AS best"
    )
    return (
        score_moves(labelled_boards, state_values, weight)
        .groupBy("board_id", "state")
        .agg(best_move)
        .select(
            "board_id",
            "state",
            "best.action",
            "best.base_score",
            "best.learned",
            "best.score",
        )
    )


def backtest(
    games: DataFrame, stored_values: DataFrame, weight: float = LEARNED_WEIGHT
) -> DataFrame:
    """Compare each machine move in a finished game with the move that would have been ``advised`` at the time.

    Each game is scored using only the stored values and the results of its player's earlier games. ``score`` is the
    best available score and ``regret`` is its difference from the ``played`` cell's score. Games need not be processed
    sequentially, because point-in-time values are computed from running sums per state.
    """
    turns = with_best_play(
        extract_state_visits(games).withColumnRenamed("action", "played"),
        "state_before",
        "mark",
    )
    # Learned values are in [-1, 1], so a cell this far below the best minimax value can never score highest.
    candidates = turns.selectExpr(
        "*", "posexplode(move_values) AS (action, base_score)"
    ).filter(
        f"action = played OR base_score >= value - {2 * abs(weight) + TIE_TOLERANCE}D"
    )
    candidate_states = candidates.select(
        "player_id",
        place_mark("state_before", "action", "'O'").alias("state"),
        *GAME_ORDER,
        F.expr("struct(ply, played, action, base_score) AS option"),
        F.expr("bigint(action = played) AS own_visits"),
        F.expr("double(if(action = played, result, 0)) AS own_total"),
    )
    # Stored rows have null game columns, so they sort first and seed the running sums.
    initial_totals = stored_values.selectExpr(
        *VALUE_KEY, "visits AS own_visits", "value * visits AS own_total"
    )
    timeline = candidate_states.unionByName(initial_totals, allowMissingColumns=True)
    totals = with_running_sums(
        timeline,
        VALUE_KEY,
        GAME_ORDER,
        visits=F.col("own_visits"),
        total=F.col("own_total"),
    )
    prior_mean = F.expr(
        "coalesce(try_divide(total - own_total, visits - own_visits), 0)"
    )
    scored = totals.filter("episode_id IS NOT NULL").select(
        "episode_id",
        "player_id",
        "option.*",
        (F.col("option.base_score") + float(weight) * prior_mean).alias("score"),
    )
    moves = scored.groupBy("episode_id", "ply", "player_id", "played").agg(
        F.expr("max(score) AS score"),
        F.array(*(F.expr(f"max(if(action = {n}, score, NULL))") for n in CELLS)).alias(
            "cells"
        ),
    )
    return moves.selectExpr(
        "episode_id",
        "ply",
        "player_id",
        "played",
        f"coalesce({', '.join(f'if(cells[{n}] >= score - {TIE_TOLERANCE}D, {n}, NULL)' for n in CELLS)}) AS advised",
        "score",
        "score - cells[played] AS regret",
    )
