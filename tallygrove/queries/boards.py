"""Queries on submitted boards: their states, legal moves and the machine's recommended moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrove.operators.advice import legal_moves, score_moves
from tallygrove.operators.best_play import with_best_play
from tallygrove.operators.policy import best_stored_q, choose_greedy_moves
from tallygrove.plans.game_logs import advise_boards
from tallygrove.queries.inputs import load_labelled_boards
from tallygrove.sources.scratch import new_scratch_path
from tallygrove.sources.tables import BOARDS, Q_VALUES, STATE_VALUES


def board_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state key of each submitted grid, labelled as invalid, won, drawn or open."""
    return load_labelled_boards(spark, data_dir).select("board_id", "state", "outcome")


def candidate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every legal move for each open board, with the resulting state and outcome."""
    return legal_moves(load_labelled_boards(spark, data_dir))


def minimax_best_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimax value and best move for the side to move, without using learned values."""
    return with_best_play(load_labelled_boards(spark, data_dir)).selectExpr(
        "board_id", "value", "best_action AS action", "n_best"
    )


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimax, learned and blended score of each candidate move, to explain the machine's choice."""
    scores = score_moves(
        load_labelled_boards(spark, data_dir), STATE_VALUES.load(spark, data_dir)
    )
    return scores.filter("action IS NOT NULL")


def move_advice_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a move for each board where it is the machine's turn, using minimax and the player's learned values."""
    store = advise_boards(
        spark,
        BOARDS.path(data_dir),
        STATE_VALUES.path(data_dir),
        new_scratch_path(spark, "advice"),
    )
    return store.read("advice")


def state_max_q(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum stored Q-value for each valid board."""
    return best_stored_q(
        load_labelled_boards(spark, data_dir), Q_VALUES.load(spark, data_dir)
    )


def greedy_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the machine's move greedily from the player's Q-table, or at random for unseen states."""
    return choose_greedy_moves(
        load_labelled_boards(spark, data_dir), Q_VALUES.load(spark, data_dir)
    )
