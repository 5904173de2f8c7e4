"""Queries on the click log: games, moves, scores and openings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.operators import game_stats
from tallygrove.operators.best_play import find_blunders
from tallygrove.operators.games import get_accepted_moves, build_transitions
from tallygrove.operators.logged_graph import logged_best_play
from tallygrove.plans.game_logs import (
    append_history,
    export_history_files,
    ingest_clicks,
)
from tallygrove.queries.inputs import load_games_with_engine, load_games
from tallygrove.sources.scratch import new_scratch_path
from tallygrove.sources.tables import MOVES, SAVED_FILES


def episode_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted moves and rejected clicks to separate tables, and return each distinct click with its verdict."""
    store = ingest_clicks(
        spark, MOVES.path(data_dir), new_scratch_path(spark, "clicks")
    )
    accepted = store.read("accepted").withColumn("verdict", F.lit("accepted"))
    return store.read("rejected").unionByName(accepted, allowMissingColumns=True)


def episode_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the board state before and after each accepted move."""
    return get_accepted_moves(load_games(spark, data_dir)).selectExpr(
        "episode_id",
        "ply",
        "cell_seqs[action] AS seq",
        "mark",
        "action",
        "state_before",
        "state_after",
        "status",
    )


def episode_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per game with its player, engine, starting mark, outcome and timestamps."""
    return load_games_with_engine(spark, data_dir).select(
        "episode_id",
        "player_id",
        "engine",
        "first_mark",
        "n_plies",
        "final_state",
        "outcome",
        "started_at",
        "ended_at",
    )


def episode_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert finished games to (state, action, reward, next state) transitions for Q-learning."""
    return build_transitions(load_games(spark, data_dir)).select(
        "episode_id", "ply", "mark", "state", "action", "reward", "next_state"
    )


def outcome_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's games against the engine by outcome."""
    return game_stats.scoreboard(load_games(spark, data_dir))


def running_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's cumulative score after every finished game."""
    return game_stats.running_scores(load_games(spark, data_dir))


def engine_daily_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate game results by day, engine and starting mark."""
    return game_stats.daily_results(load_games_with_engine(spark, data_dir))


def opening_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an opening book of outcomes by first move and reply."""
    return game_stats.opening_book(load_games(spark, data_dir))


def top_player_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's three most frequent move sequences."""
    return game_stats.top_move_patterns(load_games(spark, data_dir))


def move_blunders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each move that gave up a win or a draw, with the move that would have preserved it."""
    return find_blunders(load_games(spark, data_dir))


def logged_play_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best play against each engine, using only moves logged against it."""
    return logged_best_play(load_games_with_engine(spark, data_dir))


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append finished games, in order, to each player's saved history of move patterns."""
    store = append_history(
        spark,
        MOVES.path(data_dir),
        SAVED_FILES.path(data_dir),
        new_scratch_path(spark, "history"),
    )
    return store.read("history")


def history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each player's history, with finished games appended, as the JSON array file that the game loads."""
    output_dir = new_scratch_path(spark, "export")
    return export_history_files(
        spark, MOVES.path(data_dir), SAVED_FILES.path(data_dir), output_dir
    ).read("documents")
