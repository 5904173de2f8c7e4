"""Queries that learn state values and Q-tables from the click log, with JSON import and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrove.operators import state_values
from tallygrove.operators.advice import backtest
from tallygrove.operators.logged_graph import solve_q_values
from tallygrove.operators.policy import compute_policy_agreement
from tallygrove.plans import learning
from tallygrove.plans.game_logs import export_value_files, import_value_files
from tallygrove.queries.inputs import load_games
from tallygrove.sources.scratch import new_scratch_path
from tallygrove.sources.tables import MOVES, Q_VALUES, SAVED_FILES, STATE_VALUES


def state_value_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean final result, across all players, of each state that the engine reached."""
    return state_values.compute_shared_values(load_games(spark, data_dir))


def approx_state_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players contributing to each learned state."""
    return state_values.estimate_players_per_state(load_games(spark, data_dir))


def state_value_learning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the results of all finished games into each player's stored state values."""
    store = learning.learn_state_values(
        spark,
        MOVES.path(data_dir),
        new_scratch_path(spark, "values"),
        STATE_VALUES.path(data_dir),
    )
    return store.read("state_values")


def state_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's running state values after every visit, starting from the stored values."""
    return state_values.compute_value_history(
        load_games(spark, data_dir), STATE_VALUES.load(spark, data_dir)
    )


def advice_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the engine's move selection at each logged turn, using only the player's earlier games."""
    return backtest(load_games(spark, data_dir), STATE_VALUES.load(spark, data_dir))


def state_value_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all players' stored state values into one table, weighted by visit count."""
    store = learning.pool_state_values(
        spark, STATE_VALUES.path(data_dir), new_scratch_path(spark, "pool")
    )
    return store.read("pooled_values")


def value_file_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each player's latest JSON state-value file into typed rows, treating corrupt files as empty."""
    store = import_value_files(
        spark, SAVED_FILES.path(data_dir), new_scratch_path(spark, "import")
    )
    return store.read("state_values")


def value_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each player's state values as the JSON file that the game loads."""
    return export_value_files(
        spark, STATE_VALUES.path(data_dir), new_scratch_path(spark, "export")
    ).read("documents")


def q_learning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train each player's stored Q-table on their games sequentially."""
    store = learning.learn_q_values(
        spark,
        MOVES.path(data_dir),
        new_scratch_path(spark, "q"),
        Q_VALUES.path(data_dir),
    )
    return store.read("q_values")


def q_batch_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each player's stored Q-table from the full log in one batch, with next-state values frozen."""
    store = learning.learn_q_values(
        spark,
        MOVES.path(data_dir),
        new_scratch_path(spark, "q"),
        Q_VALUES.path(data_dir),
        as_one_batch=True,
    )
    return store.read("q_values")


def q_learning_after_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train Q-tables from scratch in the console game's format, keyed by the board state after each move."""
    store = learning.rebuild_console_tables(
        spark, MOVES.path(data_dir), new_scratch_path(spark, "q")
    )
    return store.read("after_state_q_values")


def q_weekly_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill end-of-week snapshots of a Q-table shared by all players."""
    return learning.backfill_weeks(
        spark, MOVES.path(data_dir), new_scratch_path(spark, "q")
    ).read("weekly_q_values")


def q_fixed_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the shared Q-values that repeated training on all games converges to."""
    return solve_q_values(load_games(spark, data_dir))


def policy_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each stored Q-table's coverage of logged play and its agreement with the engine's moves."""
    return compute_policy_agreement(
        load_games(spark, data_dir), Q_VALUES.load(spark, data_dir)
    )
