"""Scores and summary statistics for the output of :func:`tallygrove.operators.games.replay_games`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrove.functions.boards import outcome_to_result
from tallygrove.operators.games import (
    GAME_ORDER,
    cell_for_ply,
    filter_finished_games,
    player_pattern,
)
from tallygrove.operators.ordered import with_running_sums, top_k_per_key

# Maps each outcome to its scoreboard count column.
SCORE_COLUMNS = {"X": "x_wins", "O": "o_wins", "draw": "draws", "open": "unfinished"}


def scoreboard(
    games: DataFrame, group_cols: Sequence[str] = ("player_id",)
) -> DataFrame:
    """Count games by outcome, grouped by player by default."""
    return games.groupBy(*group_cols).agg(*_outcome_counts())


def running_scores(games: DataFrame) -> DataFrame:
    """Number each player's finished games and add cumulative win counts for both sides."""
    return with_running_sums(
        filter_finished_games(games).select("player_id", "outcome", *GAME_ORDER),
        ["player_id"],
        GAME_ORDER,
        game_no=F.lit(1),
        x_wins=F.expr("int(outcome = 'X')"),
        o_wins=F.expr("int(outcome = 'O')"),
    ).select("episode_id", "player_id", "game_no", "outcome", "x_wins", "o_wins")


def daily_results(games: DataFrame) -> DataFrame:
    """Aggregate outcomes by start date, engine and starting side. Means include only finished games."""
    return games.groupBy(
        F.to_date("started_at").alias("day"), "engine", "first_mark"
    ).agg(
        *_outcome_counts(),
        F.avg(outcome_to_result("outcome")).alias("mean_result"),
        F.expr("avg(n_plies) FILTER (WHERE outcome != 'open') AS mean_plies"),
    )


def opening_book(games: DataFrame) -> DataFrame:
    """Aggregate outcomes by first move and reply, ranking replies by mean result for the replying side."""
    openings = (
        filter_finished_games(games)
        .groupBy(
            "first_mark",
            cell_for_ply(1).alias("first_cell"),
            cell_for_ply(2).alias("reply_cell"),
        )
        .agg(
            F.expr("count(*) AS n_games"),
            F.expr("count_if(outcome = first_mark) AS starter_wins"),
            F.expr("count_if(outcome NOT IN (first_mark, 'draw')) AS replier_wins"),
            F.expr("count_if(outcome = 'draw') AS draws"),
        )
        .withColumn("reply_value", F.expr("(replier_wins - starter_wins) / n_games"))
    )
    rank_window = Window.partitionBy("first_mark", "first_cell").orderBy(
        F.desc("reply_value"), "reply_cell"
    )
    return openings.withColumn("reply_rank", F.row_number().over(rank_window))


def top_move_patterns(games: DataFrame, k: int = 3) -> DataFrame:
    """Return each player's ``k`` most frequent move patterns, with win counts and share of finished games."""
    patterns = (
        filter_finished_games(games)
        .groupBy("player_id", player_pattern().alias("pattern"))
        .agg(F.expr("count(*) AS n_games"), F.expr("count_if(outcome = 'X') AS x_wins"))
    )
    # There are fewer than 20,000 possible patterns, which bounds the window partition size for any player.
    shares = patterns.withColumn(
        "share", F.expr("n_games / sum(n_games) OVER (PARTITION BY player_id)")
    )
    return top_k_per_key(
        shares, ["player_id"], [F.desc("n_games"), "pattern"], k
    ).select("player_id", "rank", "pattern", "n_games", "x_wins", "share")


def _outcome_counts() -> list[Column]:
    return [
        F.expr(f"count_if(outcome = '{outcome}') AS {name}")
        for outcome, name in SCORE_COLUMNS.items()
    ]
