"""State value estimation: the mean final result of each board state that the machine reached."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.operators.games import (
    GAME_ORDER,
    get_accepted_moves,
    filter_finished_games,
)
from tallygrove.operators.ordered import with_running_sums
from tallygrove.operators.sketches import approx_distinct

VALUE_KEY = ["player_id", "state"]


def extract_state_visits(games: DataFrame) -> DataFrame:
    """Return one row per ``state`` reached by an O move in a finished game, with the game's columns and result."""
    return (
        get_accepted_moves(filter_finished_games(games))
        .filter("mark = 'O'")
        .withColumnRenamed("state_after", "state")
    )


def compute_shared_values(games: DataFrame) -> DataFrame:
    """Compute the mean result and visit count of each state across all players."""
    return (
        extract_state_visits(games)
        .groupBy("state")
        .agg(F.expr("avg(result) AS value"), F.expr("count(*) AS visits"))
    )


def estimate_players_per_state(games: DataFrame) -> DataFrame:
    """Return the visit count and approximate distinct player count of each state."""
    visits_by_state = extract_state_visits(games).groupBy("state")
    return visits_by_state.agg(
        F.expr("count(*) AS visits"), approx_distinct("player_id").alias("estimate")
    ).selectExpr("state", "visits", "least(estimate, visits) AS approx_players")


def aggregate_results(games: DataFrame, weight_expr: str = "1") -> DataFrame:
    """Sum visits and results per player and state. A game is retracted when ``weight_expr`` evaluates to -1."""
    return (
        extract_state_visits(games)
        .groupBy(*VALUE_KEY)
        .agg(
            F.expr(f"sum({weight_expr}) AS new_visits"),
            F.expr(f"sum({weight_expr} * result) AS new_total"),
        )
    )


def merge_results(
    stored_values: DataFrame, results: DataFrame, how: str = "full"
) -> DataFrame:
    """Merge :func:`aggregate_results` into the stored values. ``change`` is ``inserted``, ``updated`` or ``kept``.

    With ``how="right"``, states without new results are omitted.
    """
    total_visits = "coalesce(visits, 0) + coalesce(new_visits, 0)"
    updated_mean = (
        f"try_divide(coalesce(value * visits, 0) + new_total, {total_visits})"
    )
    return stored_values.join(results, VALUE_KEY, how).selectExpr(
        *VALUE_KEY,
        f"if(new_visits IS NULL, value, {updated_mean}) AS value",
        f"{total_visits} AS visits",
        """CASE WHEN new_visits IS NULL THEN 'kept'
                WHEN visits IS NULL THEN 'inserted'
                ELSE 'updated' END AS change""",
    )


def compute_value_history(games: DataFrame, stored_values: DataFrame) -> DataFrame:
    """Return one row per visit with the player's running value and visit count for that state, including the visit."""
    visits = extract_state_visits(games).selectExpr(
        *VALUE_KEY, *GAME_ORDER, "result", "double(result) AS total", "1L AS visits"
    )
    # Stored rows have null game columns, so they sort first and seed the running totals.
    initial_totals = stored_values.selectExpr(
        *VALUE_KEY, "value * visits AS total", "visits"
    )
    timeline = visits.unionByName(initial_totals, allowMissingColumns=True)
    return (
        with_running_sums(
            timeline,
            VALUE_KEY,
            GAME_ORDER,
            total=F.col("total"),
            visits=F.col("visits"),
        )
        .filter("episode_id IS NOT NULL")
        .selectExpr(
            "episode_id",
            "state",
            "player_id",
            "result",
            "total / visits AS value",
            "visits",
        )
    )


def pool_values(stored_values: DataFrame) -> DataFrame:
    """Average each state's value across all players, weighted by visit count."""
    return stored_values.groupBy("state").agg(
        F.expr("count(*) AS n_players"),
        F.expr("sum(value * visits) / sum(visits) AS value"),
        F.expr("sum(visits) AS visits"),
    )
