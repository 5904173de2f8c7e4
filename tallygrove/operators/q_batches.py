"""Batch Q-learning, with next-state values frozen at the start of each batch.

An entry always leads to the same next state, so ``n`` updates with rewards ``r[1..n]`` have the closed form

    q' = d^n * q + sum(alpha * d^(n - i) * r[i]) + (1 - d^n) * gamma * future,    d = 1 - alpha.

The sum is independent of the Q-table, so any number of batches can be summarised in one pass over the log.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygrove.functions.boards import opponent_mark
from tallygrove.operators.games import GAME_ORDER, build_transitions
from tallygrove.operators.ordered import with_range_slice
from tallygrove.operators.q_learning import QLearningParams
from tallygrove.operators.skew import is_broadcastable

ENTRY = ["mark", "state", "action"]

# Spark sizes tasks by shuffle bytes, but a game of a few bytes expands to about a kilobyte of sorted transitions.
GAMES_PER_SLICE = 50_000


def summarise_batches(
    games: DataFrame,
    batch_cols: Sequence[str],
    rates: QLearningParams = QLearningParams(),
) -> DataFrame:
    """Compute ``next_state``, ``n_updates`` and ``reward_gain``, grouped by ``batch_cols`` and Q-table entry."""
    games = games.filter("outcome != 'open'").select(
        *batch_cols, *GAME_ORDER, "first_mark", "cell_plies", "n_plies", "outcome"
    )
    keys = [*batch_cols, *ENTRY]
    decay = f"(1 - {rates.alpha}D)"

    def aggregate_updates(df: DataFrame, *extra_keys: str) -> DataFrame:
        newest_first = Window.partitionBy(*keys, *extra_keys).orderBy(
            *map(F.desc, GAME_ORDER)
        )
        transitions = build_transitions(df).withColumn(
            "n_later", F.row_number().over(newest_first) - 1
        )
        return transitions.groupBy(*keys, *extra_keys, "next_state").agg(
            F.expr("count(*) AS n_updates"),
            F.expr(
                f"sum({rates.alpha}D * pow({decay}, n_later) * reward) AS reward_gain"
            ),
        )

    if is_broadcastable(games):
        return aggregate_updates(games)

    # Opening moves are hot keys because they occur in most games. Aggregate each slice separately, which shuffles
    # games rather than transitions, then decay its gains by the number of updates in all later slices.
    n_slices = max(
        games.sparkSession.sparkContext.defaultParallelism,
        math.ceil(games.count() / GAMES_PER_SLICE),
    )
    sliced = with_range_slice(
        games, [*batch_cols, *GAME_ORDER], n_slices
    ).repartitionByRange(n_slices, "_slice")
    n_later_expr = f"sum(n_updates) OVER (PARTITION BY {', '.join(keys)} ORDER BY _slice DESC) - n_updates"
    return (
        aggregate_updates(sliced, "_slice")
        .repartition(n_slices, *keys)
        .withColumn("n_later", F.expr(n_later_expr))
        .groupBy(*keys, "next_state")
        .agg(
            F.expr("sum(n_updates) AS n_updates"),
            F.expr(f"sum(pow({decay}, n_later) * reward_gain) AS reward_gain"),
        )
    )


def apply_batch(
    q_values: DataFrame,
    summary: DataFrame,
    group_cols: Sequence[str] = (),
    rates: QLearningParams = QLearningParams(),
) -> DataFrame:
    """Apply a batch summary to each group's Q-table, or to one shared Q-table if ``group_cols`` is empty."""
    next_state_values = (
        q_values.groupBy(*group_cols, "mark", "state")
        .agg(F.expr("max(q) AS future"))
        .select(
            *group_cols,
            opponent_mark("mark").alias("mark"),
            F.col("state").alias("next_state"),
            "future",
        )
    )
    decay = f"pow(1 - {rates.alpha}D, n_updates)"
    updated_q = f"{decay} * coalesce(q, 0) + reward_gain + (1 - {decay}) * {rates.gamma}D * coalesce(future, 0)"
    keys = [*group_cols, *ENTRY]
    return (
        summary.join(next_state_values, [*group_cols, "mark", "next_state"], "left")
        .join(q_values.select(*keys, "q"), keys, "full")
        .selectExpr(
            *keys,
            f"coalesce({updated_q}, q) AS q",
            "coalesce(n_updates, 0) AS n_updates",
        )
    )
