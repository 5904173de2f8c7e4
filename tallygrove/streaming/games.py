"""Streaming jobs that update games, scores, learned values and advice as clicks and boards arrive.

Clicks may be duplicated or arrive out of order. Spark's state store holds each game's first click per cell, and every
micro-batch replays the affected games. A late click can change a game that was already aggregated, so each
micro-batch retracts the game's previous result as it adds the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallygrove.operators.advice import LEARNED_WEIGHT
from tallygrove.operators.game_stats import SCORE_COLUMNS
from tallygrove.operators.games import replay_games
from tallygrove.operators.skew import materialize_unless_small
from tallygrove.operators.state_values import VALUE_KEY, aggregate_results
from tallygrove.plans.game_logs import build_advice_tables
from tallygrove.sources.learned import load_learned_values
from tallygrove.sources.store import Draft, Store
from tallygrove.sources.tables import BOARDS, MOVES, STATE_VALUES
from tallygrove.streaming.runner import (
    TriggerConfig,
    read_stream,
    filter_by_batch_keys,
    start,
)


def stream_games(
    spark: SparkSession,
    log_folder: str,
    store_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start a stream that upserts each game's latest board and outcome into the ``games`` table."""
    games = replay_games(read_stream(spark, MOVES, log_folder, pace)).select(
        "episode_id", "player_id", "first_mark", "n_plies", "final_state", "outcome"
    )

    def process_batch(updated_games: DataFrame, draft: Draft) -> None:
        draft.upsert("games", updated_games, ["episode_id"])

    return start(games, Store(spark, store_path), process_batch, pace, "update")


def stream_scores(
    spark: SparkSession,
    log_folder: str,
    store_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start a stream that maintains win and draw counts in ``scores`` for each player with a finished game."""
    store = Store(spark, store_path)
    games = replay_games(read_stream(spark, MOVES, log_folder, pace))
    columns = {
        outcome: name for outcome, name in SCORE_COLUMNS.items() if outcome != "open"
    }

    def process_batch(updated_games: DataFrame, draft: Draft) -> None:
        counts = (
            F.expr(f"sum(if(outcome = '{outcome}', weight, 0)) AS {name}")
            for outcome, name in columns.items()
        )
        deltas = (
            upsert_games_with_retractions(updated_games, store, draft)
            .filter("outcome != 'open'")
            .groupBy("player_id")
            .agg(*counts)
        )
        draft.upsert(
            "scores",
            deltas,
            ["player_id"],
            additive=True,
            keep=f"{' + '.join(columns.values())} > 0",
        )

    return start(
        games.select("episode_id", "player_id", "outcome"),
        store,
        process_batch,
        pace,
        "update",
    )


def stream_values(
    spark: SparkSession,
    log_folder: str,
    store_path: str,
    initial_path: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start a stream that maintains each player's state values, seeded from the table at ``initial_path``.

    The ``value_totals`` table stores sums rather than means, so a micro-batch can update a state without reading it.
    :func:`tallygrove.sources.learned.load_learned_values` computes the means.
    """
    store = Store(spark, store_path)
    games = replay_games(read_stream(spark, MOVES, log_folder, pace)).select(
        "episode_id", "player_id", "first_mark", "cell_plies", "n_plies", "outcome"
    )

    def upsert_totals(
        draft: Draft, df: DataFrame, total_expr: str, visits_expr: str
    ) -> None:
        totals = df.selectExpr(
            *VALUE_KEY, f"double({total_expr}) AS total", f"{visits_expr} AS visits"
        )
        draft.upsert(
            "value_totals", totals, VALUE_KEY, additive=True, keep="visits > 0"
        )

    def process_batch(updated_games: DataFrame, draft: Draft) -> None:
        upsert_totals(
            draft,
            aggregate_results(
                upsert_games_with_retractions(updated_games, store, draft), "weight"
            ),
            "new_total",
            "new_visits",
        )

    if not store.version:
        with store.commit() as initial_draft:
            upsert_totals(
                initial_draft,
                load_learned_values(spark, STATE_VALUES, initial_path),
                "value * visits",
                "visits",
            )
    return start(games, store, process_batch, pace, "update")


def stream_advice(
    spark: SparkSession,
    boards_folder: str,
    values_path: str,
    store_path: str,
    weight: float = LEARNED_WEIGHT,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start a stream that computes advice for incoming boards and appends to ``advice`` and ``invalid_boards``."""
    state_values = load_learned_values(spark, STATE_VALUES, values_path)

    def process_batch(boards: DataFrame, draft: Draft) -> None:
        batch_values = materialize_unless_small(
            filter_by_batch_keys(
                state_values, boards.select("player_id").distinct(), "player_id"
            ),
            "values",
        )
        draft.append(**build_advice_tables(boards, batch_values, weight))

    return start(
        read_stream(spark, BOARDS, boards_folder, pace),
        Store(spark, store_path),
        process_batch,
        pace,
    )


def upsert_games_with_retractions(
    updated_games: DataFrame, store: Store, draft: Draft
) -> DataFrame:
    """Upsert replayed games into ``games``. Return the new rows with ``weight`` 1 and the superseded rows with -1."""
    current = draft.upsert("games", updated_games, ["episode_id"])
    additions = current.withColumn("weight", F.lit(1))
    if "games" not in store.tables:
        return additions
    previous = filter_by_batch_keys(store.read("games"), current, "episode_id")
    return additions.unionByName(previous.withColumn("weight", F.lit(-1)))
