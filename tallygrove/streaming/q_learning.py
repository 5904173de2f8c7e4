"""Incrementally train each player's Q-table as games finish, matching a batch run over the full log.

Q-learning updates are order-dependent and can't be reversed individually. If all of a player's new games ended after
the last trained game, training resumes from the current table. If a late click adds or changes an earlier game, only
that player is rolled back to the latest snapshot before that game. The initial table is the first snapshot, and
active players get additional ones, so retraining cost scales with the click's lateness rather than the log size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallygrove.concurrency import run_concurrently
from tallygrove.operators.games import GAME_COLUMNS, GAME_ORDER, replay_games
from tallygrove.operators.q_learning import QLearningParams, train_q_tables
from tallygrove.operators.skew import materialize_unless_small, skew_join
from tallygrove.sources.learned import load_learned_values
from tallygrove.sources.scratch import materialize
from tallygrove.sources.store import Draft, Store
from tallygrove.sources.tables import MOVES, Q_VALUES
from tallygrove.streaming.games import upsert_games_with_retractions
from tallygrove.streaming.runner import (
    TriggerConfig,
    read_stream,
    filter_by_batch_keys,
    prune_by_key_ranges,
    start,
)

_INITIAL_VERSION = 1
_PLAYER_GAME_COLUMNS = [
    "player_id",
    *(name for name in GAME_COLUMNS if name != "player_id"),
]
_SNAPSHOT_KEY = ["player_id", "version"]
_GAME_SORT_KEY = f"struct({', '.join(GAME_ORDER)})"


def stream_q_values(
    spark: SparkSession,
    log_folder: str,
    store_path: str,
    initial_path: str | None = None,
    games_per_snapshot: int = 1_000,
    rates: QLearningParams = QLearningParams(),
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start a stream that maintains the ``q_values`` table, initialized from the table at ``initial_path``."""
    store = Store(spark, store_path)
    if not store.version:
        initial = load_learned_values(spark, Q_VALUES, initial_path).selectExpr(
            "*", "0L AS n_updates"
        )
        with store.commit() as initial_draft:
            initial_draft.upsert(
                "snapshots",
                initial.withColumn("version", F.lit(_INITIAL_VERSION)),
                _SNAPSHOT_KEY,
            )
            _replace_q_tables(initial_draft, initial)

    def process_batch(updated_games: DataFrame, draft: Draft) -> None:
        replays = upsert_games_with_retractions(updated_games, store, draft).filter(
            "outcome != 'open'"
        )
        changes = draft.upsert(
            "game_changes",
            _compute_net_changes(replays),
            _PLAYER_GAME_COLUMNS,
            additive=True,
            keep="weight != 0",
        )
        players = materialize(_find_affected_players(changes, store), "players")
        games, starting_q_tables = run_concurrently(
            spark,
            [
                lambda: materialize(
                    _select_training_games(changes, players, draft), "games"
                ),
                lambda: materialize(_load_starting_q_tables(players, store), "tables"),
            ],
        )
        # Add a placeholder row per player so their Q-table is replaced even if all their games were retracted.
        trained_q_tables = train_q_tables(games, starting_q_tables, rates).unionByName(
            players.select("player_id"), True
        )
        _record_progress(
            _replace_q_tables(draft, trained_q_tables),
            players,
            draft,
            games_per_snapshot,
        )

    clicks = read_stream(spark, MOVES, log_folder, pace)
    return start(
        replay_games(clicks).select(*GAME_COLUMNS), store, process_batch, pace, "update"
    )


def _compute_net_changes(weighted_games: DataFrame) -> DataFrame:
    """Return net game insertions and retractions, dropping identical replays whose ``weight`` sums to zero."""
    return (
        weighted_games.groupBy(*GAME_COLUMNS)
        .agg(F.expr("sum(weight) AS weight"))
        .filter("weight != 0")
    )


def _find_affected_players(changes: DataFrame, store: Store) -> DataFrame:
    """Return each affected player's progress after this batch, rollback flag (``go_back``) and valid snapshots."""
    change_ranges = changes.groupBy("player_id").agg(
        F.expr(f"min({_GAME_SORT_KEY}) AS first"),
        F.expr(f"max({_GAME_SORT_KEY}) AS last"),
        F.expr("count(*) AS n_games"),
    )
    empty_progress = change_ranges.limit(0).selectExpr(
        "player_id",
        "last AS learned_to",
        "array(struct(last AS learned_to, 0 AS version)) AS saved",
        "0L AS n_unsaved",
    )
    progress = prune_by_key_ranges(
        store.read("progress", empty_progress), changes, "player_id"
    )
    return change_ranges.join(progress, "player_id", "left").selectExpr(
        "player_id",
        "coalesce(first <= learned_to, false) AS go_back",
        "greatest(last, learned_to) AS learned_to",
        "filter(coalesce(saved, array()), snapshot -> snapshot.learned_to < first) AS saved",
        "coalesce(n_unsaved, 0) + n_games AS n_unsaved",
    )


def _select_training_games(
    changes: DataFrame, players: DataFrame, draft: Draft
) -> DataFrame:
    incremental_players = players.filter("NOT go_back").select("player_id")
    rollback_players = players.filter("go_back").selectExpr(
        "player_id", "try_element_at(saved, -1).learned_to AS learned_to"
    )
    stored_games = prune_by_key_ranges(
        draft.read("game_changes"), rollback_players, "player_id"
    )
    history = skew_join(stored_games, rollback_players, ["player_id"], ["episode_id"])
    since_snapshot = history.filter(
        f"learned_to IS NULL OR {_GAME_SORT_KEY} > learned_to"
    ).drop("learned_to")
    return skew_join(
        changes, incremental_players, ["player_id"], ["episode_id"]
    ).unionByName(since_snapshot)


def _load_starting_q_tables(players: DataFrame, store: Store) -> DataFrame:
    version_expr = (
        f"coalesce(try_element_at(saved, -1).version, {_INITIAL_VERSION}) AS version"
    )
    rollback_players = materialize_unless_small(
        players.filter("go_back").selectExpr("player_id", version_expr), "going-back"
    )
    restored = prune_by_key_ranges(
        store.read("snapshots"), rollback_players, "player_id"
    ).join(rollback_players, _SNAPSHOT_KEY, "left_semi")
    incremental_players = materialize_unless_small(
        players.filter("NOT go_back").select("player_id"), "going-on"
    )
    current = filter_by_batch_keys(
        store.read("q_values"), incremental_players, "player_id"
    )
    return current.unionByName(restored.drop("version"))


def _replace_q_tables(draft: Draft, q_tables: DataFrame) -> DataFrame:
    return draft.upsert(
        "q_values", q_tables, ["player_id"], keep="q IS NOT NULL", grouped=True
    ).filter("q IS NOT NULL")


def _record_progress(
    q_tables: DataFrame, players: DataFrame, draft: Draft, games_per_snapshot: int
) -> None:
    snapshot_due = f"n_unsaved >= {games_per_snapshot}"
    snapshots = q_tables.join(
        players.filter(snapshot_due), "player_id", "left_semi"
    ).withColumn("version", F.lit(draft.version))
    progress = players.selectExpr(
        "player_id",
        "learned_to",
        f"if({snapshot_due}, array_append(saved, struct(learned_to, {draft.version} AS version)), saved) AS saved",
        f"if({snapshot_due}, 0, n_unsaved) AS n_unsaved",
    )
    run_concurrently(
        draft.spark,
        [
            lambda: draft.upsert("snapshots", snapshots, _SNAPSHOT_KEY),
            lambda: draft.upsert("progress", progress, ["player_id"]),
        ],
    )
