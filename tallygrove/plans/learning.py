"""Jobs that train incrementally on finished games and persist the learned values.

Processed games are recorded in the ``learned_games`` table, in the same commit as the result. Later runs compare their
log with that table, train on the new games and correct for games changed by late-arriving clicks. Incremental runs
over a growing log therefore give the same result as a single run. A log may omit old games, but must contain all clicks
to date for every game it includes. If the store is empty, a job starts from the table at ``initial_path``, or from
scratch.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.operators.game_stats import scoreboard
from tallygrove.operators.games import GAME_COLUMNS, GAME_ORDER, replay_games
from tallygrove.operators.q_batches import ENTRY, apply_batch, summarise_batches
from tallygrove.operators.q_learning import (
    QLearningParams,
    train_afterstate_tables,
    train_q_tables,
)
from tallygrove.operators.skew import skew_join
from tallygrove.operators.state_values import (
    merge_results,
    aggregate_results,
    pool_values,
)
from tallygrove.sources.learned import load_learned_values
from tallygrove.sources.scratch import materialize, scratch_scope
from tallygrove.sources.store import Draft, Store, publish
from tallygrove.sources.tables import MOVES, Q_VALUES, STATE_VALUES

_IS_FINISHED = "outcome != 'open'"


def learn_state_values(
    spark: SparkSession, log_path: str, store_path: str, initial_path: str | None = None
) -> Store:
    """Merge new games into each player's ``state_values``, and recompute ``scores`` from all processed games."""
    store = Store(spark, store_path)
    stored_values = load_learned_values(
        spark,
        STATE_VALUES,
        store.root if STATE_VALUES.name in store.tables else initial_path,
    )
    with scratch_scope(), store.commit() as draft:
        results = aggregate_results(
            _sync_learned_games(draft, log_path), "weight"
        ).filter("new_visits != 0 OR new_total != 0")
        draft.replace(
            state_values=merge_results(stored_values, results).filter(
                "visits != 0 OR change = 'kept'"
            ),
            scores=scoreboard(draft.read("learned_games")).drop("unfinished"),
        )
    return store


def pool_state_values(spark: SparkSession, values_path: str, store_path: str) -> Store:
    """Replace ``pooled_values`` with all players' state values merged into one table."""
    return publish(
        spark,
        store_path,
        pooled_values=pool_values(
            load_learned_values(spark, STATE_VALUES, values_path)
        ),
    )


def learn_q_values(
    spark: SparkSession,
    log_path: str,
    store_path: str,
    initial_path: str | None = None,
    as_one_batch: bool = False,
    rates: QLearningParams = QLearningParams(),
) -> Store:
    """Train each player's ``q_values`` sequentially on new games.

    With ``as_one_batch``, next-state values come from the stored table and stay fixed for the whole run.

    Updates can't be retracted. If a processed game has changed or, in sequential mode, a new game ended before a
    processed one, this run retrains that player on all their games, starting from ``initial_q_values``.
    These players are listed in ``relearned_players``.
    """
    store = Store(spark, store_path)
    stored_values = load_learned_values(
        spark, Q_VALUES, store.root if Q_VALUES.name in store.tables else initial_path
    )
    with scratch_scope(), store.commit() as draft:
        games = _sync_learned_games(draft, log_path)
        if "learned_games" in store.tables:
            players_to_retrain = materialize(
                _find_players_to_retrain(
                    games, store.read("learned_games"), not as_one_batch
                ),
                "players",
            )
            games = _replace_player_rows(
                games.drop("weight"),
                draft.read("learned_games"),
                players_to_retrain,
                "episode_id",
            )
            stored_values = _replace_player_rows(
                stored_values,
                store.read("initial_q_values"),
                players_to_retrain,
                "state",
            )
            extra_tables = {"relearned_players": players_to_retrain}
        else:
            extra_tables = {"initial_q_values": stored_values}
        if as_one_batch:
            updated_values = apply_batch(
                stored_values,
                summarise_batches(games, ["player_id"], rates),
                ["player_id"],
                rates,
            )
        else:
            updated_values = train_q_tables(games, stored_values, rates)
        draft.replace(q_values=updated_values, **extra_tables)
    return store


def rebuild_console_tables(
    spark: SparkSession,
    log_path: str,
    store_path: str,
    rates: QLearningParams = QLearningParams(),
) -> Store:
    """Replace ``after_state_q_values`` with Q-tables trained on the full log, in the console game's format."""
    with scratch_scope():
        games = materialize(_load_games(spark, log_path).filter(_IS_FINISHED), "games")
        return publish(
            spark,
            store_path,
            after_state_q_values=train_afterstate_tables(games, rates),
        )


def backfill_weeks(
    spark: SparkSession,
    log_path: str,
    store_path: str,
    rates: QLearningParams = QLearningParams(),
) -> Store:
    """Train one Q-table for all players in weekly batches, committing after each week.

    ``weekly_q_values`` holds an end-of-week snapshot for each ``week_start``. A run resumes from the earliest week
    that has new or changed games, or that an interrupted run left unprocessed. The log is read once; each week then
    costs only a join of two tables bounded by the board's state space.
    """
    store = Store(spark, store_path)
    week_start = F.expr("trunc(date(ended_at), 'week')")
    empty_snapshots = Q_VALUES.empty(spark).selectExpr(
        "date(NULL) AS week_start", *ENTRY, "q", "0L AS n_updates"
    )
    with scratch_scope():
        with store.commit() as draft:
            first_changed_week = (
                _sync_learned_games(draft, log_path).agg(F.min(week_start)).first()[0]
                or date.max
            )
            valid_snapshots = store.read("weekly_q_values", empty_snapshots).filter(
                F.col("week_start") < first_changed_week
            )
            valid_snapshots = draft.replace(weekly_q_values=valid_snapshots)[
                "weekly_q_values"
            ]
            last_week = valid_snapshots.agg(F.max("week_start")).first()[0]
            draft.notes["week_start"] = last_week and last_week.isoformat()

        q_values = valid_snapshots.filter(F.col("week_start") == last_week)
        games = store.read("learned_games").withColumn("week_start", week_start)
        games = games.filter(F.col("week_start") > last_week) if last_week else games
        summaries = materialize(
            summarise_batches(games, ["week_start"], rates), "weeks"
        )
        for (week,) in sorted(summaries.select("week_start").distinct().collect()):
            updated_values = apply_batch(
                q_values, summaries.filter(F.col("week_start") == week), rates=rates
            )
            with store.commit(week_start=week.isoformat()) as draft:
                snapshot = updated_values.select(F.lit(week).alias("week_start"), "*")
                q_values = draft.append(weekly_q_values=snapshot)["weekly_q_values"]
    return store


def _load_games(spark: SparkSession, log_path: str) -> DataFrame:
    return replay_games(MOVES.read(spark, log_path)).select(*GAME_COLUMNS)


def _sync_learned_games(draft: Draft, log_path: str) -> DataFrame:
    """Sync ``learned_games`` with the log.

    Returns new or changed finished games with ``weight`` 1, and the previous versions to retract with ``weight`` -1.
    """

    def upsert_games(games: DataFrame) -> DataFrame:
        upserted = draft.upsert(
            "learned_games", games, ["episode_id"], keep=_IS_FINISHED
        )
        return upserted.filter(_IS_FINISHED).withColumn("weight", F.lit(1))

    games = _load_games(draft.spark, log_path)
    if "learned_games" not in draft.tables:
        return upsert_games(games.filter(_IS_FINISHED))
    learned_games = draft.read("learned_games").select(
        "episode_id", F.struct(*GAME_COLUMNS).alias("before")
    )
    current_version = F.when(F.expr(_IS_FINISHED), F.struct(*GAME_COLUMNS))
    changes = materialize(
        games.join(learned_games, "episode_id", "left").filter(
            ~current_version.eqNullSafe(F.col("before"))
        ),
        "changes",
    )
    retractions = changes.filter("before IS NOT NULL").selectExpr(
        "before.*", "-1 AS weight"
    )
    return upsert_games(changes.drop("before")).unionByName(retractions)


def _find_players_to_retrain(
    changes: DataFrame, learned_games: DataFrame, is_sequential: bool
) -> DataFrame:
    sort_key = F.struct(*GAME_ORDER)
    players = changes.groupBy("player_id").agg(
        F.min(sort_key).alias("first"), F.expr("min(weight) < 0 AS takes_back")
    )
    if not is_sequential:
        return players.filter("takes_back").select("player_id")
    high_watermarks = learned_games.groupBy("player_id").agg(
        F.max(sort_key).alias("learned_to")
    )
    return (
        players.join(high_watermarks, "player_id")
        .filter("first <= learned_to")
        .select("player_id")
    )


def _replace_player_rows(
    df: DataFrame, replacements: DataFrame, players: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the given players' rows in ``df`` with their rows from ``replacements``."""
    unchanged_rows = skew_join(df, players, ["player_id"], [spread_by], "left_anti")
    replacement_rows = skew_join(
        replacements, players, ["player_id"], [spread_by], "left_semi"
    )
    return materialize(unchanged_rows.unionByName(replacement_rows), "relearning")
