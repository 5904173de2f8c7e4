"""Incrementally update word sessions and clues as attempts and dictionary API responses arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallygrove.concurrency import run_concurrently
from tallygrove.operators.replies import extract_valid_clues, get_latest_clues
from tallygrove.operators.skew import skew_join
from tallygrove.operators.word_games import (
    MAX_MISSES,
    with_display_state,
    collect_first_guesses,
    replay_sessions,
    with_normalized_letter,
)
from tallygrove.plans.word_games import SESSION_COLUMNS
from tallygrove.session import JSON_SETTINGS, default_settings
from tallygrove.sources.scratch import materialize
from tallygrove.sources.store import Draft, Store
from tallygrove.sources.tables import API_RESPONSES, ATTEMPTS, WORD_SESSIONS
from tallygrove.streaming.runner import (
    TriggerConfig,
    read_stream,
    filter_by_batch_keys,
    start,
)


def stream_word_sessions(
    spark: SparkSession,
    sessions_path: str,
    attempts_folder: str,
    store_path: str,
    max_misses: int = MAX_MISSES,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Upsert every session with an attempt into ``sessions`` and route unmatched attempts to ``unknown_attempts``.

    Each session row stores the first guess of every letter, including guesses after the game ended. No other state
    is needed: a late attempt is merged in and the session is replayed, which can turn a win into a loss.
    """
    store = Store(spark, store_path)
    sessions = WORD_SESSIONS.read(spark, sessions_path).select("session_id", "secret")

    def process_batch(attempts: DataFrame, draft: Draft) -> None:
        guesses = materialize(
            collect_first_guesses(with_normalized_letter(attempts)), "guesses"
        )
        matched_sessions = filter_by_batch_keys(sessions, guesses, "session_id")
        if "sessions" in store.tables:
            stored_guesses = filter_by_batch_keys(
                store.read("sessions"), guesses, "session_id"
            ).select(*guesses.columns)
            guesses = collect_first_guesses(
                guesses.union(stored_guesses).selectExpr(
                    "session_id", "inline_outer(guesses)"
                )
            )
        updated_sessions = with_display_state(
            replay_sessions(matched_sessions, guesses, max_misses)
        ).select(*SESSION_COLUMNS, "guesses")
        unmatched_attempts = skew_join(
            attempts,
            matched_sessions.select("session_id"),
            ["session_id"],
            ["seq"],
            "left_anti",
        )
        run_concurrently(
            spark,
            [
                lambda: draft.upsert("sessions", updated_sessions, ["session_id"]),
                lambda: draft.upsert(
                    "unknown_attempts",
                    unmatched_attempts.distinct(),
                    ["session_id", "seq"],
                ),
            ],
        )

    attempts = read_stream(spark, ATTEMPTS, attempts_folder, pace)
    return start(
        attempts.select("session_id", "seq", "raw_text"), store, process_batch, pace
    )


def stream_clues(
    spark: SparkSession,
    responses_folder: str,
    store_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Upsert each word's latest valid clue into ``clues``. Older or failed responses never overwrite a clue."""

    def process_batch(updated_clues: DataFrame, draft: Draft) -> None:
        draft.upsert("clues", updated_clues, ["word"])

    with default_settings(spark, JSON_SETTINGS):
        latest_clues = get_latest_clues(
            extract_valid_clues(
                read_stream(spark, API_RESPONSES, responses_folder, pace)
            )
        )
        return start(
            latest_clues, Store(spark, store_path), process_batch, pace, "update"
        )
