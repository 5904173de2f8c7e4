"""Jobs for the word-guessing game: compute session outcomes and prepare puzzles."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallygrove.operators.replies import build_puzzles
from tallygrove.operators.word_games import (
    MAX_MISSES,
    with_display_state,
    collect_first_guesses,
    replay_sessions,
    find_rejected_attempts,
    with_normalized_letter,
)
from tallygrove.session import JSON_SETTINGS, default_settings
from tallygrove.sources.store import Store, publish
from tallygrove.sources.tables import API_RESPONSES, ATTEMPTS, WORD_SESSIONS

SESSION_COLUMNS = [
    "session_id",
    "secret",
    "status",
    "n_hits",
    "remaining",
    "wrong_letters",
    "display",
    "end_seq",
]


def settle_sessions(
    spark: SparkSession,
    sessions_path: str,
    attempts_path: str,
    store_path: str,
    max_misses: int = MAX_MISSES,
) -> Store:
    """Replace ``sessions`` with each session's current state, and ``rejected_attempts`` with invalid and orphaned input."""
    attempts = with_normalized_letter(
        ATTEMPTS.read(spark, attempts_path).select("session_id", "seq", "raw_text")
    )
    sessions = WORD_SESSIONS.read(spark, sessions_path).select("session_id", "secret")
    store = Store(spark, store_path)
    with store.commit() as draft:
        session_states = with_display_state(
            replay_sessions(sessions, collect_first_guesses(attempts), max_misses)
        ).select(*SESSION_COLUMNS)
        session_states = draft.replace(sessions=session_states)["sessions"]
        draft.replace(
            rejected_attempts=find_rejected_attempts(attempts, session_states)
        )
    return store


def prepare_puzzles(spark: SparkSession, responses_path: str, store_path: str) -> Store:
    """Replace ``puzzles`` with one puzzle per stored word API response."""
    with default_settings(spark, JSON_SETTINGS):
        return publish(
            spark,
            store_path,
            puzzles=build_puzzles(API_RESPONSES.read(spark, responses_path)),
        )
