"""Queries on word-guessing sessions and stored responses from the word and dictionary APIs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallygrove.operators import replies, word_games
from tallygrove.plans.word_games import prepare_puzzles, settle_sessions
from tallygrove.queries.inputs import load_replayed_sessions
from tallygrove.session import JSON_SETTINGS, default_settings
from tallygrove.sources.scratch import materialize, new_scratch_path
from tallygrove.sources.tables import API_RESPONSES, ATTEMPTS, WORD_SESSIONS


def word_session_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's status, remaining attempts, wrong letters and displayed word."""
    store = settle_sessions(
        spark,
        WORD_SESSIONS.path(data_dir),
        ATTEMPTS.path(data_dir),
        new_scratch_path(spark, "sessions"),
    )
    return store.read("sessions")


def classify_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each distinct attempt and classify it against its session's secret word."""
    letters = word_games.with_normalized_letter(ATTEMPTS.load(spark, data_dir)).select(
        "session_id", "seq", "letter"
    )
    letters = materialize(letters, "letters")
    sessions = word_games.replay_sessions(
        WORD_SESSIONS.load(spark, data_dir), word_games.collect_first_guesses(letters)
    )
    return word_games.with_attempt_verdict(letters, sessions)


def session_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display state after each counted guess."""
    guesses = word_games.explode_counted_guesses(
        load_replayed_sessions(spark, data_dir)
    )
    return word_games.with_display_state(guesses, after="guess_no").select(
        "session_id",
        "guess_no",
        "seq",
        "letter",
        "hit",
        "remaining",
        "wrong_letters",
        "status",
        "display",
    )


def secret_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unguessed characters of each secret word and whether the session was winnable."""
    return word_games.compute_secret_coverage(load_replayed_sessions(spark, data_dir))


def word_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss rate and mean number of misses for each secret word."""
    return word_games.compute_word_difficulty(load_replayed_sessions(spark, data_dir))


def letter_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank letters by hit rate for each word length."""
    return word_games.rank_letters_by_hit_rate(load_replayed_sessions(spark, data_dir))


def puzzle_setup_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build puzzles, each with a secret or fallback word, its truncated clue and the masked word."""
    return prepare_puzzles(
        spark, API_RESPONSES.path(data_dir), new_scratch_path(spark, "puzzles")
    ).read("puzzles")


def clue_from_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the clue from each dictionary response, distinguishing empty responses from malformed ones."""
    clues = _materialize_responses(spark, data_dir, replies.read_clues)
    return clues.selectExpr(
        "response_id", "coalesce(word, '') AS word", "outcome", "clue"
    ).distinct()


def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day and service, how often responses resulted in the fallback word or a missing clue."""
    return _materialize_responses(spark, data_dir, replies.daily_health)


def session_clues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's status with the latest clue available as of its start time."""
    sessions = word_games.with_display_state(load_replayed_sessions(spark, data_dir))
    session_starts = sessions.select("session_id", "secret", "started_at", "status")
    return _materialize_responses(
        spark, data_dir, partial(replies.clues_at_start, session_starts)
    ).drop("secret", "started_at")


def _materialize_responses(
    spark: SparkSession, data_dir: str, read: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse the stored responses eagerly so that the result does not need ``JSON_SETTINGS`` in the caller's session."""
    with default_settings(spark, JSON_SETTINGS):
        return materialize(read(API_RESPONSES.load(spark, data_dir)), "replies")
