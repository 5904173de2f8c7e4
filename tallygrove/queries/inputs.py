"""Input loaders shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrove.operators.advice import label_boards
from tallygrove.operators.games import replay_games, replay_games_with_engine
from tallygrove.operators.word_games import (
    collect_first_guesses,
    replay_sessions,
    with_normalized_letter,
)
from tallygrove.sources.tables import ATTEMPTS, BOARDS, MOVES, WORD_SESSIONS


def load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_games(MOVES.load(spark, data_dir))


def load_games_with_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_games_with_engine(MOVES.load(spark, data_dir))


def load_labelled_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_boards(BOARDS.load(spark, data_dir))


def load_replayed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    guesses = collect_first_guesses(
        with_normalized_letter(ATTEMPTS.load(spark, data_dir))
    )
    return replay_sessions(WORD_SESSIONS.load(spark, data_dir), guesses)
