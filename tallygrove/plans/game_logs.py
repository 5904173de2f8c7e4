"""Jobs for tic-tac-toe logs: validate clicks, recommend moves, and import and export players' saved files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallygrove.operators import saved_files
from tallygrove.operators.advice import LEARNED_WEIGHT, recommend_moves, label_boards
from tallygrove.operators.games import (
    GAME_COLUMNS,
    get_accepted_moves,
    get_rejected_clicks,
    replay_games,
)
from tallygrove.session import JSON_SETTINGS, default_settings
from tallygrove.sources.learned import load_learned_values
from tallygrove.sources.scratch import materialize, scratch_scope
from tallygrove.sources.store import Store, publish
from tallygrove.sources.tables import BOARDS, MOVES, SAVED_FILES, STATE_VALUES

log = logging.getLogger(__name__)


def ingest_clicks(spark: SparkSession, log_path: str, store_path: str) -> Store:
    """Validate a click log against the game rules and replace the ``accepted`` and ``rejected`` tables."""
    clicks = MOVES.read(spark, log_path)
    with scratch_scope():
        games = materialize(
            replay_games(clicks).drop(
                "player_id", "final_state", "started_at", "ended_at"
            ),
            "games",
        )
        accepted = get_accepted_moves(games).selectExpr(
            "episode_id", "cell_seqs[action] AS seq", "action AS cell", "ply", "mark"
        )
        return publish(
            spark,
            store_path,
            accepted=accepted,
            rejected=get_rejected_clicks(clicks, games),
        )


def advise_boards(
    spark: SparkSession,
    boards_path: str,
    values_path: str,
    store_path: str,
    weight: float = LEARNED_WEIGHT,
) -> Store:
    """Choose the machine's moves and replace the ``advice`` and ``invalid_boards`` tables."""
    state_values = load_learned_values(spark, STATE_VALUES, values_path)
    return publish(
        spark,
        store_path,
        **build_advice_tables(BOARDS.read(spark, boards_path), state_values, weight),
    )


def build_advice_tables(
    boards: DataFrame, state_values: DataFrame, weight: float
) -> dict[str, DataFrame]:
    labelled_boards = label_boards(boards)
    return {
        "advice": recommend_moves(labelled_boards, state_values, weight),
        "invalid_boards": labelled_boards.filter("state IS NULL").select(
            *boards.columns
        ),
    }


def import_value_files(spark: SparkSession, files_path: str, store_path: str) -> Store:
    """Read each player's latest values file and replace ``state_values``, ``bad_entries`` and ``corrupt_files``.

    A corrupt file is treated as empty, reported and left unmodified. The store can then be used for further training.
    """
    with scratch_scope(), default_settings(spark, JSON_SETTINGS):
        entries = materialize(
            saved_files.parse_value_entries(SAVED_FILES.read(spark, files_path)),
            "entries",
        )
        return publish(
            spark,
            store_path,
            state_values=entries.filter("problem IS NULL").drop(
                "problem", "entry_text"
            ),
            bad_entries=entries.filter("problem = 'bad_entry'").select(
                "player_id", "file_id", "state", "entry_text"
            ),
            corrupt_files=entries.filter("problem = 'corrupt_file'").select(
                "player_id", "file_id"
            ),
        )


def export_value_files(spark: SparkSession, values_path: str, store_path: str) -> Store:
    """Replace the ``documents`` table with each player's state values in the game's JSON format."""
    state_values = load_learned_values(spark, STATE_VALUES, values_path)
    return publish(
        spark, store_path, documents=saved_files.build_value_documents(state_values)
    )


def append_history(
    spark: SparkSession, log_path: str, files_path: str, store_path: str
) -> Store:
    """Append the pattern of each finished game to the ``history`` table, skipping games already present.

    If the table doesn't exist, it is seeded from the players' latest saved history files. It is append-only: games
    changed by late-arriving clicks are reported in ``outdated_items`` and counted in the commit note ``n_outdated``.
    """
    store = Store(spark, store_path)
    games = replay_games(MOVES.read(spark, log_path)).select(*GAME_COLUMNS)
    with scratch_scope(), default_settings(spark, JSON_SETTINGS), store.commit(
        n_outdated=0
    ) as draft:
        if "history" in store.tables:
            history, games = store.read("history"), materialize(games, "games")
            stale_items = draft.replace(
                outdated_items=saved_files.find_stale_history_items(history, games)
            )["outdated_items"]
            draft.notes["n_outdated"] = stale_items.count()
        else:
            imported_history = saved_files.parse_stored_history(
                SAVED_FILES.read(spark, files_path)
            )
            history = draft.append(history=imported_history)["history"]
        draft.append(history=saved_files.build_new_history_items(history, games))
    if store.notes["n_outdated"]:
        log.warning(
            "Late clicks have changed %d games of the history; see outdated_items",
            store.notes["n_outdated"],
        )
    return store


def export_history_files(
    spark: SparkSession, log_path: str, files_path: str, store_path: str
) -> Store:
    """Replace ``documents`` with each player's saved history and finished games in the game's JSON format."""
    with scratch_scope(), default_settings(spark, JSON_SETTINGS):
        files = SAVED_FILES.read(spark, files_path)
        games = replay_games(MOVES.read(spark, log_path))
        return publish(
            spark,
            store_path,
            documents=saved_files.build_history_documents(files, games),
        )
