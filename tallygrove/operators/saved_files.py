"""Parse and build the game's client-side JSON save files: learned values and move pattern history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.functions.json_values import (
    json_integer,
    json_number,
    json_string,
    with_parsed_json,
)
from tallygrove.operators.games import GAME_ORDER, filter_finished_games, player_pattern
from tallygrove.operators.ordered import with_row_number, with_running_sums

PATTERNS_PER_RUN = 10_000


def get_latest_files(files: DataFrame, kind: str) -> DataFrame:
    """Return each player's latest ``kind`` file with its ``body`` and parsed ``document``; the highest id wins ties."""
    latest = (
        files.filter(F.col("kind") == kind)
        .groupBy("player_id")
        .agg(F.expr("max(struct(saved_at, file_id, body)) AS newest"))
    )
    return with_parsed_json(
        latest.select("player_id", "newest.file_id", "newest.body"), "body"
    )


def parse_value_entries(files: DataFrame) -> DataFrame:
    """Parse each player's latest values file into one row per entry, with a null ``problem`` for valid entries.

    An entry lacking a numeric ``value`` or an integer ``count`` is flagged as ``bad_entry`` and keeps its JSON
    text. A file that isn't a single JSON object produces one ``corrupt_file`` row.
    """
    entry_maps = get_latest_files(files, "values").selectExpr(
        "player_id",
        "file_id",
        "try_variant_get(document, '$', 'map<string,variant>') AS members",
    )
    entries = entry_maps.selectExpr(
        "player_id",
        "file_id",
        "members IS NULL AS is_corrupt",
        "explode_outer(members) AS (state, entry)",
    ).filter("is_corrupt OR state IS NOT NULL")
    parsed = entries.withColumns(
        {
            "value": json_number("entry", "$.value"),
            "visits": json_integer("entry", "$.count"),
        }
    )
    is_invalid = "value IS NULL OR visits IS NULL"
    return parsed.selectExpr(
        "player_id",
        "state",
        "value",
        "visits",
        "file_id",
        f"CASE WHEN is_corrupt THEN 'corrupt_file' WHEN {is_invalid} THEN 'bad_entry' END AS problem",
        f"if({is_invalid}, to_json(entry), NULL) AS entry_text",
    )


def build_value_documents(state_values: DataFrame) -> DataFrame:
    """Serialize each player's values as one JSON object. Its size is bounded by the 3^9 possible states."""
    entries_expr = "sort_array(collect_list(struct(state, named_struct('value', value, 'count', visits))))"
    return state_values.groupBy("player_id").agg(
        F.expr("count(*) AS n_states"),
        F.expr("sum(visits) AS total_visits"),
        F.expr(f"to_json(map_from_entries({entries_expr})) AS body"),
    )


def parse_stored_history(files: DataFrame) -> DataFrame:
    """Parse each player's latest history file into rows numbered by ``seq``. Non-string items get a null pattern."""
    items = get_latest_files(files, "history").selectExpr(
        "player_id",
        "posexplode(try_variant_get(document, '$', 'array<variant>')) AS (position, item)",
    )
    return items.select(
        "player_id",
        F.expr("position + 1L AS seq"),
        json_string("item").alias("pattern"),
        F.expr("bigint(NULL) AS episode_id"),
    )


def build_new_history_items(history: DataFrame, games: DataFrame) -> DataFrame:
    """Build an item for each finished game not yet in the history, continuing from the player's last ``seq``."""
    existing_ids = history.filter("episode_id IS NOT NULL").select("episode_id")
    new_items = (
        filter_finished_games(games)
        .select(
            "player_id",
            *GAME_ORDER,
            player_pattern().alias("pattern"),
            F.expr("1L AS seq"),
        )
        .join(existing_ids, "episode_id", "left_anti")
    )
    # Each player's offset row has null game columns, so it sorts first and seeds the running sum.
    seq_offsets = history.groupBy("player_id").agg(F.expr("max(seq) AS seq"))
    timeline = new_items.unionByName(seq_offsets, allowMissingColumns=True)
    return (
        with_running_sums(timeline, ["player_id"], GAME_ORDER, seq=F.col("seq"))
        .filter("episode_id IS NOT NULL")
        .select("player_id", "seq", "pattern", "episode_id")
    )


def find_stale_history_items(history: DataFrame, games: DataFrame) -> DataFrame:
    """Return items whose game has changed, with its current player and pattern (null if the game is unfinished)."""
    current_fields = F.struct(
        F.col("player_id").alias("current_player_id"),
        player_pattern().alias("current_pattern"),
    )
    current_games = games.select(
        "episode_id", F.when(F.col("outcome") != "open", current_fields).alias("now")
    )
    joined = (
        history.filter("episode_id IS NOT NULL")
        .join(current_games, "episode_id")
        .select(*history.columns, "now.*")
    )
    return joined.filter(
        "NOT (player_id <=> current_player_id AND pattern <=> current_pattern)"
    )


def build_history_documents(files: DataFrame, games: DataFrame) -> DataFrame:
    """Serialize each player's saved history as one JSON array, appending a pattern for every finished game.

    Stored items are copied as raw text to preserve their type and precision. To limit skew, a hot player's patterns
    are concatenated in chunks across many tasks; only the completed chunks are merged into the final document.
    """
    stored_history = get_latest_files(files, "history").selectExpr(
        "player_id",
        "bigint(size(try_variant_get(document, '$', 'array<variant>'))) AS n_stored",
        r"regexp_extract(body, r'(?s)\A\s*\[(.*)\]') AS stored",
    )
    patterns = filter_finished_games(games).select(
        "player_id",
        *GAME_ORDER,
        F.format_string('"%s"', player_pattern()).alias("text"),
    )
    ordered_concat = (
        "array_join(sort_array(collect_list(struct(position, text))).text, ',')"
    )
    appended = (
        with_row_number(patterns, ["player_id"], GAME_ORDER, "position")
        .groupBy("player_id", F.expr(f"position DIV {PATTERNS_PER_RUN}"))
        .agg(F.expr("max(position) AS position"), F.expr(f"{ordered_concat} AS text"))
        .groupBy("player_id")
        .agg(
            F.expr("max(position) AS n_appended"),
            F.expr(f"{ordered_concat} AS appended"),
        )
    )
    return appended.join(
        stored_history.filter("n_stored > 0"), "player_id", "full"
    ).selectExpr(
        "player_id",
        "coalesce(n_stored, 0) AS n_stored",
        "coalesce(n_appended, 0) AS n_appended",
        "concat('[', concat_ws(',', stored, appended), ']') AS body",
    )
