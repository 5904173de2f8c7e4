"""Extract secret words and clues from stored random-word and dictionary API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrove.functions.evaluation import prevent_filter_pushdown
from tallygrove.functions.json_values import json_string, json_text, with_parsed_json
from tallygrove.functions.text import truncate_text, upper_or_empty
from tallygrove.operators.ordered import as_of_join
from tallygrove.operators.skew import repartition_across_cores, skew_join

# The game's fallback values for failed API calls, and the maximum clue length it displays.
FALLBACK_SECRET = "PYTHON"
NO_CLUE_PREFIX = "No clue found for the "
MAX_CLUE_LENGTH = 120

# JSON path to a response's first definition: each field, with the expected first character of its JSON value.
DEFINITION_MEMBERS = (("meanings", "["), ("definitions", "["), ("definition", '"'))
DEFINITION_PATH = "$" + "".join(f"[0].{field}" for field, _ in DEFINITION_MEMBERS)
EMPTY_JSON_PATTERN = r'\A(?:null|false|-?0(?:\.0*)?|""|\[\]|\{\})\z'


def extract_secrets(responses: DataFrame) -> DataFrame:
    """Extract each word response's upper-cased first item as ``secret``, or use the fallback and set ``fallback``."""
    parsed = _parse_responses(responses, "word")
    word = F.when(F.expr("status = 200"), F.upper(json_string("document", "$[0]")))
    return (
        parsed.withColumn("word", word)
        .selectExpr(
            "response_id",
            f"coalesce(word, '{FALLBACK_SECRET}') AS secret",
            "word IS NULL AS fallback",
        )
        .distinct()
    )


def read_clues(responses: DataFrame, max_length: int = MAX_CLUE_LENGTH) -> DataFrame:
    """Parse dictionary responses into an upper-cased ``word``, ``outcome`` and ``clue``, without deduplicating.

    The outcome is ``found``, with the truncated definition; ``none`` if the API returned no definition, with a
    null clue; or ``error`` if the request failed or the response is malformed, with a fallback message.
    """
    parsed = _parse_responses(responses, "clue")
    definitions = parsed.withColumn(
        "definition",
        F.when(F.expr("status = 200"), json_string("document", DEFINITION_PATH)),
    )
    classified = prevent_filter_pushdown(definitions, "definition").withColumn(
        "outcome", _clue_outcome()
    )
    clue = F.when(
        F.expr("outcome = 'found'"), truncate_text(F.col("definition"), max_length)
    ).when(
        F.expr("outcome = 'error'"),
        F.concat(F.lit(NO_CLUE_PREFIX), upper_or_empty("word")),
    )
    return prevent_filter_pushdown(classified, "outcome").select(
        "response_id",
        F.upper("word").alias("word"),
        "fetched_at",
        "outcome",
        clue.alias("clue"),
    )


def extract_valid_clues(responses: DataFrame) -> DataFrame:
    """Return clues from responses that contain a definition for a non-empty word."""
    return (
        read_clues(responses).filter("outcome = 'found' AND word != ''").drop("outcome")
    )


def get_latest_clues(clues: DataFrame) -> DataFrame:
    """Return the latest clue per word, breaking ties by highest response id. Supports streaming DataFrames."""
    latest = clues.groupBy("word").agg(
        F.expr("max(struct(fetched_at, response_id, clue)) AS newest")
    )
    return latest.select(
        "word", "newest.response_id", "newest.fetched_at", "newest.clue"
    )


def build_puzzles(responses: DataFrame) -> DataFrame:
    """Build one puzzle per word response, with the secret, its latest clue and the masked word."""
    clues = get_latest_clues(
        read_clues(responses.filter("word IS NOT NULL"))
    ).selectExpr("word AS secret", "response_id AS clue_response_id", "clue")
    return skew_join(
        extract_secrets(responses), clues, ["secret"], ["response_id"], "left"
    ).selectExpr(
        "response_id",
        "secret",
        "fallback",
        "clue_response_id",
        f"if(clue_response_id IS NULL, concat('{NO_CLUE_PREFIX}', secret), clue) AS clue",
        "rtrim(repeat('_ ', length(secret))) AS display",
    )


def clues_at_start(sessions: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the ``response_id`` and ``clue`` of the latest valid response for each secret as of the session start.

    Secrets must already be upper-cased.
    """
    clues = extract_valid_clues(responses).selectExpr(
        "word AS secret", "fetched_at AS started_at", "response_id", "clue"
    )
    return as_of_join(
        sessions, clues.distinct(), "secret", "started_at", "session_id", "response_id"
    )


def daily_health(responses: DataFrame) -> DataFrame:
    """Count failed, refused (non-200), unusable and usable responses per day and API."""
    parsed = _parse_responses(responses, "word", "clue")
    has_content = F.when(
        F.expr("kind = 'word'"), F.isnotnull(json_string("document", "$[0]"))
    ).otherwise(
        F.coalesce(json_string("document", DEFINITION_PATH) != "", F.lit(False))
    )
    return (
        parsed.select(
            "response_id",
            F.to_date("fetched_at").alias("day"),
            "kind",
            "status",
            has_content.alias("ok"),
        )
        .distinct()
        .groupBy("day", "kind")
        .agg(
            F.expr("count_if(status IS NULL) AS n_failed"),
            F.expr("count_if(status != 200) AS n_refused"),
            F.expr("count_if(status = 200 AND NOT ok) AS n_unusable"),
            F.expr("count_if(status = 200 AND ok) AS n_usable"),
            F.expr("count_if(status = 200 AND ok) / count(*) AS usable_share"),
        )
    )


def _parse_responses(responses: DataFrame, *kinds: str) -> DataFrame:
    return with_parsed_json(
        repartition_across_cores(responses.filter(F.col("kind").isin(*kinds))), "body"
    )


def _clue_outcome() -> Column:
    """Classify a dictionary response as ``found``, ``none`` or ``error``.

    Only responses without a definition are traversed level by level, to distinguish empty from malformed ones.
    """

    def get_json_text(json_path: str) -> Column:
        return F.coalesce(json_text("document", json_path), F.lit("null"))

    outcome = (
        F.when(F.expr("definition != ''"), "found")
        .when(F.expr("status != 200"), "none")
        .when(F.expr("status IS NULL OR document IS NULL"), "error")
        .when(F.isnull(json_text("document", "$[0]")), "none")
    )
    path = "$"
    for field, expected_prefix in DEFINITION_MEMBERS:
        item_path = f"{path}[0]"
        path = f"{path}[0].{field}"
        value = get_json_text(path)
        outcome = (
            outcome.when(~get_json_text(item_path).startswith("{"), "error")
            .when(value.rlike(EMPTY_JSON_PATTERN), "none")
            .when(~value.startswith(expected_prefix), "error")
        )
    # The remaining case is a number that overflows a double: it serializes as "Infinity" but is not a string.
    return outcome.otherwise("error")
