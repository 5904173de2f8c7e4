"""Compute the outcomes of word-guessing sessions from a log of typed attempts.

A guess is the first attempt at a given letter in a session. Attempts are deduplicated into guesses before being
collected per session, so each array is bounded by the alphabet size however many attempts a faulty client sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygrove.functions.evaluation import prevent_filter_pushdown
from tallygrove.functions.text import (
    split_characters,
    mask_secret,
    parse_single_letter,
    sort_and_join,
    upper_or_empty,
)
from tallygrove.operators.skew import SOURCE_TASK, repartition_across_cores, skew_join

# The game is lost on reaching this many misses.
MAX_MISSES = 6


def with_normalized_letter(attempts: DataFrame) -> DataFrame:
    """Add ``letter``: the trimmed, upper-cased input, or null if it is not a single letter."""
    return attempts.withColumn("letter", parse_single_letter("raw_text"))


def collect_first_guesses(attempts: DataFrame) -> DataFrame:
    """Collect :func:`with_normalized_letter` output into ``guesses``, an ordered ``(seq, letter)`` array per session."""
    return (
        attempts.groupBy("session_id", "letter")
        .agg(F.expr("min(seq) AS seq"))
        .groupBy("session_id")
        .agg(
            F.expr(
                "sort_array(collect_list(if(letter IS NULL, NULL, struct(seq, letter)))) AS guesses"
            )
        )
    )


def replay_sessions(
    sessions: DataFrame, guesses: DataFrame, max_misses: int = MAX_MISSES
) -> DataFrame:
    """Return one row per session with its upper-cased ``secret``, its ``guesses`` and where the game ended.

    ``won_at`` and ``lost_at`` are the 1-based positions of the guesses that would win and lose the game.
    ``n_guesses`` counts the guesses up to the end of the game, and ``end_seq`` is null while the game is open.
    """
    joined = (
        repartition_across_cores(sessions)
        .join(guesses, "session_id", "left")
        .withColumns(
            {
                "secret": upper_or_empty("secret"),
                "guesses": F.expr("coalesce(guesses, array())"),
            }
        )
        .withColumns(
            {
                "characters": F.array_distinct(split_characters("secret")),
                "max_misses": F.lit(max_misses),
            }
        )
    )
    # array_intersect and array_except both preserve the order of their first argument.
    hits, misses = (
        f"{array_func}(guesses.letter, characters)"
        for array_func in ("array_intersect", "array_except")
    )
    winning_letter = (
        f"if(size({hits}) = size(characters), try_element_at({hits}, -1), NULL)"
    )
    with_end_positions = joined.selectExpr(
        "*",
        f"int(array_position(guesses.letter, {winning_letter})) AS won_at",
        f"int(array_position(guesses.letter, try_element_at({misses}, max_misses))) AS lost_at",
    )
    return prevent_filter_pushdown(
        with_end_positions, "characters", "won_at", "lost_at"
    ).selectExpr(
        "*",
        "least(won_at, lost_at, size(guesses)) AS n_guesses",
        "get(guesses, least(won_at, lost_at) - 1).seq AS end_seq",
    )


def with_display_state(
    replayed_sessions: DataFrame, after: str = "n_guesses"
) -> DataFrame:
    """Add the state shown to the player once ``after`` guesses were made, by default the final state.

    The columns are ``status``, ``n_hits``, ``n_misses``, ``remaining``, ``wrong_letters`` and ``display``.
    """
    guessed_letters = f"slice(guesses.letter, 1, {after})"
    progress = replayed_sessions.selectExpr(
        "*",
        f"array_intersect({guessed_letters}, characters) AS hits",
        f"array_except({guessed_letters}, characters) AS misses",
        f"CASE {after} WHEN won_at THEN 'won' WHEN lost_at THEN 'lost' ELSE 'open' END AS status",
    )
    return progress.withColumns(
        {
            "n_hits": F.size("hits"),
            "n_misses": F.size("misses"),
            "remaining": F.expr("max_misses - size(misses)"),
            "wrong_letters": sort_and_join("misses"),
            "display": mask_secret(
                "secret", F.expr("if(status = 'lost', characters, hits)")
            ),
        }
    )


def explode_counted_guesses(replayed_sessions: DataFrame) -> DataFrame:
    """Return one row per guess up to the end of the game, with ``guess_no``, ``seq``, ``letter`` and a ``hit`` flag."""
    return replayed_sessions.selectExpr(
        "*", "posexplode(slice(guesses, 1, n_guesses)) AS (position, guess)"
    ).selectExpr(
        *replayed_sessions.columns,
        "position + 1 AS guess_no",
        "guess.seq",
        "guess.letter",
        "array_contains(characters, guess.letter) AS hit",
    )


def with_attempt_verdict(
    attempts: DataFrame, replayed_sessions: DataFrame
) -> DataFrame:
    """Deduplicate the attempts and add a ``verdict`` to each.

    The verdict is the first match among ``no_session``, ``after_end``, ``invalid``, ``repeat``, ``hit`` and ``miss``.
    """
    sessions = replayed_sessions.selectExpr(
        "session_id", "characters", "end_seq", "guesses.seq AS guess_seqs"
    )
    verdict = """CASE WHEN characters IS NULL THEN 'no_session'
                      WHEN seq > end_seq THEN 'after_end'
                      WHEN letter IS NULL THEN 'invalid'
                      WHEN NOT array_contains(guess_seqs, seq) THEN 'repeat'
                      WHEN array_contains(characters, letter) THEN 'hit'
                      ELSE 'miss' END AS verdict"""
    joined = skew_join(
        attempts.distinct(), sessions, ["session_id"], spread_by=["seq"], how="left"
    )
    return joined.selectExpr(*attempts.columns, verdict)


def find_rejected_attempts(
    attempts: DataFrame, replayed_sessions: DataFrame
) -> DataFrame:
    """Return distinct attempts that match no session or are not a single letter, with their verdict as ``reason``."""
    session_ends = replayed_sessions.selectExpr(
        "session_id", "end_seq", "true AS is_known"
    )
    reason = "CASE WHEN is_known IS NULL THEN 'no_session' WHEN seq > end_seq THEN 'after_end' ELSE 'invalid' END"
    return (
        skew_join(attempts, session_ends, ["session_id"], ["seq", SOURCE_TASK], "left")
        .filter("is_known IS NULL OR letter IS NULL")
        .selectExpr("session_id", "seq", "raw_text", f"{reason} AS reason")
        .distinct()
    )


def compute_secret_coverage(replayed_sessions: DataFrame) -> DataFrame:
    """Return, per session, the secret's characters that were never attempted and whether the game is winnable."""
    uncovered = sort_and_join(
        F.expr("array_except(characters, guesses.letter)"), separator=""
    )
    return replayed_sessions.withColumn("uncovered", uncovered).select(
        "session_id",
        F.size("characters").alias("n_characters"),
        "uncovered",
        F.expr("uncovered = '' AS covered"),
        F.col("secret").rlike(r"\A\p{L}++\z").alias("winnable"),
    )


def compute_word_difficulty(replayed_sessions: DataFrame) -> DataFrame:
    """Count each secret's sessions by status, and compute the loss rate and mean misses of the finished ones."""
    return (
        with_display_state(replayed_sessions)
        .groupBy("secret")
        .agg(
            *(
                F.expr(f"count_if(status = '{status}') AS n_{status}")
                for status in ("won", "lost", "open")
            ),
            F.expr(
                "avg(int(status = 'lost')) FILTER (WHERE status != 'open') AS loss_rate"
            ),
            F.expr("avg(n_misses) FILTER (WHERE status != 'open') AS mean_misses"),
        )
    )


def rank_letters_by_hit_rate(replayed_sessions: DataFrame) -> DataFrame:
    """Rank the guessed letters by hit rate within each word length."""
    hit_rates = (
        explode_counted_guesses(replayed_sessions)
        .groupBy(F.length("secret").alias("secret_length"), "letter")
        .agg(F.expr("count(*) AS n_tried"), F.expr("count_if(hit) AS n_hits"))
        .withColumn("hit_rate", F.expr("n_hits / n_tried"))
    )
    rank_window = Window.partitionBy("secret_length").orderBy(
        F.desc("hit_rate"), F.desc("n_tried"), "letter"
    )
    return hit_rates.withColumn("rank", F.row_number().over(rank_window))
