"""Heuristic quality rules combined by weighted voting, using only built-in Spark functions.

A document that fails one rule can still be kept if the others outvote it, and narrowly passing every rule does not
guarantee that it is kept. :mod:`tallygrove.llm.label_model` learns each rule's weight from the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrove.llm.columns import (
    WORD_PATTERN,
    null_to_empty,
    pack_columns,
    unpack_columns,
    split_words,
)
from tallygrove.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from tallygrove.sources.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Common function words in English, German, French and Spanish.
STOP_WORDS = (
    *("the", "of", "and", "to", "a", "in", "is", "that", "with", "be"),
    *("der", "die", "und", "den", "von", "zu", "das", "mit", "ist", "nicht"),
    *("de", "la", "le", "et", "les", "des", "un", "une", "du", "pour"),
    *("el", "que", "y", "en", "los", "del", "las", "por", "con", "una"),
)

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_punctuation",
    "n_stop_words",
    "n_full_stops",
)


@dataclass(frozen=True)
class QualityRule:
    """SQL predicates over :data:`SIGNALS`. Votes bad if ``bad`` holds, else good if ``good`` holds, else abstains."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("symbols", bad="n_symbols > 0.1 * n_words"),
    QualityRule(
        "letters",
        bad="n_letters < 0.75 * word_chars",
        good="n_letters >= 0.9 * word_chars",
    ),
    QualityRule(
        "punctuation",
        bad="n_punctuation > 0.5 * n_words",
        good="n_punctuation < 0.4 * n_words",
    ),
    QualityRule("shouting", bad="n_capitals > 0.5 * n_letters"),
    QualityRule("stop_words", bad="n_stop_words < 2", good="n_stop_words >= 4"),
    QualityRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    QualityRule("sentences", bad="n_words > 100 * (n_full_stops + 1)"),
    QualityRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    QualityRule("repeated_phrases", bad="n_repeat_words > 0.35 * n_words"),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text: str = "text",
    carry: Sequence[str] | None = None,
) -> tuple[DataFrame, LabelModel]:
    """Return the documents with signals, ``votes``, ``quality``, ``base_failed`` and ``kept``, and the fitted model.

    ``base_failed`` flags texts that are too short or too repetitive to evaluate. The rest are kept if their posterior
    ``quality`` is at least ``min_probability``. Signals are computed once and materialized; ``carry`` lists the input
    columns to pass through (default: all). Null and empty texts have no words and fail the base check. Duplicate rows
    are each counted, empty input returns no rows, and output columns overwrite existing columns of the same name.
    """
    signals = with_quality_signals(documents, text)
    signals = materialize(
        signals if carry is None else signals.select(*carry, *SIGNALS),
        "quality-signals",
    )
    with_votes = signals.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    model = fit_label_model(with_votes, len(rules))
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    scored = with_votes.withColumns(
        {"quality": model.posterior(F.col("votes")), "base_failed": base_failed}
    )
    return (
        scored.withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
        ),
        model,
    )


def with_quality_signals(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the :data:`SIGNALS` columns, computed per row over the full text.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by a word trigram that occurs more than
    once. ``n_stop_words`` counts distinct :data:`STOP_WORDS`.
    """
    lines = F.filter(
        F.split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    df = pack_columns(documents, words=split_words(text), lines=lines)
    df = df.withColumns(
        {"chars": F.concat_ws("", "words"), "windows": _sorted_trigrams(F.col("words"))}
    )
    # Most characters are letters, so extracting the non-letters once leaves much less for the other counts to scan.
    df = df.withColumn(
        "others",
        F.concat_ws("", F.regexp_extract_all("chars", F.lit(r"[^\p{L}\p{M}]+"), 0)),
    )

    def count_matches(column: str, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    signals = {
        "n_words": F.size("words"),
        "word_chars": F.length("chars"),
        "n_symbols": count_matches("others", SYMBOL_PATTERN),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_letters": F.length("chars") - F.length("others"),
        "n_capitals": count_matches("chars", r"\p{Lu}"),
        "n_punctuation": F.length("others") - count_matches("others", r"\p{N}"),
        "n_stop_words": F.size(F.array_intersect("words", F.lit(list(STOP_WORDS)))),
        "n_full_stops": count_matches("others", "[.。।]"),
    }
    return unpack_columns(
        df.withColumns({name: value.cast("bigint") for name, value in signals.items()}),
        *SIGNALS,
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted in O(n log n) so that duplicates are adjacent."""
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = (
        F.slice(words, start, n_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    )
    return F.sort_array(
        F.arrays_zip(
            *shifted,
            F.slice(F.sequence(F.lit(0), n_trigrams), 1, n_trigrams).alias("at"),
        )
    )


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def is_repeated(trigram: Column, i: Column) -> Column:
        def equals(other: Column) -> Column:
            return (
                (trigram["c"] == other["c"])
                & (trigram["b"] == other["b"])
                & (trigram["a"] == other["a"])
            )

        return equals(F.get(trigrams, i - 1)) | equals(F.get(trigrams, i + 1))

    starts = F.filter(trigrams, is_repeated)["at"]
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(starts, lambda pos: F.array(pos, pos + 1, pos + 2)))
        )
    )
