"""Bayesian language identification from a page's text, declared language and host.

The posterior of a language is proportional to the product of:

- the likelihood of the text, from :mod:`tallygrove.llm.language_profiles`;
- the likelihood of the declared language, based on how often declarations agree with the text across the corpus;
- a hierarchical host prior. The corpus language distribution is reweighted by the host suffix (TLD), then updated with
  the other pages of the same suffix, domain and host, with each level smoothed towards its parent.

Each level excludes the pages of its child level, so no page is counted twice or contributes to its own prior. The text
likelihood dominates for long texts; the other signals resolve short and ambiguous ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrove.llm.columns import null_to_empty, pack_columns, unpack_columns, url_host
from tallygrove.llm.language_profiles import UNKNOWN_LANGUAGE, LanguageProfiles
from tallygrove.operators.skew import SOURCE_TASK, skew_join
from tallygrove.sources.scratch import materialize

# Weight of the parent's prior at each level of the hierarchy, as a pseudo-count of pages.
PARENT_WEIGHT = 5.0

# Keep every prior above zero so that a sufficiently long text can always override it.
MIN_WEIGHT = 1e-6

# Country-code TLDs with one clearly dominant language, and the odds multiplier applied to that language.
SUFFIX_LANGUAGES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}
SUFFIX_ODDS = 10.0

LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w+;"


def with_language_signals(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Add or replace ``text`` (markup and boilerplate removed), ``declared`` (null if missing) and ``host``."""
    declarations = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in LANGUAGE_DECLARATION_PATTERNS
    )
    return pages.withColumns(
        {
            "text": F.regexp_replace(html, BOILERPLATE_PATTERN, " "),
            "declared": F.lower(F.coalesce(*declarations)),
            "host": F.regexp_replace(url_host(url), r"^[^@]*@|\.?(:\d*)?\z", ""),
        }
    )


def identify_language(
    df: DataFrame,
    profiles: LanguageProfiles,
    text: str = "text",
    host: str | None = None,
    declared: str | None = None,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add the most likely ``language``, its posterior ``confidence``, and a map of ``probabilities`` by language.

    ``host`` and ``declared`` are optional column names. Null and empty hosts are grouped as a single host, and null
    declarations are ignored. The language is ``und`` if no profile fits. Texts that are null or have no letters also
    get ``und``, with all probabilities 0. Ties go to the first language in code point order. Duplicate rows are each
    counted, empty input returns no rows, and output columns overwrite existing columns of the same name.

    ``carry`` lists the input columns to pass through (default: all). If set, the texts are scored once and materialized
    with those columns. Otherwise they are scored twice, for the priors and for the result, and are not materialized.
    """
    classes = list(profiles.classes)
    declared_language = F.col(declared) if declared else F.lit(None).cast("string")
    evidence = {
        "likelihoods": profiles.log_likelihoods(df.sparkSession, text),
        "host": null_to_empty(host) if host else F.lit(""),
        "declared": F.pmod(
            F.array_position(F.lit(classes), declared_language).cast("int") - 1,
            F.lit(len(classes)),
        ),
    }
    scored = pack_columns(df, carry, **evidence)
    scored = scored if carry is None else materialize(scored, "language-evidence")
    scored = scored.withColumn(
        "has_letters", F.exists("likelihoods", lambda value: value != 0)
    )
    priors, declared_odds = _fit_priors(scored, classes)
    with_priors = skew_join(scored, priors, ["host"], ["likelihoods", SOURCE_TASK])
    return unpack_columns(
        _compute_posteriors(with_priors, classes, declared_odds),
        "language",
        "confidence",
        "probabilities",
    )


def language_probability(languages: Sequence[str]) -> Column:
    """Return the total probability of ``languages`` for each row of :func:`identify_language` output."""
    return sum(
        (F.coalesce(F.col("probabilities")[lang], F.lit(0.0)) for lang in languages),
        F.lit(0.0),
    )


def filter_by_language(
    df: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None = None,
    min_confidence: float = 0.65,
    text: str = "text",
    host: str | None = None,
    declared: str | None = None,
) -> DataFrame:
    """Keep the rows that :func:`identify_language` confidently assigns to ``languages`` (default: any known language).

    Rows are returned unchanged. ``min_confidence`` applies to the summed probability, so a text that matches two target
    languages equally well is kept.
    """
    columns = {
        param: name
        for param, name in {"text": text, "host": host, "declared": declared}.items()
        if name
    }
    evidence = pack_columns(
        df, **{param: F.col(name) for param, name in columns.items()}
    )
    identified = identify_language(
        evidence, profiles, **{param: param for param in columns}
    )
    target_languages = profiles.languages if languages is None else languages
    return unpack_columns(
        identified.filter(language_probability(target_languages) >= min_confidence)
    )


def _fit_priors(scored: DataFrame, classes: Sequence[str]) -> tuple[DataFrame, float]:
    """Estimate each host's prior class ``weights`` and the odds multiplier for a declared class."""
    hosts = materialize(_count_by_host(scored, len(classes)), "hosts")
    totals = hosts.agg(
        _sum_arrays("of_host", len(classes)), F.sum("n_declared"), F.sum("n_confirmed")
    ).first()
    counts = totals[0]
    n_declared = totals[1] or 0
    n_confirmed = totals[2] or 0
    priors = materialize(
        _host_priors(hosts, classes, [count + 1 for count in counts]), "host-priors"
    )
    # Assume incorrect declarations are uniformly distributed over the other classes.
    return priors, max(
        1.0, (n_confirmed + 1) / (n_declared - n_confirmed + 1) * (len(classes) - 1)
    )


def _compute_posteriors(
    df: DataFrame, classes: list[str], declared_odds: float
) -> DataFrame:
    """Return the packed ``row`` and its prediction, computed from ``likelihoods``, ``declared`` and ``weights``."""

    def add_declared_log_odds(log_score: Column, i: Column) -> Column:
        return log_score + F.when(
            F.col("declared") == i, math.log(declared_odds)
        ).otherwise(0)

    df = _with_softmax(df, "own", F.col("likelihoods"))
    logits = F.zip_with(
        "likelihoods",
        _subtract_counts("weights", "own"),
        lambda score, prior: score + F.log(prior),
    )
    df = _with_softmax(df, "posterior", F.transform(logits, add_declared_log_odds))
    df = df.withColumn(
        "posterior",
        F.transform("posterior", lambda p: p * F.col("has_letters").cast("int")),
    )
    best_class = F.element_at(
        F.lit(classes),
        F.array_position("posterior", F.array_max("posterior")).cast("int"),
    )
    prediction = F.struct(
        F.when(F.col("has_letters"), best_class)
        .otherwise(UNKNOWN_LANGUAGE)
        .alias("language"),
        F.array_max("posterior").alias("confidence"),
        F.map_from_arrays(F.lit(classes), "posterior").alias("probabilities"),
    )
    # The single-row generator blocks predicate pushdown, which would copy the whole expression into the join.
    return df.select("row", F.inline(F.array(prediction)))


def _count_by_host(scored: DataFrame, n_classes: int) -> DataFrame:
    """Aggregate text-only soft class counts per host, and count its declarations and how many agree with the text."""
    text_probs = _with_softmax(scored, "shares", F.col("likelihoods"))
    text_probs = text_probs.withColumn(
        "shares", F.when(F.col("has_letters"), F.col("shares"))
    )
    declared_prob = F.get("shares", F.col("declared"))
    host_counts = text_probs.groupBy("host").agg(
        _sum_arrays("shares", n_classes).alias("of_host"),
        F.count(declared_prob).alias("n_declared"),
        F.sum(declared_prob).alias("n_confirmed"),
    )
    return host_counts.withColumns(
        {
            "domain": F.substring_index("host", ".", -2),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


def _host_priors(
    hosts: DataFrame, classes: Sequence[str], corpus_counts: Sequence[float]
) -> DataFrame:
    """Compute each host's prior ``weights`` as its class counts plus pseudo-counts from its domain."""
    domains = hosts.groupBy("suffix", "domain").agg(
        _sum_arrays("of_host", len(classes)).alias("of_domain")
    )
    suffixes = hosts.groupBy("suffix").agg(
        _sum_arrays("of_host", len(classes)).alias("of_suffix")
    )
    priors = skew_join(
        hosts, domains, ["suffix", "domain"], ["host"], no_larger_than=hosts
    )
    priors = skew_join(priors, suffixes, ["suffix"], ["host"], no_larger_than=hosts)

    suffix_odds = (
        F.when(
            F.col("suffix").isin(*SUFFIX_LANGUAGES.get(lang, ())), SUFFIX_ODDS
        ).otherwise(1)
        for lang in classes
    )
    priors = priors.withColumn(
        "weights",
        F.array(*(odds * count for odds, count in zip(suffix_odds, corpus_counts))),
    )
    for level, child_level in (("of_suffix", "of_domain"), ("of_domain", "of_host")):
        priors = _update_priors(priors, _subtract_counts(level, child_level))
    return _update_priors(priors, F.col("of_host")).select("host", "weights")


def _update_priors(priors: DataFrame, counts: Column) -> DataFrame:
    """Compute the next level's prior by rescaling ``weights`` to sum to :data:`PARENT_WEIGHT` and adding ``counts``."""
    normalised = _with_normalised_weights(priors, "weights", F.col("weights"))
    return normalised.withColumn(
        "weights",
        F.zip_with("weights", counts, lambda prob, count: PARENT_WEIGHT * prob + count),
    )


def _subtract_counts(total_col: str, excluded_col: str) -> Column:
    return F.zip_with(
        total_col,
        excluded_col,
        lambda total, excluded: F.greatest(total - excluded, F.lit(MIN_WEIGHT)),
    )


def _sum_arrays(array_col: str, length: int) -> Column:
    return F.array(
        *(F.coalesce(F.sum(F.col(array_col)[i]), F.lit(0.0)) for i in range(length))
    )


def _with_normalised_weights(df: DataFrame, name: str, weights: Column) -> DataFrame:
    totals = F.array_repeat(
        F.aggregate(name, F.lit(0.0), lambda acc, x: acc + x), F.size(name)
    )
    return df.withColumn(name, weights).withColumn(
        name, F.zip_with(name, totals, lambda weight, total: weight / total)
    )


def _with_softmax(df: DataFrame, name: str, logits: Column) -> DataFrame:
    max_logits = F.array_repeat(F.array_max(name), F.size(name))
    return _with_normalised_weights(
        df.withColumn(name, logits),
        name,
        F.zip_with(name, max_logits, lambda x, x_max: F.exp(x - x_max)),
    )
