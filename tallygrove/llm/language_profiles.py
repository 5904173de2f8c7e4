"""Fit byte-trigram language profiles and compute the likelihood of a text under each."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.errors import NotTrainableError
from tallygrove.llm.batches import (
    batch_udf,
    flatten_bytes,
    list_array,
    segment_sums,
    slices,
)
from tallygrove.llm.columns import encode_utf8
from tallygrove.shipping import ship_package

UNKNOWN_LANGUAGE = "und"
BUCKET_BITS = 16
N_BUCKETS = 1 << BUCKET_BITS

# Caps the profiles at 64 MiB, since they are collected to the driver and broadcast.
MAX_LANGUAGES = 256

# Fraction of each profile's probability mass that is spread uniformly. Using a fraction keeps the probability of unseen
# trigrams independent of corpus size.
SMOOTHING = 0.02

# Corrects for overcounting: each byte appears in three trigrams, which are scored as if independent.
TRIGRAM_OVERLAP = 3

# Lowercases ASCII letters, preserves non-ASCII bytes, and maps everything else to the separator 0.
_CASE_FOLD_TABLE = np.array(
    [ord(chr(b).lower()) * chr(b).isalpha() if b < 0x80 else b for b in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Hashed trigram profiles, one per language.

    ``log_ratios[i, bucket]`` is the log ratio of a bucket's probability in ``languages[i]`` to the uniform probability.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @property
    def classes(self) -> tuple[str, ...]:
        """The languages followed by :data:`UNKNOWN_LANGUAGE`, which has a uniform profile."""
        return (*self.languages, UNKNOWN_LANGUAGE)

    def log_likelihoods(self, spark: SparkSession, text: Column | str) -> Column:
        """Return an array of the full text's log-likelihood under each class, relative to :data:`UNKNOWN_LANGUAGE`.

        Texts that are null or have no letters score zero for every class.
        """
        log_ratios = spark.sparkContext.broadcast(self.log_ratios)

        def score_trigrams(texts: pa.Array) -> pa.Array:
            buckets, offsets = trigram_buckets(texts)
            scores = np.zeros((len(texts), len(log_ratios.value) + 1))
            for i, profile in enumerate(log_ratios.value):
                scores[:, i] = (
                    segment_sums(np.append(profile, 0)[buckets], offsets)
                    / TRIGRAM_OVERLAP
                )
            return list_array(
                scores.ravel(), np.arange(len(texts) + 1) * scores.shape[1]
            )

        return batch_udf(spark, score_trigrams, "array<double>")(encode_utf8(text))


def fit_profiles(
    labelled: DataFrame, text: str = "text", language: str = "lang"
) -> LanguageProfiles:
    """Fit trigram profiles from labelled texts, ignoring rows whose language is null or :data:`UNKNOWN_LANGUAGE`."""
    examples = labelled.select(
        encode_utf8(text).alias("text"), F.col(language).alias("language")
    ).filter(F.col("language") != UNKNOWN_LANGUAGE)
    languages = sorted(
        lang
        for (lang,) in examples.select("language").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise NotTrainableError(
            f"Column {language} names more than {MAX_LANGUAGES} languages"
        )

    def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in chain.from_iterable(map(slices, batches)):
            for lang in batch["language"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], lang))
                totals[lang] = totals.get(lang, 0) + np.bincount(
                    trigram_buckets(texts)[0], minlength=N_BUCKETS + 1
                )
        for lang, bucket_counts in totals.items():
            buckets = np.flatnonzero(bucket_counts[:N_BUCKETS])
            yield pa.record_batch(
                {
                    "cell": languages.index(lang) * N_BUCKETS + buckets,
                    "n": bucket_counts[buckets],
                }
            )

    ship_package(examples.sparkSession)
    sparse_counts = (
        examples.mapInArrow(count_trigrams, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), N_BUCKETS))
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    frequencies = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    return LanguageProfiles(
        tuple(languages),
        np.log((1 - SMOOTHING) * frequencies * N_BUCKETS + SMOOTHING).astype(
            np.float32
        ),
    )


def trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte, and the offset of each text.

    Separator bytes map to the sentinel bucket ``N_BUCKETS``.
    """
    data, offsets = flatten_bytes(texts)
    middle = _CASE_FOLD_TABLE[data]
    before, after = np.zeros((2, len(data) + 1), np.uint32)
    before[1:], after[:-1] = middle, middle
    before[offsets] = after[offsets] = 0
    # Knuth's multiplicative hash.
    hashed = (
        (before[:-1] << 16 | middle << 8 | after[1:]) * np.uint32(2654435761)
    ) >> (32 - BUCKET_BITS)
    return np.where(middle == 0, N_BUCKETS, hashed.astype(np.intp)), offsets
