"""Topic-independent text shape features that measure composition and repetition."""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, SparkSession

from tallygrove.llm.batches import batch_udf
from tallygrove.llm.columns import encode_utf8

# ASCII character classes whose relative frequencies are used as features.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_ends": "\n",
    "full_stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "bars": "|",
    "symbols": "#*$%&<>=^~\\{}",
    "other_marks": "\"'()[]-_/@+`",
}
FEATURES = (
    *CHARACTER_CLASSES,
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_lines",
    "copied_bytes",
    "brevity",
)
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 20

_CHARACTER_CLASS_MATRIX = np.array(
    [
        [chr(byte) in chars for chars in CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    np.float64,
)

# At this level Zstandard leaves literals uncompressed, so only repeated substrings reduce the size.
MATCH_ONLY_COMPRESSION_LEVEL = -1


def extract_shape_features(spark: SparkSession, text_col: Column | str) -> Column:
    """Compute :data:`FEATURES` over the full text as an array of values in [0, 1], or null if it has no words."""

    def compute_features(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=MATCH_ONLY_COMPRESSION_LEVEL)
        return pa.array(
            [_compute_shape_features(text, compressor) for text in texts.to_pylist()],
            pa.list_(pa.float32()),
        )

    return batch_udf(spark, compute_features, "array<float>")(encode_utf8(text_col))


def _compute_shape_features(
    text: bytes, compressor: zstandard.ZstdCompressor
) -> np.ndarray | None:
    words = text.split()
    if not words:
        return None
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    ratios = [
        *np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _CHARACTER_CLASS_MATRIX
        / len(text),
        np.count_nonzero(lengths <= SHORT_WORD_BYTES) / len(words),
        np.count_nonzero(lengths >= LONG_WORD_BYTES) / len(words),
        sum(map(bytes.__eq__, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        max(0, 1 - len(compressor.compress(text)) / len(text)),
        1 / math.sqrt(len(words)),
    ]
    # The square root stabilizes variance, so rare character classes can carry as much weight as common ones.
    return np.sqrt(ratios).astype(np.float32)
