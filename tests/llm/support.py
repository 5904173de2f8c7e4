"""Edge-case documents and pure-Python reference implementations of the corpus operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.llm.tables import DOCUMENTS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO",
    "it's we'll 'tis don't I'M 'S x'",
    "a b c a b c d\n\na b c\n \n \nd e\nd e\r\nd e",
    "no break  em  space\u0085 next\u3000\u3000 wide \x1c\x1f sep",
    "ÉCOLE İstanbul ẞ ǅ 漢字かな 😀👩\u200d👩\u200d👧 é \x00 \ufeff",
    "12 345.6 ٣٤ ½ #*$%&|<> <|endoftext|> ,,, '' \"q\"",
    "trailing spaces   \n\n\n   leading",
    "new\u0558letters and \U00011de0 digits \U000323b0",
    "x" * 3_000,
    "la " * 400,
]

# Names of the operators' intermediate and output columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "node",
        "value",
        "size",
        "words",
        "block",
        "index",
        "file",
        "queue",
        "slice",
        "turn",
        "offset",
    ),
    *(
        "host",
        "language",
        "score",
        "identity",
        "position",
        "token_ids",
        "_metadata",
        "a.b",
        "c`d",
    ),
)


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences that mix synthetic words with English stop words."""
    rng = random.Random(seed)
    syllables = "th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ing", "st", "ble"
    stop_words = "the", "of", "and", "to", "in", "is", "that"
    words = (
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ", ", ".\n"], [30, 2, 2, 0.5])[0]
        for word in words
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Build document rows covering edge-case and very long texts, nulls in every column, duplicates and an ID with two texts."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 60_000),
        *(generate_prose(seed, 60 + 10 * seed) for seed in range(1, 16)),
    ]
    rows = [
        (doc_id, text, "en", f"src{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    null_id_rows = [
        (None, generate_prose(20, 80), None, None, None),
        (None, None, None, None, None),
    ]
    return [
        *rows,
        rows[-1],
        rows[-1],
        *null_id_rows,
        (3, generate_prose(21, 70), "en", None, 0),
        (-5, rows[-2][1], "en", "", 0),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), DOCUMENTS.schema).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None, width: int = 3) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + width]
        for start in range(max(bool(words), len(words) - width + 1))
    ]
    hash_counts = Counter(
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hash_counts.items() if h >> bit & 1) > len(shingles)
    )


def find_connected_components(
    nodes: Sequence[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
