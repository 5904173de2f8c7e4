"""Production settings for the corpus operators, shared by the queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.llm.columns import is_held_out
from tallygrove.llm.tables import LABELS
from tallygrove.operators.ordered import with_row_number

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_DEFINITION = "byte_bpe_50k.json"
END_ID = 2
MIN_COSINE = 0.98
N_SHARDS = 40
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MAX_EPOCHS = 3
MIN_LANGUAGE_CONFIDENCE = 0.65
MIN_QUALITY_SCORE = 0.3

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Source weights at the start, middle and end of training. The schedules average 1, 2 and 3: the first decays, the
# second peaks halfway and the third ramps up.
SCHEDULES = ((1.5, 1.0, 0.5), (1.5, 2.5, 1.5), (2.0, 3.0, 4.0))


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assign_source_schedules(sources: DataFrame) -> DataFrame:
    """Assign :data:`SCHEDULES` to sources round-robin, in code point order with nulls last."""
    ranked = with_row_number(
        sources.select("source"), [], [F.asc_nulls_last("source")], "rank"
    )
    schedules = F.array(*(F.lit(list(schedule)) for schedule in SCHEDULES))
    return ranked.select(
        "source", schedules[(F.col("rank") - 1) % len(SCHEDULES)].alias("schedule")
    )


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ids of documents labelled good, excluding those held out for evaluation."""
    return (
        LABELS.load(spark, data_dir)
        .filter((F.col("quality") == 1) & ~is_held_out())
        .select("doc_id")
    )
