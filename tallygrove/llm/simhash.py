"""Near-duplicate detection using the Hamming distance between 64-bit SimHash fingerprints.

Fingerprints are split into ``max_distance // 2 + 1`` segments, so any pair within the distance has a segment that
differs in at most one bit. Each distinct segment value is indexed once per bit, with that bit as a wildcard. An
equi-join on these variants finds neighbouring values, and the fingerprints containing them are then compared in full,
with no false negatives. See Zhang et al., "HmSearch: An Efficient Hamming Distance Query Processing Algorithm" (2013).

Fingerprints are deduplicated before the search, each variant is shared by at most two values, and frequent segment
values are salted into blocks, so no hot key ends up in a single task.

Spark estimates exploded rows to be no larger than their source file and would collect millions of variants for a
broadcast join. Joins between tables that grow with the corpus therefore use a sort-merge hint.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.llm.batches import batch_udf
from tallygrove.llm.columns import pack_columns, unpack_columns, encode_utf8
from tallygrove.llm.components import min_by_component
from tallygrove.operators.skew import SOURCE_TASK, materialize_unless_small, skew_join
from tallygrove.sources.scratch import materialize

HASH_SEED = 42
SHINGLES_PER_PASS = 50_000
FINGERPRINTS_PER_BLOCK = 1024


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Null or blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved. Null ids are
    excluded from the minimum, so ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input returns no rows.
    """
    fingerprint = fingerprint_column(documents.sparkSession, text_col, shingle_words)
    hashed_df = documents.select(
        F.col(id_col).alias("doc_id"), fingerprint.alias("node")
    )
    grouped_df = _with_component_min(
        materialize(hashed_df, "fingerprints"), "doc_id", max_distance
    )
    return grouped_df.select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("least").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text.
    """
    row_key = F.struct(
        F.isnull(id_col).alias("no_id"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
    )
    fingerprint = fingerprint_column(documents.sparkSession, text_col, shingle_words)
    hashed_df = materialize(
        documents.select(row_key.alias("identity"), fingerprint.alias("node")),
        "fingerprints",
    )
    canonical_df = _min_by_fingerprint(hashed_df, "identity", max_distance).filter(
        "value = least"
    )
    # A plain string key lets deduplication and the join share a single shuffle of the texts.
    candidates = pack_columns(documents, key=row_key.cast("string")).dropDuplicates(
        ["key"]
    )
    return unpack_columns(
        candidates.join(
            canonical_df.selectExpr("string(value) AS key").hint("merge"),
            "key",
            "left_semi",
        )
    )


def fingerprint_column(
    spark: SparkSession, text_col: Column | str, shingle_words: int = 3
) -> Column:
    """Apply :func:`compute_fingerprint` to a text column, returning signed 64-bit integers."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
        ]
        return pa.array(np.array(fingerprints, np.uint64).view(np.int64))

    return batch_udf(spark, simhash, "bigint")(encode_utf8(text_col))


def compute_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash: the bits set in more than half of the shingles' XXH64 hashes, counting duplicates.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    forms a single shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, SHINGLES_PER_PASS):
        chunk = np.fromiter(hashes, ">u8", min(SHINGLES_PER_PASS, n_shingles - start))
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes())


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, block_size: int = FINGERPRINTS_PER_BLOCK
) -> DataFrame:
    """Given distinct ``node`` values, return each pair ``a, b`` within Hamming distance ``max_distance`` once."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be between 0 and 63 bits")
    n_segments = max_distance // 2 + 1
    masks = _long_array(
        [
            sum(1 << bit for bit in range(start, 64, n_segments))
            for start in range(n_segments)
        ]
    )
    segments = fingerprints.select("node", F.posexplode(masks).alias("segment", "mask"))
    segments = segments.selectExpr("node", "segment", "node & mask AS value")
    value_counts = materialize(
        segments.groupBy("segment", "value").agg(F.count("*").alias("n_holders")),
        "segments",
    )
    value_counts = value_counts.withColumn(
        "n_blocks", F.ceil(F.col("n_holders") / block_size).cast("int")
    )

    exact_matches = value_counts.filter("n_holders > 1").select(
        "segment", "value", "n_blocks", "value", "n_blocks"
    )
    block_pairs = (
        _find_one_bit_pairs(value_counts, n_segments)
        .union(exact_matches)
        .withColumn("block_a", F.expr("explode(sequence(0, n_blocks_a - 1))"))
        .withColumn("block_b", F.expr("explode(sequence(0, n_blocks_b - 1))"))
    )
    block_pairs = materialize_unless_small(
        block_pairs.drop("n_blocks_a", "n_blocks_b"), "tiles"
    )
    hot_keys = materialize_unless_small(
        value_counts.filter("n_blocks > 1").drop("n_holders"), "crowded"
    )
    segments = skew_join(segments, hot_keys, ["segment", "value"], ["node"], "left")
    segments = segments.selectExpr(
        "node", "segment", "value", "pmod(hash(node), coalesce(n_blocks, 1))"
    )
    candidates = block_pairs
    for side in "ab":
        join_keys = ["segment", f"value_{side}", f"block_{side}"]
        candidates = candidates.join(
            segments.toDF(side, *join_keys).hint("merge"), join_keys
        )

    diff_bits = F.col("a").bitwiseXOR(F.col("b"))
    segment_matches = [
        F.bit_count(diff_bits.bitwiseAND(masks[segment])) <= 1
        for segment in range(n_segments)
    ]
    first_matching_segment = F.coalesce(
        *(F.when(is_match, segment) for segment, is_match in enumerate(segment_matches))
    )
    is_first_match = (F.col("segment") == first_matching_segment) & F.expr(
        "value_a != value_b OR a < b"
    )
    return candidates.filter(
        (F.bit_count(diff_bits) <= max_distance) & is_first_match
    ).select("a", "b")


def _find_one_bit_pairs(value_counts: DataFrame, n_segments: int) -> DataFrame:
    """Find pairs of segment values that differ in exactly one bit, which is 0 in the first and 1 in the second."""
    variants = value_counts.selectExpr(
        "n_blocks", "value", f"explode(sequence(segment, 63, {n_segments})) AS wildcard"
    )
    variants = variants.withColumn(
        "variant", F.expr("value & ~shiftleft(1L, wildcard)")
    )
    bit_unset_df = variants.filter("value = variant").selectExpr(
        "wildcard", "variant", "n_blocks AS n_blocks_a"
    )
    bit_set_df = variants.filter("value != variant").selectExpr(
        "wildcard", "variant", "n_blocks AS n_blocks_b"
    )
    return bit_unset_df.join(
        bit_set_df.hint("merge"), ["variant", "wildcard"]
    ).selectExpr(
        f"wildcard % {n_segments} AS segment",
        "variant AS value_a",
        "n_blocks_a",
        "variant | shiftleft(1L, wildcard) AS value_b",
        "n_blocks_b",
    )


def _min_by_fingerprint(
    hashed_df: DataFrame, value_col: str, max_distance: int
) -> DataFrame:
    """For each fingerprint ``node``, return the minimum over its rows (``value``) and its component (``least``)."""
    nodes = materialize(
        hashed_df.groupBy("node").agg(F.min(value_col).alias("value")),
        "distinct-fingerprints",
    )
    component_mins = min_by_component(nodes, find_hamming_pairs(nodes, max_distance))
    return nodes.join(component_mins.hint("merge"), "node", "left").withColumn(
        "least", F.coalesce("least", "value")
    )


def _with_component_min(
    hashed_df: DataFrame, value_col: str, max_distance: int
) -> DataFrame:
    component_mins = _min_by_fingerprint(hashed_df, value_col, max_distance).drop(
        "value"
    )
    return skew_join(
        hashed_df,
        component_mins,
        ["node"],
        [value_col, SOURCE_TASK],
        may_broadcast=False,
    )


def _long_array(unsigned: Sequence[int]) -> Column:
    return F.array(
        *(
            F.lit(value).cast("bigint")
            for value in np.array(unsigned, np.uint64).view(np.int64).tolist()
        )
    )
