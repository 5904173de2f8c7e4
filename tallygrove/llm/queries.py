"""Queries that run each corpus operator on a data directory, using the settings in :mod:`tallygrove.llm.recipe`.

For operators with large outputs, the query returns digests that can be compared across runs or systems.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.llm import bpe, recipe
from tallygrove.llm.batches import batch_udf, flatten_lists
from tallygrove.llm.columns import is_held_out, encode_utf8
from tallygrove.llm.curriculum import SourceQueues, mix_sources
from tallygrove.llm.embedding_dedup import find_near_duplicate_vectors
from tallygrove.llm.json_tokenizer import tokenize
from tallygrove.llm.language_id import (
    identify_language,
    language_probability,
    with_language_signals,
)
from tallygrove.llm.language_profiles import fit_profiles
from tallygrove.llm.quality_classifier import train_quality_model
from tallygrove.llm.quality_rules import apply_quality_rules
from tallygrove.llm.sharding import shard_files
from tallygrove.llm.simhash import find_near_duplicate_groups
from tallygrove.llm.tables import DOCUMENTS, EMBEDDINGS, PAGES
from tallygrove.llm.token_files import read_token_files, write_token_files
from tallygrove.llm.url_filter import compile_rules, apply_url_rules
from tallygrove.operators.skew import repartition_across_cores
from tallygrove.sources.scratch import new_scratch_path


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    result = bpe.round_trip(
        _load_documents(spark, data_dir),
        recipe.tokenizer_file(recipe.MULTILINGUAL_RANKS),
    )
    return result.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and keep the first of each group."""
    return find_near_duplicate_vectors(
        EMBEDDINGS.load(spark, data_dir), recipe.MIN_COSINE, within="label"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents uniformly into shards of equal row count and return their positions, sizes and checksums.

    A document's size is its text length in bytes plus 16 bytes of framing. ``grown_shard``, the shard that a keyed
    layout would assign after adding a shard, is null because adding a shard here reshuffles every document.
    """
    sharded = shard_files(spark, DOCUMENTS.path(data_dir), recipe.N_SHARDS)
    return sharded.select(
        "doc_id",
        (F.octet_length(encode_utf8("text")).cast("bigint") + 16).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to Huffman-coded files, read them back and return each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    tokens = tokenize(
        _load_documents(spark, data_dir),
        recipe.tokenizer_file(recipe.TOKENIZER_DEFINITION),
    )
    write_token_files(tokens, output_dir, end_id=recipe.END_ID)
    summarise_udf = batch_udf(
        spark, _summarise_ids, "struct<n_tokens: bigint, ids_crc32: bigint>"
    )
    summaries = read_token_files(spark, output_dir).withColumn(
        "summary", summarise_udf(F.col("token_ids"))
    )
    return summaries.select("doc_id", "start", "summary.*")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _load_documents(spark, data_dir), recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, filter decision, rule votes and posterior quality."""
    scored, _ = apply_quality_rules(_load_documents(spark, data_dir), carry=["doc_id"])
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "votes"
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page and document. Each row has either a ``page_id`` or a ``doc_id``.

    Profiles are fitted on the documents that are not held out. Pages supply a declared language and a URL host.
    Documents have no declared language and use their source as the host.
    """
    documents = _load_documents(spark, data_dir)
    pages = with_language_signals(
        repartition_across_cores(PAGES.load(spark, data_dir))
    ).select("page_id", "text", "host", "declared")
    texts = documents.selectExpr("doc_id", "text", "source AS host").unionByName(
        pages, allowMissingColumns=True
    )
    profiles = fit_profiles(documents.filter(~is_held_out()))
    columns = ["doc_id", "page_id", "host", "declared"]
    identified = identify_language(
        texts, profiles, host="host", declared="declared", carry=columns
    )
    is_kept = language_probability(profiles.languages) >= recipe.MIN_LANGUAGE_CONFIDENCE
    return identified.select(
        *columns,
        "language",
        "confidence",
        is_kept.alias("kept"),
        is_held_out().alias("held_out"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, and the position of its first use."""
    queues = SourceQueues(_load_documents(spark, data_dir), carry=["doc_id", "source"])
    schedules = recipe.assign_source_schedules(queues.sources())
    mix = mix_sources(queues, schedules, max_epochs=recipe.MAX_EPOCHS, keep_unused=True)
    return mix.filter("epoch = 0 OR epoch IS NULL").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "position AS first_position",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    rules = compile_rules(
        spark.createDataFrame(
            pa.table(list(zip(*recipe.URL_RULES)), ["host", "path", "verdict"])
        )
    )
    return apply_url_rules(PAGES.load(spark, data_dir), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the positive labels that are not held out."""
    _, scores = train_quality_model(
        _load_documents(spark, data_dir), recipe.load_trusted_ids(spark, data_dir)
    )
    predicted = (F.col("score") >= recipe.MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(DOCUMENTS.load(spark, data_dir))


def _summarise_ids(sequences: pa.Array) -> pa.StructArray:
    """Return each sequence's length and the CRC-32 of its ids encoded as little-endian 32-bit integers."""
    ids, offsets = flatten_lists(sequences)
    ids = ids.to_numpy().astype("<u4")
    checksums = pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )
    return pa.StructArray.from_arrays(
        [offsets[1:] - offsets[:-1], checksums], ["n_tokens", "ids_crc32"]
    )
