"""Read and write token ids, Huffman-encoded using corpus-wide frequencies.

A token directory contains:

``sequences/``
    Data sorted by ``doc_id`` within files and across file names. The columns are ``doc_id``, ``start`` (the global
    token offset), ``n_tokens``, ``bits`` and ``checkpoints``; see :mod:`tallygrove.llm.huffman`. The format is
    uncompressed Parquet, so that Spark commits the files safely on any store and a reader can seek by id or position.
``code.json``
    ``block_size`` and the code length of each id, which determine the canonical codes. It is written last as a commit
    marker: a directory without it is incomplete.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygrove.concurrency import run_concurrently
from tallygrove.errors import InputError, ArtifactNotFoundError
from tallygrove.llm.batches import (
    batch_udf,
    binary_array,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    slices,
)
from tallygrove.llm.huffman import ENCODED_TYPE, HuffmanCode, compute_code_lengths
from tallygrove.sources.filesystem import Location, escape_glob
from tallygrove.sources.scratch import materialize, scratch_scope

# Limits the size of the counts collected to the driver and of the broadcast Huffman code.
MAX_VOCABULARY = 1 << 22
SAMPLES_PER_FILE = 100
SEQUENCES_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, checkpoints array<bigint>, bits binary"


def write_token_files(
    tokens: DataFrame,
    path: str,
    end_id: int | None = None,
    max_bits: int = 18,
    block_size: int = 128,
    n_files: int | None = None,
) -> None:
    """Write the ``token_ids`` of each ``doc_id``, followed by ``end_id`` if given, to a new token directory.

    Null lists are treated as empty. Null document ids sort last; rows with duplicate ids are all kept and ordered
    deterministically by content. Other columns are ignored, and empty input produces a directory with no sequences.
    Token ids that are null, negative or at least :data:`MAX_VOCABULARY` raise :class:`InputError`. At most ``n_files``
    files are written, by default one per shuffle partition.
    """
    spark = tokens.sparkSession
    n_files = n_files or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def pack_ids(sequences: pa.Array) -> pa.Array:
        return _pack_token_ids(sequences, end_id)

    pack_udf = batch_udf(spark, pack_ids, "struct<size: bigint, ids: binary>")
    packed_df = tokens.select(
        F.col("doc_id").cast("bigint"), pack_udf(F.col("token_ids")).alias("packed")
    )
    with scratch_scope():
        # The Huffman code needs global token counts first, so materialize the ids to avoid computing them twice.
        packed_df = materialize(
            packed_df.selectExpr(
                "doc_id", "packed.*", "xxhash64(packed.ids) AS digest"
            ),
            "token-ids",
        )
        lengths, (ranges, starts) = run_concurrently(
            spark,
            [
                partial(_fit_code_lengths, packed_df, max_bits),
                partial(_plan_file_ranges, packed_df, n_files),
            ],
        )
        broadcast_plan = spark.sparkContext.broadcast(
            (HuffmanCode(lengths, block_size), ranges, starts)
        )

        def huffman_encode(packed: pa.StructArray) -> pa.StructArray:
            (code, file_ranges, file_starts), (doc_ids, sizes, ids, digests) = (
                broadcast_plan.value,
                packed.flatten(),
            )
            files = file_ranges.files_of(doc_ids, digests)
            return pa.StructArray.from_arrays(
                [files, file_starts[files], code.encode(_unpack_token_ids(sizes, ids))],
                ["file", "file_start", "coded"],
            )

        encode_udf = batch_udf(
            spark,
            huffman_encode,
            f"struct<file: int, file_start: bigint, coded: {ENCODED_TYPE}>",
        )
        assigned_df = packed_df.select(
            "doc_id", encode_udf(F.struct("*")).alias("placed")
        )
        encoded_df = assigned_df.select(
            "doc_id", "placed.file", "placed.file_start", "placed.coded.*"
        )
        encoded_df = encoded_df.repartitionById(n_files, "file")
        running_window = Window.partitionBy("file").orderBy(
            F.asc_nulls_last("doc_id"), "bits", "n_tokens"
        )
        running_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        start = (
            F.col("file_start")
            + F.sum("n_tokens").over(running_window)
            - F.col("n_tokens")
        )
        sequences = encoded_df.select(
            "doc_id", start.alias("start"), "n_tokens", "checkpoints", "bits"
        )
        sequences.write.parquet(f"{path}/sequences", compression="none")
    Location(spark, f"{path}/code.json").create_text(
        json.dumps({"block_size": block_size, "lengths": lengths.tolist()})
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``token_ids``. Filters on the first two are pushed down and run before decoding."""
    broadcast_code = spark.sparkContext.broadcast(read_huffman_code(spark, path))

    def huffman_decode(encoded: pa.Array) -> pa.Array:
        return broadcast_code.value.decode(encoded)

    decode_udf = batch_udf(spark, huffman_decode, "array<int>")
    sequences = spark.read.schema(SEQUENCES_SCHEMA).parquet(
        escape_glob(f"{path}/sequences")
    )
    return sequences.select(
        "doc_id",
        "start",
        decode_udf(F.struct("n_tokens", "checkpoints", "bits")).alias("token_ids"),
    )


def read_huffman_code(spark: SparkSession, path: str) -> HuffmanCode:
    code_file = Location(spark, f"{path}/code.json")
    if not code_file.exists():
        raise ArtifactNotFoundError(f"{path} is not a finished token folder")
    metadata = json.loads(code_file.read_text())
    return HuffmanCode(np.array(metadata["lengths"], np.uint8), metadata["block_size"])


def _pack_token_ids(sequences: pa.Array, end_id: int | None) -> pa.StructArray:
    """Pack each list into its length and a binary value of 16-bit ids (32-bit if needed) that Spark can copy in bulk.

    Out-of-range ids are replaced with :data:`MAX_VOCABULARY`.
    """
    ids, offsets = flatten_lists(sequences)
    ids = ids.fill_null(-1).to_numpy()
    if end_id is not None:
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
    if 0 <= ids.min(initial=0) and ids.max(initial=0) < 1 << 16:
        ids = ids.astype("<u2")
    else:
        ids = np.where((ids < 0) | (ids > MAX_VOCABULARY), MAX_VOCABULARY, ids).astype(
            "<u4"
        )
    values = binary_array(ids.view(np.uint8), offsets * ids.itemsize).cast(pa.binary())
    return pa.StructArray.from_arrays([np.diff(offsets), values], ["size", "ids"])


def _unpack_token_ids(sizes: pa.Array, values: pa.Array) -> pa.ListArray:
    rows = zip(sizes.to_pylist(), values.to_pylist())
    sequences = [
        np.frombuffer(value, "<u2" if len(value) == 2 * size else "<u4")
        for size, value in rows
    ]
    return list_array(
        np.concatenate(sequences, dtype=np.int32), lengths_to_offsets(sizes.to_numpy())
    )


def _fit_code_lengths(rows: DataFrame, max_bits: int) -> np.ndarray:
    """Compute each token id's code length from its frequency across all rows."""

    def count_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for chunk in slices(batch):
                new_totals = np.bincount(
                    _unpack_token_ids(*chunk.columns).values, minlength=len(totals)
                )
                new_totals[: len(totals)] += totals
                totals = new_totals
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = rows.select("size", "ids").mapInArrow(
        count_ids, "id bigint, count bigint"
    )
    counts = (
        partial_counts.groupBy("id")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("id")
    )
    observed_ids = counts["id"].to_numpy()
    if MAX_VOCABULARY in observed_ids:
        raise InputError(f"Token ids must lie between 0 and {MAX_VOCABULARY - 1}")
    lengths = np.zeros(observed_ids.max(initial=-1) + 1, np.uint8)
    lengths[observed_ids] = compute_code_lengths(counts["count"].to_numpy(), max_bits)
    return lengths


@dataclass(frozen=True)
class _FileRanges:
    """The ``doc_id`` range boundaries between output files. Files after the last boundary hold null ids."""

    cuts: np.ndarray
    n_files: int

    def files_of(self, doc_ids: pa.Array, digests: pa.Array) -> np.ndarray:
        """Return each row's file index. A hot id that spans several boundaries is spread over those files by digest."""
        is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
        ids = doc_ids.fill_null(0).to_numpy()
        first_file = np.where(
            is_null, len(self.cuts), np.searchsorted(self.cuts, ids, "left")
        )
        last_file = np.where(
            is_null, self.n_files - 1, np.searchsorted(self.cuts, ids, "right")
        )
        return (first_file + digests.to_numpy() % (last_file - first_file + 1)).astype(
            np.int32
        )


def _plan_file_ranges(rows: DataFrame, n_files: int) -> tuple[_FileRanges, np.ndarray]:
    """Return the ``doc_id`` range and starting token offset of each file.

    Boundaries are estimated from a sample of the id column. Spark's range partitioning would encode every row a second
    time just to sample it.
    """
    sample_modulus = max(1, rows.count() // (SAMPLES_PER_FILE * n_files))
    sample = (
        rows.filter(F.xxhash64("doc_id", "digest") % sample_modulus == 0)
        .select("doc_id", "digest")
        .distinct()
    )
    sample = sample.toArrow().sort_by("doc_id")["doc_id"]
    boundaries = (
        sample.take(np.arange(1, n_files) * len(sample) // n_files)
        if len(sample)
        else sample
    )
    ranges = _FileRanges(boundaries.drop_null().to_numpy(), n_files)

    def assign_files(keys: pa.StructArray) -> pa.Array:
        return pa.array(ranges.files_of(*keys.flatten()))

    file_index = batch_udf(rows.sparkSession, assign_files, "int")(
        F.struct("doc_id", "digest")
    )
    totals = (
        rows.withColumn("file", file_index)
        .groupBy("file")
        .agg(F.sum("size").alias("size"))
        .toArrow()
    )
    sizes = np.zeros(n_files, np.int64)
    sizes[totals["file"].to_numpy()] = totals["size"].to_numpy()
    return ranges, lengths_to_offsets(sizes)[:-1]
