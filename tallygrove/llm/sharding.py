"""Uniformly shuffle a table into equal-sized shards with a single exchange.

The input is split into *blocks* by storage position, and the shards into *cells* of consecutive slots. The number of
rows each block sends to each cell is sampled from the multivariate hypergeometric distribution induced by a uniform
permutation. Each block then permutes its rows and distributes them according to these counts, and each cell permutes
the rows it receives. See Gustedt, "Efficient Sampling of Random Permutations" (2008).

Sampling depends only on the seed and on row positions in the stored files, so task retries are deterministic and
duplicate rows or keys cause no skew. The full count matrix is never built: each task computes only the rows it needs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygrove.llm.batches import batch_udf, lengths_to_offsets
from tallygrove.llm.columns import pack_columns, unpack_columns
from tallygrove.sources.scratch import materialize

ROWS_PER_BLOCK = 1 << 20
MIN_ROWS_PER_CELL = 128


def shard_files(
    spark: SparkSession, path: str, n_shards: int, seed: int = 0
) -> DataFrame:
    """Assign each row of a Parquet table a ``shard`` and a ``slot`` within it, both numbered consecutively from 0.

    Shard sizes differ by at most one row, with larger shards first, and every permutation is equally likely. The same
    files and seed give the same result on any cluster. Column values are never inspected, so nulls, long texts and
    duplicates need no special handling. Empty input returns no rows. Existing columns with these names are replaced.
    """
    return _shuffle(spark.read.parquet(path), n_shards, seed)


def shard_rows(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Shard any DataFrame like :func:`shard_files`, materializing it first so that row positions are stable."""
    return _shuffle(materialize(df, "unsharded"), n_shards, seed)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new path. Each file contains sorted runs of consecutive slots."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def draw_without_replacement(
    rng: np.random.Generator, sizes: np.ndarray, n_samples: int
) -> np.ndarray:
    """Sample ``n_samples`` items and return the count per group (a multivariate hypergeometric draw of any size).

    NumPy's sampler is limited to a billion items. This one takes a Bernoulli sample, then corrects any surplus or
    shortfall the same way. Every step treats all items equally, so the final subset is uniform.
    """
    counts = np.zeros_like(sizes)
    while shortfall := n_samples - int(counts.sum()):
        pool = sizes - counts if shortfall > 0 else counts
        counts += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return counts


@dataclass
class Exchange:
    """Routing plan from blocks to cells. Stores only a few numbers per input file and per cell."""

    block_offsets: np.ndarray
    cell_sizes: np.ndarray
    seed: int
    _latest: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def counts(self, block: int) -> np.ndarray:
        """Return a block's row count per cell. Bisecting with one seeded draw per split keeps all blocks consistent."""
        start = 0
        end = len(self.block_offsets) - 1
        quota = self.cell_sizes
        while end - start > 1:
            mid = (start + end) // 2
            rng = np.random.default_rng([self.seed, start, end])
            left_quota = draw_without_replacement(
                rng, quota, int(self.block_offsets[mid] - self.block_offsets[start])
            )
            start, end, quota = (
                (start, mid, left_quota)
                if block < mid
                else (mid, end, quota - left_quota)
            )
        return quota

    def routes(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the target cell and a random sort key within that cell for each row of a block."""
        if block not in self._latest:
            rng = np.random.default_rng([self.seed, block, block + 1])
            cells = rng.permutation(
                np.repeat(np.arange(len(self.cell_sizes)), self.counts(block))
            )
            self._latest = {
                block: (cells, rng.integers(np.iinfo(np.int64).max, size=len(cells)))
            }
        return self._latest[block]


def _shuffle(source_df: DataFrame, n_shards: int, seed: int) -> DataFrame:
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    spark = source_df.sparkSession
    metadata = source_df.metadataColumn("_metadata")
    packed_df = pack_columns(
        source_df, file=metadata["file_path"], index=metadata["row_index"]
    )
    packed_df = packed_df.withColumn(
        "block", F.xxhash64("file", F.expr(f"index DIV {ROWS_PER_BLOCK}"))
    )
    blocks = packed_df.groupBy("file", "block").agg(
        F.count("*").alias("n_rows"), F.min("index").alias("at")
    )
    blocks = blocks.toArrow().sort_by([("file", "ascending"), ("at", "ascending")])
    block_keys = blocks["block"].to_numpy()
    block_offsets = lengths_to_offsets(blocks["n_rows"].to_numpy())
    shards, first_slots, cell_sizes = _plan_cells(int(block_offsets[-1]), n_shards)
    layout = Exchange(block_offsets, cell_sizes, seed), block_keys, shards, first_slots
    broadcast_layout = spark.sparkContext.broadcast(layout)

    def route_rows(locations: pa.StructArray) -> pa.StructArray:
        exchange, all_keys, cell_shards, cell_starts = broadcast_layout.value
        keys, positions = (column.to_numpy() for column in locations.flatten())
        cells, sort_keys = np.empty((2, len(keys)), np.int64)
        for key in np.unique(keys):
            mask = keys == key
            block_cells, block_sort_keys = exchange.routes(
                np.flatnonzero(all_keys == key).item()
            )
            cells[mask], sort_keys[mask] = (
                block_cells[positions[mask]],
                block_sort_keys[positions[mask]],
            )
        columns = {
            "cell": cells,
            "turn": sort_keys,
            "shard": cell_shards[cells],
            "first_slot": cell_starts[cells],
        }
        return pa.record_batch(columns).to_struct_array()

    route_udf = batch_udf(
        spark,
        route_rows,
        "struct<cell: bigint, turn: bigint, shard: int, first_slot: bigint>",
    )
    routed_df = packed_df.select(
        "row",
        route_udf(F.struct("block", F.col("index") % ROWS_PER_BLOCK)).alias("route"),
    )
    routed_df = routed_df.select("row", "route.*").withColumn(
        "cell", F.col("cell").cast("int")
    )
    # Cells are equal in size, so round-robin assignment balances tasks better than hash partitioning.
    shuffled_df = routed_df.repartitionById(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "cell"
    )
    offset_in_cell = F.row_number().over(Window.partitionBy("cell").orderBy("turn")) - 1
    return unpack_columns(
        shuffled_df.withColumn("slot", F.col("first_slot") + offset_in_cell),
        "shard",
        "slot",
    )


def _plan_cells(
    n_rows: int, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard, first slot and size of each cell. Cell size and count both scale with ``sqrt(n_rows)``."""
    capacity = max(MIN_ROWS_PER_CELL, math.isqrt(n_rows))
    shard_sizes = n_rows // n_shards + (np.arange(n_shards) < n_rows % n_shards)
    n_cells = -(-shard_sizes // capacity)
    shards = np.repeat(np.arange(n_shards, dtype=np.int32), n_cells)
    first_slots = (
        np.arange(len(shards)) - lengths_to_offsets(n_cells)[shards]
    ) * capacity
    return shards, first_slots, np.minimum(capacity, shard_sizes[shards] - first_slots)
