"""Apply micro-batches to a store with exactly-once semantics.

The batch ID is committed atomically with the batch's writes, and Spark's checkpoint is kept in the same store.
On restart, Spark replays its last batch, which is skipped if already committed and reprocessed otherwise.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallygrove.operators.skew import is_broadcastable
from tallygrove.session import default_settings
from tallygrove.sources.scratch import scratch_scope
from tallygrove.sources.store import Draft, Store
from tallygrove.sources.tables import Table

# Late rows are never dropped, so state never expires. RocksDB keeps it on disk instead of on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, Spark ignores files whose modification time is more than a week older than the newest file's.
UNBOUNDED_MAX_FILE_AGE = "36500d"

# Number of equal-width buckets used to summarize a batch's keys, and maximum number of scan ranges they merge into.
KEY_BUCKETS, KEY_RANGES = 1 << 16, 64


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a stream.

    Without an ``interval``, the stream processes all available files and stops. With one, such as ``"1 minute"``, it
    keeps polling for new files.
    """

    interval: str | None = None
    files_per_batch: int = 10_000


def read_stream(
    spark: SparkSession, table: Table, folder: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` using the table's schema."""
    options = {
        "maxFilesPerTrigger": trigger_config.files_per_batch,
        "maxFileAge": UNBOUNDED_MAX_FILE_AGE,
        "recursiveFileLookup": True,
    }
    return spark.readStream.schema(table.schema).options(**options).parquet(str(folder))


def start(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Draft], object],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that calls ``process_batch`` with each micro-batch and a draft of the store's next version."""

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("batch_id", -1):
            # Already committed, but Spark's state store only advances if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.commit(batch_id=batch_id) as draft:
            process_batch(batch, draft)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with default_settings(stream.sparkSession, STATE_STORE_SETTINGS):
        return writer.option("checkpointLocation", f"{store.root}/checkpoint").start()


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of a stored table whose integer key appears in a batch of distinct keys."""
    return prune_by_key_ranges(table, batch, key).join(
        batch.select(key), key, "left_semi"
    )


def prune_by_key_ranges(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a stored table to a few ranges that cover all of a batch's integer keys.

    The ranges exclude the widest gaps between keys and are pushed down to the Parquet scan, so an outlier key reads one
    extra page instead of everything between it and the newest rows. Null keys never match, so they are ignored.
    """
    if is_broadcastable(table):
        return table
    batch = batch.filter(F.isnotnull(key))
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return table.limit(0)
    bucket = F.shiftright(key, ((max_key - min_key) // KEY_BUCKETS).bit_length())
    bounds = sorted(
        row[1:] for row in batch.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    widest_gaps = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )[: KEY_RANGES - 1]
    bucket_ranges = pairwise([0, *sorted(widest_gaps), len(bounds)])
    return table.filter(
        reduce(
            or_,
            (
                F.col(key).between(bounds[first][0], bounds[end - 1][1])
                for first, end in bucket_ranges
            ),
        )
    )
