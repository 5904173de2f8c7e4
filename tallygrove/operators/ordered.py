"""Skew-resistant ranks, running aggregates and as-of joins that avoid sorting a hot key in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrove.operators.skew import is_broadcastable, join_null_safe
from tallygrove.sources.scratch import materialize

Order = Sequence[Column | str]


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Order, **amounts: Column
) -> DataFrame:
    """Add a running sum per key for each named amount, including the current row.

    ``order_by`` must uniquely order the rows within a key.
    """
    return _with_running_aggregates(
        df.withColumns(amounts), keys, order_by, list(amounts), F.sum
    )


def with_running_maxima(
    df: DataFrame, keys: Sequence[str], order_by: Order, **values: Column
) -> DataFrame:
    """Like :func:`with_running_sums`, but add the running maximum, ignoring nulls."""
    return _with_running_aggregates(
        df.withColumns(values), keys, order_by, list(values), F.max
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key. ``order_by`` must uniquely order the rows within a key."""
    return with_running_sums(df, keys, order_by, **{output_col: F.lit(1)})


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows per key with their rank. Spark applies the limit in each task before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(f"{rank_col} <= {k}")


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    on: str,
    time_col: str,
    event_id: str,
    version_id: str,
) -> DataFrame:
    """Left-join each event to the latest version of its key at or before the event time.

    Both inputs must have the ``on`` and ``time_col`` columns; ties on time go to the highest version id. The
    inputs are unioned into one timeline, so each event matches at most one version.
    """
    payload_cols = [
        name for name in versions.columns if name not in (on, time_col, version_id)
    ]
    timeline = events.selectExpr(
        "*", "true AS _is_event", f"{event_id} AS _id"
    ).unionByName(
        versions.selectExpr(
            on,
            time_col,
            "false AS _is_event",
            f"{version_id} AS _id",
            f"struct({', '.join([time_col, version_id, *payload_cols])}) AS _newest",
        ),
        allowMissingColumns=True,
    )
    matched = _with_running_aggregates(
        timeline, [on], [time_col, "_is_event", "_id"], ["_newest"], F.max
    ).filter("_is_event")
    return matched.select(
        *events.columns, *(f"_newest.{name}" for name in (version_id, *payload_cols))
    )


def with_range_slice(
    df: DataFrame, order_by: Order, n_slices: int | None = None
) -> DataFrame:
    """Range-partition by ``order_by``, into ``n_slices`` partitions if given, and add the partition id as ``_slice``.

    Range boundaries are sampled and can change between evaluations, so the result is materialized.
    """
    partitioned = (
        df.repartitionByRange(n_slices, *order_by)
        if n_slices
        else df.repartitionByRange(*order_by)
    )
    return materialize(
        partitioned.withColumn("_slice", F.spark_partition_id()), "slices"
    )


def _with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_cols: list[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Replace ``value_cols`` with their running aggregates. ``agg_func`` must be able to merge its partial results.

    Large inputs are range-partitioned into similarly sized slices by ``keys`` and ``order_by``. When a key spans
    slices, a carry-over row holds the aggregate of its earlier slices, so each slice can be processed independently.
    """

    def apply_window(
        input_df: DataFrame,
        partition_cols: Sequence[str],
        sort_cols: Order,
        frame_end: int,
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return input_df.withColumns(
            {name: agg_func(name).over(window) for name in value_cols}
        )

    if is_broadcastable(df):
        return apply_window(df, keys, order_by, Window.currentRow)

    sliced = boundary_rows = with_range_slice(df, [*keys, *order_by])
    if keys:
        # Only a slice's last key can continue into the next slice, so the broadcast has just one row per slice.
        last_keys = (
            sliced.groupBy("_slice")
            .agg(F.max(F.struct(*keys)).alias("key"))
            .select("key.*")
        )
        boundary_rows = join_null_safe(
            sliced, F.broadcast(last_keys), keys, "left_semi"
        )
    slice_totals = boundary_rows.groupBy(*keys, "_slice").agg(
        *(agg_func(name).alias(name) for name in value_cols)
    )
    has_carry = " OR ".join(f"{name} IS NOT NULL" for name in value_cols)
    carry_rows = apply_window(slice_totals, keys, ["_slice"], -1).filter(has_carry)
    seeded = sliced.withColumn("_is_row", F.lit(True)).unionByName(
        carry_rows.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
    )
    result = apply_window(
        seeded, [*keys, "_slice"], ["_is_row", *order_by], Window.currentRow
    )
    return result.filter("_is_row").drop("_slice", "_is_row")
