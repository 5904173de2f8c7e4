"""Single-pass approximate aggregations that shuffle mergeable sketches instead of raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrove.operators.distributions import N_TOP_VALUES
from tallygrove.operators.ordered import top_k_per_key

# 2^14 registers give a standard error of 0.8 percent. Low-cardinality sketches stay small and nearly exact.
DISTINCT_LOG_REGISTERS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Keeps the count error below 0.05 percent of a key's row count.
MAX_TRACKED_VALUES = 6_000


def approx_distinct(col: Column | str) -> Column:
    """Estimate the number of distinct integers or non-empty strings with a HyperLogLog aggregate."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, DISTINCT_LOG_REGISTERS))


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact count ``n`` and approximate percentile ``value`` (an observed value) per key and ``pct``."""
    percentiles_expr = f"array({', '.join(map(str, percentiles))})"
    fractions_expr = (
        f"array({', '.join(f'{percent / 100}D' for percent in percentiles)})"
    )
    return (
        df.groupBy(*keys)
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                f"percentile_approx(value, {fractions_expr}, {QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
        .selectExpr(
            *keys,
            "n",
            f"explode(map_from_arrays({percentiles_expr}, quantiles)) AS (pct, value)",
        )
    )


def approx_top_values(
    df: DataFrame, keys: Sequence[str], k: int = N_TOP_VALUES
) -> DataFrame:
    """Estimate the ``k`` most frequent values per key, with their ``approx_count`` and the exact ``n_values``.

    A sketch returns no items when all its values are equally rare, so values are hash-bucketed into several sketches.
    A bucket with an empty result falls back to its minimum value, since any of its values is an equally valid answer.
    """
    buckets = df.groupBy(*keys, F.expr(f"pmod(xxhash64(value), {2 * k})")).agg(
        F.expr(f"approx_top_k(value, {k}, {max(k, MAX_TRACKED_VALUES)}) AS top"),
        F.expr("min(value) AS stand_in"),
        F.expr("count(*) AS n"),
    )
    candidates = buckets.withColumn(
        "n_values", F.expr(f"sum(n) OVER (PARTITION BY {', '.join(keys)})")
    ).selectExpr(
        *keys,
        "n_values",
        "inline(if(size(top) > 0, top, array(struct(stand_in AS item, 1L AS count)))) AS (value, approx_count)",
    )
    return top_k_per_key(candidates, keys, [F.desc("approx_count"), "value"], k).select(
        *keys, "rank", "value", "approx_count", "n_values"
    )
