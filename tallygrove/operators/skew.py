"""Data skew mitigation, mainly for joins where one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.sources.scratch import materialize

ROWS_PER_SALT = 200_000
SAMPLED_ROWS_PER_SALT = 200

# Caps the broadcast list of salted keys. Any other key has under 1 / 10,000 of the rows and is joined unsalted.
MAX_SALTED_KEYS = 10_000

# Add this to ``spread_by`` when the fact table may contain many exact duplicates, which would all get the same salt.
SOURCE_TASK = "spark_partition_id()"

# Spark's minimum file split is a few megabytes. With less than that per core, a few tasks get all the rows.
BYTES_SPLIT_EVENLY = 8 * 1024 * 1024
BYTES_WORTH_A_TASK = 64 * 1024


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``.

    Such a table fits in one task whatever its keys. With the threshold at -1 nothing is small.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return not df.isStreaming and _estimate_size_bytes(df) <= threshold


def materialize_unless_small(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame unless Spark already estimates it to be small enough to broadcast.

    Spark greatly overestimates the output size of joins and aggregations. An accurate size for such a lookup table
    often avoids shuffling a much larger table.
    """
    return df if is_broadcastable(df) else materialize(df, label)


def repartition_across_cores(
    df: DataFrame, bytes_per_task: int = BYTES_WORTH_A_TASK
) -> DataFrame:
    """Repartition a medium-sized table evenly before expensive per-row work. Large tables are left unchanged."""
    if df.isStreaming:
        return df
    size_bytes = _estimate_size_bytes(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if not 2 * bytes_per_task <= size_bytes <= n_cores * BYTES_SPLIT_EVENLY:
        return df
    return df.repartition(min(n_cores, size_bytes // bytes_per_task))


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that null keys match each other, keeping the join key columns of ``left``."""
    aliases = {key: f"_right_{key}" for key in on}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: list[str],
    spread_by: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    no_larger_than: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Inner- or left-join a possibly skewed fact table to a lookup table with few rows per key.

    A small lookup is broadcast. Otherwise each hot key is salted with the hash of ``spread_by``, and only the lookup
    rows for those keys are replicated. If Spark can't estimate the lookup's size, pass a table that bounds it as
    ``no_larger_than``. With ``may_broadcast=False`` the lookup is shuffled regardless of size.
    """
    join = join_null_safe if null_safe else DataFrame.join
    if may_broadcast and is_broadcastable(
        lookup if no_larger_than is None else no_larger_than
    ):
        return join(facts, F.broadcast(lookup), on, how)

    def with_join_hint(df: DataFrame) -> DataFrame:
        return df if may_broadcast else df.hint("merge")

    hot_keys = _find_hot_keys(facts, on)
    if hot_keys is None:
        return join(facts, with_join_hint(lookup), on, how)

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = join_null_safe(df, F.broadcast(hot_keys), on, "left")
        return joined.withColumn("_salt", F.expr(salt_expr)).drop("_salts")

    salted_facts = with_salt(
        facts, f"pmod(xxhash64({', '.join(spread_by)}), coalesce(_salts, 1))"
    )
    replicated_lookup = with_salt(
        lookup, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return join(
        salted_facts, with_join_hint(replicated_lookup), [*on, "_salt"], how
    ).drop("_salt")


def derive_with_salt(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    on: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Apply ``transform`` and add a ``salt`` that splits each hot key into task-sized groups (null for other keys).

    ``transform`` must process each row independently. It can be expensive, as hot key detection only runs it on a sample.
    """
    hot_keys = _find_hot_keys(df, on, transform)
    if hot_keys is None:
        return transform(df).withColumn("salt", F.lit(None).cast("bigint"))
    joined = join_null_safe(transform(df), F.broadcast(hot_keys), on, "left")
    return joined.withColumn(
        "salt", F.expr(f"pmod(xxhash64({', '.join(spread_by)}), _salts)")
    ).drop("_salts")


def _find_hot_keys(
    facts: DataFrame,
    on: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame | None:
    """Return the keys that need more than one task, with their salt count in ``_salts``, or None if there are none.

    Counts are estimated from a sample. They only affect partitioning, never the join result.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT)
    salt_counts = (
        transform(facts.sample(fraction, seed=0))
        .groupBy(*on)
        .agg(F.expr(f"ceil(count(*) / {fraction * ROWS_PER_SALT}D) AS _salts"))
    )
    hot_keys = (
        salt_counts.filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(MAX_SALTED_KEYS)
        .toArrow()
    )
    return (
        facts.sparkSession.createDataFrame(hot_keys, salt_counts.schema)
        if len(hot_keys)
        else None
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
