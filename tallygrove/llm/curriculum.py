"""Mix sources into a single training order whose proportions change over the course of training.

Each source has a *schedule*: its weights at evenly spaced knots from the start of training to the end, linearly
interpolated. The schedule's integral determines the source's share of the budget, and its running integral is the
source's cumulative demand. A source's documents are queued in a seeded order that repeats every epoch. Each document is
scheduled at the point where demand reaches its midpoint, and its position is the demand of all sources at that point.

Sources stay in a DataFrame throughout, and each source's running total is computed in slices, so neither a large number
of sources nor a single very large source is a bottleneck.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrove.errors import InputError
from tallygrove.llm.columns import pack_columns, unpack_columns, split_words
from tallygrove.operators.ordered import with_running_sums
from tallygrove.operators.skew import join_null_safe
from tallygrove.sources.scratch import materialize

SLICES_PER_PARTITION = 4
OUTPUT_COLUMNS = ("size", "source_size", "target", "copies", "epoch", "position")


class SourceQueues:
    """Per-source document queues. A document's size is its word count, or the value of the ``size`` column if given.

    Null or empty text, or a null or negative size, counts as size 0. A null source is treated as a regular source. The
    order within a source is determined by ``seed``, id and text; duplicate rows remain separate, adjacent documents.
    ``carry`` lists the input columns to pass through (default: all). If it is given, sizes are computed once and
    materialized, and the text is never shuffled.
    """

    def __init__(
        self,
        documents: DataFrame,
        source: str = "source",
        doc_id: str = "doc_id",
        text: str = "text",
        size: str | None = None,
        seed: int = 0,
        carry: Sequence[str] | None = None,
    ):
        n_slices = SLICES_PER_PARTITION * int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        df = pack_columns(
            documents,
            carry,
            # Wrap the join key in a struct to make it null-safe: a struct containing a null equals itself.
            queue=F.struct(F.col(source).alias("source")),
            size=F.greatest(
                F.col(size) if size else F.size(split_words(text)), F.lit(0)
            ).cast("bigint"),
            turn=F.xxhash64(F.lit(seed), doc_id, text),
        )
        df = df.withColumn("slice", F.shiftright("turn", 65 - n_slices.bit_length()))
        self._rows = df if carry is None else materialize(df, "sizes")
        self._slices = materialize(
            self._rows.groupBy("queue", "slice").agg(F.sum("size").alias("slice_size")),
            "slices",
        )

    def sources(self) -> DataFrame:
        """Return each ``source`` with its total size as ``source_size``."""
        return self._slices.groupBy(F.col("queue.source").alias("source")).agg(
            F.sum("slice_size").alias("source_size")
        )

    def lined_up(self, source_attrs: DataFrame) -> DataFrame:
        """Join the packed rows to ``source_attrs`` by source and add ``offset``, the total size queued before each."""
        queue_window = Window.partitionBy("queue").orderBy("slice")
        slices = self._slices.withColumn(
            "offset", F.sum("slice_size").over(queue_window) - F.col("slice_size")
        )
        slices = slices.join(
            source_attrs.withColumn("queue", F.struct("source")).drop("source"), "queue"
        )
        slice_window = Window.partitionBy("queue", "slice").orderBy("turn", "size")
        slice_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self._rows.join(slices, ["queue", "slice"])
        return df.withColumn(
            "offset", F.col("offset") + F.sum("size").over(slice_window) - F.col("size")
        )


def mix_sources(
    queues: SourceQueues,
    schedules: DataFrame,
    budget: float | None = None,
    max_epochs: int = 3,
    keep_unused: bool = False,
) -> DataFrame:
    """Build the training sequence, with one row per use of a document, range-sorted by ``position``.

    ``schedules`` has one ``source``, ``schedule`` row per source; unlisted sources are excluded. ``budget`` is the
    total size of the mix and defaults to the total size of the documents. Each row gets :data:`OUTPUT_COLUMNS`, which
    replace input columns of the same name: ``target`` is the source's share of the budget, ``copies`` is the number of
    times the document is used, and ``epoch`` is the zero-based index of this use.

    Documents are never split, so a source misses its target by at most half a document. Documents of size 0 are never
    used. With ``keep_unused``, unused documents come last, with null epoch and position. Ties in position are broken by
    the seeded order. Empty input yields no rows.
    """
    plan, n_knots = plan_targets(queues.sources(), schedules, budget, max_epochs)
    total_rates = plan.agg(
        *(
            F.coalesce(F.sum(F.col("rates")[knot]), F.lit(0.0))
            for knot in range(n_knots)
        )
    ).first()

    midpoint = F.col("offset") + F.col("size") / 2
    epochs_in_target = F.ceil(
        F.try_divide(F.col("target") - midpoint, F.col("source_size"))
    )
    df = queues.lined_up(plan).withColumn(
        "copies", F.when(F.col("size") > 0, epochs_in_target).otherwise(0).cast("int")
    )
    epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
    df = df.withColumn(
        "epoch", F.explode_outer(epochs) if keep_unused else F.explode(epochs)
    )
    df = df.withColumn("due_at", F.col("epoch") * F.col("source_size") + midpoint)
    df = df.withColumn(
        "moment",
        inverse_cumulative_demand(
            F.col("due_at"), [F.col("rates")[knot] for knot in range(n_knots)]
        ),
    )
    position = cumulative_demand(F.col("moment"), [F.lit(rate) for rate in total_rates])
    df = df.withColumn("position", F.when(F.col("epoch").isNotNull(), position))
    return unpack_columns(
        df.orderBy(F.asc_nulls_last("position"), "turn", "epoch"), *OUTPUT_COLUMNS
    )


def plan_targets(
    sources: DataFrame, schedules: DataFrame, budget: float | None, max_epochs: int
) -> tuple[DataFrame, int]:
    """Allocate the budget across sources, returning the plan and the number of knots per schedule.

    The plan gives each source a ``target`` and ``rates``, its schedule scaled to integrate to that target. Targets are
    proportional to the schedules' integrals, capped at ``max_epochs`` times the source's size, with the excess
    redistributed. If every source is capped, the mix falls short of the budget.
    """
    n_knots = _validate_schedule_length(schedules)
    knots = [
        F.coalesce(F.col("schedule")[knot].cast("double"), F.lit(0.0))
        for knot in range(n_knots)
    ]
    weighted = join_null_safe(
        sources, schedules.select("source", "schedule"), ["source"], "left"
    ).withColumns(
        {
            "weight": cumulative_demand(F.lit(1.0), knots),
            "limit": F.col("source_size") * float(max_epochs),
        }
    )
    weighted = materialize(weighted, "source-weights")
    total_size, total_weight = weighted.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    # Water-filling: sources hit their caps in order of limit / weight. Assuming that only the preceding sources are
    # capped never overestimates the size per unit of weight and is exact for one source, so take the maximum.
    active = weighted.filter("weight > 0")
    running_sums = with_running_sums(
        active,
        [],
        [F.expr("limit / weight"), "source"],
        given=F.col("limit"),
        used=F.col("weight"),
    )
    remaining_budget = F.lit(total_size if budget is None else budget) - (
        F.col("given") - F.col("limit")
    )
    remaining_weight = F.greatest(
        F.lit(total_weight) - (F.col("used") - F.col("weight")), F.col("weight")
    )
    size_per_weight = (
        running_sums.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )

    plan = weighted.withColumn(
        "target", F.least("limit", F.col("weight") * size_per_weight)
    )
    scale = F.coalesce(F.try_divide("target", "weight"), F.lit(0.0))
    return (
        plan.select(
            "source",
            "source_size",
            "target",
            F.array(*(k * scale for k in knots)).alias("rates"),
        ),
        n_knots,
    )


def cumulative_demand(progress: Column, rates: Sequence[Column]) -> Column:
    """Integrate the piecewise linear rate defined by ``rates`` from 0 to ``progress`` (at most 1)."""
    n_segments, demand = len(rates) - 1, F.lit(0.0)
    for segment in range(n_segments):
        fraction = F.least(
            F.greatest(progress * n_segments - segment, F.lit(0.0)), F.lit(1.0)
        )
        demand += (
            fraction
            * (rates[segment] + (rates[segment + 1] - rates[segment]) * fraction / 2)
            / n_segments
        )
    return demand


def inverse_cumulative_demand(demand: Column, rates: Sequence[Column]) -> Column:
    """Invert :func:`cumulative_demand`, returning the earliest progress at which a positive ``demand`` is reached."""
    n_segments, solutions = len(rates) - 1, []
    remaining = demand * n_segments
    for segment in range(n_segments):
        r0, r1 = rates[segment], rates[segment + 1]
        # Solve the segment's quadratic in the form that is numerically stable when the rate is nearly constant.
        sqrt_discriminant = F.sqrt(
            F.greatest(r0 * r0 + 2 * (r1 - r0) * remaining, F.lit(0.0))
        )
        solutions.append(
            F.when(
                remaining <= (r0 + r1) / 2,
                (segment + F.try_divide(2 * remaining, r0 + sqrt_discriminant))
                / n_segments,
            )
        )
        remaining = remaining - (r0 + r1) / 2
    return F.coalesce(*solutions, F.lit(1.0))


def _validate_schedule_length(schedules: DataFrame) -> int:
    is_valid = "size(schedule) >= 2 AND forall(schedule, weight -> weight >= 0 AND weight < double('infinity'))"
    min_length, max_length, all_valid, n_duplicates = schedules.selectExpr(
        "min(size(schedule))",
        "max(size(schedule))",
        f"bool_and(coalesce({is_valid}, false))",
        "count(*) - count(DISTINCT struct(source))",
    ).first()
    if all_valid is False or min_length != max_length or n_duplicates:
        raise InputError(
            "Each source needs one schedule, and all the same number (two or more) of weights from 0 up"
        )
    return max_length or 2
