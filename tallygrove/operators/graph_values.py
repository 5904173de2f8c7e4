"""Propagate leaf scores up a minimax graph of any depth, which may contain cycles.

A node's value is the maximum or minimum of its *terms*. A term is the value of a ``target`` node clamped to
``[lo, hi]``, or a constant if it has no target. Clamps are closed under maximum, minimum and composition, so each
iteration substitutes both resolved nodes and nodes that depend on a single target, halving the length of every chain.
These are the rake and compress steps of Miller and Reif's parallel tree contraction. If an iteration resolves no nodes,
all remaining nodes depend on a cycle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallygrove.operators.skew import skew_join
from tallygrove.sources.scratch import drop_materialized, materialize

# Compact the results into one table after this many iterations to keep the query plan small on deep graphs.
MAX_UNMERGED_RESULTS = 32


def propagate_values(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each node's ``value`` and ``height``. Both are null if the node can reach a cycle.

    Takes nodes ``(node_id, is_max, leaf_score)`` and edges ``(parent_id, is_max, child_id)`` from internal to known nodes.
    """
    constants = nodes.selectExpr(
        "node_id",
        "is_max",
        *_term_columns("NULL", "leaf_score", "leaf_score", "0", "0"),
    )
    terms = edges.selectExpr(
        "parent_id AS node_id",
        "is_max",
        *_term_columns("child_id", "'-inf'", "'inf'", "1", "0"),
    )
    results, backing_tables = [], []
    while True:
        counts = Observation()
        aggregated = _merge_terms(constants.union(terms))
        merged = materialize(
            aggregated.observe(
                counts, F.count("*").alias("all"), F.count("target").alias("waiting")
            ),
            "nodes",
        )
        resolved = merged.filter("target IS NULL")
        pending = merged.filter("target IS NOT NULL")
        results.append(resolved.selectExpr("node_id", "lo AS value", "height"))
        if counts.get["waiting"] in (0, counts.get["all"]):
            return _gather([*results, pending.selectExpr("node_id", "NULL", "NULL")])

        # No link targets a node resolved in this iteration, so later iterations can skip resolved nodes.
        links = _compose_terms(merged.filter("has_one_target"), resolved, merged)
        previous_terms = terms
        terms = materialize(
            _compose_terms(terms.filter("target IS NOT NULL"), links, merged), "terms"
        )
        drop_materialized(previous_terms)
        constants = pending.selectExpr(
            "node_id",
            "is_max",
            *_term_columns("NULL", "constant", "constant", "0", "height"),
        )
        if len(results) == MAX_UNMERGED_RESULTS:
            compacted = _gather(results)
            drop_materialized(*backing_tables)
            results, backing_tables = [compacted], [compacted]
        backing_tables.append(merged)


def _term_columns(
    target: str, lo: str, hi: str, distance: str, height: str
) -> list[str]:
    """Build a term's SQL columns. Its node's height is at least ``max(height, target height + distance)``."""
    return [
        f"bigint({target}) AS target",
        f"double({lo}) AS lo",
        f"double({hi}) AS hi",
        f"bigint({distance}) AS distance",
        f"bigint({height}) AS height",
    ]


def _merge_terms(terms: DataFrame) -> DataFrame:
    """Merge each node's terms into one. The result is exact unless the node has multiple distinct targets."""

    def minimax_sql(expr: str) -> str:
        return f"if(bool_or(is_max), max({expr}), min({expr}))"

    return terms.groupBy("node_id").agg(
        F.expr("bool_or(is_max) AS is_max"),
        F.expr("min(target) AS target"),
        F.expr("min(target) <=> max(target) AS has_one_target"),
        F.expr(f"coalesce({minimax_sql('lo')}, 0) AS lo"),
        F.expr(f"coalesce({minimax_sql('hi')}, 0) AS hi"),
        F.expr(f"{minimax_sql('if(target IS NULL, lo, NULL)')} AS constant"),
        F.expr("max(distance) AS distance"),
        F.expr("max(height) AS height"),
    )


def _compose_terms(
    terms: DataFrame, links: DataFrame, all_nodes: DataFrame
) -> DataFrame:
    """Compose each term with its target's single term in ``links``, leaving unmatched terms unchanged."""
    inner_terms = links.selectExpr(
        "node_id AS target", "struct(target, lo, hi, distance, height) AS link"
    )
    # On a cycle, distances double every iteration but are never used; try_add lets them overflow to null.
    composed_cols = _term_columns(
        target="if(link IS NULL, target, link.target)",
        lo="if(link IS NULL, lo, least(greatest(link.lo, lo), hi))",
        hi="if(link IS NULL, hi, least(greatest(link.hi, lo), hi))",
        distance="if(link IS NULL, distance, if(link.target IS NULL, 0, try_add(distance, link.distance)))",
        height="greatest(height, try_add(distance, link.height))",
    )
    joined = skew_join(
        terms, inner_terms, ["target"], ["node_id"], "left", no_larger_than=all_nodes
    )
    return joined.selectExpr("node_id", "is_max", *composed_cols)


def _gather(results: list[DataFrame]) -> DataFrame:
    return materialize(reduce(DataFrame.union, results), "values")
