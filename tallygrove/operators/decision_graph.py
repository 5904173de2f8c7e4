"""Minimax decision graphs of any depth: node values, optimal actions and paths, and structural validation."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.functions.missing import finite
from tallygrove.operators.graph_values import propagate_values
from tallygrove.operators.ordered import top_k_per_key
from tallygrove.operators.skew import skew_join
from tallygrove.sources.scratch import drop_materialized, materialize


class DecisionGraph:
    """A minimax graph of nodes ``(node_id, is_max, leaf_score)`` and edges ``(parent_id, action, child_id)``.

    A node with a finite score is a leaf. Any other node takes the maximum of its children if ``is_max`` is true,
    otherwise the minimum, or 0 if it has no children. A node that can reach a cycle is unresolved.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame):
        self.nodes = nodes.select(
            "node_id", "is_max", finite("leaf_score").alias("leaf_score")
        )
        self.all_edges = edges.select("parent_id", "action", "child_id")

    @cached_property
    def edges(self) -> DataFrame:
        """The deduplicated edges from internal nodes to known nodes, with the parent's ``is_max``."""
        parents = self.nodes.filter("leaf_score IS NULL").selectExpr(
            "node_id AS parent_id", "is_max"
        )
        children = self.nodes.selectExpr("node_id AS child_id")
        outgoing_edges = skew_join(
            self.all_edges.distinct(), parents, ["parent_id"], ["child_id", "action"]
        )
        valid_edges = skew_join(
            outgoing_edges, children, ["child_id"], ["parent_id", "action"], "left_semi"
        )
        return materialize(valid_edges, "edges")

    @cached_property
    def values(self) -> DataFrame:
        """Each node's ``value`` and ``height`` (longest downward path). Both are null for unresolved nodes."""
        return propagate_values(self.nodes, self.edges).selectExpr(
            "node_id", "value", "int(height)"
        )

    def best_choices(self) -> DataFrame:
        """Return the best edge of each resolved node, breaking ties by lowest action and then child ID.

        ``n_choices`` counts the node's edges and ``margin`` is the value difference between the best two.
        """
        child_values = self.values.selectExpr("node_id AS child_id", "value")
        choices = skew_join(
            self.edges, child_values, ["child_id"], ["parent_id", "action"]
        )
        # Nulls sort first, so an unresolved child marks its parent as unresolved.
        order_by = [F.expr("if(is_max, -value, value)"), "action", "child_id"]
        best_edges = (
            top_k_per_key(choices, ["parent_id"], order_by, 2)
            .groupBy("parent_id")
            .agg(
                *(
                    F.expr(f"min_by({name}, rank) AS {name}")
                    for name in ("action", "child_id", "value")
                ),
                F.expr("if(count(*) = 2, max(value) - min(value), NULL) AS margin"),
            )
            .filter("value IS NOT NULL")
        )
        choice_counts = self.edges.groupBy("parent_id").agg(
            F.expr("count(*) AS n_choices")
        )
        return best_edges.join(choice_counts, "parent_id").selectExpr(
            "parent_id AS node_id", "action", "child_id", "value", "n_choices", "margin"
        )

    def best_lines(self) -> DataFrame:
        """Return the optimal action sequence (principal variation) and end node for each resolved root."""
        children = self.edges.selectExpr("child_id AS node_id").distinct()
        roots = self.values.filter("value IS NOT NULL").join(
            children, "node_id", "left_anti"
        )
        best_edges = self.best_choices().selectExpr(
            "node_id AS origin", "action", "child_id AS reached"
        )
        paths = (
            _trace_paths(best_edges, roots.selectExpr("node_id AS origin"))
            .groupBy(F.col("origin").alias("node_id"))
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(steps, action))).action AS actions"
                ),
                F.expr("max_by(reached, steps) AS end_node_id"),
            )
        )
        return roots.join(paths, "node_id", "left").selectExpr(
            "node_id AS root_id",
            "value",
            "coalesce(array_size(actions), 0) AS n_steps",
            "concat_ws(',', CAST(actions AS array<string>)) AS actions",
            "coalesce(end_node_id, node_id) AS end_node_id",
        )

    def issues(self) -> DataFrame:
        """Validate the graph and return one row per node and issue.

        The issues are ``unknown_node``, ``leaf_with_edges``, ``dead_end``, ``no_side``, ``ambiguous_action`` and
        ``unresolved``.
        """
        node_references = [
            self.nodes.selectExpr("*", "true AS is_known"),
            self.all_edges.selectExpr("parent_id AS node_id", "true AS is_parent"),
            self.all_edges.selectExpr("child_id AS node_id"),
            self.edges.groupBy(F.col("parent_id").alias("node_id"), "action").agg(
                F.expr("count(*) AS n_children")
            ),
            self.values.selectExpr("node_id", "value"),
        ]
        checks = {
            "unknown_node": "count(is_known) = 0",
            "leaf_with_edges": "count(leaf_score) > 0 AND count(is_parent) > 0",
            "dead_end": "count(is_known) > 0 AND count(leaf_score) = 0 AND count(action) = 0",
            "no_side": "count(action) > 0 AND count(is_max) = 0",
            "ambiguous_action": "max(n_children) > 1",
            "unresolved": "count(is_known) > 0 AND count(value) = 0",
        }
        issues_sql = ", ".join(
            f"if({condition}, '{issue}', '')" for issue, condition in checks.items()
        )
        return (
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
                node_references,
            )
            .groupBy("node_id")
            .agg(F.expr(f"array({issues_sql}) AS found"))
            .selectExpr("node_id", "explode(array_remove(found, '')) AS issue")
        )


def _trace_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the edges on each start node's path, numbered by ``steps``. Requires one edge per ``origin`` and no cycles.

    Uses pointer jumping. Each row is either ``on_path`` or a jump of the current length from any node, with the action
    of its last edge. Each iteration doubles the jump and path lengths, so it takes O(log(longest path)) iterations.
    """
    start_flags = start_nodes.withColumn("is_start", F.lit(True))
    on_path = "explode(if(is_start, array(false, true), array(false))) AS on_path"
    paths = materialize(
        edges.join(start_flags, "origin", "left").selectExpr(
            *edges.columns, "1L AS steps", on_path
        ),
        "paths",
    )
    jump_length = 1
    while not paths.filter(f"on_path AND steps = {jump_length}").isEmpty():
        jumps = paths.filter("NOT on_path").selectExpr(
            "origin AS reached", "struct(action, reached) AS jump"
        )
        extended_paths = skew_join(paths, jumps, ["reached"], ["origin"]).selectExpr(
            "origin",
            "jump.action",
            "jump.reached",
            f"steps + {jump_length} AS steps",
            "on_path",
        )
        previous_paths = paths
        paths = materialize(
            paths.filter("on_path").unionByName(extended_paths), "paths"
        )
        drop_materialized(previous_paths)
        jump_length *= 2
    return paths.filter("on_path")
