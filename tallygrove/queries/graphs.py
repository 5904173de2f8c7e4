"""Queries on the decision graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrove.plans.graphs import load_graph, roll_up_graph, validate_graph
from tallygrove.sources.scratch import new_scratch_path
from tallygrove.sources.tables import GRAPH_EDGES, GRAPH_NODES


def minimax_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minimax node values by propagating leaf scores up the graph."""
    return roll_up_graph(
        spark, *_get_graph_paths(data_dir), new_scratch_path(spark, "graph")
    ).read("node_values")


def graph_best_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best action at each decision node and the impact of that choice."""
    return load_graph(spark, *_get_graph_paths(data_dir)).best_choices()


def graph_best_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the principal variation (the full line of best play) from each root node."""
    return load_graph(spark, *_get_graph_paths(data_dir)).best_lines()


def graph_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the graph and return issues such as unknown nodes, dead ends, ambiguous actions and cycles."""
    return validate_graph(
        spark, *_get_graph_paths(data_dir), new_scratch_path(spark, "graph")
    ).read("issues")


def _get_graph_paths(data_dir: str) -> tuple[str, str]:
    return GRAPH_NODES.path(data_dir), GRAPH_EDGES.path(data_dir)
