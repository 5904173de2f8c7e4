"""Jobs that evaluate and validate a two-player decision graph."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from tallygrove.operators.decision_graph import DecisionGraph
from tallygrove.sources.scratch import scratch_scope
from tallygrove.sources.store import Store, publish
from tallygrove.sources.tables import GRAPH_EDGES, GRAPH_NODES

log = logging.getLogger(__name__)


def load_graph(spark: SparkSession, nodes_path: str, edges_path: str) -> DecisionGraph:
    return DecisionGraph(
        GRAPH_NODES.read(spark, nodes_path), GRAPH_EDGES.read(spark, edges_path)
    )


def roll_up_graph(
    spark: SparkSession, nodes_path: str, edges_path: str, store_path: str
) -> Store:
    """Recompute ``node_values``. The commit note ``n_unresolved`` counts nodes that have no value due to a cycle."""
    store = Store(spark, store_path)
    with scratch_scope(), store.commit() as draft:
        node_values = draft.replace(
            node_values=load_graph(spark, nodes_path, edges_path).values
        )["node_values"]
        draft.notes["n_unresolved"] = node_values.filter("value IS NULL").count()
    if store.notes["n_unresolved"]:
        log.warning(
            "%d nodes lie on or above a cycle and have no value",
            store.notes["n_unresolved"],
        )
    return store


def validate_graph(
    spark: SparkSession, nodes_path: str, edges_path: str, store_path: str
) -> Store:
    """Replace the ``issues`` table with the graph's structural errors."""
    with scratch_scope():
        return publish(
            spark, store_path, issues=load_graph(spark, nodes_path, edges_path).issues()
        )
