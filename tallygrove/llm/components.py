"""Connected components of an edge list, used to cluster near-duplicate pairs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.llm.batches import rebatch_by_group
from tallygrove.operators.skew import materialize_unless_small, skew_join
from tallygrove.shipping import ship_package
from tallygrove.sources.scratch import drop_materialized, materialize

LINKS_PER_CONTRACTION = 500_000
LINKS = "node bigint, root bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where ``root`` is the smallest node in its component.

    ``edges`` has two non-null integer columns. Each iteration redirects every edge from its smaller endpoint to that
    endpoint's smallest neighbour, then contracts the edges in batches of bounded size. These are the large-star step
    and a stronger small-star step of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
    iteration at least halves the length of a chain.
    """
    ship_package(edges.sparkSession)
    stars = _contract_graph(edges.toDF("node", "root"))
    while not _has_converged(stars):
        parents = stars.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("parent")
        )
        joined = skew_join(
            stars, parents, ["root"], ["node"], "left", no_larger_than=stars
        )
        previous = stars
        stars = _contract_graph(
            joined.select("node", F.coalesce("parent", "root").alias("root"))
        )
        drop_materialized(previous)
    return stars


def min_by_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node, least`` for each node with an edge, where ``least`` is its component's minimum ``value``.

    ``nodes`` must have the columns ``node`` and ``value``.
    """
    members = connected_components(edges)
    members = members.unionByName(
        members.select(F.col("root").alias("node"), "root").distinct()
    )
    minima = (
        members.join(nodes.hint("merge"), "node")
        .groupBy("root")
        .agg(F.min("value").alias("least"))
    )
    return materialize_unless_small(
        skew_join(members, minima, ["root"], ["node"]).select("node", "least"),
        "components",
    )


def contract_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a spanning forest that links each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[non_roots], nodes[parent[non_roots]]


def _contract_graph(edges: DataFrame) -> DataFrame:
    """Contract edges map-side, then repartition by node and contract again.

    The first step leaves one edge per node per batch, so high-degree nodes don't skew the shuffle.
    """
    batch_size = LINKS_PER_CONTRACTION

    def contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(
                    contract_edges(batch["node"].to_numpy(), batch["root"].to_numpy())
                ),
                ["node", "root"],
            )

    def contract_by_node(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contract_batches(rebatch_by_group(batches, ["node"], batch_size))

    partitioned = (
        edges.mapInArrow(contract_batches, LINKS)
        .repartition("node")
        .sortWithinPartitions("node")
    )
    return materialize(partitioned.mapInArrow(contract_by_node, LINKS), "links")


def _has_converged(stars: DataFrame) -> bool:
    """Return whether every member node has exactly one root and no root points to another node."""
    endpoints = stars.selectExpr("stack(2, node, 1, root, 0) AS (end, is_member)")
    degrees = endpoints.groupBy("end").agg(
        F.sum("is_member").alias("n_roots"), F.count("*").alias("n_links")
    )
    return degrees.filter("n_roots > 0 AND n_links > 1").count() == 0
