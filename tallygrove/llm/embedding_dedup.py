"""Near-duplicate detection for embeddings by cosine similarity.

Exact duplicates are collapsed first. Each distinct vector is then assigned, by id only, to its primary and probed
:class:`CrossPolytopeLsh` buckets; the vectors are joined back only for buckets that contain a candidate pair. They are
compared in double precision in tiles of bounded size, and each tile returns link counts and a spanning forest rather
than pairs. A large cluster of near-duplicates is therefore spread over many tasks, though counting its links exactly
still takes time proportional to the number of links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.llm.batches import (
    batch_udf,
    flatten_lists,
    group_offsets,
    list_array,
    rebatch_by_group,
)
from tallygrove.llm.components import contract_edges, min_by_component
from tallygrove.llm.cross_polytope import CrossPolytopeLsh, first_collision_bucket
from tallygrove.operators.skew import SOURCE_TASK, derive_with_salt, skew_join
from tallygrove.sources.scratch import drop_materialized, materialize

# A hot bucket is first split into a few small blocks for parallelism. Beyond that, blocks grow to the full size to
# limit replication, since each vector is copied once per block.
SMALL_BLOCK, N_SMALL_BLOCKS = 256, 8
VECTORS_PER_BLOCK = 2048
PAIRS_PER_PASS = 200_000

# Rows are joined to their distinct vector's result on a 128-bit hash to avoid shuffling the vectors again.
_DIGEST_EXPRS = [
    "scope",
    "xxhash64(vector) AS high",
    "xxhash64(size(vector), reverse(vector)) AS low",
]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = None,
    lsh: CrossPolytopeLsh = CrossPolytopeLsh(),
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    block_size: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return one row per vector: ``vec_id``, ``n_links``, ``component_id`` (its component's minimum id) and ``kept``.

    Two vectors are linked if they collide under LSH and their cosine similarity is at least ``min_cosine``. They must
    have the same dimension and, if ``within`` names a column, the same non-null value in it. A vector that is null,
    empty or zero, or has a null or non-finite element, is never linked. Every row counts as a separate vector,
    including duplicate rows. A row with a null id can be linked, but never supplies a component id and is never kept.
    Other columns are ignored, and empty input yields no rows.
    """
    df = vectors.select(
        F.col(vec_id).alias("vec_id"),
        (F.col(within) if within else F.lit(0)).alias("scope"),
        F.col(embedding).alias("vector"),
    )
    is_valid = F.expr(
        "coalesce(scope IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(x) < double('infinity')), false)"
    )
    valid = df.filter(is_valid)
    distinct = valid.groupBy("scope", "vector").agg(
        F.min("vec_id").alias("value"), F.count("*").alias("n_copies")
    )
    nodes = materialize(
        distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors"
    )

    candidates = materialize(_find_candidates(nodes, lsh), "candidates")
    tiles = _replicate_to_tiles(nodes, _assign_buckets(candidates, lsh, block_size))
    matches = materialize(_verify_candidates(tiles, lsh, min_cosine), "findings")
    drop_materialized(candidates)
    match_counts = matches.groupBy("node").agg(F.sum("n_near").alias("n_near"))
    components = min_by_component(
        nodes, matches.filter("node != root").select("node", "root")
    )
    node_results = nodes.join(
        match_counts.join(components, "node"), "node", "left"
    ).selectExpr(
        *_DIGEST_EXPRS,
        "n_copies - 1 + coalesce(n_near, 0) AS n_links",
        "coalesce(least, value) AS component_id",
    )
    digests = valid.selectExpr("vec_id", *_DIGEST_EXPRS)
    valid_results = skew_join(
        digests,
        node_results,
        ["scope", "high", "low"],
        ["vec_id", SOURCE_TASK],
        no_larger_than=nodes,
    )
    invalid_results = df.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    result = valid_results.select(invalid_results.columns).union(invalid_results)
    return result.withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))


def _find_candidates(nodes: DataFrame, lsh: CrossPolytopeLsh) -> DataFrame:
    """Return ``node, scope, bucket, probe`` for the entries of each bucket that is hot or contains a candidate pair.

    This is the only shuffle of all entries. Most are in singleton buckets and are filtered out here.
    """
    keys_per_vector = lsh.n_tables * lsh.n_probes

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        keys = np.empty((len(vectors), keys_per_vector), np.int64)
        for indices, unit_vectors in _normalise_vectors(vectors):
            keys[indices] = lsh.buckets(unit_vectors).reshape(-1, keys_per_vector)
        return list_array(keys.ravel(), np.arange(len(vectors) + 1) * keys_per_vector)

    def explode_buckets(df: DataFrame) -> DataFrame:
        buckets = batch_udf(df.sparkSession, hash_vectors, "array<bigint>")(
            F.col("vector")
        )
        entries = df.select(
            "node", "scope", F.posexplode(buckets).alias("probe", "bucket")
        )
        return entries.selectExpr(
            "scope", f"node * {keys_per_vector} + probe AS entry", "bucket"
        )

    entries = derive_with_salt(nodes, explode_buckets, ["scope", "bucket"], ["entry"])
    window = "OVER (PARTITION BY bucket, scope, salt)"
    is_candidate = f"salt IS NOT NULL OR (count(*) {window} > 1 AND min(entry % {lsh.n_probes}) {window} = 0)"
    candidates = entries.withColumn("may_pair", F.expr(is_candidate)).filter("may_pair")
    return candidates.selectExpr(
        f"entry DIV {keys_per_vector} AS node",
        "scope",
        "bucket",
        f"int(entry % {keys_per_vector}) AS probe",
    )


def _assign_buckets(
    candidates: DataFrame, lsh: CrossPolytopeLsh, block_size: int
) -> DataFrame:
    """Collect each node's bucket assignments in ``seats``, each with a bucket id (``place``) and block counts.

    Only buckets with a candidate pair are included. A hot bucket keeps its primary and probe-only entries in separate
    blocks, since probe-only entries are never compared with each other.
    """

    def n_blocks_expr(n: str) -> str:
        return f"int(greatest(least(ceil({n} / {SMALL_BLOCK}), {N_SMALL_BLOCKS}), ceil({n} / {block_size})))"

    entries = candidates.withColumn("is_own", F.col("probe") % lsh.n_probes == 0)
    shared_buckets = (
        entries.groupBy("scope", "bucket")
        .agg(F.count("*").alias("n"), F.count_if("is_own").alias("n_own"))
        .filter("n > 1 AND n_own > 0")
        .selectExpr(
            "scope",
            "bucket",
            "monotonically_increasing_id() + 1 AS place",
            f"{n_blocks_expr('n_own')} AS own_blocks",
            f"if({n_blocks_expr('n')} > 1, {n_blocks_expr('(n - n_own)')}, 0) AS visitor_blocks",
        )
    )
    assigned = skew_join(
        entries,
        materialize(shared_buckets, "shared-buckets"),
        ["scope", "bucket"],
        ["node"],
    )
    assignment = F.struct("probe", "place", "is_own", "own_blocks", "visitor_blocks")
    return (
        assigned.repartition("node")
        .groupBy("node")
        .agg(F.collect_list(assignment).alias("seats"))
    )


def _replicate_to_tiles(nodes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Replicate each assigned vector, with all its bucket ids, to each of its tiles (pairs of blocks in a bucket)."""
    block_expr = """CASE WHEN is_own OR visitor_blocks = 0 THEN pmod(hash(node), own_blocks)
                    ELSE own_blocks + pmod(hash(node), visitor_blocks) END AS block"""
    return (
        assignments.join(nodes, "node")
        .selectExpr(
            "node",
            "n_copies",
            "vector",
            "seats.probe AS probes",
            "seats.place AS places",
            "inline(seats)",
        )
        .selectExpr(
            "*",
            block_expr,
            "explode(sequence(0, own_blocks + if(is_own, visitor_blocks, 0) - 1)) AS other",
        )
        .withColumn(
            "tile",
            F.expr(
                "shiftleft(bigint(least(block, other)), 32) + greatest(block, other)"
            ),
        )
        .withColumn("side", F.expr("int(sign(block - other))"))
        .select(
            "place",
            "tile",
            "side",
            "is_own",
            "node",
            "n_copies",
            "vector",
            "probes",
            "places",
        )
    )


def _verify_candidates(
    tiles: DataFrame, lsh: CrossPolytopeLsh, min_cosine: float
) -> DataFrame:
    """Return each matched ``node`` with a node it is connected to (``root``) and a partial link count (``n_near``)."""

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["place", "tile"]):
            for indices, unit_vectors in _normalise_vectors(batch["vector"]):
                rows = batch.drop_columns("vector").take(indices)
                bucket_ids = _bucket_ids_by_probe(rows, lsh)
                for a, b in _find_similar_pairs(rows, unit_vectors, min_cosine):
                    is_first = (
                        first_collision_bucket(bucket_ids, a, b)
                        == rows["place"].to_numpy()[a]
                    )
                    yield _summarise_matches(rows, a[is_first], b[is_first])

    partitioned = tiles.repartition("place", "tile").sortWithinPartitions(
        "place", "tile", "side", F.desc("is_own")
    )
    return partitioned.mapInArrow(verify, "node bigint, root bigint, n_near bigint")


def _bucket_ids_by_probe(rows: pa.RecordBatch, lsh: CrossPolytopeLsh) -> np.ndarray:
    """Return bucket ids indexed by row, table and probe. Unassigned probes get a negative id unique to their row."""
    probes, offsets = flatten_lists(rows["probes"])
    row_indices = np.arange(len(rows))
    bucket_ids = np.repeat(
        -1 - row_indices[:, None], lsh.n_tables * lsh.n_probes, axis=1
    )
    bucket_ids[np.repeat(row_indices, np.diff(offsets)), probes.to_numpy()] = (
        rows["places"].flatten().to_numpy()
    )
    return bucket_ids.reshape(-1, lsh.n_tables, lsh.n_probes)


def _find_similar_pairs(
    rows: pa.RecordBatch, unit_vectors: np.ndarray, min_cosine: float
) -> Iterator[np.ndarray]:
    """Yield the row indices of pairs within a tile with similarity at least ``min_cosine``, in chunks of bounded size.

    A single-block tile (side 0) compares the bucket's primary entries, which sort first, with all later rows. A
    two-block tile compares side -1 with side 1.
    """
    side = rows["side"].to_numpy()
    is_primary = rows["is_own"].to_numpy(zero_copy_only=False)
    offsets = group_offsets(rows, ["place", "tile"])
    left_ends = offsets[:-1] + np.add.reduceat(
        np.where(side == 0, is_primary, side < 0), offsets[:-1], dtype=np.int64
    )
    buffer, n_buffered = [], 0
    for (start, end), left_end in zip(pairwise(offsets.tolist()), left_ends.tolist()):
        right_start = left_end if side[start] else start + 1
        a, b = np.nonzero(
            unit_vectors[start:left_end] @ unit_vectors[right_start:end].T >= min_cosine
        )
        buffer.append((a + start, b + right_start))
        n_buffered += len(a)
        if n_buffered >= PAIRS_PER_PASS or end == len(rows):
            pairs = np.concatenate(buffer, axis=1)
            pairs = pairs[:, pairs[0] < pairs[1]]
            yield from (
                pairs[:, i : i + PAIRS_PER_PASS]
                for i in range(0, pairs.shape[1], PAIRS_PER_PASS)
            )
            buffer, n_buffered = [], 0


def _summarise_matches(
    rows: pa.RecordBatch, a: np.ndarray, b: np.ndarray
) -> pa.RecordBatch:
    nodes = rows["node"].to_numpy()
    n_copies = rows["n_copies"].to_numpy()
    match_counts = np.bincount(a, n_copies[b], len(rows)) + np.bincount(
        b, n_copies[a], len(rows)
    )
    roots = np.arange(len(rows))
    members, member_roots = contract_edges(a, b)
    roots[members] = member_roots
    matched = np.flatnonzero(match_counts)
    return pa.record_batch(
        {
            "node": nodes[matched],
            "root": nodes[roots[matched]],
            "n_near": match_counts[matched].astype(np.int64),
        }
    )


def _normalise_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's row indices and its L2-normalised float64 matrix."""
    elements, offsets = flatten_lists(vectors)
    elements = elements.to_numpy().astype(np.float64)
    dimensions = np.diff(offsets)
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        matrix = elements[np.repeat(dimensions == dimension, dimensions)].reshape(
            -1, dimension
        )
        # Scaling by a power of two is exact, and prevents overflow or underflow when squaring extreme values.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
