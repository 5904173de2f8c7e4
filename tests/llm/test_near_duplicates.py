"""Test SimHash deduplication, embedding deduplication and connected components against brute-force references."""

import math
import random
import re
from itertools import combinations

import numpy as np
import pytest

from tallygrove.llm import components, queries
from tallygrove.llm.cross_polytope import (
    CrossPolytopeLsh,
    first_collision_bucket,
    hadamard_transform,
)
from tallygrove.llm.embedding_dedup import find_near_duplicate_vectors
from tallygrove.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    compute_fingerprint,
    find_near_duplicate_groups,
)
from tallygrove.llm.tables import DOCUMENTS
from tallygrove.sources import scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    min_non_null,
    make_edge_case_rows,
    generate_prose,
    find_connected_components,
    simhash,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, write_table


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference_simhash(width):
    for text in [*EDGE_CASE_TEXTS[1:], generate_prose(1, 4), "a b c " * 30_000]:
        assert compute_fingerprint(text.encode(), width) == simhash(text, width)


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_finds_each_hamming_pair_once_with_skewed_segments(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for centre in 0, 2**64 - 1, rng.getrandbits(64):
        bits = [0, 63, *rng.sample(range(1, 63), 10)]
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            for _ in range(70)
        }
    signed_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "node bigint"
    ).coalesce(2)
    actual = [
        tuple(sorted(node % 2**64 for node in pair))
        for pair in find_hamming_pairs(signed_df, distance, block_size=3).collect()
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= distance
    ]


@pytest.fixture(scope="module")
def drifting():
    """Return rows, fingerprints and duplicate groups for the edge-case documents and successive one-word edits of a text."""
    rows = make_edge_case_rows()
    words = generate_prose(99, 500).split()
    for step in range(40):
        words[step * 7] = f"edit{step}"
        rows.append((200 - step, " ".join(words), "en", "edits", 0))
    fingerprints = [simhash(row[1]) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    groups = find_connected_components(range(len(rows)), edges)
    assert any(
        (fingerprints[a] ^ fingerprints[b]).bit_count() > 2
        for a in groups
        for b in groups[a]
    ), "some group is a chain"
    return rows, fingerprints, groups


def test_simhash_query_labels_each_component_with_its_min_id(spark, drifting, tmp_path):
    rows, fingerprints, groups = drifting
    write_table(tmp_path, DOCUMENTS, rows)
    expected = [
        (row[0], f"{fingerprints[i]:016x}", min_non_null(rows[j][0] for j in groups[i]))
        for i, row in enumerate(rows)
    ]
    assert_same_rows(queries.simhash_duplicates(spark, str(tmp_path)), expected)


def test_deduplication_keeps_one_row_per_group(spark, drifting, as_if_large):
    rows, _, groups = drifting
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    distinct_groups = set(map(frozenset, groups.values()))
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(min_non_null(rows[i][0] for i in group),) for group in distinct_groups],
    )


def test_deduplication_does_not_broadcast_variants_or_retained_ids(
    spark, monkeypatch, capsys
):
    write_parquet = scratch.write_parquet

    def explain_and_write(df, path):
        df.explain()
        write_parquet(df, path)

    monkeypatch.setattr(scratch, "write_parquet", explain_and_write)
    deduplicated_df = drop_near_duplicates(
        spark.range(40).selectExpr("id AS doc_id", "string(id % 20) AS text")
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(20))
    deduplicated_df.explain()
    assert not re.findall(
        r"BroadcastHashJoin \[[^]]*\b(variant|value_a|value_b|key|node)#",
        capsys.readouterr().out,
    )


def test_group_assignment_does_not_broadcast_fingerprints(spark, capsys):
    groups_df = find_near_duplicate_groups(
        spark.range(40).selectExpr("id AS doc_id", "string(id % 20) AS text")
    )
    assert sorted((row.doc_id, row.component_id) for row in groups_df.collect()) == [
        (doc_id, doc_id % 20) for doc_id in range(40)
    ]
    groups_df.explain()
    assert "BroadcastHashJoin [node#" not in capsys.readouterr().out


def test_connected_components_of_chain_star_and_random_graphs(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(components, "LINKS_PER_CONTRACTION", 5)
    rng = random.Random(0)
    chain = rng.sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in range(100, 200)),
        (500, 500),
        (501, 502),
        (502, 501),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    groups = find_connected_components([node for edge in edges for node in edge], edges)
    edges_df = spark.createDataFrame(
        rng.sample(edges, len(edges)), "a bigint, b bigint"
    )
    expected = [
        (node, min(group)) for node, group in groups.items() if node != min(group)
    ]
    assert_same_rows(components.connected_components(edges_df), expected)


def rotate_to_cosine(vectors, cosine, rng):
    """Return a random unit vector for each input vector, with exactly the given cosine similarity to it."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_fast_transform_matches_hadamard_matrix():
    expected = [[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)]
    assert hadamard_transform(np.eye(16)).tolist() == expected


@pytest.mark.parametrize("dimension", [3, 64, 300])
def test_lsh_finds_pairs_at_threshold_and_multiprobe_improves_recall(dimension):
    rng, n = np.random.default_rng(dimension), 500
    vectors = rotate_to_cosine(rng.normal(size=(n, dimension)), 1, rng)
    all_vectors = np.vstack(
        [
            vectors,
            rotate_to_cosine(vectors, 0.98, rng),
            rotate_to_cosine(vectors, 0, rng),
        ]
    )

    def compute_collision_rate(lsh, block_index):
        return np.mean(
            first_collision_bucket(
                lsh.buckets(all_vectors), np.arange(n), block_index * n + np.arange(n)
            )
            != 0
        )

    assert (
        compute_collision_rate(CrossPolytopeLsh(), 1) >= 0.995
        and compute_collision_rate(CrossPolytopeLsh(), 2) == 0
    )
    assert compute_collision_rate(
        CrossPolytopeLsh(n_tables=1), 1
    ) > 1.5 * compute_collision_rate(CrossPolytopeLsh(n_tables=1, n_probes=1), 1)


def make_edge_case_vectors():
    rng = np.random.default_rng(0)
    centre = rng.normal(size=(1, 16))
    random_walk = [rng.normal(size=(1, 16))]
    for _ in range(12):
        random_walk.append(rotate_to_cosine(random_walk[-1], 0.985, rng))
    cluster = rotate_to_cosine(np.repeat(centre, 60, axis=0), 0.99, rng)
    isolated = rng.normal(size=(10, 16))
    valid_vectors = [
        *cluster,
        *np.vstack(random_walk) * 1e200,
        *isolated,
        *rotate_to_cosine(isolated, 0.9799, rng),
        *rotate_to_cosine(isolated, 0.9801, rng),
    ]
    rows = [(200 - i, vector.tolist(), 1) for i, vector in enumerate(valid_vectors)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows += [
        (300 + i, vector, 1)
        for i, vector in enumerate(
            [*invalid_vectors, [1.0, 0.0], [1.0, -0.0], [1.0, 0.0, 0.0]]
        )
    ]
    duplicate = rows[0][1]
    return [
        *rows,
        rows[0],
        (None, duplicate, 1),
        (400, duplicate, 2),
        (401, duplicate, None),
        (402, duplicate, None),
        (None, None, None),
    ]


def test_embedding_edges_and_groups_match_brute_force(spark, as_if_large):
    def normalize(vector):
        is_valid = (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else np.empty(0)

    rows = make_edge_case_vectors()
    unit_vectors = [normalize(row[1]) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if rows[a][2] == rows[b][2] is not None
        and len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.98
    ]
    groups = find_connected_components(range(len(rows)), edges)
    component_ids = [
        min_non_null(rows[j][0] for j in groups[i]) for i in range(len(rows))
    ]
    expected = [
        (
            row[0],
            sum(i in edge for edge in edges),
            component_ids[i],
            row[0] == component_ids[i] is not None,
        )
        for i, row in enumerate(rows)
    ]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, label int"
    ).coalesce(2)
    assert_same_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(embeddings_df), within="label", block_size=16
        ),
        expected,
    )


def test_empty_tables_have_no_groups(spark, empty_corpus):
    assert queries.simhash_duplicates(spark, empty_corpus).collect() == []
    assert queries.embedding_duplicates(spark, empty_corpus).collect() == []
