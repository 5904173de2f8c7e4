"""Tests that shard sizes are exact and the shuffle is uniform and deterministic."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tallygrove.llm import queries, sharding
from tallygrove.llm.sharding import (
    Exchange,
    draw_without_replacement,
    shard_files,
    shard_rows,
    write_shards,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, session_settings


def expected_shard_positions(n_rows, n_shards):
    return [(n % n_shards, n // n_shards) for n in range(n_rows)]


@pytest.mark.parametrize("scale", [1, 10**10])
def test_samples_match_hypergeometric_mean_and_variance(scale):
    rng = np.random.default_rng(0)
    sizes = np.array([5, 0, 15, 30]) * scale
    n_drawn = 20 * scale
    samples = np.array(
        [draw_without_replacement(rng, sizes, n_drawn) for _ in range(2_000)]
    )
    total = float(sizes.sum())
    proportions = sizes / sizes.sum()
    assert (
        (samples.sum(axis=1) == n_drawn).all()
        and (samples >= 0).all()
        and (samples <= sizes).all()
    )
    assert samples.mean(axis=0) == pytest.approx(n_drawn * proportions, rel=0.04)
    assert samples.var(axis=0) == pytest.approx(
        n_drawn * proportions * (1 - proportions) * (total - n_drawn) / (total - 1),
        rel=0.1,
    )


def test_independently_computed_block_counts_match_marginal_totals():
    offsets = np.array([0, 7, 8, 50, 51, 100])
    cell_sizes = np.array([34, 33, 33])
    matrix = np.array(
        [Exchange(offsets, cell_sizes, 3).counts(block) for block in range(5)]
    )
    assert (
        matrix.sum(axis=0).tolist() == cell_sizes.tolist()
        and matrix.sum(axis=1).tolist() == np.diff(offsets).tolist()
    )


def test_permutations_of_four_rows_are_uniformly_distributed():
    permutation_counts = Counter()
    for seed in range(2_400):
        exchange = Exchange(np.array([0, 2, 3, 4]), np.array([2, 2]), seed)
        cells, sort_keys = map(np.concatenate, zip(*map(exchange.routes, range(3))))
        permutation_counts[tuple(np.lexsort([sort_keys, cells]))] += 1
    # 49.7 is the chi-squared critical value for 23 degrees of freedom at p = 0.001.
    assert (
        len(permutation_counts) == 24
        and sum((n - 100) ** 2 / 100 for n in permutation_counts.values()) < 49.7
    )


def test_sharding_depends_only_on_files_and_seed_and_uses_one_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(sharding, "ROWS_PER_BLOCK", 300)
    monkeypatch.setattr(sharding, "MIN_ROWS_PER_CELL", 50)
    path = str(tmp_path / "rows")
    spark.range(0, 2_000, 1, 3).write.option(
        "parquet.block.row.count.limit", 100
    ).parquet(path)
    sharded_df = shard_files(spark, path, 7)
    sharded_df.explain()
    assert len(re.findall("Exchange", capsys.readouterr().out)) == 1

    rows = collect_rows(sharded_df)
    assert sorted(row[0] for row in rows) == list(range(2_000))
    assert_same_rows([row[1:] for row in rows], expected_shard_positions(2_000, 7))
    assert np.abs(np.corrcoef(np.array(rows).T)[0, 1:]).max() < 0.08
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        assert_same_rows(shard_files(spark, path, 7), rows)
    assert len(set(collect_rows(shard_files(spark, path, 7, seed=1))) & set(rows)) < 10


def test_shard_files_preserve_edge_case_rows_and_columns(spark, tmp_path):
    input_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    write_shards(
        shard_rows(input_df.selectExpr("*", "'old' AS Shard"), 3),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.drop("shard", "slot"), input_df)
    assert_same_rows(
        written_df.select("shard", "slot"),
        expected_shard_positions(len(make_edge_case_rows()), 3),
    )


def test_query_returns_size_and_checksum_for_every_document(
    spark, odd_corpus, empty_corpus
):
    rows = collect_rows(queries.shuffled_shards(spark, odd_corpus.data_dir))
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(
        [row[:4] for row in rows],
        [(n, len(text) + 16, zlib.crc32(text), "rows") for n, text in texts],
    )
    assert_same_rows(
        [row[4:] for row in rows],
        [(*position, None) for position in expected_shard_positions(len(texts), 40)],
    )
    assert queries.shuffled_shards(spark, empty_corpus).collect() == []
