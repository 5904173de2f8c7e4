"""Tests for the versioned output store and scratch space."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallygrove.errors import ArtifactNotFoundError
from tallygrove.sources import store as store_module
from tallygrove.sources.learned import load_learned_values
from tallygrove.sources.scratch import (
    drop_materialized,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from tallygrove.sources.store import Store, publish
from tallygrove.sources.tables import STATE_VALUES
from tests.support import assert_same_rows, stopping_at_commit


def test_interrupted_commit_preserves_previous_version_of_every_table(
    spark, tmp_path, monkeypatch
):
    publish(spark, tmp_path, a=spark.range(1), b=spark.range(2))
    with stopping_at_commit(monkeypatch):
        publish(spark, tmp_path, a=spark.range(10), b=spark.range(20))
    assert [Store(spark, tmp_path).read(name).count() for name in "ab"] == [1, 2]

    publish(spark, tmp_path, a=spark.range(10))
    assert [Store(spark, tmp_path).read(name).count() for name in "ab"] == [10, 2]
    assert Store(spark, tmp_path, version=1).read("a").count() == 1


def test_conflicting_commit_of_same_version_fails(spark, tmp_path):
    stale_store = Store(spark, tmp_path)
    publish(spark, tmp_path, a=spark.range(1))
    with pytest.raises(FileExistsError), stale_store.commit() as txn:
        txn.replace(a=spark.range(2))
    assert Store(spark, tmp_path).read("a").count() == 1


def test_compaction_preserves_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_MERGE", 2)
    store = Store(spark, tmp_path)
    changes = [("a", 1), ("b", 2), ("a", -1), ("b", 3), ("c", 0)]
    for key, n in changes:
        change_df = spark.sql(f"SELECT '{key}' AS key, {n}L AS n")
        with store.commit() as txn:
            txn.append(log=change_df)
            txn.upsert("latest", change_df, ["key"], keep="n != 0")
            txn.upsert("sums", change_df, ["key"], additive=True, keep="n != 0")

    reopened_store = Store(spark, tmp_path)
    assert [len(table["parts"]) for table in reopened_store.tables.values()] == [
        2,
        2,
        2,
    ]
    assert_same_rows(reopened_store.read("log"), changes)
    assert_same_rows(reopened_store.read("latest"), [("a", -1), ("b", 3)])
    assert_same_rows(reopened_store.read("sums"), [("b", 5)])


def test_missing_or_uncommitted_store_is_empty(spark, odd, tmp_path, monkeypatch):
    with pytest.raises(ArtifactNotFoundError):
        Store(spark, tmp_path / "none").read("state_values")
    with stopping_at_commit(monkeypatch):
        publish(
            spark,
            tmp_path / "stopped",
            state_values=STATE_VALUES.load(spark, odd.data_dir),
        )
    for name in "none", "stopped":
        values_df = load_learned_values(spark, STATE_VALUES, tmp_path / name)
        assert values_df.columns == STATE_VALUES.columns and values_df.isEmpty()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope():
        inner_dir = get_table_dir(materialize(outer_df, "inner"))
        assert inner_dir.exists()
    assert not inner_dir.exists() and outer_df.count() == 3
    outer_dir = get_table_dir(outer_df)
    drop_materialized(spark.read.parquet(str(outer_dir)))
    assert outer_dir.exists(), "only what materialize returned may be removed"
    drop_materialized(outer_df)
    assert not outer_dir.exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "any").startswith(checkpoint_dir)


def test_grouped_upsert_replaces_entire_groups_and_reads_without_shuffling_rows(
    spark, tmp_path, capsys
):
    store = Store(spark, tmp_path)
    for rows in (
        [(1, 10), (1, 11), (2, 20), (None, 30), (4, 40)],
        [(1, 12), (None, 31), (None, 32)],
        [(2, None)],
    ):
        with store.commit() as txn:
            updates_df = spark.createDataFrame(rows, "owner int, amount int").coalesce(
                1
            )
            txn.upsert(
                "amounts",
                updates_df,
                ["owner"],
                keep="amount IS NOT NULL",
                grouped=True,
            )
    current_df = store.read("amounts")
    assert_same_rows(current_df, [(1, 12), (None, 31), (None, 32), (4, 40)])
    current_df.explain()
    assert "Sort" not in capsys.readouterr().out
