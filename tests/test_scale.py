"""Tests for the query plan properties needed to scale to large and skewed data."""

import os
import re
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tallygrove.operators import q_batches
from tallygrove.operators.ordered import with_range_slice, with_running_sums
from tallygrove.operators.skew import SOURCE_TASK, derive_with_salt, skew_join
from tallygrove.queries.catalog import discover_queries
from tallygrove.shipping import PACKAGE_DIR
from tallygrove.sources.store import Store
from tallygrove.streaming.runner import filter_by_batch_keys, prune_by_key_ranges
from tests.support import assert_same_rows, session_settings

QUERIES = discover_queries()

# The JVM does not JIT-compile methods above this size, so they run many times slower.
MAX_COMPILED_METHOD_BYTES = 8_000


def capture_query_plan(capsys, df, mode):
    df.explain(mode=mode)
    return capsys.readouterr().out


def max_key_fraction(df, column):
    counts_df = df.groupBy(column).count()
    return counts_df.agg(F.max("count") / F.sum("count")).first()[0]


@pytest.mark.parametrize(
    "name",
    [
        "blend_scores",
        "classify_attempts",
        "episode_outcomes",
        "episode_transitions",
        "greedy_policy",
        "logged_play_rollup",
        "move_blunders",
        "policy_agreement",
        "residual_histogram",
        "session_clues",
        "state_value_history",
        "top_player_patterns",
    ],
)
def test_plan_has_only_equi_joins_and_compilable_jvm_code(spark, small, capsys, name):
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        result_df = QUERIES[name](spark, small.data_dir)
        assert not re.search(
            "Cartesian|NestedLoop|Python|Pandas|Arrow",
            capture_query_plan(capsys, result_df, "simple"),
        )
        method_sizes = re.findall(
            r"maxMethodCodeSize:(-?\d+)",
            capture_query_plan(capsys, result_df, "codegen"),
        )
    assert method_sizes and all(
        0 < int(size) <= MAX_COMPILED_METHOD_BYTES for size in method_sizes
    )


def test_replay_uses_single_shuffle_with_partial_aggregation_and_column_pruning(
    spark, small, capsys
):
    plan = capture_query_plan(
        capsys, QUERIES["episode_states"](spark, small.data_dir), "formatted"
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "partial_min" in plan and "Sort" not in plan
    assert (
        "ReadSchema: struct<episode_id:bigint,seq:bigint,first_mark:string,cell:int>"
        in plan
    )


def test_missing_value_filters_are_pushed_down(spark, small, capsys):
    plan = capture_query_plan(
        capsys, QUERIES["complete_cases"](spark, small.data_dir), "formatted"
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(hours,Infinity\).*IsNotNull\(school\)", plan
    )


@pytest.mark.parametrize(
    ("row_id", "spread_by"), [("id", ["row_id"]), ("0", ["row_id", SOURCE_TASK])]
)
def test_skew_join_distributes_hot_key_across_tasks(
    spark, as_if_large, row_id, spread_by
):
    facts_df = spark.range(0, 9_000, 1, 64).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", f"{row_id} AS row_id"
    )
    lookup_df = spark.range(9_000).selectExpr("id AS key", "id + 1 AS next")
    joined_df = skew_join(facts_df, lookup_df, ["key"], spread_by).withColumn(
        "task", F.spark_partition_id()
    )
    assert joined_df.where("next = key + 1").count() == joined_df.count() == 9_000
    assert max_key_fraction(joined_df, "task") < 0.25


def test_hot_key_is_range_sliced_despite_identical_timestamps(spark, as_if_large):
    df = spark.range(3_000).selectExpr(
        "if(id < 2000, NULL, id DIV 10) AS key", "0 AS clock", "id"
    )
    assert (
        max_key_fraction(with_range_slice(df, ["key", "clock", "id"]), "_slice") < 0.25
    )
    expected_df = df.selectExpr("*", "sum(id) OVER (PARTITION BY key ORDER BY id)")
    assert_same_rows(
        with_running_sums(df, ["key"], ["clock", "id"], total=F.col("id")), expected_df
    )


def test_store_scan_is_pruned_when_batch_contains_very_old_key(spark, tmp_path):
    n_stored = 2_000_000
    keys = [5, 1_999_990, 1_999_999, 2_000_001]
    store = Store(spark, tmp_path)
    batch_df = spark.range(1).select(F.explode(F.lit(keys)).alias("episode_id"))
    with store.commit() as txn:
        unsorted_df = spark.range(0, n_stored, 1, 2).selectExpr(
            f"id * 7919 % {n_stored} AS episode_id", "id AS player_id"
        )
        txn.upsert("games", unsorted_df, ["episode_id"])
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": 1024,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        assert (
            sorted(
                row.episode_id
                for row in filter_by_batch_keys(
                    store.read("games"), batch_df, "episode_id"
                ).collect()
            )
            == keys[:3]
        )
        pruned_df = prune_by_key_ranges(store.read("games"), batch_df, "episode_id")
        pruned_df.collect()
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < n_stored / 20


def test_package_is_shipped_to_executors_from_any_working_directory(small, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(PACKAGE_DIR.parent)!r})
from tallygrove.queries.learning import q_learning_after_states
from tallygrove.session import build_session
spark = build_session(settings={{"spark.master": "local[1]", "spark.sql.shuffle.partitions": "1"}})
assert q_learning_after_states(spark, {small.data_dir!r}).count()
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        check=True,
    )


def test_derive_with_salt_preserves_rows_and_salts_only_hot_keys(spark, as_if_large):
    def derive_keys(df):
        return df.selectExpr(
            "id", "explode(array(id + 1, if(id % 2 = 0, 0, NULL))) AS key"
        )

    salted_df = derive_with_salt(spark.range(600), derive_keys, ["key"], ["id"])
    assert_same_rows(salted_df.drop("salt"), derive_keys(spark.range(600)).collect())
    assert {row.key for row in salted_df.where("salt IS NOT NULL").collect()} == {
        0,
        None,
    }
    assert max_key_fraction(salted_df, F.struct("key", "salt")) < 0.03


def test_batch_summary_partitions_scale_with_game_count(spark, monkeypatch):
    n_games = 6 * spark.sparkContext.defaultParallelism
    games_df = spark.range(n_games).selectExpr(
        "id AS episode_id",
        "id AS ended_at",
        "'X' AS first_mark",
        "array(1, 3, 5, 2, 4, NULL, NULL, NULL, NULL) AS cell_plies",
        "5 AS n_plies",
        "'X' AS outcome",
    )
    monkeypatch.setattr(q_batches, "GAMES_PER_SLICE", 3)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        summary_df = q_batches.summarise_batches(games_df, [])
        assert summary_df.rdd.getNumPartitions() == n_games // 3
        assert_same_rows(
            summary_df.select("n_updates", "reward_gain"),
            [(n_games, 0.9**n_games - 1)] * 5,
        )
