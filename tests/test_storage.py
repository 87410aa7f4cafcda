"""Tests for atomic commits of published tables and for scratch tables on shared storage."""

from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from protkin import scratch
from protkin.concurrency import run_concurrently
from protkin.sources import store as store_module
from protkin.sources.tables import read_table
from tests.support import graph_of, tuples


def test_failed_commit_leaves_existing_tables_unchanged(spark, store):
    with store.commit() as commit:
        commit.replace_all({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).selectExpr(
        "bigint(raise_error('made-up failure')) AS id"
    )
    with pytest.raises(Exception, match="made-up failure"), store.commit() as commit:
        commit.replace_all({"a": spark.range(5), "b": failing_df})
    assert tuples(store.read("a")) == tuples(store.read("b")) == [(0,)]


def test_snapshot_is_isolated_from_later_commits(spark, store):
    snapshots = []
    for size in (1, 2, 3):
        with store.commit() as commit:
            commit.replace("a", spark.range(size))
        snapshots.append(store.snapshot())
    assert [snapshot.read("a").count() for snapshot in snapshots] == [1, 2, 3]


def test_concurrent_writer_that_commits_last_fails(store):
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        slow_commit.notes["writer"] = "slow"
        with store.commit() as quick_commit:
            quick_commit.notes["writer"] = "quick"
    assert store.snapshot().notes == {"writer": "quick"}


@pytest.mark.parametrize("rewrite_share", [0, 100])
def test_compaction_preserves_upsert_and_delete_order(
    spark, store, monkeypatch, rewrite_share
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    monkeypatch.setattr(store_module, "REWRITE_SHARE", rewrite_share)
    rng, expected = Random(0), {}
    for step in range(8):
        keys = rng.sample(range(8), 3)
        changes_df = spark.range(8, numPartitions=1).filter(col("id").isin(keys))
        with store.commit() as commit:
            if step % 3 == 2:
                commit.delete("a", changes_df)
                expected = {
                    key: value for key, value in expected.items() if key not in keys
                }
            else:
                commit.upsert("a", changes_df.withColumn("value", lit(step)), "id")
                expected |= dict.fromkeys(keys, step)
        assert tuples(store.read("a")) == sorted(expected.items())
        assert len(store.read("a").inputFiles()) <= 3


def test_repeated_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 4)
    for row_id in range(9):
        with store.commit() as commit:
            commit.append("a", spark.range(row_id, row_id + 1, numPartitions=1))
    assert tuples(store.read("a")) == list(zip(range(9)))
    assert len(store.read("a").inputFiles()) <= 4


def test_published_table_takes_precedence_over_input_table(spark, store, data_dirs):
    with store.commit() as commit:
        commit.replace("graph_edges", graph_of(spark, [("a", "b")]).edges)
    search_dirs = [store.root, data_dirs["odd"]]
    assert read_table(spark, search_dirs, "graph_edges").count() == 1
    assert read_table(spark, search_dirs, "graph_nodes").count() > 2
    with pytest.raises(FileNotFoundError, match="graph_nodes"):
        read_table(spark, store.root, "graph_nodes")


def get_input_files(df):
    return [Path(file.removeprefix("file://")) for file in df.inputFiles()]


def test_scratch_tables_are_written_to_shared_directory(spark):
    saved = scratch.save(spark.range(4), total=F.sum("id"))
    assert (saved.rows, saved.totals["total"]) == (4, 6)
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    assert {
        file.is_relative_to(shared_dir) for file in get_input_files(saved.frame)
    } == {True}


def test_sessions_in_same_application_share_scratch_directory(spark):
    paths = [
        scratch.new_scratch_path(session, "table")
        for session in (spark, spark.newSession())
    ]
    assert paths[0] != paths[1] and Path(paths[0]).parent == Path(paths[1]).parent


def test_temporary_tables_cleans_up_only_tables_created_in_scope(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.temporary_tables():
        (files,) = run_concurrently(
            spark, lambda: get_input_files(scratch.materialize(outer_df))
        )
    assert {file.exists() for file in files} == {False}
    assert outer_df.count() == 3


def test_cluster_without_shared_directory_raises():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_scratch_root(cluster_session)
