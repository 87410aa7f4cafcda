"""Tests that stream results are independent of arrival order, batch boundaries and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from protkin import filesystem
from protkin.operators import donor_index
from protkin.plans import streams, streams_sql
from protkin.schemas import TABLE_SCHEMAS
from protkin.streaming import entries
from tests.support import (
    assert_same_rows,
    at,
    create_table_df,
    collect_rows,
    create_duckdb_connection,
    fetch_sql_rows,
    read_table_rows,
    tuples,
    write_tables,
)

BACKFILLS = [
    streams.stream_latest_entries,
    streams.stream_annotate_arrivals,
    streams.stream_daily_intake,
    streams.stream_graph_merge,
    streams.stream_node_edits,
]


@pytest.fixture(scope="module")
def backwards(data_dirs, tmp_path_factory):
    """Write the edge-case tables in reverse row order and return their directory."""
    tables = {
        name: read_table_rows(data_dirs["odd"], name)[::-1] for name in TABLE_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("backwards"), **tables)


def assert_final_result(result_df, backfill, data_dir):
    with create_duckdb_connection(data_dir) as connection:
        expected = fetch_sql_rows(
            connection, getattr(streams_sql, backfill.__name__.upper())
        )
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("backfill", BACKFILLS)
def test_processes_exactly_once_despite_failures_before_and_after_commit(
    spark, backwards, store, monkeypatch, backfill
):
    original_create_text = filesystem.create_text
    failure_points = ["before", "after"]

    def fail_on_second_batch(session, path, text):
        if 'last_batch": 1' not in text or not failure_points:
            return original_create_text(session, path, text)
        if failure_points.pop(0) == "after":
            original_create_text(session, path, text)
        raise InterruptedError("made-up stop")

    monkeypatch.setattr(filesystem, "create_text", fail_on_second_batch)
    while failure_points:
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            backfill(spark, backwards, batches=4, output=store.root)
    resumed_df = backfill(spark, backwards, batches=4, output=store.root)
    assert_final_result(resumed_df, backfill, backwards)
    metadata = store.snapshot().notes
    assert [
        batch_id for key, batch_id in metadata.items() if key.endswith("last_batch")
    ] == [3]


def test_daily_counts_are_stateless_and_read_only_affected_partitions(spark, store):
    def process_batch(*deliveries):
        rows = [
            {"published_at": at(24 * day), "accession": accession}
            for day, accession in deliveries
        ]
        job = entries.daily_intake(create_table_df(spark, "entry_feed", rows), store)
        with store.commit() as commit:
            job.apply_batch(job.rows, commit)

    process_batch((0, "A"), (1, "A"))
    # Deliberately corrupt the second day's partition: a batch for the first day must not read it.
    for file in Path(store.root).rglob("publish_day=2025-03-02/*.parquet"):
        file.write_bytes(b"spoiled")
    process_batch((0, "A"), (0, "B"))
    assert tuples(store.read(entries.DAILY_INTAKE), "deliveries", "proteins") == [
        (1, 1),
        (3, 2),
    ]


def test_batch_too_large_to_broadcast_gets_same_annotations(
    spark, backwards, monkeypatch
):
    monkeypatch.setattr(donor_index, "MAX_BROADCAST_BYTES", 0)
    result_df = streams.stream_annotate_arrivals(spark, backwards, batches=1)
    assert_final_result(result_df, streams.stream_annotate_arrivals, backwards)
