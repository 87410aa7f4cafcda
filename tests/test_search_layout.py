"""Tests for partitioning, shuffling and edge-case input in the index-based search."""

import pytest

from protkin.operators import skew
from protkin.operators.annotation import labelled_neighbor_lists
from protkin.operators.neighbors import top_neighbors
from protkin.plans.binding import find_exact_neighbors
from tests.support import create_table_df, setting, tuples

# All proteins are synthetic test data.
EDGE_CASE_ENTRIES = [
    {"accession": "A", "interpro": "1;2;", "ec_number": "1.1.1.1"},
    {"accession": "B", "interpro": "2;1;2"},
    {"accession": "TWICE", "interpro": "2;3", "ec_number": ""},
    {"accession": "TWICE", "interpro": "7;8;9", "ec_number": ""},
    {"accession": "PADDED", "interpro": " 1;7;8"},
    {"accession": "BLANK", "interpro": " ;", "ec_number": "2.2.2.2"},
    {"accession": "NONE"},
    {"interpro": "3", "ec_number": "3.3.3.3"},
]


def compute_neighbors(spark, entries):
    return find_exact_neighbors(create_table_df(spark, "protein_entries", entries), 0.2)


def count_pairs_and_tasks_per_set(spark, neighbors):
    """Return each domain set's pair count and the number of tasks that score those pairs."""
    members_df = neighbors.compositions.members
    candidates_df = neighbors.offers(
        members_df, members_df.select("protein_id", "domains")
    )
    per_task = candidates_df.selectExpr(
        "set_id", "spark_partition_id() AS task"
    ).groupBy("set_id", "task")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        per_set_df = (
            per_task.count().groupBy("set_id").agg({"count": "sum", "task": "count"})
        )
        return tuples(per_set_df, "sum(count)", "count(task)")


def test_rare_domain_pairs_are_scored_in_one_task_per_set(spark):
    entries = [
        {"accession": f"P{n}", "interpro": f"A{n // 9};B{n // 9};{n}"}
        for n in range(45)
    ]
    assert (
        count_pairs_and_tasks_per_set(spark, compute_neighbors(spark, entries))
        == [(9, 1)] * 45
    )


def test_frequent_domain_pairs_are_distributed_across_all_tasks(spark):
    entries = [{"accession": f"P{n}", "interpro": f"HOT;A{n};B{n}"} for n in range(300)]
    neighbors = compute_neighbors(
        spark, [*entries, {"accession": "HUB", "interpro": "HOT"}]
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(count_pairs_and_tasks_per_set(spark, neighbors)) == (301, num_partitions)


def test_top_neighbors_handles_duplicate_and_incomplete_rows(spark):
    assert tuples(
        top_neighbors(compute_neighbors(spark, EDGE_CASE_ENTRIES * 2), 2)
    ) == [
        ("A", 1, "B", 1.0, None),
        ("A", 2, "TWICE", 1 / 3, ""),
        ("B", 1, "A", 1.0, "1.1.1.1"),
        ("B", 2, "TWICE", 1 / 3, ""),
        ("PADDED", 1, "TWICE", 0.5, ""),
        ("TWICE", 1, "PADDED", 0.5, None),
        ("TWICE", 2, "A", 1 / 3, "1.1.1.1"),
    ]


@pytest.mark.parametrize("entries", [[], [{"accession": "NONE"}]])
def test_top_neighbors_is_empty_without_domains(spark, entries):
    assert top_neighbors(compute_neighbors(spark, entries), 2).isEmpty()


def test_rare_domains_are_shuffled_without_their_hashes(spark, monkeypatch):
    join_calls, original_join = [], skew.join_in_cells
    monkeypatch.setattr(
        skew,
        "join_in_cells",
        lambda *a, **k: join_calls.append(a) or original_join(*a, **k),
    )
    labelled_neighbor_lists(compute_neighbors(spark, EDGE_CASE_ENTRIES))
    probe_df, index_df, *_ = join_calls[0]
    assert {*tuples(probe_df, "key"), *tuples(index_df, "key")} == {(0,)}


def test_neighbor_lists_handle_duplicate_and_incomplete_rows(spark):
    entries = [entry for entry in EDGE_CASE_ENTRIES if "accession" in entry]
    assert tuples(labelled_neighbor_lists(compute_neighbors(spark, entries * 2))) == [
        ("A", ["TWICE"], [""], [1 / 3], ""),
        ("B", ["A", "TWICE"], ["1.1.1.1", ""], [1.0, 1 / 3], "1.1.1.1"),
        ("PADDED", ["TWICE"], [""], [0.5], ""),
        ("TWICE", ["A"], ["1.1.1.1"], [1 / 3], "1.1.1.1"),
    ]


def test_neighbor_lists_are_empty_without_labels(spark):
    entries = [{"accession": accession, "interpro": "1;2"} for accession in "AB"]
    assert labelled_neighbor_lists(compute_neighbors(spark, entries)).isEmpty()
