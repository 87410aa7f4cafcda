"""Tests for the output, atomicity and idempotency of graph jobs."""

import pytest

from protkin.jobs import graph_build, graph_upkeep
from protkin.jobs.graph_build import GraphOptions
from protkin.plans import graph_loading
from protkin.plans.binding import read_graph
from protkin.schemas import EDGES, NODES
from protkin.sources.delimited import TSV
from tests import brute_force
from tests.support import assert_same_rows, create_table_df, read_table_rows, tuples

ENTRIES = [
    {"accession": "A", "interpro": "1;2;", "ec_number": "1.1.1.1", "organism": "one"},
    {"accession": "B", "interpro": "2;1;2"},
    {"accession": "C", "interpro": "2;3"},
    {"accession": "ALONE", "interpro": "9"},
    {"accession": "BLANK", "interpro": " ;"},
]


def collect_stored_graph(spark, *input_dirs):
    return [tuples(df) for df in read_graph(spark, input_dirs)]


def test_build_graph_publishes_nodes_edges_and_report(spark, store):
    entries_df = create_table_df(spark, "protein_entries", ENTRIES * 2)
    report = graph_build.build_graph(
        entries_df, store, GraphOptions(min_donor_similarity=0.5)
    )
    assert tuples(
        store.read(NODES), "protein_id", "organism", "ec_number", "num_domains"
    ) == [
        ("A", "one", "1.1.1.1", 2),
        ("B", None, "1.1.1.1", 3),
        ("C", None, None, 2),
    ]
    edges = tuples(store.read(EDGES), "src", "dst", "similarity")
    assert edges == [("A", "B", 1.0), ("A", "C", 1 / 3), ("B", "C", 1 / 3)]
    assert report == store.snapshot().notes["build_graph"]
    assert report == {
        "proteins": 5,
        "dropped_without_domains": 1,
        "dropped_without_neighbors": 1,
        "nodes": 3,
        "pairs": 3,
        "annotations": 1,
    }


def test_interrupted_build_commits_nothing_and_can_be_retried(
    spark, store, monkeypatch
):
    entries_df = create_table_df(spark, "protein_entries", ENTRIES)

    def raise_interrupted(_edges):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(graph_build, "number_edges", raise_interrupted)
        graph_build.build_graph(entries_df, store, GraphOptions())
    assert store.snapshot().tables == []
    graphs = []
    for df in (entries_df, entries_df.repartition(3)):
        graph_build.build_graph(df, store, GraphOptions())
        graphs.append(collect_stored_graph(spark, store.root))
    assert graphs[0] == graphs[1] and list(map(len, graphs[0])) == [3, 3]


@pytest.mark.parametrize("data", ["given", "odd"])
def test_graph_from_raw_files_uses_latest_record_per_protein(results, data_dirs, data):
    records = brute_force.accepted_records(
        read_table_rows(data_dirs[data], "export_files"), TSV
    )
    latest_records = {record["accession"]: record for record in records}
    pairs = brute_force.similar_pairs(latest_records.values(), above=0.5)
    labels = brute_force.compute_final_labels(
        pairs, brute_force.get_labels(latest_records.values())
    )
    expected = [
        {
            "protein_id": pid,
            "domains": (domains := brute_force.pieces(latest_records[pid]["interpro"])),
            "num_domains": len(domains),
            "own_ec_number": latest_records[pid]["ec_number"],
            "ec_number": labels[pid],
            "degree": len(neighbors),
        }
        for pid, neighbors in brute_force.rank_neighbors(pairs).items()
    ]
    assert_same_rows(results("tsv_files_to_graph", data), expected)


@pytest.mark.parametrize("data", ["given", "odd"])
def test_minhash_graph_is_annotated_from_detected_pairs(spark, data_dirs, store, data):
    nodes_df = graph_loading.lsh_graph_build(spark, data_dirs[data], output=store.root)
    found_pairs = {(a, b): score for _, a, b, score in tuples(store.read(EDGES))}
    true_pairs = brute_force.export_pairs(data_dirs[data], 0.2)
    assert found_pairs.items() <= true_pairs.items() and len(found_pairs) >= 0.8 * len(
        true_pairs
    )
    labels = brute_force.get_labels(read_table_rows(data_dirs[data], "protein_entries"))
    expected = brute_force.compute_final_labels(found_pairs, labels)
    assert tuples(nodes_df, "protein_id", "ec_number") == sorted(expected.items())


@pytest.mark.parametrize(
    "change",
    [
        graph_loading.graph_reload,
        graph_loading.graph_merge_nodes,
        graph_loading.graph_merge_edges,
        graph_loading.graph_update_nodes,
        graph_loading.graph_delete_nodes,
        graph_loading.parallel_edge_compaction,
    ],
)
def test_graph_mutations_are_idempotent(spark, data_dirs, store, change):
    input_dirs = (store.root, data_dirs["odd"])
    graphs = [collect_stored_graph(spark, *input_dirs)]
    for _ in range(2):
        change(spark, input_dirs, output=store.root)
        graphs.append(collect_stored_graph(spark, *input_dirs))
    assert graphs[0] != graphs[1] == graphs[2]


def test_merge_loads_assigns_increasing_edge_ids_and_rejection_reasons(
    spark, data_dirs, store
):
    stored_edges = read_table_rows(data_dirs["odd"], EDGES)
    a = {"protein_id": "A"}
    b = {"protein_id": "B"}
    missing_id = {"organism": "one"}
    input_edges = [
        (a, b, 0.5),
        (a, b, 0.6),
        (None, b, 0.5),
        (a, missing_id, 0.5),
        (a, b, None),
    ]
    loads = [
        {
            "load_id": load_id,
            "protein1": source,
            "protein2": target,
            "similarity": score,
        }
        for load_id, (source, target, score) in enumerate(input_edges)
    ]
    with store.commit() as commit:
        graph = read_graph(spark, data_dirs["odd"])
        graph_upkeep.merge_loads(
            graph, create_table_df(spark, "pair_loads", loads * 2), commit
        )
    first, second = tuples(store.read(EDGES).filter("src = 'A'"), "edge_id")
    assert (max(edge["edge_id"] for edge in stored_edges),) < first < second
    assert tuples(store.read(graph_upkeep.INVALID_LOADS), "load_id", "reason") == [
        (2, "no source protein"),
        (3, "no target protein"),
        (4, "no similarity"),
    ]
