"""Tests that loads and edits are applied in event order across batch jobs and streams."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest

from protkin.operators.graph.mutations import EDITABLE_PROPERTIES, number_edges
from protkin.operators.ranking import compute_running_max
from protkin.plans import graph_loading
from protkin.plans.binding import read_graph
from protkin.schemas import EDGES, NODES
from protkin.streaming import graph as graph_streams
from tests.support import (
    assert_same_rows,
    at,
    create_table_df,
    collect_rows,
    read_table_rows,
    tuples,
    write_tables,
)


def replay_events_sequentially(data_dir):
    nodes = {node["protein_id"]: node for node in read_table_rows(data_dir, NODES)}
    edges = [
        (edge["src"], edge["dst"], edge["similarity"])
        for edge in read_table_rows(data_dir, EDGES)
    ]
    loads_by_id = {
        load["load_id"]: load for load in read_table_rows(data_dir, "pair_loads")
    }
    loads = [
        load
        for _, load in sorted(loads_by_id.items())
        if None not in load_to_edge(load)
    ]
    effective_times = accumulate((load["received_at"] for load in loads), max)
    events = {
        (ts, 0, load["load_id"]): load for ts, load in zip(effective_times, loads)
    }
    events |= {
        (e["edited_at"], 1, e["edit_id"]): e
        for e in read_table_rows(data_dir, "node_edits")
    }
    for (_, is_edit, _), event in sorted(events.items()):
        if not is_edit:
            nodes |= {
                event[side]["protein_id"]: event[side]
                for side in ("protein1", "protein2")
            }
            edges += [load_to_edge(event)] * (load_to_edge(event) not in edges)
        elif (pid := event["protein_id"]) in nodes and event["kind"] == "update":
            nodes[pid] = nodes[pid] | {
                name: event[name] for name in EDITABLE_PROPERTIES
            }
        elif pid in nodes and event["kind"] == "delete":
            del nodes[pid]
            edges = [edge for edge in edges if pid not in edge]
    out_deg, in_deg = (Counter(edge[endpoint] for edge in edges) for endpoint in (0, 1))
    return [
        row | {"out_edges": out_deg[n], "in_edges": in_deg[n]}
        for n, row in nodes.items()
    ]


def load_to_edge(load):
    endpoints = (
        (load[side] or {}).get("protein_id") for side in ("protein1", "protein2")
    )
    return *endpoints, load["similarity"]


def make_edge_load(load_id, src, dst, hour=0, **properties):
    endpoints = {
        "protein1": {"protein_id": src, **properties},
        "protein2": {"protein_id": dst},
    }
    return {"load_id": load_id, "received_at": at(hour), "similarity": 0.5, **endpoints}


def make_node_edit(edit_id, hour, protein_id, kind="update", **properties):
    return dict(
        edit_id=edit_id,
        edited_at=at(hour),
        kind=kind,
        protein_id=protein_id,
        **properties,
    )


@pytest.mark.parametrize("data", ["given", "odd"])
def test_history_replay_matches_sequential_replay(results, data_dirs, data):
    assert_same_rows(
        results("graph_history_replay", data),
        replay_events_sequentially(data_dirs[data]),
    )


def test_history_replay_handles_timestamp_ties_deletes_and_reinserts(spark, tmp_path):
    rng, ids = Random(9), [f"P{n}" for n in range(60)]
    kinds = ["update", "update", "delete", "load"]
    data_dir = write_tables(
        tmp_path,
        graph_nodes=[{"protein_id": pid, "organism": "stored"} for pid in ids[:35]],
        graph_edges=[
            {"edge_id": n, "src": rng.choice(ids), "dst": ids[n % 9], "similarity": 0.5}
            for n in range(200)
        ],
        pair_loads=[
            make_edge_load(
                n, rng.choice(ids), ids[n % 9], n // 10 + delay, ec_number=f"L{n}"
            )
            for n, delay in enumerate(rng.choices(range(-2, 2), k=80))
        ],
        node_edits=[
            make_node_edit(
                n, rng.randint(-1, 9), rng.choice(ids), kind, ec_number=f"E{n}"
            )
            for n, kind in enumerate(rng.choices(kinds, k=150))
        ],
    )
    replayed_df = graph_loading.graph_history_replay(spark, data_dir)
    assert_same_rows(collect_rows(replayed_df), replay_events_sequentially(data_dir))


def test_running_max_propagates_across_key_ranges(spark):
    rng = Random(1)
    keys = sorted(
        {sign * rng.getrandbits(bits) for bits in range(1, 64) for sign in (1, -1)}
    )
    values = [rng.randrange(n + 1) for n in range(len(keys))]
    df = spark.createDataFrame(list(zip(keys, values)) * 2, "id long, seen long")
    assert tuples(compute_running_max(df, "id", "seen")) == list(
        zip(keys, accumulate(values, max))
    )


@pytest.mark.parametrize(
    "job",
    [
        graph_loading.graph_merge_nodes,
        graph_loading.graph_update_nodes,
        graph_loading.graph_reload,
        graph_loading.graph_delete_nodes,
    ],
)
def test_batch_job_writes_incrementally_and_preserves_newer_changes(
    spark, store, tmp_path, job
):
    data_dir = write_tables(
        tmp_path / "tables",
        graph_nodes=[{"protein_id": pid} for pid in "ABCDE"],
        pair_loads=[make_edge_load(7, "B", "C", ec_number="older load")],
        node_edits=[
            make_node_edit(2, 7, "A", ec_number="older edit"),
            make_node_edit(3, 7, "C"),
            make_node_edit(4, 7, "E", "delete"),
        ],
        protein_entries=[{"accession": pid, "interpro": "1"} for pid in "CD"],
    )

    def apply_micro_batches(load, edit):
        for stream_factory, table, row in (
            (graph_streams.merge_loads, "pair_loads", load),
            (graph_streams.apply_edits, "node_edits", edit),
        ):
            with store.commit() as commit:
                stream_factory(
                    batch := create_table_df(spark, table, [row]), store
                ).apply_batch(batch, commit)

    graph_streams.initialize_graph_store(read_graph(spark, data_dir), store)
    initial_files = set(store.read(NODES).inputFiles())
    apply_micro_batches(
        make_edge_load(9, "B", "D", ec_number="new load"),
        make_node_edit(1, 10, "A", ec_number="new edit"),
    )
    job(spark, [store.root, data_dir], output=store.root)
    apply_micro_batches(
        make_edge_load(5, "B", "D", ec_number="old load"),
        make_node_edit(5, 5, "A", ec_number="old edit"),
    )
    labels = tuples(store.read(NODES), "protein_id", "ec_number")
    assert labels[:2] == [("A", "new edit"), ("B", "new load")]
    assert initial_files <= set(store.read(NODES).inputFiles())


def test_numbered_edges_have_unique_ids_and_form_few_runs_sorted_by_source(spark):
    edges_df = spark.range(5000).selectExpr(
        "md5(string(id % 900)) src", "string(id) dst"
    )
    numbered_edges = collect_rows(
        number_edges(edges_df.selectExpr("*", "1D AS similarity"))
    )
    assert len({edge["edge_id"] for edge in numbered_edges}) == 5000
    assert (
        sum(a["src"] > b["src"] for a, b in zip(numbered_edges, numbered_edges[1:]))
        < 32
    )
