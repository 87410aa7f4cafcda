"""Tests that loading a release avoids redundant scans and handles duplicate or incomplete rows."""

import pytest

from protkin import scratch
from protkin.jobs import graph_upkeep
from protkin.operators import census
from protkin.operators.proteins import compositions_of
from protkin.plans.graph_loading import graph_reload
from protkin.schemas import EDGE_COLUMNS, EDGES
from protkin.sources.store import Commit
from tests.support import create_table_df, tuples, write_tables

# All proteins and edges are synthetic test data.
ENTRIES = [
    {"accession": "A", "interpro": "1;2;", "ec_number": "1.1.1.1"},
    {"accession": "B", "interpro": "2;1;2"},
    {"accession": "C", "interpro": "2;3"},
    {"accession": "ALONE", "interpro": "9", "ec_number": "9.9.9.9"},
    {"accession": "BLANK", "interpro": " ;"},
    {"accession": "NONE"},
    {"interpro": "8"},
]
STORED_NODES = [
    {"protein_id": pid, "ec_number": "old"} for pid in ("B", "ALONE", "ALONE", None)
]
EDGE_TUPLES = [
    (7, "A", "B", 1.0),
    (7, "A", "B", 1.0),
    (90, "A", "C", 0.5),
    (None, None, "C", None),
]
STORED_EDGES = [dict(zip(EDGE_COLUMNS, edge, strict=True)) for edge in EDGE_TUPLES]


@pytest.fixture
def data_dir(tmp_path):
    graph_tables = {"graph_nodes": STORED_NODES, "graph_edges": STORED_EDGES}
    return write_tables(tmp_path / "data", protein_entries=ENTRIES * 2, **graph_tables)


@pytest.fixture
def saved():
    with scratch.temporary_tables() as tables:
        yield lambda column: [
            table.frame for table in tables if column in table.frame.columns
        ]


def test_release_nodes_are_materialized_once(spark, data_dir, saved):
    graph_reload(spark, data_dir)
    assert len(saved("aa_sequence")) == 1


def test_only_set_pairs_that_produce_edges_are_materialized(spark, data_dir, saved):
    graph_reload(spark, data_dir)
    (set_pairs_df,) = saved("similarity")
    assert tuples(set_pairs_df, "similarity") == [(1 / 3,), (1.0,)]


def test_stored_edge_ids_are_scanned_once(spark, data_dir, monkeypatch, capsys):
    original_write = Commit._write

    def explain_and_write(commit, name, df, *args, **kwargs):
        df.explain("formatted")
        return original_write(commit, name, df, *args, **kwargs)

    monkeypatch.setattr(Commit, "_write", explain_and_write)
    graph_reload(spark, data_dir)
    assert capsys.readouterr().out.count("ReadSchema: struct<edge_id") == 1


def test_small_protein_sample_is_materialized_once(spark, monkeypatch, saved):
    monkeypatch.setattr(census, "SAMPLE_PROTEINS", 100)
    entries = [
        {"accession": f"P{n}", "interpro": f"HOT;{n * (n % 2)}"} for n in range(2000)
    ]
    estimates = compositions_of(
        create_table_df(spark, "protein_entries", entries)
    ).census
    assert (len(estimates.frequent_domains), len(estimates.common_sets)) == (1, 1)
    _, sample_df = saved("set_id")
    assert sample_df.count() < 300
    assert set(estimates.sampled_sets.inputFiles()) == set(sample_df.inputFiles())


def test_reload_merges_duplicate_and_incomplete_rows(spark, data_dir, store):
    assert tuples(graph_reload(spark, data_dir, output=store.root)) == [
        (None, "old", None, "kept", 0, 0),
        ("A", "1.1.1.1", 2, "created", 4, 0),
        ("ALONE", "old", None, "kept", 0, 0),
        ("ALONE", "old", None, "kept", 0, 0),
        ("B", "1.1.1.1", 3, "overwritten", 1, 2),
        ("C", "1.1.1.1", 2, "created", 0, 4),
    ]
    assert tuples(store.read(EDGES).filter("edge_id > 90"), "src", "dst") == [
        ("A", "C"),
        ("B", "C"),
    ]
    assert store.read(graph_upkeep.EDGE_OUTCOMES).count() == 3
    assert store.snapshot().notes == {
        "merge_nodes": {"nodes": 6, "created": 2, "overwritten": 1},
        "merge_edges": {"edges": 6, "created": 2, "matched": 1},
    }


@pytest.mark.parametrize(("entries", "size"), [(ENTRIES, 3), ([], 0)])
def test_release_loads_into_empty_graph(spark, tmp_path, store, entries, size):
    data_dir = write_tables(tmp_path / "data", protein_entries=entries)
    assert graph_reload(spark, data_dir, output=store.root).count() == size
    assert store.read(EDGES).filter("edge_id > 0").count() == size
    assert store.snapshot().notes["merge_edges"] == {
        "edges": size,
        "created": size,
        "matched": 0,
    }
