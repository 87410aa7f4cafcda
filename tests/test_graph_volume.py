"""Tests that shuffle volume for building and listing a graph is linear in its nodes and edges."""

import re
from itertools import combinations

import pytest

from protkin.operators import listing
from protkin.operators.graph import building
from protkin.operators.graph.model import with_degrees
from protkin.operators.neighbors import PROTEIN_COUNT_EXPR, find_neighbors
from protkin.operators.proteins import compositions_of
from protkin.operators.similarity import Threshold
from protkin.schemas import NODES
from tests.support import (
    assert_same_rows,
    create_table_df,
    graph_of,
    setting,
    collect_rows,
)

BYTES_PER_UNIT = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20}


@pytest.fixture
def shuffles_of(spark, capsys):
    """Return a function that measures (bytes, rows) per shuffle with auto-broadcast disabled."""

    def measure_shuffles(df):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            df.collect()
        df.explain("formatted")
        stats_pattern = r"sizeInBytes=([\d.]+) (\w+), rowCount=([^)]+)\)\n\W+Exchange"
        matches = re.findall(stats_pattern, capsys.readouterr().out)
        return [
            (float(size) * BYTES_PER_UNIT[unit], float(rows))
            for size, unit, rows in matches
        ]

    return measure_shuffles


def graph_with_degrees(spark, nodes, edges):
    edges_df = graph_of(spark, edges).edges
    nodes_df = with_degrees(create_table_df(spark, NODES, nodes), edges_df)
    return (
        spark.createDataFrame(nodes_df.withColumnRenamed("edges", "degree").toArrow()),
        edges_df,
    )


def family(prefix, size):
    return [f"{prefix}{index:03d}" for index in range(size)]


def test_sequences_are_shuffled_per_node_and_not_per_edge(spark, shuffles_of):
    # The sequences are synthetic test data.
    ids, sequence_length = family("P", 60), 10_000
    nodes = [{"protein_id": pid, "aa_sequence": "M" * sequence_length} for pid in ids]
    pairs_df = building.denormalize_edges(
        *graph_with_degrees(spark, nodes, combinations(ids, 2))
    )
    shuffle_bytes = sum(size for size, _ in shuffles_of(pairs_df))
    assert len(ids) * sequence_length < shuffle_bytes < 3 * len(ids) * sequence_length


@pytest.mark.parametrize("literals", [listing.MAX_LITERALS, 0])
def test_tiling_large_cliques_and_hubs_preserves_edges(spark, monkeypatch, literals):
    monkeypatch.setattr(building, "TILE_SIDE", 4)
    monkeypatch.setattr(listing, "MAX_LITERALS", literals)
    clique, leaves = family("C", 40), family("L", 200)
    arcs = [
        *combinations(clique, 2),
        *(("A", n) for n in leaves),
        *((n, "Z") for n in leaves),
    ]
    arcs += [
        ("A", "A"),
        ("Z", "A"),
        ("Z", "A"),
        ("A", "UNKNOWN"),
        ("UNKNOWN", "Z"),
        ("A", "TWICE"),
    ]
    edges = [(*arc, 1 / index) for index, arc in enumerate(arcs, 1)]
    labels = [
        (pid, str(n))
        for n, pid in enumerate([*clique, *leaves, "A", "Z", "TWICE", "TWICE"])
    ]
    nodes = [{"protein_id": pid, "ec_number": label} for pid, label in labels]
    graph = graph_with_degrees(spark, nodes, edges)
    expected = [
        {
            "a_protein_id": src,
            "b_protein_id": dst,
            "jaccard_similarity": score,
            "final_ec_number_a": label_a,
            "final_ec_number_b": label_b,
        }
        for src, dst, score in edges
        for label_a in (label for pid, label in labels if pid == src)
        for label_b in (label for pid, label in labels if pid == dst)
    ]
    assert_same_rows(
        collect_rows(building.denormalize_edges(*graph).select(*expected[0])), expected
    )
    tiles = collect_rows(building._tile_edges(*graph))
    assert (
        max(sum(len(group["links"]) for group in tile["fans"]) for tile in tiles)
        <= 4 * 4**2
    )


def test_sets_and_postings_of_rare_domains_are_shuffled_once(spark, shuffles_of):
    entries = [
        {"accession": f"P{n}", "interpro": f"A{n};B{n // 2};C{n // 2}"}
        for n in range(60)
    ]
    num_sets = 60
    num_postings = 3 * 60
    num_matches = 2 * 30
    compositions = compositions_of(create_table_df(spark, "protein_entries", entries))
    pairs_df = find_neighbors(compositions, Threshold(0.2)).set_pairs(
        PROTEIN_COUNT_EXPR
    )
    assert (
        sum(rows for _, rows in shuffles_of(pairs_df))
        == num_sets + num_postings + num_matches
    )


def test_tables_default_to_zstd_unless_session_sets_codec(spark, store):
    with store.commit() as commit:
        commit.replace("default", spark.range(9))
    assert all(
        path.endswith(".zstd.parquet") for path in store.read("default").inputFiles()
    )
    store.spark = spark.newSession()
    store.spark.conf.set("spark.sql.parquet.compression.codec", "snappy")
    with store.commit() as commit:
        commit.replace("named", store.spark.range(9))
    assert all(
        path.endswith(".snappy.parquet") for path in store.read("named").inputFiles()
    )
