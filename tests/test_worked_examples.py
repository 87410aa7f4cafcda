"""Tests on small inputs with results computed by hand, independently of the reference SQL."""

import pytest

from protkin.operators.graph.annotating import annotate_from_pairs
from protkin.plans.catalog import QUERIES
from tests.support import at, tuples, write_tables

# Similarities: A-B 1, A-C and B-C 2/3, A-U and B-U 1/3, C-U 2/3, D-U 1/3, C-D 1/4.
PROTEINS = {
    "A": ("1;2", "1.1.1.1"),
    "B": ("1;2", "1.1.1.1"),
    "C": ("1;2;3", "1.1.2.9"),
    "D": ("3;4", "2.7.-.-"),
    "U": ("2;3", None),
    "Z": ("9", None),
}
FEED = {"C": ("7", "1.1.2.9"), "D": ("3;4;2", "2.7.-.-"), "N": ("9", "3.1.1.1")}
NODES = {
    "a": "1.1.1.1",
    "b": "2.7.1.1",
    "c": "2.7.1.1",
    "m": None,
    "n": None,
    "z": None,
}
EDGES = [
    ("a", "m", 0.5),
    ("m", "a", 0.25),
    ("m", "b", 0.5),
    ("m", "b", 0.1),
    ("c", "m", 0.25),
    ("m", "n", 0.75),
    ("a", "a", 1.0),
    ("n", "gone", 1.0),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    def build_entries(proteins):
        return [
            {"accession": n, "interpro": d, "ec_number": ec}
            for n, (d, ec) in proteins.items()
        ]

    return write_tables(
        tmp_path_factory.mktemp("worked"),
        protein_entries=build_entries(PROTEINS),
        entry_feed=[
            {"delivery_id": n, "published_at": at(0), **row}
            for n, row in enumerate(build_entries(FEED))
        ],
        graph_nodes=[
            {"protein_id": protein_id, "ec_number": label}
            for protein_id, label in NODES.items()
        ],
        graph_edges=[
            {"edge_id": n, "src": src, "dst": dst, "similarity": score}
            for n, (src, dst, score) in enumerate(EDGES)
        ],
        enzyme_records=[
            {
                "record_id": 1,
                "record_text": "ID   1.1.1.1\nDR   A, A_X; C, C_X; Z, Z_X;\n//\n",
            },
            {"record_id": 2, "record_text": "ID   2.2.2.2\nDR   D, D_X;\n//\n"},
        ],
    )


@pytest.fixture
def rows_of(spark, folder):
    def run_query(name, *columns, **options):
        return tuples(QUERIES[name](spark, folder, **options), *columns)

    return run_query


def test_annotation_changes(rows_of):
    assert rows_of("annotation_changes") == [
        ("N", None, "3.1.1.1", True),
        ("U", "1.1.2.9", "2.7.-.-", False),
        ("Z", None, "3.1.1.1", False),
    ]


def test_incremental_pair_changes(rows_of):
    assert rows_of("incremental_pair_changes") == [
        ("A", "C", "removed", 2 / 3, None),
        ("A", "D", "added", None, 1 / 4),
        ("B", "C", "removed", 2 / 3, None),
        ("B", "D", "added", None, 1 / 4),
        ("C", "D", "removed", 1 / 4, None),
        ("C", "U", "removed", 2 / 3, None),
        ("D", "U", "rescored", 1 / 3, 2 / 3),
        ("N", "Z", "added", None, 1),
    ]


def test_vote_parameter_search(rows_of):
    # A and B predict each other's label; C and D are mispredicted whenever they have voters.
    prediction_counts = {0.2: 4, 0.5: 3, 0.7: 2}
    assert rows_of("vote_parameter_search") == [
        (voters, threshold, count, 2, 2 / count, (voters, threshold) == (1, 0.7))
        for voters in (1, 3, 5)
        for threshold, count in prediction_counts.items()
    ]


def test_accuracy_by_ec_level(rows_of):
    assert rows_of("accuracy_by_ec_level", "band", "level", "tested", "correct") == [
        *(("equal", level, 2, 2) for level in (1, 2, 3, 4)),
        *(("low", level, 1, 0) for level in (1, 2)),
        *(("middle", level, 1, int(level <= 2)) for level in (1, 2, 3, 4)),
    ]


def test_clusters_against_enzyme_file(rows_of):
    assert rows_of("clusters_against_enzyme_file") == [
        (0.2, 2, 5, 4, 3, 3, 1, 1 / 3, 1 / 3),
        (0.5, 3, 4, 4, 1, 3, 1, 1, 1 / 3),
        (0.7, 5, 2, 4, 0, 3, 0, None, 0),
    ]


def test_annotation_confidence_model_pools_non_monotonic_bins(spark, tmp_path):
    # Pairs with similarity 1/4, 1/3, 1/2 and 1; only the second and last have matching labels.
    domain_sets = ["a;b", "a;c;d", "e;f", "e;g", "h", "h;i", "j", "j"]
    entries = [
        {"accession": str(n), "interpro": domains, "ec_number": label}
        for n, (domains, label) in enumerate(zip(domain_sets, "12334566"))
    ]
    data_dir = write_tables(tmp_path, protein_entries=entries)
    assert tuples(QUERIES["annotation_confidence_model"](spark, data_dir)) == [
        (1 / 4, 2, 0, 0),
        (1 / 3, 2, 2, 0.5),
        (1 / 2, 2, 0, 0.5),
        (1, 2, 2, 1),
    ]


def test_graph_audit(rows_of):
    assert dict(rows_of("graph_audit")) == {
        "nodes": 6,
        "nodes_without_edges": 1,
        "nodes_with_stale_domain_count": 0,
        "linked_proteins_without_node": 1,
        "edges": 8,
        "surplus_parallel_edges": 1,
        "self_loops": 1,
        "edges_to_smaller_id": 4,
        "edges_with_invalid_score": 0,
    }


def test_soft_label_spreading(rows_of):
    # m's edges to a, b, c and n have weights 0.5, 0.5, 0.25 and 0.75; n lags m by one iteration.
    assert rows_of("soft_label_spreading", steps=3) == [
        ("m", 1, (0.5 + 0.75 * 0.25) / 2),
        ("m", 2, (0.75 + 0.75 * 0.375) / 2),
        ("n", 1, 0.25),
        ("n", 2, 0.375),
    ]


def test_min_donor_similarity_is_inclusive_and_ties_break_by_smallest_id(
    rows_of, store
):
    rows = rows_of("annotate_stored_graph", output=store.root)
    assert [row for row in rows if row[3]] == [
        (0.1, "m", None, 3, "a", 0.5, "1.1.1.1", "1.1.1.1"),
        (0.5, "m", None, 2, "a", 0.5, "1.1.1.1", "1.1.1.1"),
    ]
    assert len(rows) == 12 and store.snapshot().notes["annotate_nodes"] == {
        "floors": [0.1, 0.5],
        "pairs": [4, 3],
        "labelled_links": [3, 2],
        "annotated": [1, 1],
    }


@pytest.mark.parametrize(
    ("voters", "floor", "donor"),
    [(2, None, "a"), (3, None, "b"), (3, 0.5, "a"), (1, 0.51, None)],
)
def test_donor_is_selected_by_neighbor_vote(spark, folder, voters, floor, donor):
    pairs_df, labels_df = (
        spark.read.parquet(f"{folder}/graph_{t}.parquet") for t in ("edges", "nodes")
    )
    annotated_df = annotate_from_pairs(pairs_df, labels_df, voters, floor)
    assert tuples(annotated_df.filter("protein_id = 'm'"), "donor_id") == [(donor,)]


@pytest.mark.parametrize(("floor", "label"), [(2 / 3, "1.1.2.9"), (0.67, None)])
def test_annotated_graph_build_accepts_donor_at_min_similarity(rows_of, floor, label):
    columns = ("b_protein_id", "final_ec_number_b")
    pairs = rows_of("annotated_graph_build", *columns, min_donor_similarity=floor)
    assert pairs[-4:] == [("U", label)] * 4
