"""Tests for lookup queries with non-default parameters."""

import pytest

from protkin.operators.graph.lookups import text_search
from protkin.plans.catalog import QUERIES
from protkin.plans.graph_lookups import pair_similarity_lookup
from tests.support import assert_same_rows, create_table_df, collect_rows, tuples


@pytest.mark.parametrize(
    "name", ["outgoing_neighbors", "neighborhood_view", "indirect_paths"]
)
def test_protein_parameter_overrides_lookup_requests(spark, results, data_dirs, name):
    expected = [row for row in results(name, "odd") if row["protein_id"] == "P03"]
    assert expected
    assert_same_rows(
        collect_rows(QUERIES[name](spark, data_dirs["odd"], protein="P03")), expected
    )


def test_pair_lookup_returns_parallel_edges_in_requested_direction_only(
    spark, data_dirs
):
    edges_df = pair_similarity_lookup(spark, data_dirs["odd"], src="P01", dst="P00")
    assert tuples(edges_df, "src", "dst") == [("P01", "P00")] * 2


@pytest.mark.parametrize(
    ("text", "wanted"),
    [("(ec 1.", ["A"]), ("\u00c9LAN", ["B"]), ("elan", []), ("\\E", ["B"]), (".*", [])],
)
def test_text_search_is_literal_and_case_insensitive(spark, text, wanted):
    names = {"A": "Kinase (EC 1.1)", "B": "\u00e9lan\\e"}
    nodes = ({"protein_id": pid, "protein_names": name} for pid, name in names.items())
    matches_df = text_search(create_table_df(spark, "graph_nodes", nodes), text)
    assert tuples(matches_df, "protein_id") == list(zip(wanted))
