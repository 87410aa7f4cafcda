"""Tests that physical plans use predicate pushdown and column pruning and avoid cross joins."""

import pytest

from protkin import scratch
from protkin.operators.ranking import top_n_per_group
from protkin.plans.catalog import QUERIES
from tests.support import setting


@pytest.fixture
def plan_of(spark, data_dirs, capsys, monkeypatch):
    """Return a function that captures the plans of a query's intermediate tables and result."""
    write = scratch._write
    monkeypatch.setattr(
        scratch, "_write", lambda df: df.explain("formatted") or write(df)
    )

    def explain_query(name):
        QUERIES[name](spark, data_dirs["given"]).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("nodes_by_organism", "EqualTo(organism,Velmora tessalis)"),
        ("nodes_by_entry_name", "EqualTo(entry_name,QZR1_VELTE)"),
        ("nodes_by_motif", "StringContains(aa_sequence,WCHKMY)"),
        ("nodes_with_many_domains", "GreaterThan(num_domains,5)"),
        ("highly_connected_nodes", "GreaterThan(similarity,0.5)"),
        ("unannotated_proteins", "IsNull(ec_number)"),
        ("organism_first_page", "EqualTo(organism,Velmora tessalis)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "clean_domain_lists",
        "domain_frequencies",
        "domain_ec_rules",
        "pairs_with_label",
        "top_neighbors",
        "annotate_weighted_scores",
        "lsh_similar_pairs",
        "similar_length_pairs",
        "top_shared_domain_pairs",
        "neighborhood_view",
        "batch_attribute_lookup",
        "indirect_paths",
    ],
)
def test_large_inputs_avoid_sequences_broadcasts_cross_joins_and_python_udfs(
    spark, plan_of, name
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = plan_of(name)
    assert "Scan parquet" in plan
    for forbidden in ("aa_sequence", "Broadcast", "CartesianProduct", "EvalPython"):
        assert forbidden not in plan


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    df = spark.range(99).selectExpr("id", "id DIV 9 AS key")
    top_n_per_group(df, ["key"], ["id"], 2).explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]
