"""Tests for iterative graph operators on graphs deeper and more complex than the stored ones."""

from collections import Counter
from itertools import combinations, pairwise, permutations
from random import Random
from statistics import pstdev

import pytest

from protkin.operators import skew
from protkin.operators.graph import (
    centrality,
    communities,
    components,
    contraction,
    iteration,
    motifs,
    pairs,
    paths,
)
from protkin.operators.graph.model import Graph
from tests import brute_force
from tests.support import create_table_df, graph_of, setting, read_table_rows, tuples


def random_arcs(num_nodes, num_arcs, seed):
    rng = Random(seed)
    return [
        tuple(f"N{n:03d}" for n in rng.choices(range(num_nodes), k=2))
        for _ in range(num_arcs)
    ]


RANDOM_GRAPH_ARCS = random_arcs(40, 62, seed=1)


@pytest.fixture
def salted(monkeypatch):
    """Lower the skew thresholds so that even keys with few rows are salted."""
    monkeypatch.setattr(skew, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(skew, "ESTIMATE_SHARE", 1.0)
    monkeypatch.setattr(skew, "ROWS_PER_CELL", 2)


def test_connected_components_merge_across_partitions_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(contraction, "EDGES_PER_CHUNK", 50)
    chain = pairwise(f"C{n:04d}" for n in range(1000))
    star = (("HUB", f"S{n}") for n in range(500))
    edges = [*chain, *star, *random_arcs(400, 250, seed=2), ("SELF", "SELF")]
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "20"),
    ):
        actual = tuples(
            contraction.find_connected_components(graph_of(spark, edges).edges)
        )
    expected = brute_force.connected_components(edges)
    assert [node for node, _ in actual] == sorted(expected)
    assert all(expected[node] == expected[component] for node, component in actual)
    assert len({component for _, component in actual}) == len(set(expected.values()))


@pytest.mark.parametrize(("seed", "steps_per_pass"), [(1, 5), (5, 5), (5, 1)])
def test_strongly_connected_components_match_brute_force(
    spark, monkeypatch, seed, steps_per_pass
):
    monkeypatch.setattr(iteration, "STEPS_PER_PASS", steps_per_pass)
    # Cycles chained in both ascending and descending ID order are resolved sequentially.
    two_cycles = [(f"{n}a", f"{n}b") for n in range(4)] + [
        (f"{n}b", f"{n}a") for n in range(4)
    ]
    arcs = [
        *random_arcs(40, 62, seed),
        *two_cycles,
        ("0b", "1a"),
        ("3a", "2b"),
        ("2a", "0b"),
    ]
    reachable = {
        node: brute_force.shortest_paths(arcs, node) for arc in arcs for node in arc
    }
    sccs = {
        src: [dst for dst in reachable[src] if src in reachable[dst]]
        for src in reachable
    }
    expected = sorted(
        (node, min(scc), len(scc)) for node, scc in sccs.items() if len(scc) > 1
    )
    assert (
        tuples(
            components.find_strongly_connected_components(graph_of(spark, arcs).edges)
        )
        == expected
    )


def test_acyclic_graph_has_no_closed_trails_or_reciprocal_pairs(spark):
    edges_df = graph_of(spark, [("a", "b"), ("c", "b"), ("a", "c"), ("d", "d")]).edges
    assert paths.find_closed_trails(edges_df).isEmpty()
    assert pairs.find_reciprocal_pairs(edges_df).isEmpty()


def test_long_cycle_is_returned_once_per_rotation(spark):
    cycle = [f"N{n * 5 % 12:02d}" for n in range(12)]
    trails_df = paths.find_closed_trails(
        graph_of(spark, pairwise([*cycle, cycle[0]])).edges
    )
    rotations = [(cycle[n], cycle[n:] + cycle[: n + 1]) for n in range(12)]
    assert tuples(trails_df, "protein_id", "proteins") == sorted(rotations)


@pytest.mark.parametrize("exceeded", [None, "SMALL_FRONTIER_ROWS", "SMALL_GRAPH_BYTES"])
def test_betweenness_matches_brute_force(spark, monkeypatch, exceeded):
    if exceeded:
        monkeypatch.setattr(iteration, exceeded, 30)
    scores_df = centrality.compute_betweenness(
        graph_of(spark, RANDOM_GRAPH_ARCS, "ALONE")
    )
    scores = dict(tuples(scores_df, "protein_id", "score"))
    expected = brute_force.betweenness_centrality(RANDOM_GRAPH_ARCS)
    assert scores.keys() == {"ALONE"}.union(*RANDOM_GRAPH_ARCS)
    assert scores == pytest.approx({node: expected[node] for node in scores})


def test_betweenness_aggregates_across_source_blocks_and_equivalent_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(centrality, "PAIRS_PER_BLOCK", 900)
    calls, original = [], centrality.shortest_paths
    monkeypatch.setattr(
        centrality, "shortest_paths", lambda *a: calls.append(1) or original(*a)
    )
    arcs = RANDOM_GRAPH_ARCS + [
        (f"T{n}", dst) for n in range(4) for dst in RANDOM_GRAPH_ARCS[0]
    ]
    scores = dict(
        tuples(
            centrality.compute_betweenness(graph_of(spark, arcs)), "protein_id", "score"
        )
    )
    expected = brute_force.betweenness_centrality(arcs)
    assert len(calls) > 1 and scores == pytest.approx(
        {node: expected[node] for node in scores}
    )


def test_betweenness_does_not_materialize_all_pairs_through_hub(spark):
    leaves = spark.range(200_000).selectExpr(
        "string(id) AS protein_id", "id % 2 = 0 AS inward"
    )
    edges = leaves.selectExpr(
        "if(inward, protein_id, 'H') src", "if(inward, 'H', protein_id) dst"
    )
    nodes = edges.selectExpr(
        "explode(array(src, dst)) protein_id", "'' entry_name"
    ).distinct()
    assert tuples(centrality.get_most_central_nodes(Graph(nodes, edges), 1)) == [
        (1, "H", "", 1e10)
    ]


def test_sampled_betweenness_standard_error_is_calibrated(spark):
    rng = Random(8)
    arcs = [(f"S{n}", f"M{m}") for n in range(900) for m in rng.sample(range(40), 3)]
    arcs += [(f"M{m}", f"T{t}") for m in range(40) for t in rng.sample(range(60), 5)]
    exact = brute_force.betweenness_centrality(arcs)
    estimator = centrality.sampled_betweenness
    rows = tuples(
        estimator(graph_of(spark, arcs), sources=200).filter("protein_id LIKE 'M%'")
    )
    z_scores = [(score - exact[node]) / std_error for node, _, score, std_error in rows]
    assert 0.6 < pstdev(z_scores, mu=0) < 1.5


@pytest.mark.usefixtures("salted")
def test_salting_hubs_preserves_reachability(spark):
    graph = graph_of(spark, RANDOM_GRAPH_ARCS)
    expected = sorted(
        (source, node, len(node_paths[0]) - 1)
        for source in set().union(*RANDOM_GRAPH_ARCS)
        for node, node_paths in brute_force.shortest_paths(
            RANDOM_GRAPH_ARCS, source
        ).items()
        if node != source
    )
    assert (
        tuples(
            paths.find_reachable_nodes(graph.edges, graph.nodes.select("protein_id"))
        )
        == expected
    )


def read_arcs(data_dir, above=-1):
    edges = read_table_rows(data_dir, "graph_edges")
    return [
        (e["src"], e["dst"])
        for e in edges
        if e["src"] != e["dst"] and e["similarity"] > above
    ]


def read_node_ids(data_dir):
    return sorted(
        node["protein_id"] for node in read_table_rows(data_dir, "graph_nodes")
    )


@pytest.mark.parametrize("data", ["given", "odd"])
def test_sampled_betweenness_approximates_exact_scores(results, data_dirs, data):
    ids = read_node_ids(data_dirs[data])
    exact = brute_force.betweenness_centrality(
        [a for a in read_arcs(data_dirs[data]) if set(a) <= set(ids)]
    )
    rows = results("sampled_betweenness", data)
    assert sorted(row["protein_id"] for row in rows) == ids
    assert all(row["score"] == 0 for row in rows if not exact[row["protein_id"]])
    assert sum(row["score"] for row in rows) == pytest.approx(exact.total(), rel=0.25)
    estimated_top_node = max(rows, key=lambda row: row["score"])["protein_id"]
    assert estimated_top_node in dict(exact.most_common(5))


@pytest.mark.parametrize("data", ["given", "odd"])
def test_dense_cores_match_reference_k_core_peeling(results, data_dirs, data):
    edges = {tuple(sorted(arc)) for arc in read_arcs(data_dirs[data], above=0.5)}
    while (
        min((degrees := Counter(node for edge in edges for node in edge)).values()) < 3
    ):
        edges = {edge for edge in edges if min(map(degrees.get, edge)) >= 3}
    component_ids = brute_force.connected_components(edges)
    actual = sorted(tuple(row.values()) for row in results("dense_cores", data))
    assert actual == sorted(
        (node, degree, component_ids[node]) for node, degree in degrees.items()
    )


def test_community_detection_separates_cliques_connected_by_hub_and_weak_edges(spark):
    cliques = [
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in zip("ABCD", (4, 5, 6, 9))
    ]
    edges = [(*pair, 0.8) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(member, "HUB", 0.6) for clique in cliques for member in clique[:3]]
    edges += [(left[-1], right[-1], 0.25) for left, right in pairwise(cliques)]
    actual = communities.detect_communities(
        graph_of(spark, [*edges, ("X1", "X2", 0.3)], "ALONE")
    )
    assert tuples(
        actual.filter("protein_id != 'HUB'"), "protein_id", "community_id"
    ) == sorted(
        (member, clique[0])
        for clique in [*cliques, ["X1", "X2"], ["ALONE"]]
        for member in clique
    )


def test_community_detection_runs_until_convergence(spark):
    # Edge weights decrease along the chain, so a label propagates only one node per iteration.
    chain = [f"N{n:02d}" for n in range(16)]
    edges = [(a, b, 0.6**n) for n, (a, b) in enumerate(pairwise(chain))]
    actual = communities.detect_communities(graph_of(spark, edges))
    assert tuples(actual) == [(node, "N00", 16) for node in chain]


@pytest.mark.parametrize("data", ["given", "odd"])
def test_communities_partition_nodes_with_mostly_internal_edges(
    results, data_dirs, data
):
    rows = results("similarity_communities", data)
    assert sorted(row["protein_id"] for row in rows) == read_node_ids(data_dirs[data])
    labels = {row["protein_id"]: row["community_id"] for row in rows}
    sizes = Counter(labels.values())
    assert all(row["community_size"] == sizes[row["community_id"]] for row in rows)
    assert max(sizes.values()) < len(rows) / 4
    arcs = read_arcs(data_dirs[data], above=0)
    internal_arcs = [
        (a, b) for a, b in arcs if a in labels and labels[a] == labels.get(b)
    ]
    assert len(internal_arcs) > 0.7 * len(arcs)
    assert brute_force.connected_components(internal_arcs).items() <= labels.items()


@pytest.mark.parametrize("broadcast_bytes", [motifs.MAX_BROADCAST_BYTES, 0])
def test_motifs_of_every_length_are_found_at_every_offset(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(motifs, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = Random(4)
    sequences = {
        f"P{n}": "".join(rng.choices("ACDé", k=n)) for n in (1, 7, 16, 33, 40_000)
    }
    suffixes = [
        sequence[start:] for sequence in sequences.values() for start in range(-30, 1)
    ]
    patterns = {suffix[:length] for suffix in suffixes for length in range(1, 31)}
    nodes = [
        {"protein_id": pid, "aa_sequence": sequence}
        for pid, sequence in sequences.items()
    ]
    matches_df = motifs.find_motifs(
        create_table_df(spark, "graph_nodes", nodes),
        spark.createDataFrame(zip(patterns), "motif string"),
    )
    assert tuples(matches_df) == sorted(
        (motif, pid, sequence.index(motif) + 1)
        for motif in patterns
        for pid, sequence in sequences.items()
        if motif in sequence
    )


def test_top_shared_domain_pairs_avoid_join_explosion_on_domain_shared_by_all_nodes(
    spark,
):
    nodes_df = spark.range(100_000).selectExpr(
        "format_string('P%06d', id) AS protein_id",
        "array('HOT', string(least(id, 99998))) domains",
    )
    assert tuples(pairs.find_top_shared_domain_pairs(nodes_df, 3)) == [
        (1, "P099998", "P099999", 2),
        (2, "P099999", "P099998", 2),
        (3, "P000000", "P000001", 1),
    ]


def test_top_shared_domain_pairs_scale_with_poor_initial_candidates(spark):
    # The first node with each frequent domain has no others, so initial pairs share only one.
    domains = "array('W' || id % 4, 'W' || (id + 1) % 4, string(id))"
    nodes_df = spark.range(200_000).selectExpr(
        "format_string('P%06d', id) AS protein_id",
        f"if(id < 4, array('W' || id), {domains}) domains",
    )
    assert tuples(pairs.find_top_shared_domain_pairs(nodes_df, 2)) == [
        (1, "P000004", "P000008", 2),
        (2, "P000004", "P000012", 2),
    ]


@pytest.mark.parametrize(("vocabulary", "count"), [(5, 1), (9, 4), (60, 25)])
def test_top_shared_domain_pairs_match_brute_force(spark, vocabulary, count):
    rng = Random(vocabulary)
    domains = {
        f"P{n}": [f"D{rng.randrange(vocabulary)}" for _ in range(rng.randint(0, 4))]
        for n in range(200)
    }
    ranked = sorted(
        (-sum(d in domains[b] for d in domains[a]), a, b)
        for a, b in permutations(domains, 2)
    )
    nodes = (
        {"protein_id": pid, "domains": domain_list}
        for pid, domain_list in domains.items()
    )
    assert tuples(
        pairs.find_top_shared_domain_pairs(
            create_table_df(spark, "graph_nodes", nodes), count
        )
    ) == [
        (rank, a, b, -neg_overlap)
        for rank, (neg_overlap, a, b) in enumerate(ranked[:count], 1)
    ]
