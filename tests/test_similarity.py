"""Tests that exact search matches a brute-force comparison under every execution strategy."""

from collections import defaultdict
from random import Random

import pytest

from protkin.functions.domains import domain_list, minhash_domain
from protkin.operators import census, listing, neighbors, similarity, skew
from protkin.operators.annotation import (
    new_annotations,
    propagate_labels,
    weighted_scores,
)
from protkin.operators.changes import annotation_changes, protein_versions
from protkin.operators.evaluation import stage_counts
from protkin.operators.graph.components import find_similarity_clusters
from protkin.operators.minhash import BandingConfig
from protkin.operators.proteins import compositions_of
from protkin.operators.similarity import Threshold
from tests import brute_force
from tests.support import at, create_table_df, tuples


def make_zipf_entries(count):
    """Generate synthetic proteins with Zipf-distributed domains and some identical domain sets."""
    rng = Random(3)
    weights = [1 / rank for rank in range(1, 301)]
    domain_lists = [
        rng.choices(range(300), weights, k=rng.randint(1, 10)) for _ in range(count)
    ]
    domain_lists += [[0, 7]] * 40 + [[]] * 15
    rng.shuffle(domain_lists)
    return [
        {
            "accession": f"P{index}",
            "interpro": "".join(f"D{domain};" for domain in domains),
            "ec_number": None if index % 9 else f"{index % 4}.1.1.1",
        }
        for index, domains in enumerate(domain_lists)
    ]


ENTRIES = make_zipf_entries(250)
ALL_PAIRS = brute_force.similar_pairs(ENTRIES)


@pytest.fixture(
    params=["plain", "many frequent domains", "salted", "poor census", "in a table"]
)
def compositions(request, spark, monkeypatch):
    if request.param != "plain":
        monkeypatch.setattr(census, "LEAST_FREQUENCY", 10)
    if request.param == "salted":
        monkeypatch.setattr(similarity, "CROWDED_DOMAIN_SETS", 10)
        monkeypatch.setattr(skew, "ROWS_PER_CELL", 25)
    elif request.param == "poor census":
        monkeypatch.setattr(census, "SAMPLE_PROTEINS", 100)
    elif request.param == "in a table":
        monkeypatch.setattr(listing, "MAX_LITERALS", 0)
    return compositions_of(create_table_df(spark, "protein_entries", ENTRIES))


@pytest.mark.parametrize(
    "threshold", [Threshold(0), Threshold(0.2), Threshold(0.5, inclusive=True)], ids=str
)
def test_no_missing_or_duplicate_pairs(compositions, threshold):
    expected = sorted(
        (*pair, score)
        for pair, score in ALL_PAIRS.items()
        if score > threshold.value or (threshold.inclusive and score == threshold.value)
    )
    assert (
        tuples(neighbors.all_pairs(neighbors.find_neighbors(compositions, threshold)))
        == expected
    )


def test_nearest_neighbors_are_ranked_by_similarity_then_id(compositions):
    similar_pairs = {pair: score for pair, score in ALL_PAIRS.items() if score > 0.2}
    expected = sorted(
        (protein_id, rank, *neighbor)
        for protein_id, ranked in brute_force.rank_neighbors(similar_pairs).items()
        for rank, neighbor in enumerate(ranked[:3], 1)
    )
    actual_df = neighbors.top_neighbors(
        neighbors.find_neighbors(compositions, Threshold(0.2)), 3
    )
    assert tuples(actual_df.drop("neighbor_ec_number")) == expected


def test_minhash_finds_exactly_the_similar_pairs_sharing_a_minhash_domain(
    spark, compositions
):
    minhash_cols = (
        minhash_domain(domain_list("interpro"), n).alias(str(n)) for n in range(3)
    )
    entries_df = create_table_df(spark, "protein_entries", ENTRIES)
    signatures = {
        protein_id: set(domains)
        for protein_id, *domains in tuples(
            entries_df.select("accession", *minhash_cols)
        )
    }
    expected = {
        (a, b): s
        for (a, b), s in ALL_PAIRS.items()
        if s > 0.2 and signatures[a] & signatures[b]
    }
    matches = neighbors.find_neighbors(
        compositions, Threshold(0.2), BandingConfig(bands=3)
    )
    assert tuples(neighbors.all_pairs(matches)) == sorted(
        (*pair, s) for pair, s in expected.items()
    )
    nearest = sorted(
        (protein_id, *ranked[0])
        for protein_id, ranked in brute_force.rank_neighbors(expected).items()
    )
    columns = ("protein_id", "neighbor_id", "similarity")
    assert tuples(neighbors.top_neighbors(matches, 1), *columns) == nearest


@pytest.mark.parametrize("compositions", ["salted", "in a table"], indirect=True)
def test_aggregates_over_set_groups_match_brute_force(compositions):
    pairs = {pair: score for pair, score in ALL_PAIRS.items() if score > 0.3}
    ranked_neighbors, labels = brute_force.rank_neighbors(
        pairs
    ), brute_force.get_labels(ENTRIES)
    matches = neighbors.find_neighbors(compositions, Threshold(0.3))

    def get_label_scores(protein_id):
        scores = defaultdict(list)
        for neighbor_id, score in ranked_neighbors[protein_id]:
            if labels[neighbor_id] and not labels[protein_id]:
                scores[labels[neighbor_id]].append(score)
        return scores.items()

    assert tuples(weighted_scores(matches).drop("relevance")) == sorted(
        (protein_id, label, len(scores), pytest.approx(sum(scores)))
        for protein_id in ranked_neighbors
        for label, scores in get_label_scores(protein_id)
    )
    clusters = tuples(
        find_similarity_clusters(matches)
        .filter("cluster_size > 1")
        .drop("cluster_size")
    )
    assert dict(clusters) == brute_force.connected_components(pairs)
    while candidates := {
        protein_id: get_label_scores(protein_id)
        for protein_id in ranked_neighbors
        if get_label_scores(protein_id)
    }:
        labels |= {
            protein_id: min((-len(s), -max(s), label) for label, s in votes)[2]
            for protein_id, votes in candidates.items()
        }
    assert dict(tuples(propagate_labels(matches).drop("round_no"))) == labels


def test_no_pair_exceeds_threshold_of_one(spark):
    compositions = compositions_of(create_table_df(spark, "protein_entries", ENTRIES))
    matches = neighbors.find_neighbors(compositions, Threshold(1))
    assert neighbors.find_strongest_pairs(matches, 1).isEmpty()


@pytest.mark.parametrize("arguments", [(-0.1,), (1.1,), (0, True), (float("nan"),)])
def test_invalid_thresholds_are_rejected(arguments):
    with pytest.raises(ValueError, match="threshold"):
        Threshold(*arguments)


def generate_entries_df(spark, count, interpro_expr):
    return spark.range(count).selectExpr(
        "format_string('P%06d', id) AS accession",
        "if(id % 2 = 0, '1.1.1.1', NULL) AS ec_number",
        f"{interpro_expr} AS interpro",
    )


def test_counts_large_composition_pairs_without_materializing_them(spark):
    entries_df = generate_entries_df(
        spark, 300_000, "if(id < 100000, 'A;B', string(id))"
    )
    counts = dict(tuples(stage_counts(entries_df, Threshold(0.2))))
    assert (counts["pairs"], counts["isolated"]) == (100_000 * 99_999 // 2, 200_000)


def test_annotation_scales_linearly_when_one_domain_makes_all_sets_similar(spark):
    entries_df = generate_entries_df(spark, 200_000, "'HOT;' || id")
    matches = neighbors.find_neighbors(compositions_of(entries_df), Threshold(0.2))
    donor_counts_df = new_annotations(matches).groupBy("donor_id", "similarity").count()
    assert tuples(donor_counts_df) == [("P000000", 1 / 3, 100_000)]


@pytest.fixture(scope="module")
def all_alike(spark):
    """Return proteins with a pairwise similarity of 0.6, giving about 20 billion pairs."""
    return generate_entries_df(spark, 200_000, "'H1;H2;H3;' || id")


@pytest.fixture(scope="module")
def all_neighbors(all_alike):
    return neighbors.find_neighbors(compositions_of(all_alike), Threshold(0.2))


def counted(df, *columns):
    return tuples(
        df.selectExpr(*columns).groupBy(*df.selectExpr(*columns).columns).count()
    )


def test_counts_clique_pairs_without_materializing_them(all_alike):
    counts = dict(tuples(stage_counts(all_alike, Threshold(0.2))))
    assert (counts["pairs"], counts["labelled_links"]) == (100_000 * 199_999,) * 2


def test_clusters_clique_without_materializing_pairs(all_neighbors):
    actual = counted(
        find_similarity_clusters(all_neighbors), "cluster_id", "cluster_size"
    )
    assert actual == [("P000000", 200_000, 200_000)]


def test_aggregates_clique_votes_without_materializing_pairs(all_neighbors):
    scores = counted(
        weighted_scores(all_neighbors), "votes", "round(weight, 6) AS weight"
    )
    assert scores == [(100_000, 60_000, 100_000)]
    assert counted(propagate_labels(all_neighbors), "round_no") == [
        (0, 100_000),
        (1, 100_000),
    ]


def test_minhash_annotates_clique_without_materializing_pairs(all_neighbors):
    banding = BandingConfig.for_threshold(0.2)
    matches = neighbors.find_neighbors(
        all_neighbors.compositions, Threshold(0.2), banding
    )
    assert counted(new_annotations(matches), "similarity") == [(0.6, 100_000)]


def test_new_top_ranked_donor_in_clique_changes_every_inferred_label(spark, all_alike):
    new_entry = {"accession": "A", "ec_number": "2.2.2.2", "interpro": "H1;H2;H3;X"}
    feed_df = create_table_df(
        spark, "entry_feed", [{"delivery_id": 1, "published_at": at(0), **new_entry}]
    )
    versions = neighbors.find_neighbors(
        protein_versions(all_alike, feed_df), Threshold(0.2)
    )
    assert counted(annotation_changes(versions), "new_ec_number") == [
        ("2.2.2.2", 100_001)
    ]


def test_filtering_scales_to_tens_of_thousands_of_frequent_domains(spark, monkeypatch):
    # Each of 24,000 domains occurs in 20 sets; only sets with the same `id DIV 2` share two.
    monkeypatch.setattr(census, "SAMPLE_PROTEINS", 10**6)
    monkeypatch.setattr(census, "LEAST_FREQUENCY", 10)
    pair_id = "id DIV 2"
    interpro_expr = f"concat('A', {pair_id} % 12000, ';B', ({pair_id} + {pair_id} DIV 12000) % 12000, ';', id)"
    compositions = compositions_of(generate_entries_df(spark, 240_000, interpro_expr))
    assert len(compositions.census.frequent_domains) > 23_000
    matches = neighbors.find_neighbors(compositions, Threshold(0.4))
    assert counted(neighbors.all_pairs(matches), "similarity") == [(0.5, 120_000)]


def test_frequent_domain_in_dissimilar_sets_yields_no_pairs(spark):
    entries_df = generate_entries_df(spark, 200_000, "'HOT;A' || id || ';B' || id")
    matches = neighbors.find_neighbors(compositions_of(entries_df), Threshold(0.2))
    assert neighbors.all_pairs(matches).isEmpty()
