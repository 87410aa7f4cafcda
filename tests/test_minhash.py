"""Tests for MinHash LSH search, which may miss pairs but returns only exactly scored matches."""

import math
from functools import partial
from itertools import combinations
from random import Random
from statistics import mean

import pytest

from protkin.concurrency import run_concurrently
from protkin.operators import neighbors
from protkin.operators.annotation import new_annotations
from protkin.operators.compositions import aggregate_domain_sets
from protkin.operators.minhash import BandingConfig
from protkin.operators.proteins import compositions_of
from protkin.operators.similarity import Threshold
from protkin.plans.annotation import approx_nearest_annotation
from protkin.plans.evaluation import lsh_comparisons_saved, lsh_recall_report
from protkin.plans.similarity import lsh_similar_pairs
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_table_df,
    setting,
    collect_rows,
    read_table_rows,
    write_tables,
)


@pytest.fixture(params=["given", "odd"])
def data(request):
    return request.param


@pytest.fixture
def entries(data_dirs, data):
    return read_table_rows(data_dirs[data], "protein_entries")


def test_lsh_finds_most_similar_pairs_and_all_identical_pairs(results, data_dirs, data):
    true_pairs = brute_force.export_pairs(data_dirs[data], 0.5)
    rows = results("lsh_similar_pairs", data)
    found_pairs = {
        (row["protein1"], row["protein2"]): row["similarity"] for row in rows
    }
    assert len(found_pairs) == len(rows) >= 0.9 * len(true_pairs)
    assert found_pairs.items() <= true_pairs.items()
    assert all(pair in found_pairs for pair, score in true_pairs.items() if score == 1)


def test_pairs_are_independent_of_row_order_and_partitioning(
    spark, results, data_dirs, tmp_path
):
    reversed_entries = read_table_rows(data_dirs["given"], "protein_entries")[::-1]
    data_dir = write_tables(tmp_path, protein_entries=reversed_entries)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = collect_rows(lsh_similar_pairs(spark, data_dir))
    assert_same_rows(actual, results("lsh_similar_pairs", "given"))


def test_recall_report_counts_true_pairs_exactly(results, data_dirs, data):
    scores = brute_force.export_pairs(data_dirs[data], 0.2).values()
    report = {row["band"]: row for row in results("lsh_recall_report", data)}
    assert {band: row["true_pairs"] for band, row in report.items()} == {
        "low": sum(score <= 0.5 for score in scores),
        "middle": sum(0.5 < score < 0.7 for score in scores),
        "high": sum(0.7 <= score < 1 for score in scores),
        "equal": sum(score == 1 for score in scores),
    }
    for band, min_recall in {
        "low": 0.6,
        "middle": 0.85,
        "high": 0.85,
        "equal": 1,
    }.items():
        row = report[band]
        assert row["false_pairs"] == 0
        assert min_recall * row["true_pairs"] <= row["found_pairs"] <= row["true_pairs"]


def test_candidate_count_is_bounded_by_found_pairs_and_overlapping_pairs(
    results, data_dirs, data, entries
):
    (row,) = results("lsh_comparisons_saved", data)
    assert row["proteins"] == len(brute_force.get_domain_sets(entries))
    assert row["all_pairs"] == math.comb(row["proteins"], 2)
    assert row["true_pairs"] == len(brute_force.export_pairs(data_dirs[data], 0.5))
    assert 0.9 * row["true_pairs"] <= row["found_pairs"] <= row["true_pairs"]
    num_overlapping_pairs = len(brute_force.export_pairs(data_dirs[data], 0))
    assert row["found_pairs"] <= row["candidate_pairs"] <= num_overlapping_pairs
    assert row["saved_share"] == 1 - row["candidate_pairs"] / row["all_pairs"]


def test_approximate_donors_are_valid_and_mostly_optimal(
    results, data_dirs, data, entries
):
    labels = brute_force.get_labels(entries)
    ranked_neighbors = brute_force.rank_neighbors(
        brute_force.export_pairs(data_dirs[data], 0.2)
    )
    donors = {
        pid: {
            donor_id: score
            for donor_id, score in candidates
            if labels[donor_id] is not None
        }
        for pid, candidates in ranked_neighbors.items()
        if labels[pid] is None
    }
    best_scores = {
        pid: max(scores.values()) for pid, scores in donors.items() if scores
    }
    rows = results("approx_nearest_annotation", data)
    for row in rows:
        assert donors[row["protein_id"]][row["donor_id"]] == row["similarity"]
        assert labels[row["donor_id"]] == row["annotation"]
    actual_scores = {row["protein_id"]: row["similarity"] for row in rows}
    assert len(actual_scores) == len(rows)
    assert all(
        actual_scores[pid] == 1 for pid, score in best_scores.items() if score == 1
    )
    assert len(actual_scores.items() & best_scores.items()) >= 0.85 * len(best_scores)


def make_protein_pairs(num_pairs, num_unshared):
    """Generate protein pairs that share four of 60 frequent domains and one pair-specific domain."""
    rng = Random(7)
    shared = [
        ";".join(f"W{d}" for d in rng.sample(range(60), 4)) for _ in range(num_pairs)
    ]
    return [
        {
            "accession": f"{side}{n}",
            "ec_number": label,
            "interpro": ";".join(
                [shared[n], f"S{n}", *(f"{side}{n}-{k}" for k in range(num_unshared))]
            ),
        }
        for n in range(num_pairs)
        for side, label in (("A", "1.1.1.1"), ("B", None))
    ]


def test_adding_proteins_preserves_existing_pairs_and_recall(spark, tmp_path):
    def check_high_similarity(count):
        data_dir = write_tables(
            tmp_path / f"close{count}", protein_entries=make_protein_pairs(count, 2)
        )
        rows = collect_rows(lsh_similar_pairs(spark, data_dir))
        assert (
            lsh_comparisons_saved(spark, data_dir).first().found_pairs
            == len(rows)
            >= 0.9 * count
        )
        return rows

    def check_low_similarity(count):
        data_dir = write_tables(
            tmp_path / f"far{count}", protein_entries=make_protein_pairs(count, 8)
        )
        assert (
            lsh_recall_report(spark, data_dir).filter("band = 'low'").first().recall
            >= 0.6
        )
        assert approx_nearest_annotation(spark, data_dir).count() >= 0.85 * count

    checks = (
        partial(fn, n)
        for fn in (check_high_similarity, check_low_similarity)
        for n in (500, 5000)
    )
    small_result, large_result, *_ = run_concurrently(spark, *checks)
    assert_same_rows(
        small_result, [row for row in large_result if int(row["protein1"][1:]) < 500]
    )


def test_identical_sets_match_with_one_band_even_if_all_domains_are_frequent(spark):
    paired_entries = [
        {"accession": f"{label}{n}", "ec_number": label, "interpro": interpro}
        for n, interpro in enumerate(["HOT", *(f"HOT;A{n};B{n}" for n in range(599))])
        for label in ("1.1.1.1", None)
    ]
    compositions = compositions_of(
        create_table_df(spark, "protein_entries", paired_entries)
    )
    matches = neighbors.find_neighbors(
        compositions, Threshold(0.5), BandingConfig(bands=1)
    )
    assert new_annotations(matches).count() == 600


def test_frequent_domains_do_not_cause_all_pairs_comparison_within_buckets(spark):
    # Any two sets share at most one of their three domains, and each domain occurs in 300 sets.
    interpro = "concat('A', id % 300, ';B', id DIV 300, ';C', (id + id DIV 300) % 300) AS interpro"
    entries_df = spark.range(90_000).selectExpr(
        "string(id) accession", "'' AS ec_number", interpro
    )
    compositions = compositions_of(entries_df)
    search = neighbors.find_neighbors(
        compositions, Threshold(0.5), BandingConfig()
    ).search
    assert (
        search.candidates(aggregate_domain_sets(compositions.members))
        .filter("a != b")
        .count()
        < 90_000
    )


def test_two_row_bands_meet_target_recall(spark, data_dirs):
    entries_df = spark.read.parquet(f"{data_dirs['given']}/protein_entries.parquet")
    banding = BandingConfig.for_threshold(0.5, recall=0.95, rows=2)
    assert banding == BandingConfig(bands=11, rows=2)
    matches = neighbors.find_neighbors(
        compositions_of(entries_df), Threshold(0.5), banding
    )
    num_true_pairs = len(brute_force.export_pairs(data_dirs["given"], 0.5))
    assert (
        0.95 * num_true_pairs <= neighbors.all_pairs(matches).count() <= num_true_pairs
    )


def test_signatures_estimate_similarity(results, data_dirs, data, entries):
    sets = brute_force.get_domain_sets(entries)
    rows = results("minhash_signatures", data)
    signatures = {row["protein_id"]: row["signature"] for row in rows}
    assert sorted(
        (row["protein_id"], row["set_size"], len(row["signature"])) for row in rows
    ) == [(accession, len(sets[accession]), 5) for accession in sorted(sets)]

    def estimate_jaccard(a, b):
        return (
            sum(x == y for x, y in zip(signatures[a], signatures[b], strict=True)) / 5
        )

    pairs = brute_force.export_pairs(data_dirs[data], 0.2)
    assert mean(estimate_jaccard(*p) for p in pairs) == pytest.approx(
        mean(pairs.values()), abs=0.1
    )
    for a, b in combinations(sorted(sets)[:400], 2):
        if sets[a].isdisjoint(sets[b]):
            assert estimate_jaccard(a, b) == 0
        elif sets[a] >= sets[b]:
            assert all(
                x <= y for x, y in zip(signatures[a], signatures[b], strict=True)
            )


def test_hashed_vector_indices_are_sorted_with_few_collisions(results, data, entries):
    sets = brute_force.get_domain_sets(entries)
    rows = results("hashed_domain_vectors", data)
    assert sorted(row["protein_id"] for row in rows) == sorted(sets)
    indices_by_set = {}
    for row in rows:
        indices = row["positions"]
        assert (
            indices == sorted(set(indices)) and 0 <= indices[0] <= indices[-1] < 10**6
        )
        assert indices_by_set.setdefault(sets[row["protein_id"]], indices) == indices
        assert len(indices) <= row["set_size"] == len(sets[row["protein_id"]])
    assert mean(len(row["positions"]) == row["set_size"] for row in rows) >= 0.99
    assert len(set().union(*indices_by_set.values())) >= 0.99 * len(
        set().union(*indices_by_set)
    )
