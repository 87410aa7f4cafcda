"""Tests for label propagation and the EC class model, which have no SQL reference queries."""

from collections import Counter
from statistics import mean

import pytest

from protkin.jobs import class_model
from protkin.plans.annotation import (
    annotate_consensus,
    annotate_weighted_scores,
    label_propagation,
)
from tests import brute_force
from tests.support import create_table_df, read_table_rows, tuples, write_tables


def make_entries(*rows):
    return [
        dict(zip(("accession", "interpro", "ec_number"), row, strict=False))
        for row in rows
    ]


@pytest.mark.parametrize("data", ["given", "odd"])
def test_propagation_matches_brute_force(results, data_dirs, data):
    labels = brute_force.get_labels(read_table_rows(data_dirs[data], "protein_entries"))
    propagated = brute_force.propagate(
        brute_force.export_pairs(data_dirs[data], 0.2), labels
    )
    actual = sorted(tuple(row.values()) for row in results("label_propagation", data))
    assert actual == sorted(
        (protein_id, *propagated.get(protein_id, (None, None))) for protein_id in labels
    )


def test_propagated_labels_each_vote_and_reach_end_of_chain(spark, tmp_path):
    entries = make_entries(
        ("A", "1;2", "z"),
        ("B1", "2;3"),
        ("B2", "2;3"),
        ("C", "3;4;x"),
        ("D", "4;5"),
        ("E", "5;6", "a"),
        ("F", "x;y"),
        ("G", "y;w"),
        ("ALONE", "9"),
    )
    actual_df = label_propagation(
        spark, write_tables(tmp_path, protein_entries=entries)
    )
    assert tuples(actual_df) == [
        ("A", "z", 0),
        ("ALONE", None, None),
        ("B1", "z", 1),
        ("B2", "z", 1),
        ("C", "z", 2),
        ("D", "a", 1),
        ("E", "a", 0),
        ("F", "z", 3),
        ("G", "z", 4),
    ]


def test_consensus_stops_at_ec_level_where_neighbours_disagree(spark, tmp_path):
    entries = make_entries(
        ("A", "1", "2.7.1.1"), ("B", "1", "2.7.11.1; 3.1.1.1"), ("NEW", "1;2")
    )
    actual_df = annotate_consensus(
        spark, write_tables(tmp_path, protein_entries=entries)
    )
    assert tuples(actual_df) == [("NEW", "2.7.-.-", 2, 2, 2)]


def test_equivalent_ec_labels_each_vote_once(spark, tmp_path):
    entries = make_entries(
        ("A", "1;2", "1.1.1.1"), ("B", "1;2", "1.1.1.1; 1.1.1.1"), ("NEW", "1")
    )
    actual_df = annotate_weighted_scores(
        spark, write_tables(tmp_path, protein_entries=entries)
    )
    assert tuples(actual_df) == [("NEW", "1.1.1.1", 2, 1.0, 1.0)]


def get_ec_class(label):
    return int(label[0]) if label and label[0] in "1234567" else None


def is_held_out(accession):
    return accession.endswith(class_model.HOLDOUT_SUFFIXES)


@pytest.mark.parametrize("data", ["given", "odd"])
def test_predicts_classes_for_holdout_and_unclassified_proteins(
    results, data_dirs, data
):
    entries = read_table_rows(data_dirs[data], "protein_entries")
    domain_sets = brute_force.get_domain_sets(entries)
    labels = brute_force.get_labels(entries)
    train_ids = {
        protein_id
        for protein_id in domain_sets
        if get_ec_class(labels[protein_id]) and not is_held_out(protein_id)
    }
    rows = results("ec_class_model", data)
    assert sorted((row["protein_id"], row["true_class"]) for row in rows) == sorted(
        (protein_id, get_ec_class(labels[protein_id]))
        for protein_id in domain_sets.keys() - train_ids
    )
    assert {row["predicted_class"] for row in rows} <= {
        get_ec_class(labels[protein_id]) for protein_id in train_ids
    }
    set_predictions = {
        (domain_sets[row["protein_id"]], row["predicted_class"]) for row in rows
    }
    assert len(set_predictions) == len(dict(set_predictions))


def test_class_model_beats_majority_class_baseline(results, data_dirs):
    labels = brute_force.get_labels(
        read_table_rows(data_dirs["given"], "protein_entries")
    )
    class_counts = Counter(
        get_ec_class(label)
        for protein_id, label in labels.items()
        if not is_held_out(protein_id)
    )
    majority_class = max(filter(None, class_counts), key=class_counts.get)
    holdout_rows = [
        row for row in results("ec_class_model", "given") if row["true_class"]
    ]
    accuracy = mean(row["predicted_class"] == row["true_class"] for row in holdout_rows)
    assert len(holdout_rows) >= 100
    assert (
        accuracy
        >= mean(row["true_class"] == majority_class for row in holdout_rows) + 0.1
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, results, data_dirs, store):
    relabelled = [
        entry | {"ec_number": "7.7.7.7"} if is_held_out(entry["accession"]) else entry
        for entry in read_table_rows(data_dirs["given"], "protein_entries")
    ]
    report = class_model.train_and_predict(
        create_table_df(spark, "protein_entries", relabelled), store
    )
    predictions = tuples(
        store.read(class_model.PREDICTIONS), "protein_id", "predicted_class"
    )
    assert predictions == sorted(
        (row["protein_id"], row["predicted_class"])
        for row in results("ec_class_model", "given")
    )
    expected_accuracy = mean(
        predicted_class == 7
        for protein_id, predicted_class in predictions
        if is_held_out(protein_id)
    )
    assert (
        report["accuracy"]
        == report["accuracy_in_class_7"]
        == pytest.approx(expected_accuracy)
    )


def test_predictions_are_null_without_training_data(spark, store):
    entries = make_entries(("P0", "A", "1.1.1.1"), ("P2", "A"))
    class_model.train_and_predict(
        create_table_df(spark, "protein_entries", entries), store
    )
    assert tuples(store.read(class_model.PREDICTIONS)) == [
        ("P0", 1, None),
        ("P2", None, None),
    ]
