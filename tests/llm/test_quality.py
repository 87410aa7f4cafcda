"""Tests for rule-based quality metrics and isolation forest filtering of low-quality text."""

import re
from collections import Counter
from random import Random

import numpy as np

from protkin.llm.isolation_forest import IsolationForest
from protkin.llm.quality import assess_quality, filter_quality_documents
from protkin.llm.queries import quality_verdicts
from protkin.llm.tables import read_corpus_table
from tests.llm.corpora import collect_by_doc_id, create_documents_df, prose
from tests.support import tuples


def compute_expected_metrics(text):
    words, lines = re.findall(r"[^ \t-\r]+", text), text.split("\n")
    lines = [line for line in lines if re.search(r"[^ \t-\r]", line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_words = len(
        {n + k for n, gram in enumerate(trigrams) if counts[gram] > 1 for k in range(3)}
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:n] for n, line in enumerate(lines)),
        repeated_words,
        len(words) < 50 or 100 * repeated_words > 50 * len(words),
    )


def test_metrics_match_reference_implementation(spark, corpus, documents):
    rows = tuples(quality_verdicts(spark, corpus))
    expected = [
        (row["doc_id"], *compute_expected_metrics(row["text"] or ""))
        for row in documents
    ]
    assert Counter(row[:7] for row in rows) == Counter(expected)
    assert all(
        not (failed and kept) and 0 <= score <= 1 for *_, failed, kept, score in rows
    )


def test_predictions_match_holdout_labels(spark, corpora):
    docs, labels = (
        read_corpus_table(spark, corpora["given"], t) for t in ("documents", "labels")
    )
    verdicts = assess_quality(docs, labels.filter("doc_id % 2 = 0")).filter(
        "NOT base_failed"
    )
    holdout_df = verdicts.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    counts = Counter(tuples(holdout_df, "quality", "kept"))
    assert (
        counts[1, True] > 100 * counts[1, False]
        and counts[0, False] > 10 * counts[0, True]
    )


def test_learns_to_filter_low_quality_text_missed_by_rules(spark):
    # Synthetic low-quality text: all uppercase, or with most spaces removed.
    rng = Random(3)
    transforms = [str] * 8 + [str.upper, lambda text: re.sub(" (?=[krtm])", "", text)]
    texts = [transforms[n % 10](prose(rng, rng.randint(150, 400))) for n in range(300)]
    docs = create_documents_df(spark, texts).selectExpr(
        "*", "'mine' AS kept", "0 AS row", "1 AS label"
    )
    labels = spark.range(150).selectExpr("id AS doc_id", "int(id % 10 < 8) AS quality")
    filtered_df = filter_quality_documents(docs, labels)
    assert tuples(filtered_df, "doc_id", "kept") == [
        (n, "mine") for n in range(300) if n % 10 < 8
    ]


def test_keeps_clean_text_without_labels_or_enough_documents(spark):
    rng = Random(4)
    empty_labels = spark.range(0).selectExpr("id AS doc_id", "id AS quality")
    for count in (3, 60):
        texts = [None, "word " * 49, *(prose(rng, 50 + 5 * n) for n in range(count))]
        verdicts = assess_quality(create_documents_df(spark, texts), empty_labels)
        assert collect_by_doc_id(verdicts, "kept") == [False, False, *[True] * count]


def test_anomaly_scores_increase_with_distance_even_on_constant_feature():
    points = np.column_stack([np.random.default_rng(0).normal(size=500), np.zeros(500)])
    forest = IsolationForest(
        points, np.array([-9, 0]), np.array([9, 1]), np.array([0.5, 0.5])
    )
    centre, tail, outlier, off_axis = forest.scores(
        np.array([[0, 0], [2.5, 0], [8, 0], [0, 0.9]])
    )
    assert centre < tail < outlier and tail < 0.65 < off_axis
