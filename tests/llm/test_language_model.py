"""Test unigram scoring and the attention model's probabilities, gradients and training."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from protkin.llm.attention import Architecture, Network
from protkin.llm.language_model import TrainingConfig, attention_scores
from protkin.llm.queries import language_model_scores
from protkin.llm.ragged import Ragged, lengths_to_offsets
from protkin.llm.tables import BYTE_BPE, resolve_tokenizer_path
from protkin.llm.unigrams import unigram_scores
from tests.llm.corpora import collect_by_doc_id, create_documents_df, prose
from tests.support import tuples

END = 11


def compute_expected_scores(texts, train_mask):
    docs = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(
        token for doc, is_train in zip(docs, train_mask) if is_train for token in doc
    )
    total = counts.total()
    denominator = counts.total() + len(counts) + 1
    return [
        (
            len(doc),
            sum(token in counts for token in doc),
            total,
            pytest.approx(
                sum(math.log10((counts[token] + 1) / denominator) for token in doc)
            ),
        )
        for doc in docs
    ]


def test_unigram_scores_match_reference(spark, corpus, documents):
    ids = [row["doc_id"] for row in documents]
    held_out = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in ids
    ]
    scores = compute_expected_scores(
        [row["text"] for row in documents], [not flag for flag in held_out]
    )
    expected = {
        (*key, *counts): score for *key, (*counts, score) in zip(ids, held_out, scores)
    }
    rows = tuples(language_model_scores(spark, corpus))
    assert len(rows) == len(documents) and {row[:5]: row[5] for row in rows} == expected
    assert all(-15 * num_subwords < score < 0 for *_, score, num_subwords in rows)


@pytest.mark.parametrize(("frequent_words", "trained"), [(0, 20), (50, 20), (50, 0)])
def test_unigram_scores_are_independent_of_broadcast_vocabulary(
    spark, frequent_words, trained
):
    texts = [prose(Random(n), 10 * n) + " " + "x" * 70 for n in range(30)]
    df = create_documents_df(spark, texts).selectExpr(
        "*", "0 AS n_known", "1 AS row", "2 AS rare"
    )
    scored_df = unigram_scores(df, col("doc_id") < trained, frequent_words)
    actual = tuples(
        scored_df, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert [row[1:] for row in actual] == compute_expected_scores(
        texts, [n < trained for n in range(30)]
    )


@pytest.fixture
def stride():
    return 4


@pytest.fixture
def network(stride):
    architecture = Architecture(
        width=4, window=6, stride=stride, classes=5, embedded_tokens=7
    )
    return Network(architecture, np.arange(END + 1), np.arange(END + 1))


@pytest.fixture
def weights(network):
    return np.random.default_rng(0).normal(0, 0.7, len(network.initial_weights()))


def log_probabilities(network, weights, *sequences):
    ids = Ragged(
        np.array(sum(sequences, []), int), lengths_to_offsets(list(map(len, sequences)))
    )
    return network.token_log_probabilities(weights, ids.ended_by(END))


@pytest.mark.parametrize("length", [0, 3, 5, 6, 9, 10, 23])
def test_next_token_distribution_is_normalized_and_causal(network, weights, length):
    rng = Random(length)
    prefix, *others = (rng.choices(range(END), k=length) for _ in range(2 * END + 3))
    probabilities = [
        10
        ** log_probabilities(network, weights, prev_doc, [*prefix, token, *suffix])[
            2 * length + 1
        ]
        for token, prev_doc, suffix in zip(range(END + 1), others[::2], others[1::2])
    ]
    assert sum(probabilities) == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("stride", [6])
def test_gradient_matches_finite_differences(network, weights):
    tokens = [3, 9, 0, 9, 7]
    gradient = network.gradient(
        weights, np.array([[END, *tokens]]), np.array([[*tokens, END]])
    )

    def loss(params):
        return -log_probabilities(network, params, tokens).mean() * math.log(10)

    deltas = np.eye(len(weights)) * 1e-3
    numerical_grad = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-3 for delta in deltas
    ]
    assert gradient == pytest.approx(numerical_grad, abs=1e-3)


def test_batch_gradient_equals_mean_of_window_gradients(network, weights):
    inputs, targets = np.random.default_rng(1).integers(0, END + 1, (2, 75, 6))
    grads = [
        network.gradient(weights, x[None], y[None]) for x, y in zip(inputs, targets)
    ]
    assert network.gradient(weights, inputs, targets) == pytest.approx(
        np.mean(grads, axis=0)
    )


def test_large_weights_do_not_overflow(network, weights):
    scores = log_probabilities(
        network, (30 * weights).astype(np.float32), [*range(END)] * 3
    )
    assert np.isfinite(scores).all() and scores.max() < 1e-6


def test_attention_learns_non_adjacent_dependency(spark):
    # Every third word is determined by the word two positions earlier.
    rng = Random(0)
    animals = {"red": "cat", "blue": "dog", "green": "fish", "pink": "horse"}

    def generate_text(choose_animal):
        colours = rng.choices(list(animals), k=60)
        return "".join(
            f" {c} {rng.choice(['is', 'and'])} {choose_animal(c)}" for c in colours
        )

    texts = [generate_text(animals.get) for _ in range(1210)]
    texts += [
        generate_text(lambda _: rng.choice([*animals.values()])) for _ in range(10)
    ]
    docs_df = create_documents_df(spark, texts).selectExpr(
        "*", "0 AS score", "1 AS ids"
    )
    scores, repartitioned_scores = (
        collect_by_doc_id(
            attention_scores(
                df,
                col("doc_id") < 1200,
                resolve_tokenizer_path(BYTE_BPE),
                settings=TrainingConfig(tokens_per_shard=50_000),
            ),
            "score",
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    optimal_score = 60 * math.log10(1 / 8)
    assert (
        min(scores[1200:1210])
        > 1.2 * optimal_score
        > 1.6 * optimal_score
        > max(scores[1210:])
    )
    assert scores == pytest.approx(repartitioned_scores, rel=1e-4)
