"""Test hierarchical language identification (family, then language) and holdout isolation."""

import zlib
from collections import Counter
from random import Random
from statistics import mean

import numpy as np
import pytest

from protkin.llm import language_id
from protkin.llm.linear import fit_svm, sigmoid
from protkin.llm.queries import predicted_languages
from protkin.llm.texts import bounded_sample
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_doc_id,
    create_documents_df,
    prose,
    write_corpus,
)
from tests.support import tuples


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [(lang, prose(rng, 80, lang)) for lang in list(SYLLABLES) * 40]
    train_df = spark.createDataFrame(rows, "lang string, text string").coalesce(2)
    return language_id.fit_language_identifier(train_df, texts_per_language=30)


def test_predicts_language_of_held_out_documents(spark, corpus, documents):
    rows = tuples(predicted_languages(spark, corpus))
    has_letters = [any(map(str.isalpha, row["text"] or "")) for row in documents]
    assert Counter(
        (doc_id, held_out, lang != "und") for doc_id, held_out, lang, *_ in rows
    ) == Counter(
        (row["doc_id"], is_held_out(row["doc_id"]), flag)
        for row, flag in zip(documents, has_letters)
    )
    assert all(0 <= score <= 1 for *_, score, _ in rows)
    labels = {
        row["doc_id"]: row["lang"] for row, flag in zip(documents, has_letters) if flag
    }
    correct = [
        lang == labels[n]
        for n, held_out, lang, *_ in rows
        if held_out and labels.get(n)
    ]
    assert not documents or mean(correct) >= 0.93


def test_related_languages_are_grouped_and_distinguished_in_short_texts(model):
    assert model.families == (("ka", "ki"), ("vo", "vu"))
    rng = Random(1)
    correct = [
        model.identify(prose(rng, 8, lang))[0] == lang for lang in list(SYLLABLES) * 50
    ]
    assert mean(correct) >= 0.97


def test_svm_separates_similar_dialects_despite_class_imbalance():
    rng = Random(3)
    vocab = prose(rng, 2000).split()
    dialects = {
        1: vocab,
        -1: [prose(rng, 1) if n % 20 == 9 else w for n, w in enumerate(vocab)],
    }
    frequencies = [1 / rank for rank in range(3, 2003)]

    def sample_features(labels):
        texts = (
            " ".join(rng.choices(dialects[label], frequencies, k=300))
            for label in labels
        )
        return [language_id.ngram_features(text) for text in texts]

    train_labels = np.array([1] * 240 + [-1] * 60)
    test_labels = [1, -1] * 100
    weights = fit_svm(sample_features(train_labels), train_labels, 1 << 14)
    margins = [
        weights[indices] @ values for indices, values in sample_features(test_labels)
    ]
    assert mean(map(int, sigmoid(np.multiply(margins, test_labels)) > 0.6)) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        {
            "doc_id": n,
            "text": prose(Random(n), 30),
            "lang": "leak" if is_held_out(n) else "ka",
        }
        for n in range(20)
    ]
    predictions_df = predicted_languages(spark, write_corpus(tmp_path, documents=rows))
    assert set(tuples(predictions_df, "lang_pred", "score")) == {("ka", 1.0)}


def test_filter_keeps_only_identified_and_requested_languages(spark, model):
    rng = Random(2)
    texts = [prose(rng, 60), prose(rng, 60, "vo"), None, "1 2 3", "чужое письмо " * 20]
    df = create_documents_df(spark, texts).selectExpr("*", "doc_id AS score")
    assert collect_by_doc_id(
        language_id.filter_identified_languages(df, model), "score"
    ) == [0, 1]
    assert collect_by_doc_id(
        language_id.filter_identified_languages(df, model, wanted=["vo"]), "score"
    ) == [1]
    empty_model = language_id.fit_language_identifier(
        df.selectExpr("text", "NULL AS lang")
    )
    assert collect_by_doc_id(
        language_id.filter_identified_languages(df, empty_model), "score"
    ) == [0, 1, 4]


def test_sample_is_bounded_per_stratum_and_ignores_duplicates_and_order(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 4, 'rare', 'usual') AS lang", "least(id, 999) id"
    )
    sample = tuples(bounded_sample(df, 50, "lang", max_strata=2))
    assert Counter(lang for lang, _ in set(sample)) == {"rare": 4, "usual": 50}
    assert sample == tuples(bounded_sample(df.distinct(), 50, "lang", max_strata=2))
    with pytest.raises(ValueError, match="more than 1"):
        bounded_sample(df, 50, "lang")
