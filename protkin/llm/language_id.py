"""Hierarchical language identification: predict the family, then the language within it.

Families are learned by clustering the languages' character n-gram profiles, so any label set
works. Both levels use one-vs-one classification: a linear SVM is trained for each pair of classes,
and the class with the most votes is predicted. Closely related languages are therefore separated
by an SVM trained on only those two.
"""

import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct

from protkin.llm.linear import SparseVector, fit_svm, sigmoid
from protkin.llm.tasks import with_computed_columns
from protkin.llm.texts import bounded_sample, code_points, sanitize_text
from protkin.scratch import materialize

UNDETERMINED = "und"
# Since family size is bounded, this keeps a model under about 1,500 SVMs and 100 MB.
MAX_LANGUAGES = 128

_FEATURE_BITS = 14
_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Training texts are augmented with excerpts of these lengths (in characters) to cover short inputs.
_EXCERPT_LENGTHS = (12, 30, 100)

_LanguageGroup = tuple[str, ...]
_GroupPair = tuple[_LanguageGroup, _LanguageGroup]


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A classifier over ``size`` classes, with one column of ``weights`` per class pair."""

    size: int
    weights: np.ndarray

    def decide(self, features: SparseVector) -> tuple[int, float]:
        """Return the top-voted class and its probability.

        Ties are broken by highest probability, then by lowest index.
        """
        margins = np.zeros((self.size, self.size))
        margins[_pairs(self.size)] = features.values @ self.weights[features.positions]
        margins -= margins.T
        probabilities = 1 / (1 / sigmoid(margins.clip(-30, 30)) - 1).sum(axis=1)
        best_class = int(np.argmax((margins > 0).sum(axis=1) + probabilities))
        return best_class, float(probabilities[best_class])


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language families, with a family-level classifier and one language classifier per family."""

    families: tuple[_LanguageGroup, ...]
    between: OneVsOneClassifier
    within: tuple[OneVsOneClassifier, ...]

    def identify(self, text: str) -> tuple[str, float, str | None]:
        """Return the predicted language, its probability and its family."""
        if not self.families or (features := ngram_features(text)) is None:
            return UNDETERMINED, 0.0, None
        family_idx, family_prob = self.between.decide(features)
        lang_idx, lang_prob = self.within[family_idx].decide(features)
        languages = self.families[family_idx]
        return languages[lang_idx], family_prob * lang_prob, "+".join(languages)


def fit_language_identifier(
    labelled_df: DataFrame, texts_per_language: int = 500
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, using at most ``texts_per_language`` distinct full texts.

    Rows with a null language or no letters are ignored. If no rows remain, the model is empty.
    Input with more than :data:`MAX_LANGUAGES` languages is rejected. Each SVM is trained in its
    own task.
    """
    valid_df = labelled_df.select(
        expr("string(lang) AS lang"), sanitize_text("text").alias("text")
    )
    valid_df = valid_df.filter(col("text").rlike(r"\p{L}"))
    sample_df = bounded_sample(valid_df, texts_per_language, "lang", MAX_LANGUAGES)
    schema = "examples array<struct<positions: binary, values: binary>>"
    features_df = with_computed_columns(
        sample_df, col("text"), _featurize_batch, schema
    )
    examples = materialize(
        features_df.selectExpr("lang", "inline_outer(examples)")
    ).dropna()
    profiles_df = examples.groupBy("lang").applyInArrow(
        _build_language_profile, "lang string, profile binary"
    )
    families = _families(
        {
            lang: np.frombuffer(profile)
            for lang, profile in sorted(profiles_df.collect())
        }
    )
    class_sets = [families, *([(lang,) for lang in family] for family in families)]
    pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    svm_weights = _train_pairwise_svms(examples, pairs)
    between, *within = (
        _build_classifier(len(classes), svm_weights) for classes in class_sets
    )
    return LanguageIdentifier(tuple(families), between, tuple(within))


def with_language(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Classify the full ``text``, adding ``lang_pred``, ``score`` (its probability) and ``family``.

    If the text is null or has no letters, or the model is empty, the result is ``und`` with a
    score of 0 and a null family.
    """
    schema = "lang_pred string, score double, family string"
    return with_computed_columns(
        docs, sanitize_text("text"), _identify_batch, schema, model
    )


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageIdentifier,
    min_score: float = 0.5,
    wanted: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose language scores at least ``min_score`` and is in ``wanted``, if given.

    Rows are returned unchanged. An empty model cannot score texts, so unless ``wanted`` is given
    it only drops texts with no letters.
    """
    if not model.families and wanted is None:
        return docs.filter(sanitize_text("text").rlike(r"\p{L}"))
    is_accepted = col("family").isNotNull() & (col("score") >= min_score)
    if wanted is not None:
        is_accepted &= col("lang_pred").isin(wanted)
    nested_df = docs.select("text", struct("*").alias("row"))
    return with_language(nested_df, model).filter(is_accepted).select("row.*")


def ngram_features(text: str) -> SparseVector | None:
    """Return hashed character n-gram features, or None if the text has no letters.

    Values are square roots of relative frequencies. The text is lowercased, and each run of
    characters between words is collapsed to a single space.
    """
    letter_mask, word_char_mask = _letter_masks()
    codes = code_points(f" {text.lower()} ")
    if not letter_mask.take(codes).any():
        return None
    in_word = word_char_mask.take(codes)
    codes = np.where(in_word, codes, ord(" "))[in_word | np.append(True, in_word[:-1])]
    hashes = [codes * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ codes[length:]) * _HASH_MULTIPLIER)
    positions, counts = np.unique_counts(np.concatenate(hashes) >> 32 - _FEATURE_BITS)
    return SparseVector(positions, np.sqrt(counts / counts.sum(), dtype=np.float32))


@cache
def _letter_masks() -> tuple[np.ndarray, np.ndarray]:
    """Return two masks indexed by code point: letters, and letters or combining marks."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    major_class = np.frombuffer("".join(categories).encode(), np.uint8)[::2]
    return major_class == ord("L"), (major_class == ord("L")) | (
        major_class == ord("M")
    )


@cache
def _pairs(size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(size, 1)


def _families(profiles: dict[str, np.ndarray]) -> list[_LanguageGroup]:
    """Group n languages into ceil(sqrt(n)) families by agglomerative clustering."""
    clusters = {
        (lang,): profile / np.linalg.norm(profile) for lang, profile in profiles.items()
    }
    num_families = math.ceil(math.sqrt(len(clusters)))
    while len(clusters) > num_families:
        groups, centroids = list(clusters), np.array(list(clusters.values()))
        sizes = np.array([len(group) for group in groups])
        can_merge = np.triu(sizes[:, None] + sizes <= 2 * num_families, 1)
        a, b = divmod(
            int(np.where(can_merge, centroids @ centroids.T, -1).argmax()), len(groups)
        )
        del clusters[groups[a]], clusters[groups[b]]
        clusters[tuple(sorted(groups[a] + groups[b]))] = np.average(
            centroids[[a, b]], 0, sizes[[a, b]]
        )
    return sorted(clusters)


def _train_pairwise_svms(
    examples: DataFrame, pairs: list[_GroupPair]
) -> Iterator[np.ndarray]:
    """Yield the SVM weights for each pair, in order. A positive margin predicts the first group."""
    labels = [
        (pair_id, lang, sign)
        for pair_id, pair in enumerate(pairs)
        for sign, group in zip((1, -1), pair)
        for lang in group
    ]
    labels_df = examples.sparkSession.createDataFrame(
        labels, "duel int, lang string, sign int"
    )
    by_pair = examples.join(broadcast(labels_df), "lang").groupBy("duel")
    for _, weights in sorted(
        by_pair.applyInArrow(_fit_pair_svm, "duel int, weights binary").collect()
    ):
        yield np.frombuffer(weights, np.float32)


def _build_classifier(
    size: int, svm_weights: Iterator[np.ndarray]
) -> OneVsOneClassifier:
    weights = np.array(
        [next(svm_weights) for _ in range(math.comb(size, 2))], np.float32
    )
    return OneVsOneClassifier(
        size, np.ascontiguousarray(weights.reshape(-1, _FEATURES).T)
    )


def _featurize_batch(texts: pa.Array) -> list[tuple]:
    def featurize(text: str) -> list[tuple[bytes, bytes]]:
        starts = range(
            0, len(text), max(len(text) // len(_EXCERPT_LENGTHS), _EXCERPT_LENGTHS[-1])
        )
        samples = [
            text,
            *(
                text[start : start + size]
                for start, size in zip(starts, _EXCERPT_LENGTHS)
            ),
        ]
        vectors = filter(None, map(ngram_features, samples))
        return [
            (positions.tobytes(), values.tobytes()) for positions, values in vectors
        ]

    return [(featurize(text),) for text in texts.to_pylist()]


def _to_sparse_vectors(examples: pa.Table) -> list[SparseVector]:
    return [
        SparseVector(
            np.frombuffer(positions, np.uint32), np.frombuffer(values, np.float32)
        )
        for positions, values in zip(examples["positions"], examples["values"])
    ]


def _build_language_profile(examples: pa.Table) -> pa.Table:
    profile = np.zeros(_FEATURES)
    for positions, values in _to_sparse_vectors(examples):
        profile[positions] += values
    return pa.table({"lang": examples["lang"][:1], "profile": [profile.tobytes()]})


def _fit_pair_svm(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by(
        [(name, "ascending") for name in ("sign", "positions", "values")]
    )
    weights = fit_svm(
        _to_sparse_vectors(examples), examples["sign"].to_numpy(), _FEATURES
    )
    return pa.table(
        {"duel": examples["duel"][:1], "weights": [weights.astype("f4").tobytes()]}
    )


def _identify_batch(texts: pa.Array, model: LanguageIdentifier) -> list[tuple]:
    return [model.identify(text) for text in texts.to_pylist()]
