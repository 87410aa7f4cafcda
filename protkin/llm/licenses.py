"""Detect license notices with a paragraph classifier and confirm them by template matching.

A multinomial logistic regression over word n-grams assigns each paragraph a license family or
labels it unknown (ordinary prose, or a license outside the known families). A prediction is
confirmed if the paragraph covers most of one of that family's templates.
"""

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_sort, col

from protkin.llm.license_notices import (
    CITATION_TEMPLATES,
    LICENSE_NAMES,
    NOTICE_TEXTS,
    UNKNOWN,
)
from protkin.llm.linear import SparseVector, fit_logistic, softmax
from protkin.llm.ragged import lengths_to_offsets
from protkin.llm.tasks import with_computed_columns
from protkin.llm.texts import bounded_sample, sanitize_text

FAMILIES = (UNKNOWN, *sorted((LICENSE_NAMES.keys() | NOTICE_TEXTS.keys()) - {UNKNOWN}))
# Minimum fraction of a template's n-gram weight a paragraph must cover to confirm a prediction.
MIN_TEMPLATE_SHARE = 0.7

# A paragraph ends at a blank line or at any line break other than a line wrap. A line is treated
# as wrapped if it is short and ends mid-sentence.
_PARAGRAPH = re.compile(r"(?=\S)(?:[^\n]{0,100}[\w,;]\r?\n(?=[^\n\w]*+\w))*+[^\n]*+")
_NORMALIZATION_TABLE = bytes(
    byte if bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()
_EXAMPLES_PER_FAMILY = 150
_NOTICE_SCHEMA = (
    "struct<family: string, start: int, end: int,"
    " probability: double, template_share: double, confirmed: boolean>"
)


class NoticeNgrams:
    """Vocabulary of the templates' word unigrams and bigrams. Feature 0 is the bias term."""

    def __init__(self) -> None:
        templates = [
            (f, text)
            for f in FAMILIES
            for text in LICENSE_NAMES.get(f, ()) + NOTICE_TEXTS.get(f, ())
        ]
        texts = chain(CITATION_TEMPLATES, (text for _, text in templates))
        ngrams = dict.fromkeys(chain.from_iterable(map(_ngrams, texts)))
        self._ids = {ngram: feature_id for feature_id, ngram in enumerate(ngrams, 1)}
        self.size = len(ngrams) + 1
        self._families = np.array([FAMILIES.index(family) for family, _ in templates])
        term_matrix = np.zeros((len(templates), self.size))
        for row, (_, text) in zip(term_matrix, templates):
            row[self.of(text)] = 1
        # Weight by IDF, since n-grams shared by many templates are less informative.
        weights = term_matrix * np.log(
            len(templates) / np.maximum(term_matrix.sum(axis=0), 1)
        )
        self._templates = weights / weights.sum(axis=1, keepdims=True)

    def of(self, text: str) -> list[int]:
        """Return the distinct feature IDs of a text, always including the bias term."""
        return [0, *set(map(self._ids.get, _ngrams(text))) - {None}]

    def template_share(
        self, features: list[int], family_idx: int | None = None
    ) -> float:
        """Return the highest template coverage in the given family, or in any known one if None."""
        mask = (
            self._families > 0 if family_idx is None else self._families == family_idx
        )
        return float(self._templates[np.ix_(mask, sorted(features))].sum(axis=1).max())


@dataclass(frozen=True)
class LicenseModel:
    """A classifier whose calibrated ``weights`` map n-gram features to :data:`FAMILIES`."""

    ngrams: NoticeNgrams
    weights: np.ndarray

    def probabilities(self, paragraph_features: list[list[int]]) -> np.ndarray:
        """Return one row of family probabilities per paragraph."""
        weights = self.weights[
            np.fromiter(chain.from_iterable(paragraph_features), np.intp)
        ]
        return softmax(
            np.add.reduceat(
                weights, lengths_to_offsets(list(map(len, paragraph_features)))[:-1]
            )
        )

    def scan(self, text: str) -> list[tuple]:
        """Return a notice for each paragraph whose probability of being unknown is below 0.5."""
        paragraphs = list(_PARAGRAPH.finditer(text))
        features = [self.ngrams.of(paragraph[0]) for paragraph in paragraphs]
        probabilities = self.probabilities(features)
        notices = []
        for i in np.flatnonzero(probabilities[:, 0] < 0.5):
            family_idx = 1 + int(probabilities[i, 1:].argmax())
            coverage = self.ngrams.template_share(features[i], family_idx)
            evidence = (
                float(probabilities[i, family_idx]),
                coverage,
                coverage >= MIN_TEMPLATE_SHARE,
            )
            notices.append((FAMILIES[family_idx], *paragraphs[i].span(), *evidence))
        return notices


def fit_license_model(
    docs: DataFrame, max_background_texts: int = 1000
) -> LicenseModel:
    """Train on the templates, augmented with word dropout and background text from the corpus.

    Background paragraphs come from at most ``max_background_texts`` distinct texts and must not
    match a template; they also serve as examples of the unknown class. If there are none, only the
    templates are used. A fifth of the examples is held out to calibrate the probabilities and the
    bias of the unknown class.
    """
    ngrams = NoticeNgrams()
    sample_df = bounded_sample(
        docs.select(sanitize_text("text").alias("text")), max_background_texts
    )
    features_df = with_computed_columns(
        sample_df,
        col("text"),
        _extract_background_features,
        "prose array<array<int>>",
        ngrams,
    )
    background = sorted(
        features for row in features_df.select("prose").collect() for features in row[0]
    )
    examples = list(_generate_examples(ngrams, background or [[0]]))
    holdout = examples[::5]
    del examples[::5]
    vectors = [
        SparseVector(np.array(features), np.ones(len(features)))
        for features, _ in examples
    ]
    labels = [family_idx for _, family_idx in examples]
    weights = fit_logistic(vectors, labels, (ngrams.size, len(FAMILIES)))
    return _calibrate(LicenseModel(ngrams, weights), holdout)


def with_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Scan the full ``text``, adding its ``notices`` and the confirmed families as ``licenses``.

    Each notice holds its ``family``, the paragraph's ``start`` and ``end`` offsets in code points,
    the classifier's ``probability``, the template coverage (``template_share``) and whether that
    coverage ``confirmed`` the prediction. Each paragraph gets one family, with ties broken by name.
    A null or empty text has no notices.
    """
    notices_df = with_computed_columns(
        docs,
        sanitize_text("text"),
        _scan_batch,
        f"notices array<{_NOTICE_SCHEMA}>",
        model,
    )
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    return notices_df.withColumn(
        "licenses", array_sort(array_distinct(confirmed["family"]))
    )


def _ngrams(text: str) -> Iterator[bytes | tuple[bytes, bytes]]:
    words = (
        text.encode()
        .translate(_NORMALIZATION_TABLE)
        .replace(b"licenc", b"licens")
        .split()
    )
    return chain(words, zip(words, words[1:]))


def _generate_examples(
    ngrams: NoticeNgrams, background: list[list[int]]
) -> Iterator[tuple[list[int], int]]:
    rng = random.Random(0)
    yield from ((features, 0) for features in background)
    for family_idx, family in enumerate(FAMILIES):
        citations = [
            template.format(name)
            for template, name in product(
                CITATION_TEMPLATES, LICENSE_NAMES.get(family, ())
            )
        ]
        if family == UNKNOWN:
            citations = [
                text
                for text in citations
                if ngrams.template_share(ngrams.of(text)) < 0.99
            ]
        sources = [
            texts for texts in (citations, citations, NOTICE_TEXTS.get(family)) if texts
        ]
        for _ in range(_EXAMPLES_PER_FAMILY * (3 if family == UNKNOWN else 1)):
            words = rng.choice(rng.choice(sources)).split()
            if len(words) > 15:
                words = [word for word in words if rng.random() > 0.05]
            context_features = rng.choice(background) if rng.random() < 0.5 else []
            yield sorted({*ngrams.of(" ".join(words)), *context_features}), family_idx


def _calibrate(
    model: LicenseModel, holdout: list[tuple[list[int], int]]
) -> LicenseModel:
    """Grid-search the temperature and unknown-class bias to maximize the holdout likelihood."""
    features, labels = map(list, zip(*holdout))

    def build_candidate(scale: float, offset: float) -> LicenseModel:
        weights = model.weights * scale
        weights[0, 0] += offset
        return LicenseModel(model.ngrams, weights)

    def smoothed_log_likelihood(candidate: LicenseModel) -> float:
        log_probs = np.log(candidate.probabilities(features) + 1e-12)
        return (
            log_probs[np.arange(len(log_probs)), labels].mean()
            + 0.002 * log_probs.mean()
        )

    grid = product(np.geomspace(0.5, 2, 7), np.linspace(-2, 2, 9))
    return max(
        (build_candidate(scale, offset) for scale, offset in grid),
        key=smoothed_log_likelihood,
    )


def _extract_background_features(texts: pa.Array, ngrams: NoticeNgrams) -> list[tuple]:
    """Featurize each text's first and longest paragraphs, skipping any that match a template."""

    def featurize(text: str) -> list[list[int]]:
        paragraphs = _PARAGRAPH.findall(text) or [""]
        candidates = (
            sorted(ngrams.of(paragraph))
            for paragraph in {paragraphs[0], max(paragraphs, key=len)}
        )
        return [
            features
            for features in candidates
            if ngrams.template_share(features) < MIN_TEMPLATE_SHARE
        ]

    return [(featurize(text),) for text in texts.to_pylist()]


def _scan_batch(texts: pa.Array, model: LicenseModel) -> list[tuple]:
    return [(model.scan(text),) for text in texts.to_pylist()]
