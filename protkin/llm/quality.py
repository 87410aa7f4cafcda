"""Document quality filtering: two heuristic rules, then an isolation forest on rule statistics."""

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, expr, struct

from protkin.llm.isolation_forest import IsolationForest
from protkin.llm.tasks import columns, with_computed_columns
from protkin.llm.texts import bounded_sample, sanitize_text
from protkin.scratch import materialize, save

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Feature names, in the order they appear in the ``rule_statistics`` array.
STATISTICS = (
    "characters_per_word",
    "symbols_per_word",
    "punctuation_per_word",
    "capital_share",
    "digit_share",
    "duplicate_line_share",
    "repeat_word_share",
)
# Maximum accepted anomaly score when there are too few good examples to calibrate a threshold.
DEFAULT_THRESHOLD = 0.65

_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOLS = "#*$%&|<>"
_CLASSES = (
    string.whitespace,
    _SYMBOLS,
    string.punctuation,
    string.ascii_uppercase,
    string.digits,
)
_BYTE_CLASSES = np.array(
    [[chr(byte) in chars for chars in _CLASSES] for byte in range(256)], int
)
_MIN_POINTS = 16
_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest (None if there was too little data) and the maximum accepted score."""

    forest: IsolationForest | None
    threshold: float = DEFAULT_THRESHOLD


def assess_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, statistics and quality verdict for each row, scanning the text once."""
    statistics = materialize(
        with_rule_statistics(docs.select("doc_id", "text")).drop("text")
    )
    return with_quality_verdict(statistics, fit_quality_model(statistics, labels))


def filter_quality_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, unchanged.

    The text is rescanned to avoid shuffling it.
    """
    model = fit_quality_model(with_rule_statistics(docs), labels)
    nested = docs.select("text", struct("*").alias("row"))
    checked = with_computed_columns(
        nested, sanitize_text("text"), _check_quality_batch, "kept boolean", model
    )
    return checked.filter("kept").select("row.*")


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics computed over the full ``text``, split into words on ASCII whitespace.

    - ``n_words``: number of words.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    - ``base_failed``: true if there are fewer than 50 words or more than half are repeated.
      Null or empty text has zero counts and also fails.
    - ``rule_statistics``: the ratios listed in :data:`STATISTICS`.
    """
    schema = f"{_COUNTS_SCHEMA}, base_failed boolean, rule_statistics array<double>"
    return with_computed_columns(
        docs, sanitize_text("text"), _compute_stats_batch, schema
    )


def fit_quality_model(
    statistics: DataFrame, labels: DataFrame, sample_size: int = 8192
) -> QualityModel:
    """Fit on documents that pass the heuristic rules; ``labels`` has ``doc_id`` and ``quality``.

    The forest is trained on at most ``sample_size`` good documents and splits more often on
    features that separate them from a sample of bad ones with the same size limit. Split ranges
    cover all documents, and the threshold minimizes misclassifications over all labelled
    documents. Null labels are ignored, and conflicting labels resolve to the lowest quality. With
    fewer than 16 good examples, the forest is trained on documents regardless of label; with
    fewer than 16 of those, only the heuristic rules apply.
    """
    doc_labels = labels.groupBy("doc_id").agg(expr("min(quality) > 0 AS good"))
    feature_indices = range(len(STATISTICS))
    saved_stats = save(
        statistics.selectExpr(
            "doc_id", "if(base_failed, NULL, rule_statistics) AS rule_statistics"
        )
        .join(doc_labels, "doc_id", "left")
        .selectExpr(
            "rule_statistics",
            "decode(good, true, 'good', false, 'bad', 'none') AS label",
        ),
        low=array(*(F.min(col("rule_statistics")[i]) for i in feature_indices)),
        high=array(*(F.max(col("rule_statistics")[i]) for i in feature_indices)),
    )
    passed = saved_stats.frame.dropna()
    sample = sorted(
        bounded_sample(passed, sample_size, "label", max_strata=3).collect()
    )
    if len(sample) < _MIN_POINTS:
        return QualityModel(None)
    features = _log_scale([row[0] for row in sample])
    classes = np.array([row[1] for row in sample])
    good = features[classes == "good"]
    bad = features[classes == "bad"]
    bounds = _log_scale([saved_stats.totals["low"], saved_stats.totals["high"]])
    if len(good) < _MIN_POINTS:
        return QualityModel(
            IsolationForest(features, *bounds, _split_probabilities(good, bad))
        )
    forest = IsolationForest(good, *bounds, _split_probabilities(good, bad))
    return QualityModel(
        forest, _calibrate_threshold(forest, passed.filter("label != 'none'"))
    )


def with_quality_verdict(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``anomaly_score`` and ``kept``, true if the row passes the rules and the threshold."""
    scored = _with_scores(statistics, model.forest)
    within_threshold = col("anomaly_score") <= model.threshold
    return scored.withColumn("kept", ~col("base_failed") & within_threshold)


def _with_scores(statistics: DataFrame, forest: IsolationForest | None) -> DataFrame:
    ratios = col("rule_statistics")
    return with_computed_columns(
        statistics, ratios, _score_batch, "anomaly_score double", forest
    )


def _calibrate_threshold(forest: IsolationForest, labelled: DataFrame) -> float:
    """Return the threshold with the fewest misclassifications, taking the middle one on ties."""
    histogram = (
        _with_scores(labelled, forest)
        .groupBy(ceil(col("anomaly_score") * _SCORE_BINS))
        .agg(expr("sum(if(label = 'good', 1, -1))"))
    )
    gains = np.zeros(_SCORE_BINS + 1, np.int64)
    for score_bin, gain in histogram.collect():
        gains[score_bin] = gain
    best_bins = np.flatnonzero(gains.cumsum() == gains.cumsum().max())
    return float(best_bins[len(best_bins) // 2] / _SCORE_BINS)


def _split_probabilities(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Weight each feature by the fraction of bad documents outside the range of the good ones."""
    weights = np.full(len(STATISTICS), 0.02)
    if len(good) and len(bad):
        low, high = np.quantile(good, (0.005, 0.995), axis=0)
        weights += ((bad < low) | (bad > high)).mean(axis=0)
    return weights / weights.sum()


def _log_scale(ratios: np.typing.ArrayLike) -> np.ndarray:
    """Log-transform the ratios so that a single outlier does not dominate the split range."""
    return np.log1p(10 * np.reshape(ratios, (-1, len(STATISTICS))))


def _anomaly_scores(
    ratios: np.typing.ArrayLike, forest: IsolationForest | None
) -> np.ndarray:
    features = _log_scale(ratios)
    return forest.scores(features) if forest else np.zeros(len(features))


def _score_batch(ratios: pa.Array, forest: IsolationForest | None) -> pa.StructArray:
    return columns(anomaly_score=_anomaly_scores(ratios.flatten().to_numpy(), forest))


def _check_quality_batch(texts: pa.Array, model: QualityModel) -> pa.StructArray:
    *_, failed, ratios = zip(*_compute_stats_batch(texts))
    return columns(
        kept=~np.array(failed)
        & (_anomaly_scores(ratios, model.forest) <= model.threshold)
    )


def _compute_stats_batch(texts: pa.Array) -> list[tuple]:
    return [_compute_text_stats(text) for text in texts.cast(pa.binary()).to_pylist()]


def _compute_text_stats(text: bytes) -> tuple:
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    spaces, symbols, punctuation, capitals, digits = (
        byte_counts @ _BYTE_CLASSES
    ).tolist()
    chars = len(text) - int(byte_counts[0x80:0xC0].sum()) - spaces
    lines = [line for line in text.split(b"\n") if line.strip()]
    duplicate_lines = len(lines) - len(set(lines))
    words = text.split()
    repeated_words = _count_repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated_words > MAX_REPEAT_PERCENT * len(
        words
    )
    counts = (
        chars,
        symbols,
        punctuation,
        capitals,
        digits,
        duplicate_lines,
        repeated_words,
    )
    totals = (len(words), len(words), len(words), chars, chars, len(lines), len(words))
    ratios = [count / max(total, 1) for count, total in zip(counts, totals)]
    return len(words), chars, symbols, duplicate_lines, repeated_words, failed, ratios


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, (1, 1, 1))))
