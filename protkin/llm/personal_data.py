"""Detect and redact personal data (PII) using weak supervision and built-in Spark expressions.

Emails, IP addresses, card numbers and international phone numbers are detected by rules. For other
entity types, permissive patterns generate candidates, and regex, gazetteer and context labeling
functions vote on each. Spark counts the vote patterns across the corpus. Expectation-maximization
uses those counts to estimate each labeling function's reliability and each pattern's probability.
A logistic regression is then trained on these soft labels, with additional span features that no
labeling function uses. Its weights are literals in the query plan, so detection requires neither
Python on the executors nor a shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from protkin.llm.label_model import (
    LabelModelParams,
    fit_label_model,
    fit_soft_label_classifier,
)
from protkin.llm.personal_data_kinds import (
    RULE_BASED_ENTITY_TYPES,
    NON_PERSON_WORDS,
    ENTITY_TYPES,
    LEARNED_ENTITY_TYPES,
    EntityType,
)
from protkin.llm.spans import let, find_matches, replaced, with_max_previous_end
from protkin.llm.texts import sanitize_text

_PRIOR_SHARE = 0.5
_PLACEHOLDER = r"^\W*(\w)(?:\1|\W)*+$|^(\p{L}+) \2\b|(?i:xxxx)|123456789"
# Classifier features used in addition to the votes, as (candidate field, regex) pairs.
_CONTEXT_FEATURES = {
    "quoted": ("before", r"[\"'(<]$"),
    "assigned": ("before", r"[:=]\W*+$"),
    "starts_sentence": ("before", r"(?:[.!?] |\n)\z"),
    "long": ("value", "^.{20}"),
}


class LabelingFunction(NamedTuple):
    """A predicate on candidates, with its prior firing rates on positives and negatives."""

    name: str
    fires: Callable[[Column], Column]
    on_true: float
    on_false: float


@dataclass(frozen=True)
class SpanClassifier:
    """An entity type's label model and ``weights`` for the bias, votes and context features."""

    reliabilities: LabelModelParams
    weights: tuple[float, ...]


PersonalDataModel = dict[str, SpanClassifier]


def get_labeling_functions(entity_type: EntityType) -> list[LabelingFunction]:
    """Return the labeling functions that apply to an entity type."""

    def make_matcher(
        field: str, template: str, pattern: str | None
    ) -> Callable[[Column], Column] | None:
        return pattern and (
            lambda candidate: candidate[field].rlike(template % pattern)
        )

    word = r"(?iu)(?<!\p{L})(?:%s)(?!\p{L})"
    adjacent = r"\W*+(?:(?:at|is|no|number|on|to)\W++)*+$"
    labeling_functions = (
        LabelingFunction(
            "regex_form", make_matcher("value", "^(?:%s)$", entity_type.form), 0.8, 0.02
        ),
        LabelingFunction(
            "regex_checksum",
            entity_type.check and (lambda c: entity_type.check(c["value"])),
            0.9,
            0.02,
        ),
        LabelingFunction(
            "regex_placeholder", make_matcher("value", "%s", _PLACEHOLDER), 0.001, 0.1
        ),
        LabelingFunction(
            "gazetteer_head", make_matcher("value", "^%s", entity_type.head), 0.5, 0.03
        ),
        LabelingFunction(
            "gazetteer_tail", make_matcher("value", "%s$", entity_type.tail), 0.5, 0.03
        ),
        LabelingFunction(
            "gazetteer_impersonal",
            make_matcher("value", word, NON_PERSON_WORDS),
            0.001,
            0.1,
        ),
        LabelingFunction(
            "context_near", make_matcher("before", word, entity_type.cues), 0.4, 0.05
        ),
        LabelingFunction(
            "context_adjacent",
            make_matcher("before", word + adjacent, entity_type.cues),
            0.3,
            0.01,
        ),
        LabelingFunction(
            "context_against",
            make_matcher("before", word + adjacent, entity_type.counter_cues),
            0.001,
            0.1,
        ),
    )
    return [lf for lf in labeling_functions if lf.fires]


def fit_personal_data_model(docs: DataFrame) -> PersonalDataModel:
    """Fit a classifier for each learned entity type on all candidates in an unlabeled corpus.

    Only the counts of distinct feature vectors are collected to the driver, a few thousand rows at
    most. An entity type with no candidates keeps its labeling functions' prior reliabilities.
    """

    def featurize_matches(matches: Column, entity_type: EntityType) -> Column:
        def featurize(candidate: Column) -> Column:
            features = array(*_features(entity_type, candidate)).alias("features")
            return struct(lit(entity_type.name).alias("kind"), features)

        return transform(matches, featurize)

    candidates = let(
        sanitize_text("text"),
        lambda text: _map_entity_matches(text, LEARNED_ENTITY_TYPES, featurize_matches),
    )
    counts_df = docs.select(inline(candidates)).groupBy("kind", "features").count()
    pattern_counts = defaultdict(list)
    for name, features, count in sorted(counts_df.collect()):
        pattern_counts[name].append([*features, count])
    return {
        entity_type.name: _fit_span_classifier(
            entity_type, pattern_counts[entity_type.name]
        )
        for entity_type in LEARNED_ENTITY_TYPES
    }


def with_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Add the PII ``spans`` in each full ``text``: ``kind``, ``start`` and ``end`` in code points.

    Spans are sorted by entity type, in ``ENTITY_TYPES`` order, then by start. Rule-based spans are
    always included and may overlap; a learned span is dropped if another span contains it. Null or
    empty text has no spans.
    """
    return docs.withColumn(
        "spans", let(sanitize_text("text"), lambda text: _detect_spans(text, model))
    )


def redact_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Replace each span in ``text`` with its entity type, e.g. ``[EMAIL]``. Nulls are preserved."""

    def make_placeholder(type_name: Column) -> Column:
        return concat(lit("["), upper(type_name), lit("]"))

    def redact(text: Column) -> Column:
        return let(
            _detect_spans(text, model),
            lambda spans: replaced(text, spans, make_placeholder),
        )

    return docs.withColumn(
        "text", when(isnotnull("text"), let(sanitize_text("text"), redact))
    )


def _detect_spans(text: Column, model: PersonalDataModel) -> Column:
    def filter_matches(matches: Column, entity_type: EntityType) -> Column:
        if entity_type in LEARNED_ENTITY_TYPES:
            matches = F.filter(
                matches,
                lambda span: _log_odds(entity_type, model[entity_type.name], span) > 0,
            )
        elif entity_type.check:
            matches = F.filter(matches, lambda span: entity_type.check(span["value"]))
        return transform(
            matches,
            lambda span: _span_struct(lit(ENTITY_TYPES.index(entity_type)), span),
        )

    def should_keep(span: Column) -> Column:
        return (span["kind"] < len(RULE_BASED_ENTITY_TYPES)) | (
            span["end"] > span["reach"]
        )

    type_names = lit([entity_type.name for entity_type in ENTITY_TYPES])
    spans = sort_array(
        F.filter(
            with_max_previous_end(
                _map_entity_matches(text, ENTITY_TYPES, filter_matches)
            ),
            should_keep,
        )
    )
    return transform(spans, lambda span: _span_struct(type_names[span["kind"]], span))


def _span_struct(entity_type: Column, span: Column) -> Column:
    return struct(
        entity_type.alias("kind"),
        span["start"].alias("start"),
        span["end"].alias("end"),
    )


def _map_entity_matches(
    text: Column,
    entity_types: Sequence[EntityType],
    map_fn: Callable[[Column, EntityType], Column],
) -> Column:
    """Apply ``map_fn`` to each entity type's matches and concatenate the results.

    Each pattern is evaluated only on text that passes its prefilter.
    """
    prefilters = sorted({entity_type.needs for entity_type in entity_types})
    conditions = (
        text.rlike(prefilter) if prefilter.startswith("[") else text.contains(prefilter)
        for prefilter in prefilters
    )
    matches_by_type = let(
        array(*conditions),
        lambda passed: find_matches(
            text,
            [
                (entity_type.pattern, passed[prefilters.index(entity_type.needs)])
                for entity_type in entity_types
            ],
        ),
    )
    return let(
        matches_by_type,
        lambda matches: concat(
            *(
                map_fn(matches[i], entity_type)
                for i, entity_type in enumerate(entity_types)
            )
        ),
    )


def _features(entity_type: EntityType, candidate: Column) -> list[Column]:
    votes = [lf.fires(candidate) for lf in get_labeling_functions(entity_type)]
    return votes + [
        candidate[field].rlike(pattern) for field, pattern in _CONTEXT_FEATURES.values()
    ]


def _log_odds(
    entity_type: EntityType, classifier: SpanClassifier, candidate: Column
) -> Column:
    bias, *weights = classifier.weights
    terms = zip(_features(entity_type, candidate), weights)
    return sum((feature.cast("int") * weight for feature, weight in terms), lit(bias))


def _fit_span_classifier(
    entity_type: EntityType, pattern_counts: list[list[int]]
) -> SpanClassifier:
    """Fit the label model and classifier on rows of votes, context features and a count."""
    _, _, on_true, on_false = zip(*get_labeling_functions(entity_type))
    table = np.array(pattern_counts, float).reshape(
        -1, len(on_true) + len(_CONTEXT_FEATURES) + 1
    )
    votes = table[:, : len(on_true)]
    features = table[:, :-1]
    counts = table[:, -1]
    prior = LabelModelParams(_PRIOR_SHARE, np.array(on_true), np.array(on_false))
    label_model = fit_label_model(votes, counts, prior)
    initial_weights = np.append(
        label_model.log_odds(), np.zeros(len(_CONTEXT_FEATURES))
    )
    weights = fit_soft_label_classifier(
        features, label_model.posteriors(votes), counts, initial_weights
    )
    return SpanClassifier(label_model, tuple(weights.tolist()))
