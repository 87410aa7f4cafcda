"""Test that rule-based PII spans match their regexes and learned spans add no false positives.

All names, numbers, addresses and keys in this module are synthetic.
"""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from protkin.llm import personal_data
from protkin.llm.label_model import (
    LabelModelParams,
    fit_label_model,
    fit_soft_label_classifier,
)
from protkin.llm.personal_data_kinds import RULE_BASED_ENTITY_TYPES
from protkin.llm.queries import personal_data_spans
from tests.llm.corpora import collect_by_doc_id, create_documents_df, prose
from tests.support import tuples


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    terms = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(value)))
    )
    return sum(terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda v: 16 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
PII_EXAMPLES = {
    "I met {} there.": ("name", "Maria Garcia"),
    "Ask Dr. {} today.": ("name", "Quillfeather"),
    "Write to {} soon.": ("spelled_email", "jo.doe [at] example [dot] org"),
    "She lives at {} now.": ("address", "12 Larkspur Street"),
    "Born on {} in town.": ("birth_date", "03/04/1985"),
    "Call {} after six.": ("local_phone", "(212) 555-0147"),
    "SSN: {}.": ("national_id", "078-05-1120"),
    "Paid by card with {} again.": ("account", "4111 1111 1111 1112"),
    "Send it to {} please.": ("iban", "DE89 3704 0044 0532 0130 00"),
    "From host {} at noon.": ("ipv6", "2001:db8::8a2e:370:7334"),
    "Password: {} for now.": ("password", "hunter22"),
    'token = "{}"': ("secret", "9f8e7d6c5b4a39281706f5e4d3c2b1a0"),
}
NON_PII_TEXTS = [
    "Order 4111111111111112 shipped on 2024-05-06.",
    "See commit 9f8e7d6c5b4a39281706f5e4d3c2b1a0 of version 1.2.10.",
    "The Taylor University of New York has 12 000 students and opens at 10:30:15.",
    "Kari Tomu sane ko. Dial 000-000-0000.",
]


def base_spans(text):
    return [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        template.format(value) for template, (_, value) in PII_EXAMPLES.items()
    ] + NON_PII_TEXTS * 10
    return personal_data.fit_personal_data_model(create_documents_df(spark, texts * 5))


def detect_spans(spark, model, texts):
    docs_df = create_documents_df(spark, texts).selectExpr("*", "1 AS spans")
    spans_df = personal_data.with_personal_data(docs_df, model)
    return [
        [tuple(span.values()) for span in spans]
        for spans in collect_by_doc_id(spans_df, "spans")
    ]


def test_counts_and_digests_match_reference_patterns(spark, corpus, documents, capsys):
    expected = []
    for row in documents:
        spans = base_spans(row["text"])
        span_str = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == entity_type for span in spans) for entity_type in PII_RULES
        )
        expected.append(
            (row["doc_id"], *counts, sha256(span_str.encode()).hexdigest(), span_str)
        )
    (spans_df := personal_data_spans(spark, corpus)).explain()
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", capsys.readouterr().out
    )
    rows = [
        (*row[:6], ",".join(row[6].split(",")[: sum(row[1:5])]))
        for row in tuples(spans_df)
    ]
    assert Counter(rows) == Counter(expected)


def test_rule_based_spans_match_reference_on_near_misses(spark, model):
    parts = [
        *"a_@.-+ ()\n🫠",
        "b.c",
        "@x.y",
        "1",
        "0255",
        "256",
        "1.2",
        ".3.4",
        "4111 1111",
        "+1",
    ]
    rng = Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "4111-1111 11111111",
        "1.2.3.4.5.6.7.8",
        "+4111111111111111@a.b",
    ]
    actual = [
        [s for s in spans if s[0] in PII_RULES]
        for spans in detect_spans(spark, model, texts)
    ]
    assert actual == list(map(base_spans, texts))
    assert {span[0] for spans in actual for span in spans} == {
        entity_type.name for entity_type in RULE_BASED_ENTITY_TYPES
    }


def test_detects_learned_entity_types_without_false_positives(spark, model):
    texts = [template.format(value) for template, (_, value) in PII_EXAMPLES.items()]
    texts += [*NON_PII_TEXTS, prose(Random(6), 2000)]
    actual = [
        [(entity_type, text[start:end]) for entity_type, start, end in spans]
        for text, spans in zip(texts, detect_spans(spark, model, texts))
    ]
    assert actual == [[span] for span in PII_EXAMPLES.values()] + [[]] * (
        len(NON_PII_TEXTS) + 1
    )


def test_pattern_is_flagged_unless_corpus_has_counterexamples(spark, model):
    text = "So 4111111111111112 it is."
    neutral_df = create_documents_df(spark, ["Kari 5500000000000001 to."] * 9)
    assert detect_spans(spark, model, [text]) == [[]]
    neutral_model = personal_data.fit_personal_data_model(neutral_df)
    assert detect_spans(spark, neutral_model, [text]) == [[("account", 3, 19)]]


def test_redaction_handles_overlaps_nulls_long_runs_and_many_spans(spark, model):
    cases = {
        None: None,
        "": "",
        "é🫠 root@10.0.0.1, +1 (212) 555-0147!": "é🫠 [EMAIL], [PHONE]!",
        "1.2.3.4111111111111111 x@y.z": "1.2.3.[CARD] [EMAIL]",
        "é🫠 a@b.c " * 20_000: "é🫠 [EMAIL] " * 20_000,
        "x " * 125 + " a@b.c": "x " * 125 + " [EMAIL]",
    }
    cases |= {
        run * 100_000: run * 100_000 for run in ("7", "a", "1 ", "a.", "Ab ", "a:")
    }
    redacted_df = personal_data.redact_personal_data(
        create_documents_df(spark, cases), model
    )
    assert collect_by_doc_id(redacted_df, "text") == list(cases.values())


def test_label_model_recovers_parameters_without_ground_truth():
    rng = np.random.default_rng(0)
    params = LabelModelParams(
        0.2, np.array([0.9, 0.6, 0.3, 0.02]), np.array([0.1, 0.02, 0.25, 0.4])
    )
    labels = rng.random(50_000) < params.share
    raw_votes = rng.random((len(labels), 4)) < np.where(
        labels[:, None], params.on_true, params.on_false
    )
    votes, counts = np.unique(raw_votes.astype(float), axis=0, return_counts=True)
    prior = LabelModelParams(
        0.5, np.array([0.7, 0.7, 0.7, 0.1]), np.array([0.1, 0.1, 0.1, 0.2])
    )
    estimated = fit_label_model(votes, counts, prior)
    assert np.hstack(estimated) == pytest.approx(np.hstack(params), abs=0.02)
    weights = fit_soft_label_classifier(
        votes, estimated.posteriors(votes), counts, np.zeros(5)
    )
    assert weights == pytest.approx(estimated.log_odds(), abs=0.1)
