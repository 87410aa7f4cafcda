"""Tests for scalar column expressions."""

import pytest
from pyspark.sql.functions import col, expr, size

from protkin.functions import domains, labels, text


def apply(spark, function, data_type, cases):
    """Apply ``function`` to each case's input and return ``(input, result)`` pairs."""
    df = spark.createDataFrame([(value,) for value, _ in cases], f"value {data_type}")
    return [tuple(row) for row in df.select("value", function(col("value"))).collect()]


TEXT_CASES = {
    domains.domain_list: [
        ("I1;;  ;I2;", ["I1", "I2"]),
        ("I2; I1;i1;I2", ["I2", " I1", "i1", "I2"]),
        ("\t;\u00a0;\u2003\n;a\nb", ["a\nb"]),
        ("", []),
        (None, []),
    ],
    domains.trimmed_domain_list: [
        ("I1; I2\t; ;\u00a0I1", ["I1", "I2", "I1"]),
        (None, []),
    ],
    text.strip: [("\u3000 a b\r\n", "a b"), (" ", ""), (None, None)],
    labels.ec_numbers: [
        ("1.1; 2.2; 1.1; ", ["1.1", "2.2"]),
        ("1.1;2.2", ["1.1;2.2"]),
        ("", []),
    ],
    labels.ec_class: [
        ("7.1", 7),
        ("12", 1),
        *((x, None) for x in ("8.1", " 1", "", "\u0663")),
    ],
    labels.ec_branches: [
        ("2.7.-.-", ["2", "2.7"]),
        ("1.1.1.n2; 1.2.-.-", ["1", "1.1", "1.2", "1.1.1", "1.1.1.n2"]),
        ("2.7x.1.1", ["2"]),
        ("-.1.1.1", []),
    ],
}


@pytest.mark.parametrize("function", TEXT_CASES)
def test_parses_text(spark, function):
    assert (
        apply(spark, function, "string", TEXT_CASES[function]) == TEXT_CASES[function]
    )


def test_parses_long_domain_list_without_truncation(spark):
    long_text = expr("repeat(' ', 100000) || repeat(';D', 100000)")
    assert (
        spark.range(1).select(size(domains.domain_list(long_text))).first()[0]
        == 100_000
    )


def test_jaccard_ignores_order_and_duplicates_and_is_zero_for_empty_sets(spark):
    cases = [
        ([["a", "a", "b"], ["b", "a"]], 1.0),
        ([["a", "b"], ["b", "c", None]], 1 / 3),
        ([["a"], ["A"]], 0.0),
        ([[], []], 0.0),
        ([None, ["a"]], 0.0),
    ]

    def jaccard(pair):
        return domains.jaccard(domains.domain_set(pair[0]), domains.domain_set(pair[1]))

    assert apply(spark, jaccard, "array<array<string>>", cases) == cases


def test_set_digest_avoids_concatenation_collisions(spark):
    cases = [(["a", "b"], None), (["a;b"], None), (['a","b'], None), (["ab"], None)]
    digests = apply(spark, domains.set_digest, "array<string>", cases)
    assert len({bytes(digest) for _, digest in digests}) == len(cases)


def test_similarity_band_boundaries(spark):
    cases = [
        (0.5, "low"),
        (0.51, "middle"),
        (0.7, "high"),
        (0.99, "high"),
        (1.0, "equal"),
    ]
    assert apply(spark, labels.similarity_band, "double", cases) == cases
