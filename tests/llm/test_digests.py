"""Test that digests cover the full text and that similarity decreases as texts diverge."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from protkin.llm import digests
from tests.llm.corpora import collect_by_doc_id, create_documents_df, prose


def decode_digest(digest):
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(digest[8:])
        for shift in (6, 4, 2, 0)
    ]


def compute_similarities(spark, text, candidates):
    df = digests.with_digest(
        create_documents_df(spark, candidates).selectExpr("*", "0 AS fingerprint")
    )
    similarity = digests.digest_similarity(
        lit(digests.digest(text.encode())), col("fingerprint")
    )
    return collect_by_doc_id(df.withColumn("likeness", similarity), "likeness")


def test_counts_all_triplets_regardless_of_chunk_size(monkeypatch):
    text = prose(Random(0), 300, "vo").encode()
    counts = digests.triplet_counts(text)
    monkeypatch.setattr(digests, "_BYTES_PER_STEP", 1)
    assert (
        counts.sum() == 6 * len(text) and (digests.triplet_counts(text) == counts).all()
    )


def test_codes_match_bucket_count_quartiles():
    text = Random(1).randbytes(500_000)
    codes = decode_digest(digests.digest(text))
    assert list(Counter(codes).values()) == pytest.approx([64] * 4, abs=4)
    assert [
        code for _, code in sorted(zip(digests.triplet_counts(text), codes))
    ] == sorted(codes)


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text, other = (prose(Random(seed), 900)[:4000] for seed in (2, 3))
    variants = [
        text[:offset] + other[offset:] for offset in (4000, 3999, 3600, 2000, 0)
    ]
    scores = compute_similarities(
        spark, text, [*variants, prose(Random(4), 500, "vo"), "ka", None]
    )
    assert scores == sorted(set(scores), reverse=True)
    assert scores[0] == 1 and scores[1] > 0.95 and scores[-1] == 0


def test_digests_distinguish_short_and_empty_texts(spark):
    assert digests.digest(b"") == "0" * 136
    assert compute_similarities(spark, "", [None, "", "a"]) == [1, 1, 0]
    identical, similar, unrelated = compute_similarities(
        spark, "abcd", ["abcd", "abce", "wxyz"]
    )
    assert identical == 1 and similar > 0.5 > 0.1 > unrelated


def test_similarity_matches_weighted_jaccard_of_codes(spark):
    first, second = ("00000000" + Random(seed).randbytes(64).hex() for seed in (5, 6))
    code_pairs = list(zip(decode_digest(first), decode_digest(second)))
    similarity = digests.digest_similarity(lit(first), col("other"))
    df = spark.createDataFrame([(second,), (None,)], "other string")
    expected = pytest.approx(sum(map(min, code_pairs)) / sum(map(max, code_pairs)))
    assert [row[0] for row in df.select(similarity).collect()] == [expected, None]
