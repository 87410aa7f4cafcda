"""Unigram language model with add-one smoothing: the baseline for the attention model."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from protkin.llm.ragged import lengths_to_offsets
from protkin.llm.tasks import (
    columns,
    ship_library,
    slices,
    flatten_struct,
    with_computed_columns,
)
from protkin.llm.texts import sanitize_text
from protkin.scratch import materialize, save

# Limits on the number and byte length of broadcast words; the rest are looked up with a join.
FREQUENT_WORDS = 500_000
_FREQUENT_WORD_BYTES = 64
_SLICE_BYTES = 16 << 20


def unigram_scores(
    docs: DataFrame, is_training: Column, max_frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Replace ``text`` with its score under a unigram model fit on the ``is_training`` rows.

    Tokens are words split on ASCII whitespace with A-Z lowercased, followed by an end-of-sequence
    (EOS) token; null or empty text has only EOS. Adds ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` (N) and ``base_score``, the sum of
    log10((count + 1) / (N + distinct + 1)). Without training rows every score is 0. Other columns
    pass through unless an output column has the same name. Duplicate rows are counted and scored
    once per occurrence.

    The most frequent words would be hot keys in a join, so their counts are broadcast and looked
    up map-side. Only the remaining rare words are shuffled and joined to their counts.
    """
    ship_library(docs.sparkSession)
    texts = docs.filter(is_training).select(sanitize_text("text").alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "word string, count long")
    counts = save(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        tokens=expr("nvl(sum(count), 0)"),
        ends=expr("nvl(max(if(word = '', count, 0)), 0)"),
    )
    total_tokens = counts.totals["tokens"]
    eos_count = counts.totals["ends"]
    nested = docs.select("text", struct("*").dropFields("text").alias("row"))
    schema = "n_words long, n_known long, log_counts double, rare array<string>"
    frequent = _most_frequent_words(counts.frame, max_frequent_words)
    partial_scores = materialize(
        with_computed_columns(
            nested,
            sanitize_text("text"),
            _lookup_word_counts,
            schema,
            frequent,
            slice_bytes=_SLICE_BYTES,
        )
        .drop("text")
        .withColumn("row_id", monotonically_increasing_id())
    )
    rare_scores = (
        partial_scores.selectExpr("row_id", "explode(rare) AS word")
        .join(counts.frame, "word")
        .groupBy("row_id")
        .agg(
            expr("count(1) AS rare_known"),
            expr("sum(log10(count + 1)) AS rare_log_counts"),
        )
    )
    log_counts = expr("log_counts + nvl(rare_log_counts, 0)") + math.log10(
        eos_count + 1
    )
    return flatten_struct(
        partial_scores.join(rare_scores, "row_id", "left"),
        "row",
        n_tokens=col("n_words") + 1,
        n_known=expr("n_known + nvl(rare_known, 0)") + int(eos_count > 0),
        train_tokens=lit(total_tokens).cast("long"),
        base_score=log_counts
        - (col("n_words") + 1) * math.log10(total_tokens + counts.rows + 1),
    )


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect counts for up to ``limit`` of the most frequent words, using a histogram cutoff."""
    short_words = counts.filter(octet_length("word") <= _FREQUENT_WORD_BYTES)
    bucket = floor(8 * log2("count"))
    for bucket_id, num_words in sorted(
        short_words.groupBy(bucket).agg(count("*")).collect(), reverse=True
    ):
        if (limit := limit - num_words) < 0:
            return short_words.filter(bucket > bucket_id).toArrow()
    return short_words.toArrow()


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of lowercased words and the offsets that delimit each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        tokens.flatten().filter(non_empty),
        lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts per slice of a partition. EOS is counted as the empty string."""
    for batch in batches:
        for texts in slices(batch["text"], _SLICE_BYTES):
            words = pa.table({"word": _split_words(texts)[0]}).group_by(
                "word", use_threads=False
            )
            counts = words.aggregate([([], "count_all")]).columns
            yield pa.record_batch(
                [column.combine_chunks() for column in counts], ["word", "count"]
            )
            yield pa.record_batch(
                {"word": pa.array([""], texts.type), "count": [len(texts)]}
            )


def _lookup_word_counts(texts: pa.Array, frequent: pa.Table) -> pa.StructArray:
    words, offsets = _split_words(texts)
    indices = pc.index_in(words, frequent["word"]).fill_null(-1).to_numpy()
    rare_offsets = lengths_to_offsets(indices < 0)[offsets]
    log_counts = np.log10(np.append(frequent["count"], 0) + 1).take(
        np.append(indices, -1)
    )
    return columns(
        n_words=np.diff(offsets),
        n_known=np.diff(offsets - rare_offsets),
        log_counts=np.add.reduceat(log_counts, offsets[:-1]) * (np.diff(offsets) > 0),
        rare=pa.ListArray.from_arrays(
            pa.array(rare_offsets, pa.int32()), words.filter(indices < 0)
        ),
    )
