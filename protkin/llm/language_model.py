"""Train a causal self-attention model on a full corpus and score texts with it.

Training uses local SGD with model averaging. Training tokens are hash-partitioned into a few
phases and, within each phase, into shards of bounded size. Each task starts from the current
weights and trains on one shard; Spark averages the results to produce the next weights. Early
phases are short because averaging only works for models that share a good starting point. Each
task depends only on its shard, so a failed task can simply be retried.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from protkin.llm.attention import Architecture, Network
from protkin.llm.ragged import Ragged
from protkin.llm.subwords import SubwordTokenizer
from protkin.llm.tasks import (
    columns,
    assign_shards,
    slices,
    flatten_struct,
    with_computed_columns,
)
from protkin.llm.texts import sanitize_text
from protkin.scratch import materialize


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each epoch is a full pass over the training tokens.

    ``phase_ends`` lists the fractions of an epoch at which weights are averaged across tasks.
    """

    epochs: int = 1
    phase_ends: tuple[float, ...] = (1 / 64, 1 / 8, 1 / 2, 1)
    tokens_per_shard: int = 2_000_000
    windows_per_step: int = 128
    learning_rate: float = 0.03


@dataclass(frozen=True)
class _Model:
    network: Network
    weights: np.ndarray


# Texts are split into chunks of this many tokens so that a long text cannot cause shard skew.
_RUN_TOKENS = 4096
_RANDOM_RANGE = 1 << 30


def attention_scores(
    docs: DataFrame,
    is_training: Column,
    tokenizer_path: str,
    architecture: Architecture = Architecture(),
    settings: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on all rows where ``is_training`` is true, then replace ``text`` with its ``score``.

    The score is the log10 probability of the text's subword IDs plus one end token; ``n_subwords``
    counts these tokens. A null or empty text consists of only the end token. With no training rows,
    all IDs are equally likely. Other columns pass through unless they share a name with an output
    column, and identical texts get the same score up to rounding. Shards are assigned by hashing on
    ``doc_id``, so the model does not depend on the input partitioning.
    """
    subwords = SubwordTokenizer(tokenizer_path)
    id_to_token = {token_id: token for token, token_id in subwords.vocabulary().items()}
    end_id = max(id_to_token) + 1
    alphabetical_ids = np.array(
        sorted(range(end_id + 1), key=lambda i: id_to_token.get(i, ""))
    )

    other_cols = struct("*").dropFields("text")
    nested_df = docs.select(
        "text", is_training.alias("training"), other_cols.alias("row")
    )
    encoded = with_computed_columns(
        nested_df, sanitize_text("text"), _encode, "ids binary", subwords, end_id
    )
    encoded = materialize(encoded.drop("text"))
    train_df = encoded.filter("training").select("row.doc_id", "ids")
    network = Network(architecture, _token_counts(train_df, end_id), alphabetical_ids)
    model = _train(train_df, network, settings)
    scored_df = with_computed_columns(
        encoded, col("ids"), _score, "n_subwords long, score double", model
    )
    return flatten_struct(
        scored_df, "row", n_subwords=col("n_subwords"), score=col("score")
    )


def _token_id_dtype(end_id: int) -> np.dtype:
    return np.min_scalar_type(end_id)


def _encode(texts: pa.Array, subwords: SubwordTokenizer, end_id: int) -> pa.StructArray:
    return columns(
        ids=subwords.encode(texts).ended_by(end_id).to_binary(_token_id_dtype(end_id))
    )


def _token_counts(encoded: DataFrame, end_id: int) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(end_id + 1, np.int64)
        for texts in (texts for batch in batches for texts in slices(batch["ids"])):
            ids = Ragged.of_bytes(texts, _token_id_dtype(end_id)).values
            counts += np.bincount(ids, minlength=len(counts))
        yield pa.record_batch(
            {"position": np.flatnonzero(counts), "value": counts[counts > 0]}
        )

    return _sum_by_position(
        encoded.mapInArrow(count_tokens, "position long, value long"), end_id + 1
    )


def _sum_by_position(partials_df: DataFrame, size: int) -> np.ndarray:
    sums = partials_df.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["position"].to_numpy(), sums["value"].to_numpy(), size)


def _train(encoded: DataFrame, network: Network, settings: TrainingConfig) -> _Model:
    chunk_bytes = _RUN_TOKENS * _token_id_dtype(network.end_id).itemsize
    chunks_df = encoded.selectExpr(
        "doc_id",
        f"posexplode(transform(sequence(1, length(ids), {chunk_bytes}),"
        f" start -> substring(ids, start, {chunk_bytes}))) AS (run, ids)",
    )
    model = _Model(network, network.initial_weights())
    for epoch in range(settings.epochs):
        bucket = pmod(xxhash64(lit(epoch), "doc_id", "run", "ids"), lit(_RANDOM_RANGE))
        for start, end in pairwise((0, *settings.phase_ends)):
            num_shards = math.ceil(
                network.corpus_tokens * (end - start) / settings.tokens_per_shard
            )
            phase_df = chunks_df.filter(
                (bucket >= start * _RANDOM_RANGE) & (bucket < end * _RANDOM_RANGE)
            )
            sharded_df = assign_shards(
                phase_df.select(bucket.alias("shard"), "ids"), num_shards
            )
            model = _train_phase(model, sharded_df, settings)
    return model


def _train_phase(
    model: _Model, sharded_df: DataFrame, settings: TrainingConfig
) -> _Model:
    """Train one model per ``shard`` and return their average, weighted by token count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        sorted_chunks = shard["ids"].combine_chunks().sort()
        ids = Ragged.of_bytes(
            sorted_chunks, _token_id_dtype(model.network.end_id)
        ).values
        weights = model.network.train(
            model.weights,
            ids,
            settings.windows_per_step,
            settings.learning_rate,
            seed=len(ids),
        )
        values = np.append(weights, 1).astype(float) * len(ids)
        return pa.table({"position": np.arange(len(values)), "value": values})

    weights_df = sharded_df.groupBy("shard").applyInArrow(
        train_shard, "position long, value double"
    )
    sums = _sum_by_position(weights_df, len(model.weights) + 1)
    weighted_sum, num_tokens = sums[:-1], sums[-1]
    return (
        _Model(model.network, (weighted_sum / num_tokens).astype(np.float32))
        if num_tokens
        else model
    )


def _score(encoded: pa.Array, model: _Model) -> pa.StructArray:
    texts = Ragged.of_bytes(encoded, _token_id_dtype(model.network.end_id))
    log_probs = model.network.token_log_probabilities(model.weights, texts)
    return columns(
        n_subwords=texts.lengths, score=np.add.reduceat(log_probs, texts.offsets[:-1])
    )
