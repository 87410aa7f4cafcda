"""Pack tokenized documents into fixed-capacity sequences using best-fit decreasing.

See Ding et al., "Fewer Truncations Improve Language Modeling", 2024.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    desc,
    expr,
    lit,
    pmod,
    rpad,
    when,
    xxhash64,
)

from protkin.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from protkin.llm.subwords import SubwordTokenizer
from protkin.llm.tasks import ship_library, slices
from protkin.llm.texts import sanitize_text

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

_Batches = Iterator[pa.RecordBatch]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    documents_per_shard: int = 4096,
) -> DataFrame:
    """Return one row per document piece, assigned to a sequence of at most ``capacity`` tokens.

    Each document is tokenized and terminated with ``end_id``; null or empty text yields only that
    ID. Only documents that exceed the capacity are split, into full-length pieces and a remainder.
    The output columns are ``doc_id``, ``start`` (within the document), ``length``, ``doc_tokens``,
    ``ids`` (little-endian uint32), ``sequence_id`` and ``offset`` (within the sequence). Extra
    input columns are ignored. Duplicate rows and rows with a null ``doc_id`` are packed normally,
    and empty input produces empty output.

    Pieces are hash-partitioned into shards that are packed independently, longest first, with ties
    broken by ``doc_id`` and ``start``. This requires one shuffle, leaves at most one sequence per
    shard half empty, and is deterministic regardless of input partitioning.
    """
    if capacity < 1:
        raise ValueError("the capacity must be at least 1")
    ship_library(docs.sparkSession)
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        SubwordTokenizer(tokenizer_path)
    )

    def tokenize_and_split(batches: _Batches) -> _Batches:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in slices(batch["text"]):
                yield _split_into_pieces(
                    doc_ids, tokenizer.value.encode(texts).ended_by(end_id), capacity
                )
                doc_ids = doc_ids[len(texts) :]

    num_shards = max(1, math.ceil(docs.count() / documents_per_shard))
    return (
        docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            sanitize_text("text").alias("text"),
        )
        .mapInArrow(tokenize_and_split, _PIECES_SCHEMA)
        .withColumn("shard", pmod(xxhash64("doc_id", "start", "ids"), lit(num_shards)))
        .repartition("shard")
        .sortWithinPartitions(
            "shard", desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
        .mapInArrow(
            partial(_assign_to_sequences, capacity),
            f"{_PIECES_SCHEMA}, sequence_id long, offset long",
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ordered ``doc_ids`` and ``lengths``, ``n_tokens`` and ``ids``.

    Token IDs are padded to ``capacity`` unless the token count is a power of two.
    """
    padding = lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    concatenated_ids = expr(
        "aggregate(pieces.ids, X'', (ids, piece) -> concat(ids, piece))"
    )
    width = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)
    return (
        pieces.groupBy("sequence_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
            ),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            "n_tokens",
            rpad(
                concatenated_ids,
                (width * _TOKEN_ID_DTYPE.itemsize).cast("int"),
                padding,
            ).alias("ids"),
        )
    )


class OpenSequenceIndex:
    """A shard's open sequences, indexed by remaining capacity in a segment tree.

    Leaf ``r`` holds ``r`` if some sequence has exactly that remaining capacity, otherwise 0. Each
    internal node holds its subtree's maximum, so one root-to-leaf traversal finds the best fit.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the fullest sequence it fits in; return (sequence index, offset)."""
        if self._tree[1] < length:
            sequence_idx = self._opened
            remaining = self._capacity
            self._opened += 1
        else:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._tree[2 * node] < length)
            remaining = node - self._leaves
            sequence_idx = self._by_room[remaining].pop()
            self._refresh(remaining)
        if remaining > length:
            self._by_room[remaining - length].append(sequence_idx)
            self._refresh(remaining - length)
        return sequence_idx, self._capacity - remaining

    def _refresh(self, remaining: int) -> None:
        tree, node = self._tree, self._leaves + remaining
        tree[node] = remaining if self._by_room[remaining] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def _split_into_pieces(doc_ids: pa.Array, ids: Ragged, capacity: int) -> pa.RecordBatch:
    piece_counts = -(-ids.lengths // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    start = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    doc_tokens = ids.lengths[doc_indices]
    length = np.minimum(doc_tokens - start, capacity)
    id_bytes = (
        Ragged(ids.values, lengths_to_offsets(length))
        .to_binary(_TOKEN_ID_DTYPE)
        .cast(pa.binary())
    )
    return pa.record_batch(
        [doc_ids.take(doc_indices), start, length, doc_tokens, id_bytes],
        names=["doc_id", "start", "length", "doc_tokens", "ids"],
    )


def _assign_to_sequences(capacity: int, batches: _Batches) -> _Batches:
    """Assign sorted pieces to sequences, holding only the current shard's index in memory."""
    current_shard = None
    for batch in batches:
        sequence_ids, offsets = [], []
        for shard, length in zip(
            batch["shard"].to_pylist(), batch["length"].to_pylist()
        ):
            if shard != current_shard:
                current_shard = shard
                open_sequences = OpenSequenceIndex(capacity)
            sequence_idx, offset = open_sequences.place(length)
            sequence_ids.append(shard << 32 | sequence_idx)
            offsets.append(offset)
        yield (
            batch.drop_columns("shard")
            .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
            .append_column("offset", pa.array(offsets, pa.int64()))
        )
