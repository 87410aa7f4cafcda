"""Test that sequence packing keeps each token once, respects capacity and wastes little space."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from protkin.llm.packing import OpenSequenceIndex, assemble_sequences, pack_documents
from protkin.llm.queries import packed_pieces
from protkin.llm.tables import BYTE_BPE, resolve_tokenizer_path
from tests.llm.corpora import create_documents_df, prose
from tests.support import collect_rows, tuples


def sequence_lengths(chunks):
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    return list(lengths.values())


def test_chunks_match_reference_tokenizer_and_fill_sequences(spark, corpus, documents):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    expected = []
    for row in documents:
        ids = np.array(
            tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [0],
            "<u4",
        )
        for start in range(0, len(ids), 1024):
            chunk = ids[start : start + 1024]
            expected.append(
                (row["doc_id"], start, len(chunk), zlib.crc32(chunk), len(ids))
            )
    chunks = collect_rows(packed_pieces(spark, corpus))
    assert Counter(tuple(chunk.values())[:5] for chunk in chunks) == Counter(expected)
    lengths = sequence_lengths(chunks)
    assert max(lengths, default=0) <= 1024
    assert len(lengths) <= 1.02 * sum(lengths) / 1024 + 2


@pytest.mark.parametrize("capacity", [1, 16, 100])
def test_index_matches_brute_force_best_fit(capacity):
    rng = Random(capacity)
    index = OpenSequenceIndex(capacity)
    free_space = {}
    for length in rng.choices(range(1, capacity + 1), k=500):
        best_fit = min(
            (free for free in free_space.values() if free >= length), default=capacity
        )
        sequence_id, offset = index.place(length)
        assert free_space.get(sequence_id, capacity) == best_fit == capacity - offset
        free_space[sequence_id] = best_fit - length


def test_sharded_packing_is_independent_of_partitioning(spark):
    rng = Random(2)
    docs_df = create_documents_df(
        spark, [prose(rng, rng.randint(0, 30)) for _ in range(400)]
    )
    docs_df = docs_df.selectExpr("*", "1 AS shard", "2 AS length")
    packed_df, repartitioned_df = (
        pack_documents(
            df, resolve_tokenizer_path(BYTE_BPE), capacity=48, documents_per_shard=100
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    assert tuples(packed_df) == tuples(repartitioned_df)
    assert (
        sum(length <= 24 for length in sequence_lengths(collect_rows(packed_df))) <= 4
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    docs_df = create_documents_df(spark, ["a a a a", "b b b", "c c c c c c c", "d d d"])
    chunks_df = pack_documents(docs_df, resolve_tokenizer_path(BYTE_BPE), capacity=6)
    sequences = tuples(
        assemble_sequences(chunks_df, 6, pad_id=9), "doc_ids", "lengths", "ids"
    )
    assert [
        (*fields, np.frombuffer(ids, "<u4").tolist()) for *fields, ids in sequences
    ] == [
        ([0], [5], [64, 257, 257, 257, 0, 9]),
        ([1], [4], [65, 275, 275, 0]),
        ([2], [6], [66, 269, 269, 269, 269, 269]),
        ([3, 2], [4, 2], [67, 288, 288, 0, 269, 0]),
    ]
