"""Tests for SimHash fingerprints, the Hamming trie join and near-duplicate removal."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from protkin.llm import hamming_trie
from protkin.llm.queries import simhash_components
from protkin.llm.simhash import drop_near_duplicates
from tests import brute_force
from tests.llm.corpora import prose
from tests.support import tuples


def compute_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_close_pairs(fingerprints, max_distance):
    unsigned = np.array([value % 2**64 for value in fingerprints], np.uint64)
    is_close = np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
    return [(fingerprints[a], fingerprints[b]) for a, b in np.argwhere(is_close)]


def test_components_match_brute_force(spark, corpus, documents):
    rows = [(row["doc_id"], compute_simhash(row["text"])) for row in documents]
    components = brute_force.connected_components(
        brute_force_close_pairs(list({value for _, value in rows}), 2)
    )
    min_doc_ids = {
        components[value]: n
        for n, value in sorted((r for r in rows if None not in r))[::-1]
    }
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids.get(components[value]))
        for doc_id, value in rows
    ]
    assert Counter(tuples(simhash_components(spark, corpus))) == Counter(expected)


@pytest.mark.parametrize(
    ("distance", "node_size"), [(0, 999), (2, 999), (2, 120), (5, 150)]
)
def test_trie_join_components_match_brute_force(spark, distance, node_size):
    rng = Random(distance)
    values = {rng.getrandbits(64) for _ in range(300)}
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        bit_flips = (
            rng.sample(range(64), rng.randint(0, distance + 4)) for _ in range(220)
        )
        values |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    values = [value - 2**63 for value in values]
    fingerprints_df = (
        spark.createDataFrame(zip(values), "fingerprint long").coalesce(2).cache()
    )
    edges = tuples(
        hamming_trie.find_hamming_edges(fingerprints_df, distance, node_size)
    )
    assert len(edges) <= 4 * len(values)
    actual = brute_force.connected_components([*edges, *zip(values, values)])
    assert actual == brute_force.connected_components(
        brute_force_close_pairs(values, distance)
    )


def test_frontier_traversal_in_small_batches_finds_all_pairs(monkeypatch):
    monkeypatch.setattr(hamming_trie, "_PAIRS_PER_STEP", 7)
    leaves = np.unique(np.random.default_rng(0).integers(0, 1 << 12, 200, np.uint64))
    pair_indices = np.hstack(list(hamming_trie._find_close_leaf_pairs(leaves, 4, 2)))
    expected = [
        (a, b) for a, b in brute_force_close_pairs(leaves.tolist(), 2) if a <= b
    ]
    assert sorted(zip(*leaves[pair_indices].tolist())) == expected


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    long_text = prose(Random(0), 9000)
    other_text = prose(Random(1), 50)
    rows = [
        (None, long_text, "a"),
        (7, long_text + " ne", "b"),
        (9, long_text.upper(), "c"),
        *[(2, other_text, "d")] * 3,
        (2, "another text under the same id", "e"),
        (None, "no id at all", "f"),
        (4, None, "g"),
        (5, " ", "h"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    deduped_df = drop_near_duplicates(
        docs.selectExpr("*", "1 AS identity", "2 AS row").coalesce(2)
    )
    assert tuples(deduped_df, "fingerprint", "identity", "row") == [
        (name, 1, 2) for name in "bdefg"
    ]
