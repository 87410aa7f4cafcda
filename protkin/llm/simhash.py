"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnull,
    md5,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from protkin.llm.hamming_trie import find_hamming_edges
from protkin.llm.tasks import with_computed_columns
from protkin.llm.texts import sanitize_text
from protkin.operators.graph.contraction import find_connected_components
from protkin.operators.skew import lookup_join
from protkin.scratch import materialize, save

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLES_PER_STEP = 1 << 15


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the 64-bit SimHash of the full ``text`` as the long column ``fingerprint``.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates.
    Shingles are word n-grams, split on ASCII whitespace with A-Z lowercased. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return with_computed_columns(
        docs,
        sanitize_text("text"),
        _fingerprint_batch,
        "fingerprint long",
        shingle_words,
    )


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, including the row's own.
    Null and blank texts are duplicates of each other. A row with a null ``doc_id`` still forms
    edges but never supplies the component id. Duplicate rows are preserved; other columns are
    ignored.
    """
    fingerprints = materialize(
        with_simhash(docs, shingle_words).select("doc_id", "fingerprint")
    )
    components = _with_components(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
        max_distance,
    )
    component_ids = components.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    lookup = lookup_join(components, component_ids, "component").drop(
        "component", "first"
    )
    return lookup_join(fingerprints, lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all columns, per component of :func:`near_duplicate_components`.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by a hash of the text,
    then by a hash of the whole row.
    """
    doc_key = struct(isnull("doc_id"), "doc_id", xxhash64(sanitize_text("text"))).alias(
        "identity"
    )
    fingerprints = (
        with_simhash(docs, shingle_words)
        .groupBy("fingerprint", doc_key)
        .count()
        .groupBy("fingerprint")
        .agg(expr("min(struct(identity, count)) AS first"))
    )
    canonical = (
        _with_components(fingerprints, max_distance)
        .groupBy("component")
        .agg(expr("min(first) first"))
    )
    canonical_keys = save(
        canonical.select("first.*"), repeated=expr("count_if(count > 1)")
    )
    keyed_docs = docs.select(doc_key, struct("*").alias("row"))
    if canonical_keys.totals["repeated"]:
        rank = row_number().over(
            Window.partitionBy("identity").orderBy(md5(to_json("row")))
        )
        keyed_docs = keyed_docs.withColumn("copy", rank).filter("copy = 1")
    return keyed_docs.join(canonical_keys.frame, "identity", "left_semi").select(
        "row.*"
    )


def _with_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component`` to distinct fingerprints, so exact duplicates are never searched."""
    fingerprints = materialize(fingerprints)
    edges = find_hamming_edges(fingerprints.select("fingerprint"), max_distance)
    components = find_connected_components(edges).toDF("fingerprint", "component")
    joined = fingerprints.join(components, "fingerprint", "left")
    return materialize(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> list[tuple[int]]:
    return [
        (_fingerprint(text, shingle_words),)
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    hash_bytes = np.fromiter(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hash_bytes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hash_bytes[start : start + _SHINGLES_PER_STEP]).reshape(
            -1, 64
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hash_bytes)).view(np.int64)[0])
