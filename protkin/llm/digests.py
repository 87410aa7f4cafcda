"""Similarity digests based on the quartiles of byte-triplet counts.

The scheme follows Oliver, Cheng and Chen, "TLSH - A Locality Sensitive Hash", 2013, with a custom
hash function and layout. A digest is 136 hexadecimal digits: one byte each for a checksum, the log
of the text length and two quartile ratios, followed by two bits for each of 256 buckets.
"""

import math
import zlib
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    conv,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    substring,
)

from protkin.llm.tasks import with_computed_columns
from protkin.llm.texts import sanitize_text

_WINDOW = 5
_BUCKETS = 256
# One odd multiplier for each combination of two earlier bytes in the window.
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xCC9E2D51)
_BYTES_PER_STEP = 1 << 16
_LENGTH_STEPS_PER_DOUBLING = 4
_RATIO_STEPS = 32
# Per header field: (maximum similarity penalty, difference at which the penalty saturates).
_HEADER_PENALTIES = {
    "checksum": (0.001, 1),
    "length": (0.25, 4 * _LENGTH_STEPS_PER_DOUBLING),
    "first_ratio": (0.05, _RATIO_STEPS // 2),
    "second_ratio": (0.05, _RATIO_STEPS // 2),
}


def with_digest(
    docs: DataFrame, text: str = "text", output: str = "fingerprint"
) -> DataFrame:
    """Add a column with the digest of each full text. Identical texts have identical digests.

    Texts of any length are supported; the digest of a null or empty text is all zeros.
    """
    return with_computed_columns(
        docs, sanitize_text(text), _digest_batch, f"`{output}` string"
    )


def digest_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two digests in [0, 1]: 1 only if equal, null if either is null.

    Bucket distance is the total difference between quartile codes divided by the sum of the larger
    codes, so buckets that are empty in both texts are ignored. Each header field adds a capped
    penalty. Unrelated long texts in the same language score about 0.5, and lightly edited copies
    score above 0.9.
    """

    def extract_field(digest: Column, offset: int, num_bytes: int) -> Column:
        return conv(substring(digest, 2 * offset + 1, 2 * num_bytes), 16, 10).cast(
            "long"
        )

    def thermometer_encode(codes: Column) -> Column:
        """Expand sixteen 2-bit codes to three bits each, so that code n has n bits set."""
        low, high = (
            shiftright(codes, shift).bitwiseAND(0x55555555) for shift in (0, 1)
        )
        return (
            low.bitwiseOR(high)
            + shiftleft(high, 1)
            + shiftleft(low.bitwiseAND(high), 32)
        )

    header_size = len(_HEADER_PENALTIES)
    distance, max_code_sum = lit(0), lit(0)
    for offset in range(header_size, header_size + _BUCKETS // 4, 4):
        a, b = (
            thermometer_encode(extract_field(digest, offset, 4))
            for digest in (left, right)
        )
        distance += bit_count(a.bitwiseXOR(b))
        max_code_sum += bit_count(a.bitwiseOR(b))
    penalties = (
        max_penalty
        * least(
            F.abs(extract_field(left, i, 1) - extract_field(right, i, 1)) / max_diff,
            lit(1.0),
        )
        for i, (max_penalty, max_diff) in enumerate(_HEADER_PENALTIES.values())
    )
    return (1 - distance / greatest(max_code_sum, lit(1))) * (
        1 - reduce(add, penalties)
    )


def digest(text: bytes) -> str:
    """Compute the hex digest of a single text."""
    counts = triplet_counts(text)
    quartiles = np.sort(counts)[_BUCKETS // 4 - 1 : -1 : _BUCKETS // 4]
    codes = np.searchsorted(quartiles, counts)
    ratios = quartiles[:2] * _RATIO_STEPS // max(quartiles[2], 1)
    log_length = int(math.log2(len(text) + 1) * _LENGTH_STEPS_PER_DOUBLING)
    body = codes.reshape(-1, 4) @ (64, 16, 4, 1)
    return bytes(
        [zlib.crc32(text) & 0xFF, log_length, *ratios.tolist(), *body.tolist()]
    ).hex()


def triplet_counts(text: bytes) -> np.ndarray:
    """Count the triplets in each hash bucket. A triplet is a byte and two of the four before it.

    The text is left-padded with zeros, so that even its first byte has triplets.
    """
    padded = np.frombuffer(bytes(_WINDOW - 1) + text, np.uint8)
    counts = np.zeros(_BUCKETS, np.int64)
    for start in range(0, len(text), _BYTES_PER_STEP):
        chunk = padded[start : start + _BYTES_PER_STEP + _WINDOW - 1].astype(np.uint32)
        size = len(chunk) - _WINDOW + 1
        middle = chunk << 8
        last = chunk[_WINDOW - 1 :] << 16
        hashes = np.empty((len(_MULTIPLIERS), size), np.uint32)
        for row, (a, b) in zip(hashes, combinations(range(_WINDOW - 1), 2)):
            np.bitwise_or(chunk[a : a + size], middle[b : b + size], out=row)
        hashes |= last
        hashes *= np.array(_MULTIPLIERS, np.uint32)[:, None]
        counts += np.bincount((hashes >> 24).ravel(), minlength=_BUCKETS)
    return counts


def _digest_batch(texts: pa.Array) -> list[tuple[str]]:
    return [(digest(text),) for text in texts.cast(pa.binary()).to_pylist()]
