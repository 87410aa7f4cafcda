"""Subword tokenization using a Hugging Face ``tokenizers`` JSON file."""

import json
import re
import sys
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from protkin.llm.merges import BpeMerges
from protkin.llm.ragged import Ragged, lengths_to_offsets
from protkin.llm.texts import character_starts, code_points

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_SAMPLE_CHAR_BY_CLASS = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
# English contractions that byte-level tokenizers treat as separate words.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


class SubwordTokenizer:
    """Tokenizer that produces the same ids as ``tokenizers`` with ``add_special_tokens=False``.

    Plain byte-level BPE uses a fast path that merges each distinct word only once per batch and
    skips offset tracking, which is several times faster. Other configurations, and batches that
    contain a literal special token, fall back to the library.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")

    def vocabulary(self) -> dict[str, int]:
        """Return the token-to-id mapping."""
        return Tokenizer.from_str(self._definition).get_vocab()

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids, without truncation."""
        if self._byte_level and (
            ids := self._byte_level.encode(Ragged.of_bytes(texts))
        ):
            return ids
        encodings = self._library.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        values = np.fromiter(
            (token for encoding in encodings for token in encoding.ids), np.int32
        )
        return Ragged(
            values, lengths_to_offsets([len(encoding) for encoding in encodings])
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _byte_level(self) -> "_ByteLevelBpe | None":
        config = json.loads(self._definition)
        return _ByteLevelBpe(config) if _ByteLevelBpe.fits(config) else None


class _ByteLevelBpe:
    @staticmethod
    def fits(config: dict) -> bool:
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        return (
            (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
            and pre_tokenizer.get("use_regex", True)
            and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
            and not any(model.get(option) for option in unsupported)
            and model["vocab"].keys() >= set(ByteLevel.alphabet())
        )

    def __init__(self, config: dict) -> None:
        vocab = config["model"]["vocab"]
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        self._merges = BpeMerges(
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(pairs)
            }
        )
        self._special = [token["content"] for token in config["added_tokens"]]
        self._classes = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        # Printable bytes map to themselves; the rest map to code points starting at U+0100.
        alphabet = set(ByteLevel.alphabet())
        substitutes = map(chr, range(0x100, 0x200))
        chars = (
            chr(byte) if chr(byte) in alphabet else next(substitutes)
            for byte in range(256)
        )
        self._byte_ids = np.array([vocab[char] for char in chars])

    def encode(self, texts: Ragged) -> Ragged | None:
        joined = texts.values.tobytes().decode()
        if any(token in joined for token in self._special):
            return None
        char_offsets = character_starts(texts.values)
        is_word_start = np.zeros(len(texts.values), bool)
        is_word_start[char_offsets] = self._word_starts(
            joined, np.searchsorted(char_offsets, texts.offsets)
        )
        return self._merges.encode(
            texts,
            is_word_start,
            lambda words: Ragged(self._byte_ids[words.values], words.offsets),
        )

    def _word_starts(self, joined: str, text_starts: np.ndarray) -> np.ndarray:
        """Return a boolean mask of word starts.

        A word is a run of characters of the same class, with at most one leading space.
        """
        codes = code_points(joined)
        classes = self._classify(codes)
        is_text_start = np.zeros(len(codes) + 1, bool)
        is_text_start[text_starts] = True
        is_last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_start[1:-1]
        )
        is_word_start = is_text_start.copy()
        is_word_start[1:-1] |= (classes[:-1] != classes[1:]) & (codes[:-1] != ord(" "))
        is_word_start[:-2] |= is_last_space
        for contraction in _CONTRACTION.finditer(joined):
            start, end = contraction.span()
            if is_word_start[start] and not is_text_start[start + 1 : end].any():
                is_word_start[start + 1], is_word_start[end] = False, True
        return is_word_start[:-1]

    def _classify(self, codes: np.ndarray) -> np.ndarray:
        """Classify code points, probing the library for unseen ones to match its Unicode tables."""
        classes = self._classes.take(codes)
        if classes.all():
            return classes
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in np.unique(codes[classes == _UNSEEN]):
            matches = (
                char_class
                for char_class, sample in _SAMPLE_CHAR_BY_CLASS.items()
                if len(split(sample + chr(code))) < 2
            )
            self._classes[code] = next(matches, _SPACE)
        return self._classes.take(codes)
