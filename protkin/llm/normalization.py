"""SentencePiece text normalization with byte-level alignment to the source."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

import numpy as np

from protkin.llm.texts import character_starts

# SentencePiece's whitespace marker. Models treat it the same as a space in input text.
SPACE_MARK = "▁".encode()


class Aligned(NamedTuple):
    """Text with a source offset for each byte, plus a trailing end offset."""

    text: bytes
    origins: np.ndarray

    def without(self, indices: np.ndarray) -> "Aligned":
        """Return a copy with the bytes at ``indices`` removed."""
        text = np.delete(np.frombuffer(self.text, np.uint8), indices).tobytes()
        return Aligned(text, np.delete(self.origins, indices))


class CharacterMap:
    """Compiled normalization rules: a double-array trie of source strings, then replacements."""

    def __init__(self, compiled: bytes) -> None:
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        self._replacements = compiled[trie_end:]

    def apply(self, source: bytes) -> Aligned:
        """Apply longest-prefix replacements left to right, leaving unmatched characters unchanged.

        Every byte of a replacement is aligned to the start of its match.
        """
        parts, origins, cursor = [], [], 0
        for start, end, offset in self._longest_matches(
            np.frombuffer(source, np.uint8)
        ):
            if start >= cursor:
                replacement = self._replacements[
                    offset : self._replacements.index(0, offset)
                ]
                parts += [source[cursor:start], replacement]
                origins += [np.arange(cursor, start), np.full(len(replacement), start)]
                cursor = end
        origins.append(np.arange(cursor, len(source) + 1))
        return Aligned(b"".join([*parts, source[cursor:]]), np.concatenate(origins))

    def _longest_matches(self, source: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Traverse the trie from all characters at once; yield (start, end, replacement offset)."""
        if not len(self._units):
            return iter(())
        starts = character_starts(source)
        ends, replacement_offsets = np.zeros((2, len(source)), np.int64)
        nodes = np.full(len(starts), _child_offset(self._units[0]))
        depth = 0
        while len(starts):
            labels = source[starts + depth]
            units = self._units[nodes ^ labels]
            depth = depth + 1
            nodes = nodes ^ labels ^ _child_offset(units)
            is_active = units & (1 << 31 | 0xFF) == labels
            is_terminal = is_active & (units & 1 << 8 != 0)
            ends[starts[is_terminal]] = starts[is_terminal] + depth
            replacement_offsets[starts[is_terminal]] = (
                self._units[nodes[is_terminal]] & (1 << 31) - 1
            )
            is_active &= starts + depth < len(source)
            starts = starts[is_active]
            nodes = nodes[is_active]
        matched = np.flatnonzero(ends)
        return zip(
            matched.tolist(),
            ends[matched].tolist(),
            replacement_offsets[matched].tolist(),
        )


def _child_offset(units: np.ndarray) -> np.ndarray:
    return units >> 10 << ((units & 1 << 9) >> 6)


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's normalization settings. Spaces are left unescaped in the output."""

    character_map: CharacterMap
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    def normalize(self, source: bytes) -> Aligned:
        """Return the normalized text to tokenize, aligned with ``source``."""
        mapped = self.character_map.apply(source)
        if self.remove_extra_spaces:
            is_space = np.frombuffer(b" " + mapped.text, np.uint8) == ord(" ")
            mapped = mapped.without(np.flatnonzero(is_space[:-1] & is_space[1:]))
        if SPACE_MARK in mapped.text:
            # 0xFF never occurs in UTF-8, so it is a safe sentinel for the marker's two extra bytes.
            padded = mapped.text.replace(SPACE_MARK, b" \xff\xff")
            padding_indices = np.flatnonzero(np.frombuffer(padded, np.uint8) == 0xFF)
            mapped = Aligned(padded, mapped.origins).without(padding_indices)
        text, origins = mapped
        if self.add_dummy_prefix and source:
            start = (
                self._leading_spaces(source[: origins[0]])
                if self.remove_extra_spaces
                else 0
            )
            text = b" " + text
            origins = np.append(start, origins)
        if self.remove_extra_spaces:
            text = text.rstrip(b" ")
        return Aligned(text, origins[: len(text) + 1])

    def _leading_spaces(self, dropped_prefix: bytes) -> int:
        """Count leading whitespace bytes, which no piece covers.

        Any other dropped bytes belong to the first piece.
        """
        characters = map(str.encode, dropped_prefix.decode())
        spaces = takewhile(
            lambda char: self.character_map.apply(char).text == b" ", characters
        )
        return sum(map(len, spaces))
