"""Vectorized byte-pair encoding (BPE) merges over the distinct words in a batch of texts."""

import heapq
from collections.abc import Callable, Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

from protkin.llm.ragged import Ragged, lengths_to_offsets

_GAP = -1
_NO_MERGE_RANK = 1 << 30
# Length buckets for padded, vectorized merging. Longer words are merged individually.
_WIDTHS = (8, 12, 16, 32, 64)


class BpeMerges:
    """BPE merge rules for adjacent symbols, applied lowest rank first and leftmost on ties."""

    def __init__(self, rules: Mapping[tuple[int, int], tuple[int, int]]) -> None:
        """Index ``rules``, which maps each symbol pair to its rank and merged symbol."""
        self._rules = dict(rules)
        self._pairs = pd.Index(
            [left << 32 | right for left, right in rules], dtype=np.int64
        )
        # The last entry is a sentinel for pairs with no merge rule.
        self._ranks = np.array(
            [rank * _WIDTHS[-1] for rank, _ in rules.values()] + [_NO_MERGE_RANK]
        )
        self._joined = np.array([merged_id for _, merged_id in rules.values()] + [_GAP])

    def encode(
        self,
        texts: Ragged,
        word_starts: np.ndarray,
        to_symbols: Callable[[Ragged], Ragged],
    ) -> Ragged:
        """Encode ``texts`` as token IDs, starting a new word wherever ``word_starts`` is true.

        ``to_symbols`` converts the bytes of each word to its initial, unmerged symbols.
        """
        is_boundary = np.append(word_starts, True)
        is_boundary[texts.offsets] = True
        words = Ragged(texts.values, np.flatnonzero(is_boundary))
        distinct = words.to_binary().dictionary_encode()
        merged = self._merge(to_symbols(Ragged.of_bytes(distinct.dictionary)))
        ids = merged.take(distinct.indices.to_numpy())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(words.offsets, texts.offsets)]
        )

    def _merge(self, words: Ragged) -> Ragged:
        symbols = np.append(words.values.astype(np.int64), _GAP)
        starts = words.offsets[:-1]
        lengths = words.lengths
        for prev_width, width in pairwise((1, *_WIDTHS)):
            in_bucket = (lengths > prev_width) & (lengths <= width)
            positions = np.arange(width + 1)[:, None]
            indices = np.where(
                positions < lengths[in_bucket], starts[in_bucket] + positions, -1
            )
            symbols[indices] = self._merge_columns(symbols[indices])
        for word_idx in np.flatnonzero(lengths > _WIDTHS[-1]):
            span = slice(starts[word_idx], starts[word_idx] + lengths[word_idx])
            symbols[span] = self._merge_long(symbols[span].tolist())
        is_token = symbols != _GAP
        return Ragged(
            symbols[is_token].astype(np.int32),
            lengths_to_offsets(is_token)[words.offsets],
        )

    def _merge_columns(self, grid: np.ndarray) -> np.ndarray:
        """Merge gap-padded words, one per column, applying one merge per word per iteration."""
        symbols, num_words = grid.ravel(), grid.shape[1]
        prev_idx = np.arange(-num_words, grid.size - num_words)
        next_idx = prev_idx + 2 * num_words
        merged_ids = np.empty_like(symbols)
        priorities = np.full(grid.size, _NO_MERGE_RANK, np.int32)
        changed = np.flatnonzero(symbols[num_words:] != _GAP)
        while len(changed):
            rule_idx = self._pairs.get_indexer(
                symbols[changed] << 32 | symbols[next_idx[changed]]
            )
            merged_ids[changed] = self._joined[rule_idx]
            priorities[changed] = self._ranks[rule_idx] + changed // num_words
            best_priority = priorities.reshape(grid.shape).min(axis=0)
            active_words = np.flatnonzero(best_priority < _NO_MERGE_RANK)
            left = best_priority[active_words] % _WIDTHS[-1] * num_words + active_words
            right = next_idx[left]
            symbols[left], symbols[right], priorities[right] = (
                merged_ids[left],
                _GAP,
                _NO_MERGE_RANK,
            )
            next_idx[left] = successor = next_idx[right]
            prev_idx[successor] = left
            changed = np.concatenate([left, prev_idx[left[left >= num_words]]])
        return symbols.reshape(grid.shape)

    def _merge_long(self, word: list[int]) -> list[int]:
        symbols, heap = [*word, _GAP], []
        prev_idx = list(range(-1, len(word)))
        next_idx = [*range(1, len(symbols)), 0]

        def get_rule(left: int) -> tuple[int, int] | None:
            return self._rules.get((symbols[left], symbols[next_idx[left]]))

        def push_candidates(*positions: int) -> None:
            for position in positions:
                if rule := get_rule(position):
                    heapq.heappush(heap, (rule[0], position, rule[1]))

        push_candidates(*range(len(word)))
        while heap:
            rank, left, merged_id = heapq.heappop(heap)
            if get_rule(left) == (rank, merged_id):
                right = next_idx[left]
                symbols[left], symbols[right] = merged_id, _GAP
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidates(prev_idx[left], left)
        return symbols[:-1]
