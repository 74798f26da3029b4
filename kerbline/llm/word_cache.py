"""Per-executor cache that runs expensive work once per distinct word instead of per occurrence."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np

from kerbline.llm.arrays import counts_to_offsets, concat_ranges
from kerbline.llm.texts import TextBuffer


class WordCache:
    """Maps each word to a list of integers, calling `convert` only on cache misses.

    Word ids start at 1 and are stored in a linear-probing hash table, with lookups vectorized over
    a whole block. The cache is cleared once its words and integers together exceed `capacity`.
    """

    def __init__(
        self,
        convert: Callable[[list[str]], Iterable[Sequence[int]]],
        dtype: type,
        capacity: int = 8_000_000,
    ):
        self._convert = convert
        self._type_code = np.dtype(dtype).char
        self._capacity = capacity
        self._clear()

    def __call__(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the values of all words concatenated in order, and the per-text offsets."""
        if len(self._hashes) + len(self._values) > self._capacity:
            self._clear()
        word_ids = self._table[self._slots(texts.word_hashes)]
        miss_indices = np.flatnonzero(word_ids == 0)
        if len(miss_indices):
            word_ids[miss_indices] = self._learn(texts, miss_indices)
        starts = np.asarray(self._ends)[word_ids - 1]
        counts = np.asarray(self._ends)[word_ids] - starts
        values = np.asarray(self._values)[concat_ranges(starts, counts)]
        return values, counts_to_offsets(counts)[texts.word_offsets]

    def _clear(self) -> None:
        self._table = np.zeros(16, np.int32)
        self._hashes, self._ends = array("Q", [0]), array("q", [0])
        self._values = array(self._type_code)

    def _learn(self, texts: TextBuffer, word_indices: np.ndarray) -> np.ndarray:
        hashes, first_indices, inverse = np.unique(
            texts.word_hashes[word_indices], return_index=True, return_inverse=True
        )
        new_words = texts.cut(
            *(bounds[word_indices[first_indices]] for bounds in texts.word_spans)
        )
        converted = list(
            self._convert([word.decode(errors="replace") for word in new_words])
        )
        for values in converted:
            self._values.extend(values)
            self._ends.append(len(self._values))
        first_new_id = len(self._hashes)
        self._hashes.frombytes(hashes.tobytes())
        self._enter_from(first_new_id)
        return first_new_id + inverse

    def _enter_from(self, first_id: int) -> None:
        if 2 * len(self._hashes) > len(self._table):
            self._table, first_id = (
                np.zeros(2 << len(self._hashes).bit_length(), np.int32),
                1,
            )
        word_ids = np.arange(first_id, len(self._hashes))
        while len(word_ids):
            slots = self._slots(np.asarray(self._hashes)[word_ids])
            self._table[slots] = word_ids
            word_ids = word_ids[self._table[slots] != word_ids]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's slot in the table, or the empty slot where it would be inserted."""
        mask = len(self._table) - 1
        slots = hashes.view(np.int64) & mask
        pending = np.arange(len(hashes))
        while len(pending):
            word_ids = self._table[slots[pending]]
            pending = pending[
                (word_ids > 0) & (np.asarray(self._hashes)[word_ids] != hashes[pending])
            ]
            slots[pending] = (slots[pending] + 1) & mask
        return slots
