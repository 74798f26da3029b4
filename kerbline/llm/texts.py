"""Flat arrays of bytes, word spans and word hashes for processing a block of texts in a task."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from kerbline.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_true_runs,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextBuffer:
    """Concatenated UTF-8 texts, each followed by a newline. Nulls are treated as empty strings.

    A word is a run of bytes other than ASCII whitespace (space, and tab through carriage return).
    """

    def __init__(self, column: pa.Array):
        texts = [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.offsets = counts_to_offsets(self.lengths + 1)
        self.buffer = b"\n".join([*texts, bytes(8)])
        self.data = np.frombuffer(self.buffer, np.uint8, self.offsets[-1])
        self._octets = np.ndarray(len(self.data), "<u8", self.buffer, strides=(1,))

    def __len__(self) -> int:
        return len(self.lengths)

    def load(
        self, positions: np.ndarray | slice, width: np.ndarray | int
    ) -> np.ndarray:
        """Read `width` bytes (at most eight) at each position as a little-endian integer."""
        return self._octets[positions] & _LOW_BYTE_MASKS[np.minimum(width, 8)]

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return [
            self.buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        lengths = ends - starts
        span_hashes = (
            mix64(self.load(starts, lengths)) + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(lengths > 8)
        if len(long_spans):
            chunk_counts = (lengths[long_spans] - 1) // 8
            span_ids = np.repeat(long_spans, chunk_counts)
            offsets = 8 * concat_ranges(1, chunk_counts)
            tail_chunks = self.load(
                starts[span_ids] + offsets, lengths[span_ids] - offsets
            ) + mix64(offsets)
            span_hashes[long_spans] += np.add.reduceat(
                mix64(tail_chunks), counts_to_offsets(chunk_counts)[:-1]
            )
        return span_hashes

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        return find_true_runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.word_spans[0], self.offsets)

    @cached_property
    def word_owners(self) -> np.ndarray:
        return counts_to_group_ids(np.diff(self.word_offsets))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.word_spans)
