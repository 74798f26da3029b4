"""The Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of string collections.

The strings are laid out as columns of symbols and inserted from the last column to the first, one
symbol of every string per round. Each round reads the partial BWT and LCP from one spill file,
merges in the new suffixes and writes the result to the next, using only sequential I/O (Bauer,
Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation Sequencing Datasets",
2012).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem


class SuffixTable(NamedTuple):
    """For each suffix in sorted order, its preceding symbol and its LCP with the previous suffix.

    The symbol is 0 if there is none or it has not been inserted yet.
    """

    bwt: np.ndarray
    lcp: np.ndarray


class StringCollection:
    """Strings of positive symbols; `columns[j, i]` is symbol j of string i, or 0 past its end.

    The strings must be ordered longest first. Their empty suffixes occupy the first rows, in that
    order, and match nothing, so common prefixes never cross string boundaries.
    """

    def __init__(self, columns: np.ndarray):
        self.columns = columns.astype(np.min_scalar_type(columns.max()))
        self._lcp_type = np.min_scalar_type(len(columns))
        self._reaching = np.count_nonzero(columns, axis=1)
        self._size = columns.shape[1]
        self._newest_rows = np.arange(self._size)

    def empty_suffixes(self) -> SuffixTable:
        num_strings = self.columns.shape[1]
        return SuffixTable(
            np.zeros(num_strings, self.columns.dtype),
            np.zeros(num_strings, self._lcp_type),
        )

    def read(self, stream: pa.NativeFile) -> SuffixTable:
        """Read this collection's suffix table from the current position in a spill file."""
        dtypes = self.columns.dtype, self._lcp_type
        return SuffixTable(
            *(np.frombuffer(stream.read(self._size * t.itemsize), t) for t in dtypes)
        )

    def insert(self, table: SuffixTable, column: int) -> SuffixTable:
        """Return the table with the suffixes that start at `column` inserted."""
        if column >= len(self.columns):
            return table
        count = self._reaching[column]
        rows = self._newest_rows[:count]
        bwt = table.bwt.copy()
        bwt[rows] = self.columns[column, :count]
        order, ranks = _last_to_first(bwt)
        # The new suffixes and their immediate successors have a new predecessor, so need a new LCP.
        affected_ranks = np.concatenate(
            [ranks[rows], np.minimum(ranks[rows] + 1, len(bwt) - 1)]
        )
        new_lcp = _extended_overlaps(
            bwt, table.lcp, order[affected_ranks - 1], order[affected_ranks]
        )
        rows[:] = ranks[rows] + count
        self._size += count
        is_existing = np.ones(self._size, bool)
        is_existing[rows] = False
        merged = SuffixTable(
            np.zeros(self._size, bwt.dtype), np.zeros(self._size, self._lcp_type)
        )
        merged.bwt[is_existing], merged.lcp[is_existing] = bwt, table.lcp
        merged.lcp[affected_ranks + count] = new_lcp
        return merged

    def longest_repeats(self, table: SuffixTable) -> np.ndarray:
        """Return the length of the longest repeated substring at each position of `columns`.

        This is the suffix's maximum LCP with its two neighbours. Its row is found by following the
        last-to-first mapping of the final BWT from each string's end.
        """
        max_lcp = np.maximum(table.lcp, np.roll(table.lcp, -1))
        _, lf_mapping = _last_to_first(table.bwt)
        repeat_lengths = np.zeros(self.columns.shape, self._lcp_type)
        rows = np.arange(self.columns.shape[1])
        for column, count in reversed(list(enumerate(self._reaching))):
            rows[:count] = lf_mapping[rows[:count]]
            repeat_lengths[column, :count] = max_lcp[rows[:count]]
        return repeat_lengths


def _last_to_first(bwt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows' sort order and ranks after prepending each suffix's BWT symbol."""
    order = np.argsort(bwt, kind="stable")
    ranks = np.empty(len(bwt), np.int32)
    ranks[order] = np.arange(len(bwt), dtype=np.int32)
    return order, ranks


def _extended_overlaps(
    bwt: np.ndarray, lcp: np.ndarray, prev_rows: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the LCP of the suffixes in each pair of rows after prepending their BWT symbols."""
    same_symbol = (bwt[prev_rows] == bwt[rows]) & (prev_rows < rows)
    new_lcp = same_symbol * (lcp[rows] + 1)
    non_adjacent = np.flatnonzero((new_lcp > 1) & (prev_rows + 1 < rows))
    if len(non_adjacent):
        # Sort descending so the extra ranges `reduceat` visits between the queried ones are empty.
        non_adjacent = non_adjacent[np.argsort(-prev_rows[non_adjacent])]
        range_bounds = np.column_stack(
            [prev_rows[non_adjacent] + 1, rows[non_adjacent]]
        ).ravel()
        new_lcp[non_adjacent] = np.minimum(
            new_lcp[non_adjacent], np.minimum.reduceat(lcp, range_bounds)[::2] + 1
        )
    return new_lcp


class RoundSpillFiles:
    """Spill file storage for a task's latest round. The files are private to that task."""

    def __init__(self, folder: str):
        self._files, self._folder = FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", folder)
        )

    def write(self, tables: Iterable[SuffixTable]) -> str:
        path = f"{self._folder}/{uuid.uuid4().hex}.round"
        with self._files.open_output_stream(path) as stream:
            for table in tables:
                stream.writelines(table)
        return path

    def consume(
        self, path: str, collections: Sequence[StringCollection]
    ) -> Iterator[SuffixTable]:
        """Yield each collection's table in order, then delete the file."""
        with self._files.open_input_stream(path) as stream:
            yield from (collection.read(stream) for collection in collections)
        self._files.delete_file(path)


def build_suffix_tables(
    collections: Sequence[StringCollection], folder: str
) -> Iterator[SuffixTable]:
    """Build each collection's table using shared spill files, holding one in memory at a time."""
    spill_files = RoundSpillFiles(folder)
    path = spill_files.write(collection.empty_suffixes() for collection in collections)
    for column in reversed(
        range(max((len(collection.columns) for collection in collections), default=0))
    ):
        previous_round = zip(
            spill_files.consume(path, collections), collections, strict=True
        )
        path = spill_files.write(
            collection.insert(table, column) for table, collection in previous_round
        )
    return spill_files.consume(path, collections)
