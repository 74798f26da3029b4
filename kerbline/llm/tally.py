"""Distributed counting of high-cardinality hashes: about one per corpus word, nearly all distinct.

One Spark row per hash would shuffle several times the corpus size, so hashes are shuffled as packed
arrays. Each chunk of texts pre-aggregates its hashes and sends the partial counts to buckets, which
return the totals for repeated hashes. Even a hot hash therefore reaches its bucket only once per
chunk, and no task holds much more than one chunk in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kerbline.llm.arrays import counts_to_offsets, run_offsets
from kerbline.llm.documents import KEY_TYPE
from kerbline.llm.tasks import Columns, split_into_blocks, map_batches, map_groups

# Parallel arrays of row indices within a block and the hashes that belong to those rows.
RowsAndHashes = tuple[np.ndarray, np.ndarray]

_MESSAGE_SCHEMA = (
    "route bigint, chunk bigint, codes binary, buckets binary, rows binary, counts binary, "
    f"keys array<{KEY_TYPE}>"
)
_REPEATED_HASHES_SCHEMA = f"key {KEY_TYPE}, hashes binary, totals binary"

_MAX_COUNT = 2**32 - 1


class _Postings(NamedTuple):
    """Parallel 32-bit arrays: each shortened hash's code and bucket, chunk row index and count."""

    codes: np.ndarray
    buckets: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def unpack(cls, messages: pa.Table) -> _Postings:
        buffers = (b"".join(messages[name].to_pylist()) for name in cls._fields)
        return cls(*(np.frombuffer(buffer, np.uint32) for buffer in buffers))

    def pack(self, indices: np.ndarray, offsets: np.ndarray) -> Columns:
        fields = self._asdict().items()
        return {
            name: _to_binary_array(values[indices].astype(np.uint32), offsets)
            for name, values in fields
        }


@dataclass(frozen=True)
class HashCounter:
    """Counts about `expected` hashes, holding about `chunk` of them in memory per task."""

    expected: int
    chunk: int = 1 << 20

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        """Reduce each hash to a bucket id and a 32-bit code. About 1 in 4,000 collides."""
        num_buckets = self.expected // self.chunk + 1
        return (((hashes >> 32) * num_buckets >> 32) << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )

    def recurring(
        self, texts: DataFrame, hash_fn: Callable[[pa.RecordBatch], RowsAndHashes]
    ) -> DataFrame:
        """Return, per `key`, the shortened `hashes` that repeat in the corpus and their `totals`.

        Both columns hold packed 64-bit integers. Rows without repeated hashes are omitted, and a
        duplicate key is returned once per row.
        """

        def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            chunk_ids, buffer = count(TaskContext.get().partitionId() << 32), []
            for block in (
                block for batch in batches for block in split_into_blocks(batch)
            ):
                buffer.append((block["key"], *hash_fn(block)))
                if (
                    sum(len(keys) + len(hashes) for keys, _, hashes in buffer)
                    >= self.chunk
                ):
                    yield self._questions(next(chunk_ids), *zip(*buffer))
                    buffer = []
            if buffer:
                yield self._questions(next(chunk_ids), *zip(*buffer))

        # Sort so that chunk boundaries are deterministic across task retries.
        partial_counts = map_batches(
            texts.sortWithinPartitions("key"), pre_aggregate, _MESSAGE_SCHEMA
        )
        total_counts = map_groups(
            partial_counts, "route", _count_repeated_hashes, _MESSAGE_SCHEMA
        )
        return map_groups(
            total_counts, "chunk", _distribute_totals_by_key, _REPEATED_HASHES_SCHEMA
        )

    def _questions(
        self,
        chunk_id: int,
        keys: Sequence[pa.Array],
        rows: Sequence[np.ndarray],
        hashes: Sequence[np.ndarray],
    ) -> Columns:
        """Build the shuffle messages for one chunk.

        The first is routed back to the chunk and holds its keys and duplicate hash occurrences.
        The rest hold partial counts, one message per bucket.
        """
        short_hashes = self.shorten(np.concatenate(hashes))
        hash_ids, _ = pd.factorize(short_hashes)
        is_first = np.diff(np.maximum.accumulate(hash_ids), prepend=-1) > 0
        chunk_rows = np.concatenate(
            list(map(np.add, rows, counts_to_offsets(list(map(len, keys)))))
        )
        counts = np.bincount(hash_ids)[hash_ids] * is_first
        # Preserve row order within each message for better compression.
        sort_keys = np.sort(
            ((short_hashes >> 32) + 1) * is_first << 32 | np.arange(len(short_hashes))
        )
        num_duplicates = np.count_nonzero(~is_first)
        offsets = np.append(
            0, num_duplicates + run_offsets(sort_keys[num_duplicates:] >> 32)
        )
        buckets = (sort_keys[offsets[1:-1]] >> 32) - 1
        all_keys = pa.concat_arrays(keys)
        postings = _Postings(short_hashes, short_hashes >> 32, chunk_rows, counts)
        return {
            "route": np.append(~chunk_id, buckets),
            "chunk": np.full(len(buckets) + 1, chunk_id),
            "keys": pa.ListArray.from_arrays(
                [0, *[len(all_keys)] * (len(buckets) + 1)], all_keys
            ),
            **postings.pack(sort_keys & 0xFFFFFFFF, offsets),
        }


def _count_repeated_hashes(messages: pa.Table) -> Columns:
    """Filter a bucket's messages to repeated hashes, replacing partial counts with totals."""
    if messages["route"][0].as_py() < 0:
        return dict(zip(messages.column_names, messages.columns))
    postings = _Postings.unpack(messages)
    hash_ids, _ = pd.factorize(postings.codes)
    totals = np.minimum(np.bincount(hash_ids, postings.counts), _MAX_COUNT)[hash_ids]
    repeated_indices = np.flatnonzero(totals > 1)
    sizes = [
        len(codes.as_buffer()) // postings.codes.itemsize for codes in messages["codes"]
    ]
    offsets = np.searchsorted(repeated_indices, counts_to_offsets(sizes))
    headers = messages.select(["route", "chunk", "keys"]).filter(np.diff(offsets) > 0)
    packed = postings._replace(counts=totals).pack(repeated_indices, np.unique(offsets))
    return {**dict(zip(headers.column_names, headers.columns)), **packed}


def _distribute_totals_by_key(messages: pa.Table) -> Columns:
    """Attach each repeated hash and its total to every row in the chunk that contains it."""
    postings = _Postings.unpack(messages)
    hashes = postings.buckets.astype(np.int64) << 32 | postings.codes
    hash_ids, _ = pd.factorize(hashes)
    totals = np.bincount(hash_ids, postings.counts).astype(np.int64)[hash_ids]
    order = np.argsort(postings.rows)
    offsets = run_offsets(postings.rows[order])
    return {
        "key": messages["keys"]
        .combine_chunks()
        .flatten()
        .take(postings.rows[order[offsets[:-1]]]),
        "hashes": _to_binary_array(hashes[order], offsets),
        "totals": _to_binary_array(totals[order], offsets),
    }


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype("i4")),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
