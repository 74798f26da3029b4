"""Split texts into excerpts so that identical substrings share a bucket (`home`).

Each byte window selects an anchor: the substring that starts at its minimum hash. The selection
depends only on the window's content, so identical windows have identical anchors, and a window with
a unique anchor cannot be a duplicate. All occurrences of an anchor are bucketed by the position of
one canonical occurrence, its origin. Adjacent anchors in a copied passage have adjacent origins, so
they are shuffled as a single excerpt.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import GOLDEN_GAMMA, mix64, counts_to_group_ids, run_offsets
from kerbline.llm.documents import KEY_TYPE
from kerbline.llm.steps import Store, workspace
from kerbline.llm.tasks import Columns, map_blocks
from kerbline.llm.texts import TextBuffer

_ANCHORS_SCHEMA = (
    f"key {KEY_TYPE}, start int, windows int, fingerprint bigint, picks int"
)
_EXCERPTS_SCHEMA = f"source {KEY_TYPE}, offset int, home bigint, text binary"

_POSITION_MASK = np.uint64(0xFFFFFFFF)

# Hash windows in batches of this size so that repeated passes stay within the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 15


def extract_excerpts(
    texts: DataFrame, length: int, anchor_bytes: int, store: Store
) -> DataFrame:
    """Extract excerpts, with their `source` and `offset`, from rows of `key` and binary `text`.

    Every potentially duplicated window of `length` bytes is fully contained in exactly one excerpt.
    """
    with workspace(texts.sparkSession, "anchors") as temp_store:
        anchors = temp_store(
            map_blocks(
                texts, partial(_find_anchors, length, anchor_bytes), _ANCHORS_SCHEMA
            )
        )
        global_position = F.shiftrightunsigned("key.text_hash", 2) + F.col("start")
        origins = temp_store(
            anchors.groupBy("fingerprint")
            .agg(F.sum("picks").alias("picks"), F.min(global_position).alias("origin"))
            .filter("picks > 1")
            .drop("picks")
        )
        shared_anchors = F.sort_array(
            F.collect_set(F.struct("start", "windows", "origin"))
        )
        by_text = anchors.join(origins, "fingerprint").groupBy("key")
        candidates = store(by_text.agg(shared_anchors.alias("shared")))
    return map_blocks(
        texts.join(candidates, "key"),
        partial(_merge_anchors_into_excerpts, length),
        _EXCERPTS_SCHEMA,
    )


def _find_anchors(length: int, anchor_bytes: int, block: pa.RecordBatch) -> Columns:
    """Return one row per run of `windows` with the same anchor; `picks` counts its occurrences."""
    texts = TextBuffer(block["text"])
    starts, anchor_positions = _select_anchor_positions(
        texts, length - anchor_bytes + 1, min(anchor_bytes, 8)
    )
    rows = np.searchsorted(texts.offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(texts.data)), texts.offsets[rows + 1] - length
    )
    rows, starts, ends, anchor_positions = (
        array[starts < ends] for array in (rows, starts, ends, anchor_positions)
    )
    fingerprints = np.zeros(len(anchor_positions), np.uint64)
    for byte_offset in range(0, anchor_bytes, 8):
        fingerprints = mix64(
            fingerprints
            ^ texts.load(anchor_positions + byte_offset, anchor_bytes - byte_offset)
        )
    relative_starts = starts - texts.offsets[rows]
    # Text that repeats a short byte pattern selects a new anchor position in every period.
    runs = run_offsets(rows, fingerprints, relative_starts // length)
    first, last = runs[:-1], runs[1:] - 1
    return {
        "key": block["key"].take(rows[first]),
        "start": relative_starts[first],
        "windows": ends[last] - starts[first],
        "fingerprint": fingerprints[first].view(np.int64),
        "picks": np.diff(runs),
    }


def _select_anchor_positions(
    texts: TextBuffer, n_candidates: int, hashed_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window start and anchor position wherever a text begins or the anchor moves."""
    starts = [np.zeros(0, np.int64)]
    anchor_positions = [np.zeros(0, np.int64)]
    n_windows = len(texts.data) - n_candidates + 1
    for begin in range(0, n_windows, _WINDOW_BATCH_SIZE):
        end = min(begin + _WINDOW_BATCH_SIZE, n_windows)
        min_hashes = (
            texts.load(slice(begin, end + n_candidates - 1), hashed_bytes)
            * GOLDEN_GAMMA
        )
        min_hashes &= ~_POSITION_MASK
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        while (remaining := len(min_hashes) - (end - begin)) > 0:
            shift = min(n_candidates - remaining, remaining)
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        text_starts = texts.offsets[
            slice(*np.searchsorted(texts.offsets, [begin, end]))
        ]
        boundaries = np.union1d(run_offsets(min_hashes)[:-1], text_starts - begin)
        starts.append(begin + boundaries)
        anchor_positions.append(
            begin + (min_hashes[boundaries] & _POSITION_MASK).view(np.int64)
        )
    return np.concatenate(starts), np.concatenate(anchor_positions)


def _merge_anchors_into_excerpts(length: int, block: pa.RecordBatch) -> Columns:
    """Merge anchors that are consecutive both in the text and within one `home` bucket."""
    texts = TextBuffer(block["text"])
    shared_anchors = block["shared"]
    rows = counts_to_group_ids(shared_anchors.value_lengths().to_numpy())
    starts, window_counts, origins = (
        field.to_numpy() for field in shared_anchors.flatten().flatten()
    )
    buckets = origins // length
    breaks = (starts != np.roll(starts + window_counts, 1)) | (
        origins <= np.roll(origins, 1)
    )
    runs = run_offsets(rows, buckets, np.cumsum(breaks))
    first, last = runs[:-1], runs[1:] - 1
    base = texts.offsets[rows[first]]
    return {
        "source": block["key"].take(rows[first]),
        "offset": starts[first],
        "home": buckets[first],
        "text": texts.cut(
            base + starts[first], base + starts[last] + window_counts[last] + length - 1
        ),
    }
