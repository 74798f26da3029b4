"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A corpus-wide suffix array would not fit on one machine, and most of it would be irrelevant.
Instead, the corpus is split into excerpts that co-locate equal substrings, the excerpts are
deduplicated, and each task sorts the suffixes of a bounded collection of them. A suffix starts a
repeat if it has a long enough common prefix with its neighbour. Hashes are used only to partition
and identify excerpts; matching compares the actual bytes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.arrays import run_offsets, slices_by_size, find_true_runs
from kerbline.llm.collection_bwt import StringCollection, build_suffix_tables
from kerbline.llm.documents import (
    KEY_TYPE,
    document_key,
    join_findings,
    text,
    unpack_rows,
)
from kerbline.llm.excerpts import extract_excerpts
from kerbline.llm.steps import Store, materialize, workspace
from kerbline.llm.tasks import Columns, map_groups
from kerbline.llm.texts import TextBuffer
from kerbline.sources.files import Folder
from kerbline.sources.scratch import get_checkpoint_dir

# A collection of this size fits in the CPU cache and has 16-bit symbols, which sort in linear time.
_COLLECTION_BYTES = 60_000

_MAX_SYMBOL_BYTES = 16


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 2 << 20,
    round_folder: str | None = None,
) -> DataFrame:
    """Return each row with its `removed_spans` and the remaining UTF-8 text as `kept_bytes`.

    A byte is removed if it is part of a substring of `min_bytes` that also occurs at another
    position in any text, including overlapping positions. All occurrences are removed, including
    the first. Spans are the maximal runs of removed bytes, as half-open [`start`, `end`) ranges,
    and may split a multi-byte character.

    Null text is treated as empty. Each row is a separate document regardless of id, so duplicate
    rows count as copies of each other. The two output columns replace any of the same name.

    Each task indexes about `shard_bytes` of excerpts at a time. Temporary files are written under
    `round_folder` (default: the session's checkpoint directory), which PyArrow must be able to open.
    """
    if min_bytes < 1:
        raise ValueError("a repeat needs at least one byte")
    spark = docs.sparkSession
    temp_folder = Folder(spark, round_folder or get_checkpoint_dir(spark)).temporary(
        "suffix-rounds"
    )
    with temp_folder as folder, workspace(spark, "substring-dedup") as store:
        finder = _RepeatFinder(min_bytes, shard_bytes, folder.uri())
        texts = docs.select(document_key(), text().cast("binary").alias("text"))
        spans = finder.spans(texts, [(min_bytes + 1) // 2, min_bytes], store)
        merged_spans = materialize(_merge_spans(spans), "repeated-spans")
    docs_with_spans = join_findings(docs, merged_spans).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    remove_spans_udf = F.arrow_udf(_remove_spans, "binary")
    kept_bytes = remove_spans_udf(
        F.col("row.text").cast("string").cast("binary"), "spans"
    )
    return unpack_rows(
        docs_with_spans, {"removed_spans": F.col("spans"), "kept_bytes": kept_bytes}
    )


@dataclass(frozen=True)
class _RepeatFinder:
    length: int
    shard_bytes: int
    round_folder: str

    def spans(
        self, texts: DataFrame, anchor_sizes: Sequence[int], store: Store
    ) -> DataFrame:
        """Return (`key`, `start`, `end`) spans that together cover all repeated bytes.

        A passage shared by many texts skews its `home` bucket with excerpts that differ only in
        the surrounding context. These are split recursively with longer anchors. The longest anchor
        is the full window, which leaves only substrings of the passage, and those are deduplicated.
        """
        excerpts = store(
            extract_excerpts(texts, self.length, anchor_sizes[0], store).withColumn(
                "key", _excerpt_key()
            )
        )
        unique_excerpts = store(
            excerpts.groupBy("key", "home", "text").agg(F.count("*").alias("copies"))
        )
        buckets = store(
            unique_excerpts.groupBy("home")
            .agg(
                F.sum(F.length("text")).alias("bytes"), F.min("copies").alias("fewest")
            )
            .where("fewest = 1")
        )
        is_skewed = (F.col("bytes") > self.shard_bytes) & F.lit(len(anchor_sizes) > 1)
        total_bytes, num_skewed = buckets.agg(
            F.sum(F.when(~is_skewed, F.col("bytes"))), F.count_if(is_skewed)
        ).first()
        matches = self._indexed(
            unique_excerpts.join(buckets.where(~is_skewed), "home", "left_semi"),
            total_bytes,
        )
        if num_skewed:
            skewed_excerpts = store(
                unique_excerpts.join(buckets.where(is_skewed), "home", "left_semi")
            )
            matches = matches.union(
                self.spans(
                    skewed_excerpts.select("key", "text"), anchor_sizes[1:], store
                )
            )
        full_matches = unique_excerpts.where("copies > 1").select(
            "key", F.lit(0), F.length("text")
        )
        return excerpts.join(store(matches.union(full_matches)), "key").select(
            F.col("source").alias("key"),
            (F.col("offset") + F.col("start")).alias("start"),
            (F.col("offset") + F.col("end")).alias("end"),
        )

    def _indexed(self, excerpts: DataFrame, total_bytes: int | None) -> DataFrame:
        num_shards = max(
            (total_bytes or 0) // self.shard_bytes + 1,
            int(excerpts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        sharded = excerpts.withColumn(
            "shard", F.pmod(F.xxhash64("home"), F.lit(num_shards))
        )
        # Shards are small but CPU-intensive, so fix the partition count to prevent AQE coalescing.
        schema = f"key {KEY_TYPE}, start int, end int"
        return map_groups(
            sharded.repartition(num_shards, "shard"), "shard", self._search, schema
        )

    def _search(self, shard: pa.Table) -> Columns:
        shard = shard.sort_by("home")
        texts = TextBuffer(shard["text"])
        bucket_offsets = run_offsets(shard["home"].to_numpy())
        symbol_bytes = math.gcd(self.length, _MAX_SYMBOL_BYTES)
        batches = slices_by_size(
            np.diff(texts.offsets[bucket_offsets]), _COLLECTION_BYTES
        )
        collections = [
            _build_collection(
                texts,
                slice(bucket_offsets[batch.start], bucket_offsets[batch.stop]),
                symbol_bytes,
            )
            for batch in batches
        ]
        tables = build_suffix_tables(
            [collection for collection, _ in collections], self.round_folder
        )
        is_repeat_start = np.zeros(len(texts.data), bool)
        for table, (collection, string_starts) in zip(tables, collections, strict=True):
            meets_min_length = (
                collection.longest_repeats(table) >= self.length // symbol_bytes
            )
            symbol_idx, string_idx = np.nonzero(meets_min_length)
            is_repeat_start[string_starts[string_idx] + symbol_idx * symbol_bytes] = (
                True
            )
        starts, ends = find_true_runs(is_repeat_start)
        rows = np.searchsorted(texts.offsets, starts, side="right") - 1
        return {
            "key": shard["key"].take(rows),
            "start": starts - texts.offsets[rows],
            "end": ends - texts.offsets[rows] + self.length - 1,
        }


def _excerpt_key() -> Column:
    """Build an excerpt key with the document key schema, so excerpts can be split recursively."""
    return F.struct(
        F.col("home").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def _build_collection(
    texts: TextBuffer, rows: slice, symbol_bytes: int
) -> tuple[StringCollection, np.ndarray]:
    """Return a StringCollection of the given excerpts and the byte offset of each string.

    Multi-byte symbols reduce the number of rounds by a factor of `symbol_bytes`. Each excerpt is
    added once per byte shift within a symbol, so that a suffix still starts at every byte.
    """
    shifts = np.arange(symbol_bytes)
    starts = (texts.offsets[rows, None] + shifts).ravel()
    lengths = ((texts.lengths[rows, None] - shifts) // symbol_bytes).ravel()
    longest_first = np.argsort(-lengths, kind="stable")
    starts = starts[longest_first]
    symbol_idx = np.arange(lengths.max())[:, None]
    in_bounds = symbol_idx < lengths[longest_first]
    begin, end = texts.offsets[[rows.start, rows.stop]]
    symbols = _encode_symbols(texts, slice(begin, end), symbol_bytes)
    return (
        StringCollection(
            symbols[(starts - begin + symbol_idx * symbol_bytes) * in_bounds]
            * in_bounds
        ),
        starts,
    )


def _encode_symbols(
    texts: TextBuffer, positions: slice, symbol_bytes: int
) -> np.ndarray:
    """Dictionary-encode the symbol at each position as a collision-free id starting from 1."""
    if symbol_bytes <= 8:
        return pd.factorize(texts.load(positions, symbol_bytes))[0] + 1
    half = symbol_bytes // 2
    half_ids = _encode_symbols(texts, positions, half)
    return pd.factorize(half_ids[:-half] * (len(half_ids) + 1) + half_ids[half:])[0] + 1


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into a sorted `spans` array per document."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def strip_spans(content: bytes, row_spans: list[dict[str, int]]) -> bytes:
        starts = [0, *(span["end"] for span in row_spans)]
        ends = [*(span["start"] for span in row_spans), len(content)]
        return b"".join(content[start:end] for start, end in zip(starts, ends))

    cleaned = (
        strip_spans(content.as_py() or b"", row_spans.as_py())
        for content, row_spans in zip(texts, spans)
    )
    return pa.array(cleaned, pa.binary(), size=len(texts))
