"""Detect benchmark items in documents, including variants with different numbers, names and units.

Both sides are normalised to templates and joined on template window hashes. Matching windows with
the same offset form an alignment, which is accepted if its slot substitutions are consistent or it
contains a long enough verbatim match.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.arrays import counts_to_offsets, concat_ranges
from kerbline.llm.documents import (
    KEY_TYPE,
    document_key,
    join_findings,
    text,
    unpack_rows,
)
from kerbline.llm.steps import Store, materialize, workspace
from kerbline.llm.tasks import Columns, map_blocks
from kerbline.llm.templates import (
    NAME,
    NUMBER,
    TYPE_MASK,
    UNIT,
    Template,
    build_template,
)

_WINDOWS_SCHEMA = (
    f"key {KEY_TYPE}, n_tokens int, position int, window bigint, tokens array<bigint>"
)

# A bitset filters out most document windows before the join. It has about this many bits per
# benchmark window, capped at 16 MB. Saturation adds false positives but never drops a match.
_BITS_PER_WINDOW = 2048
_MAX_BITS = 1 << 27


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for deciding whether a document contains a benchmark item.

    Consistent alignments must cover `enough_tokens` of the item's tokens, or the fraction
    `enough_share` of them. Items with fewer than `window` tokens must match in full, and those with
    fewer than `min_literals` are too short to distinguish from chance matches. An alignment must
    match the item exactly in at least `min_literals` tokens and half of the aligned tokens, so that
    unrelated numeric tables do not match. A contiguous verbatim match that is long enough on its
    own is accepted regardless of the surrounding tokens.
    """

    window: int = 8
    enough_tokens: int = 13
    enough_share: float = 0.8
    min_literals: int = 4

    def tokens_needed(self) -> Column:
        """Return the minimum number of matched tokens for an item of length `n_tokens`."""
        tokens_by_share = F.ceil(
            F.round(F.col("n_tokens") * self.enough_share, 9)
        ).cast("int")
        return F.greatest(
            F.least(tokens_by_share, F.lit(self.enough_tokens)),
            F.lit(self.min_literals),
        )


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per matching document `key` and benchmark `item_id`.

    `matched_tokens` and `coverage` measure how much of the item matched, and `changed_slots` counts
    the positions with a substituted value. Null and empty texts on either side never match, and
    duplicate rows count once.
    """
    with workspace(docs.sparkSession, "decontamination") as store:
        item_windows = store(_build_item_windows(benchmark, settings).distinct())
        doc_windows = store(_build_document_windows(docs, item_windows))
        hits = _find_window_matches(
            doc_windows, store(_flag_boilerplate_windows(item_windows, settings)), store
        )
        return materialize(
            _find_covered_items(_alignments(hits), settings), "benchmark-matches"
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add `contaminated`, the matched `item_ids`, their maximum `coverage` and `reparameterised`.

    `reparameterised` is true if an item appears with substituted values. Existing columns with any
    of these names are overwritten.
    """
    matches_by_doc = (
        benchmark_matches(docs, benchmark, settings)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.max("changed_slots").alias("changed_slots"),
        )
    )
    results = {
        "contaminated": F.col("coverage").isNotNull(),
        "item_ids": F.coalesce("item_ids", F.array()),
        "coverage": F.coalesce("coverage", F.lit(0.0)),
        "reparameterised": F.coalesce("changed_slots", F.lit(0)) > 0,
    }
    return unpack_rows(join_findings(docs, matches_by_doc), results)


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows that contain no benchmark item, unchanged."""
    matches = benchmark_matches(docs, benchmark, settings)
    return join_findings(docs, matches, "left_anti").select("row.*")


def _build_item_windows(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Build each item's windows, with variants for ordinary, single-case and title-case text."""

    def extract_windows(block: pa.RecordBatch) -> Columns:
        template = build_template(block["text"])
        token_counts = np.diff(template.offsets)
        window_groups = []
        for slot_types in ((NUMBER, NAME, UNIT), (NUMBER, UNIT), ()):
            for width in range(settings.min_literals, settings.window + 1):
                has_width = np.minimum(token_counts, settings.window) == width
                starts = concat_ranges(
                    template.offsets[:-1][has_width],
                    token_counts[has_width] - width + 1,
                )
                window_groups.append(
                    (starts, width, template.windows(width, slot_types)[starts])
                )
        return _build_window_rows(block, template, window_groups)

    items = benchmark.select(F.col("item_id").alias("doc_id"), "text")
    return map_blocks(
        items.select(document_key(), text()), extract_windows, _WINDOWS_SCHEMA
    )


def _build_document_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Build document windows of each item window width, prefiltered by a bitset of item hashes."""
    window_count, widths = item_windows.agg(
        F.count("*"), F.collect_set(F.size("tokens"))
    ).first()
    n_bits = min(_BITS_PER_WINDOW << window_count.bit_length(), _MAX_BITS)
    bitset = docs.sparkSession.sparkContext.broadcast(
        _build_bitset(item_windows, n_bits)
    )

    def extract_windows(block: pa.RecordBatch) -> Columns:
        template = build_template(block["text"])
        window_groups = []
        for width in widths:
            hashes = template.windows(width)
            bit_indices = hashes.view(np.int64) & (n_bits - 1)
            starts = np.flatnonzero(
                bitset.value[bit_indices >> 6] >> (bit_indices & 63) & 1
            )
            window_groups.append((starts, width, hashes[starts]))
        return _build_window_rows(block, template, window_groups)

    return map_blocks(
        docs.select(document_key(), text()), extract_windows, _WINDOWS_SCHEMA
    )


def _build_bitset(item_windows: DataFrame, n_bits: int) -> np.ndarray:
    nonzero_words = (
        item_windows.select(F.pmod("window", F.lit(n_bits)).cast("int").alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("value"))
        .toArrow()
    )
    words = np.zeros(n_bits // 64, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["value"].to_numpy()
    return words


def _build_window_rows(
    block: pa.RecordBatch,
    template: Template,
    found: Iterable[tuple[np.ndarray, int, np.ndarray]],
) -> Columns:
    """Build rows from (starts, width, hashes) tuples, dropping windows that overrun their text."""
    stacked = [
        np.broadcast_arrays(positions, width, hashes.view(np.int64))
        for positions, width, hashes in found
    ]
    starts, widths, hashes = np.hstack([np.zeros((3, 0), np.int64), *stacked])
    rows = np.searchsorted(template.offsets, starts, side="right") - 1
    in_bounds = starts + widths <= template.offsets[rows + 1]
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    widths = widths[in_bounds]
    tokens = template.tokens[concat_ranges(starts, widths)].view(np.int64)
    return {
        "key": block["key"].take(rows),
        "n_tokens": np.diff(template.offsets)[rows],
        "position": starts - template.offsets[rows],
        "window": hashes[in_bounds],
        "tokens": pa.ListArray.from_arrays(counts_to_offsets(widths), tokens),
    }


def _flag_boilerplate_windows(
    item_windows: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Flag each item's most widely shared windows as boilerplate (`is_stock`).

    Together, the flagged windows cover too few tokens for a match, so a document that contains the
    item must also match an unflagged window.
    """
    frequencies = item_windows.groupBy("window").agg(
        F.count_distinct("key").alias("holders")
    )
    with_frequencies = item_windows.join(frequencies, "window")
    token_positions = F.sequence("position", F.col("position") + F.size("tokens") - 1)
    by_frequency_desc = Window.partitionBy("key").orderBy(F.desc("most_holders"))
    thresholds = (
        with_frequencies.withColumn("place", F.explode(token_positions))
        .groupBy("key", "n_tokens", "place")
        .agg(F.max("holders").alias("most_holders"))
        .withColumn("rank", F.row_number().over(by_frequency_desc))
        .filter(F.col("rank") == settings.tokens_needed())
        .select("key", "most_holders")
    )
    is_boilerplate = F.col("holders") > F.col("most_holders")
    return with_frequencies.join(thresholds, "key").select(
        *item_windows.columns, is_boilerplate.alias("is_stock")
    )


def _find_window_matches(
    windows: DataFrame, item_windows: DataFrame, store: Store
) -> DataFrame:
    """Return all matching windows for document-item pairs that share a non-boilerplate window.

    Boilerplate windows are joined only for these candidate pairs. Otherwise, an instruction shared
    by many items would join all of them to every document that contains it.
    """
    doc_side = windows.select(
        "key", "window", F.struct("position", "tokens").alias("doc")
    )
    item = F.struct("n_tokens", "position", "tokens").alias("item")
    item_side = item_windows.select(
        F.col("key").alias("item_key"), "window", "is_stock", item
    )
    distinctive_hits = store(
        doc_side.join(item_side.filter("NOT is_stock").hint("shuffle_hash"), "window")
    )
    candidates = distinctive_hits.select("key", "item_key").distinct()
    boilerplate_hits = candidates.join(item_side.filter("is_stock"), "item_key").join(
        doc_side, ["key", "window"]
    )
    return distinctive_hits.unionByName(boilerplate_hits)


def _alignments(hits: DataFrame) -> DataFrame:
    """Collect the aligned token `pairs` per document, item and relative offset (`shift`)."""

    def build_token_pair(token: Column, offset: Column) -> Column:
        return F.struct(
            (F.col("item.position") + offset).alias("place"),
            token.alias("asked"),
            F.get("doc.tokens", offset).alias("found"),
        )

    return (
        hits.select(
            "key",
            "item_key",
            "item.n_tokens",
            (F.col("doc.position") - F.col("item.position")).alias("shift"),
            F.explode(F.transform("item.tokens", build_token_pair)).alias("pair"),
        )
        .groupBy("key", "item_key", "n_tokens", "shift")
        .agg(F.collect_set("pair").alias("pairs"))
    )


def _slots_are_consistent() -> Column:
    """Check that names map one-to-one and at most one number substitution is inconsistent.

    Numbers get this tolerance because two quantities in a question can be equal by chance. Units
    are not checked, since their spelling depends on the preceding number.
    """

    def count_distinct(slot_type: int, *sides: str) -> Column:
        slots = F.filter(
            "pairs", lambda pair: pair["asked"].bitwiseAND(TYPE_MASK) == slot_type
        )
        values = F.transform(
            slots, lambda pair: F.xxhash64(*(_token_hash(pair, side) for side in sides))
        )
        return F.size(F.array_distinct(values))

    n_name_pairs = count_distinct(NAME, "asked", "found")
    one_to_one = (n_name_pairs == count_distinct(NAME, "asked")) & (
        n_name_pairs == count_distinct(NAME, "found")
    )
    return one_to_one & (
        count_distinct(NUMBER, "asked", "found") <= count_distinct(NUMBER, "asked") + 1
    )


def _token_hash(pair: Column, side: str) -> Column:
    return pair[side].bitwiseAND(~TYPE_MASK)


def _find_covered_items(alignments: DataFrame, settings: MatchSettings) -> DataFrame:
    def is_unchanged(pair: Column) -> Column:
        return _token_hash(pair, "asked") == _token_hash(pair, "found")

    def starts_verbatim_run(position: Column, index: Column) -> Column:
        return F.get("places", index + min_tokens - 1) == position + min_tokens - 1

    min_tokens = settings.tokens_needed()
    n_unchanged = F.size("places")
    has_enough_literals = (n_unchanged >= settings.min_literals) & (
        2 * n_unchanged >= F.size("pairs")
    )
    has_verbatim_run = F.size(F.filter("places", starts_verbatim_run)) > 0
    verbatim = F.filter("pairs", is_unchanged)
    accepted = F.when(
        has_enough_literals & _slots_are_consistent(), F.col("pairs")
    ).when(has_verbatim_run, verbatim)
    matched_tokens = F.col("matched_tokens")
    coverage = F.col("matched_tokens") / F.col("n_tokens")
    return (
        alignments.withColumn("places", F.sort_array(verbatim["place"]))
        .withColumn("pair", F.explode(accepted))
        .groupBy("key", "item_key", "n_tokens", "pair.place")
        .agg(F.bool_or(is_unchanged(F.col("pair"))).alias("unchanged"))
        .groupBy("key", "item_key", "n_tokens")
        .agg(
            F.count("*").alias("matched_tokens"),
            F.count_if(~F.col("unchanged")).alias("changed"),
        )
        .filter(matched_tokens >= min_tokens)
        .select(
            "key",
            F.col("item_key.doc_id").alias("item_id"),
            matched_tokens,
            coverage.alias("coverage"),
            F.col("changed").alias("changed_slots"),
        )
    )
