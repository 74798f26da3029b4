"""Exact near-duplicate detection over word shingle sets, using PartEnum signatures."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kerbline.llm.arrays import window_hashes
from kerbline.llm.documents import KEY_TYPE, document_key, join_findings, text
from kerbline.llm.linking import find_similar_components, find_similar_pairs
from kerbline.llm.part_enum import PartEnum
from kerbline.llm.steps import Store, materialize, workspace
from kerbline.llm.tally import RowsAndHashes, HashCounter
from kerbline.llm.tasks import Columns, map_blocks
from kerbline.llm.texts import TextBuffer
from kerbline.operators.keys import first_per_key

_SIGNATURES_SCHEMA = f"key {KEY_TYPE}, size bigint, digest binary, features array<bigint>, signatures array<bigint>"

# Prose has about one signature per word. This estimate only sets HashCounter's bucket count.
_BYTES_PER_SIGNATURE = 5

_EMPTY_HASHES = np.zeros(0, np.int64)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns `key`, `doc_id`, `n_shingles`, `component_id`, `group_size` and `is_first` for each row.

    Each text is ASCII-lowercased and converted to a set of 64-bit hashes, one per shingle of
    `shingle_words` words. A shorter text forms a single shingle. Two documents match if their
    Jaccard similarity meets the scheme's threshold, and `component_id` is the lowest id in the
    resulting connected component.

    Null texts and texts without words match nothing. Duplicate rows count as copies of each other.
    Null ids sort first. Other columns are ignored.
    """
    with workspace(docs.sparkSession, "near-duplicates") as store:
        doc_signatures = _compute_signatures(docs, shingle_words, scheme, store)
        groups = store(_group_similar_sets(doc_signatures, scheme, store))
        first_key = F.coalesce("first_key", "key")
        grouped_docs = doc_signatures.join(groups, "digest", "left").select(
            "key",
            "key.doc_id",
            F.col("size").alias("n_shingles"),
            first_key["doc_id"].alias("component_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (first_key == F.col("key")).alias("is_first"),
        )
        return materialize(grouped_docs, "near-duplicate-groups")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Return the lowest-id row of each group, unchanged. Duplicate rows are kept only once."""
    duplicates = find_near_duplicate_groups(docs, shingle_words, scheme).where(
        ~F.col("is_first")
    )
    return first_per_key(
        join_findings(docs, duplicates, "left_anti"), ["key"], ["key"]
    ).select("row.*")


class SimilarityJoin(NamedTuple):
    """All matches in a corpus. Documents with equal sets form a class, keyed by its lowest id.

    `members` has each row's `doc_id`, `class_id` and `n_links` (matches, including exact copies).
    `pairs` has one row per matching pair of classes: `class_a` < `class_b`, and their `jaccard`.
    """

    members: DataFrame
    pairs: DataFrame


def similarity_join(
    docs: DataFrame, shingle_words: int = 5, scheme: PartEnum = PartEnum()
) -> SimilarityJoin:
    """Return the matches underlying `find_near_duplicate_groups`, with the same edge-case handling.

    Identical texts produce no pairs, but n distinct, mutually similar texts produce n(n - 1) / 2.
    Prefer `find_near_duplicate_groups` unless you need the individual pairs.
    """
    with workspace(docs.sparkSession, "similarity-join") as store:
        doc_signatures = _compute_signatures(docs, shingle_words, scheme, store)
        sets = _deduplicate_sets(doc_signatures, store)
        classes = sets.select("set_id", "key.doc_id", "copies")
        pairs = store(
            find_similar_pairs(sets, scheme, store)
            .join(classes.toDF("a", "id_a", "copies_a"), "a")
            .join(classes.toDF("b", "id_b", "copies_b"), "b")
        )
        link_counts = (
            sets.select("set_id", (F.col("copies") - 1).alias("partners"))
            .union(pairs.select("a", "copies_b"))
            .union(pairs.select("b", "copies_a"))
            .groupBy("set_id")
            .agg(F.sum("partners").alias("n_links"))
        )
        first_keys = sets.select("set_id", "digest", F.col("key").alias("first_key"))
        members = doc_signatures.join(
            store(first_keys.join(link_counts, "set_id")), "digest", "left"
        ).select(
            "key.doc_id",
            F.coalesce("first_key", "key")["doc_id"].alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        ids = F.sort_array(F.array("id_a", "id_b"))
        class_pairs = pairs.select(
            ids[0].alias("class_a"), ids[1].alias("class_b"), "jaccard"
        )
        return SimilarityJoin(
            materialize(members, "class-members"),
            materialize(class_pairs, "similar-classes"),
        )


def _compute_signatures(
    docs: DataFrame, shingle_words: int, scheme: PartEnum, store: Store
) -> DataFrame:
    """Compute each row's shingle set and select its prefix signatures by corpus frequency."""
    texts = docs.select(document_key(), text())
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    generator = _SignatureGenerator(
        shingle_words, scheme, HashCounter(total_bytes // _BYTES_PER_SIGNATURE)
    )
    with workspace(docs.sparkSession, "signature-counts") as store_counts:
        repeated_signatures = store_counts(
            generator.tally.recurring(texts, generator.all_signatures)
        )
        texts_with_counts = texts.join(
            first_per_key(repeated_signatures, ["key"], ["key"]), "key", "left"
        )
        return store(
            map_blocks(
                texts_with_counts, generator.needed_signatures, _SIGNATURES_SCHEMA
            )
        )


def _deduplicate_sets(doc_signatures: DataFrame, store: Store) -> DataFrame:
    """Deduplicate candidate sets by digest, with a `set_id`, lowest `key` and `copies` count."""
    return store(
        doc_signatures.where(F.size("signatures") > 0)
        .groupBy("digest")
        .agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            *(
                F.any_value(name).alias(name)
                for name in ("size", "features", "signatures")
            ),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _group_similar_sets(
    doc_signatures: DataFrame, scheme: PartEnum, store: Store
) -> DataFrame:
    """Map each candidate set's `digest` to the lowest key and size of its connected component."""
    sets = _deduplicate_sets(doc_signatures, store)
    labeled_sets = sets.join(
        find_similar_components(sets, scheme, store), "set_id", "left"
    )
    labeled_sets = labeled_sets.withColumn(
        "component", F.coalesce("component", "set_id")
    )
    aggregations = F.min("key").alias("first_key"), F.sum("copies").alias("group_size")
    groups = store(labeled_sets.groupBy("component").agg(*aggregations))
    return labeled_sets.join(groups, "component").select(
        "digest", "first_key", "group_size"
    )


def _decode_int64_array(encoded: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(encoded.as_py() or b"", np.int64)


@dataclass(frozen=True)
class _SignatureGenerator:
    shingle_words: int
    scheme: PartEnum
    tally: HashCounter

    def all_signatures(self, block: pa.RecordBatch) -> RowsAndHashes:
        """Return the row indices and hashes of all non-empty signatures in the block."""
        rows = [0]
        hashes = [_EMPTY_HASHES.view(np.uint64)]
        for row, features in enumerate(self._sets(block)):
            for band in self.scheme.bands(len(features)):
                signatures, is_empty = self.scheme.signatures(features, band)
                rows.append(row)
                hashes.append(signatures[~is_empty])
        return np.repeat(rows, list(map(len, hashes))), np.concatenate(hashes)

    def needed_signatures(self, block: pa.RecordBatch) -> Columns:
        """Return each set's size, digest and shared prefix signatures.

        Features are included only for sets with at least one such signature.
        """
        sets, selected = list(self._sets(block)), []
        for features, hashes, totals in zip(sets, block["hashes"], block["totals"]):
            prefixes = self._needed(
                features, _decode_int64_array(hashes), _decode_int64_array(totals)
            )
            selected.append(np.concatenate([_EMPTY_HASHES, *prefixes]))
        return {
            "key": block["key"],
            "size": list(map(len, sets)),
            "digest": [
                xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ],
            "features": [
                shingles.view("i8") if len(sigs) else None
                for shingles, sigs in zip(sets, selected)
            ],
            "signatures": selected,
        }

    def _needed(
        self, features: np.ndarray, repeated_hashes: np.ndarray, totals: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each band's shared prefix signatures, rarest first and with empty ones last."""
        for band in self.scheme.bands(len(features)):
            signatures, is_empty = self.scheme.signatures(features, band)
            if len(repeated_hashes) <= self.scheme.spare(is_empty, len(features), band):
                continue
            signatures = self.tally.shorten(signatures.ravel())
            hash_ids, unique_hashes = pd.factorize(
                np.concatenate([repeated_hashes, signatures])
            )
            counts = np.ones(len(unique_hashes), np.int64)
            counts[hash_ids[: len(repeated_hashes)]] = totals
            counts = counts[hash_ids[len(repeated_hashes) :]]
            counts[is_empty.ravel()] = np.iinfo(np.int64).max
            # Signatures that occur once cannot match another set, so their order does not matter.
            shared = np.flatnonzero(counts > 1)
            shared = shared[np.lexsort((signatures[shared], counts[shared]))]
            rarest_first = np.concatenate([np.flatnonzero(counts == 1), shared])
            prefix = self.scheme.needed(rarest_first, len(features), band)
            yield signatures[prefix[len(counts) - len(shared) :]]

    def _sets(self, block: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        texts = TextBuffer(pc.ascii_lower(block["text"]))
        shingles = window_hashes(texts.word_hashes, self.shingle_words)
        offsets = texts.word_offsets.tolist()
        for start, end in zip(offsets, offsets[1:]):
            if end - start < self.shingle_words:
                yield window_hashes(texts.word_hashes[start:end], max(end - start, 1))
            else:
                sorted_hashes = np.sort(shingles[start : end - self.shingle_words + 1])
                yield sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
