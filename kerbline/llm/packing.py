"""Best-fit packing of documents into training sequences, avoiding unnecessary truncation.

Based on Ding et al., "Fewer Truncations Improve Language Modeling", 2024.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.steps import materialize
from kerbline.llm.tasks import Columns, map_groups
from kerbline.llm.tokens import Vocabulary, tokenize_into_pieces

SEQUENCE_TOKENS = 4096


class OpenBins:
    """Open bins, indexed by remaining capacity with a segment tree.

    A node is marked if any bin's remaining capacity falls within its range.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._marked = bytearray(2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins.setdefault(remaining, []).append(bin_id)
        node = self._leaves + remaining
        while node and not self._marked[node]:
            self._marked[node] = True
            node //= 2

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fitting bin and return its id and remaining capacity, or None if none fits."""
        marked, node = self._marked, self._leaves + length
        while not marked[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if marked[2 * node] else 2 * node + 1
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            marked[node] = False
            while node > 1 and not marked[node ^ 1]:
                node //= 2
                marked[node] = False
        return bin_id, remaining


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield each item's bin id and offset within that bin, in input order."""
    open_bins, num_bins = OpenBins(capacity), 0
    for length in lengths:
        bin_id, remaining = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        if remaining > length:
            open_bins.add(bin_id, remaining - length)
        yield bin_id, capacity - remaining


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_tokens: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
    shard_pieces: int = 100_000,
) -> DataFrame:
    """Assign each piece from `tokenize_into_pieces` a `sequence_id` and an `offset` within it.

    Pieces are hash-partitioned into shards of about `shard_pieces`, so each shard reflects the
    corpus's length distribution. Each shard is packed longest piece first, with ties broken by id.
    Packing needs only the lengths, so token ids are not sent to that step.

    A null or empty text takes one token. Rows with a duplicate or null id are packed normally.
    Other columns are ignored.
    """
    pieces = tokenize_into_pieces(docs, vocabulary, sequence_tokens, with_ids)
    pieces = materialize(
        pieces.withColumn("serial", F.monotonically_increasing_id()), "token-pieces"
    )
    num_shards = pieces.count() // shard_pieces + 1
    tiebreakers = ["doc_id", "piece", "serial"]

    def pack_shard(shard: pa.Table) -> Columns:
        shard = shard.sort_by(
            [("length", "descending"), *((name, "ascending") for name in tiebreakers)]
        )
        bin_ids, offsets = np.array(
            list(best_fit(shard["length"].to_pylist(), sequence_tokens))
        ).T
        sequence_ids = bin_ids * num_shards + shard["shard"].to_numpy()
        return {
            "serial": shard["serial"],
            "sequence_id": sequence_ids,
            "offset": offsets,
        }

    shard_id = F.pmod(F.xxhash64("serial"), F.lit(num_shards)).alias("shard")
    schema = "serial bigint, sequence_id bigint, offset bigint"
    assignments = map_groups(
        pieces.select(shard_id, "length", *tiebreakers), "shard", pack_shard, schema
    )
    return pieces.join(assignments.hint("merge"), "serial").drop("serial")


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its token `ids` and per-piece `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
