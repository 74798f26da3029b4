"""Cluster similar sets that share a signature, without enumerating all pairs.

Sets that share signatures form neighbourhoods. In each, a few pivots are compared with all members,
skipping sets that are already connected, so 1,000 near-duplicates need about 1,000 comparisons. The
final round uses every remaining member outside the largest component as a pivot, so no edge that
would merge two components is missed.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.components import connected_components
from kerbline.llm.part_enum import PartEnum
from kerbline.llm.steps import Store

_ALL_PIVOTS = 1 << 62

# Approximate pivots sampled per round outside a neighbourhood's largest component, plus its leader.
_PIVOTS_PER_ROUND = (0, 16, _ALL_PIVOTS)

# Approximate number of members that one task compares with the pivots.
_BLOCK_MEMBERS = 256

_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(16)]


def find_similar_components(
    sets: DataFrame, scheme: PartEnum, store: Store
) -> DataFrame:
    """Return the connected `component` of each `set_id` that is similar to another set.

    `sets` must already be materialized, with `size`, `features` and `signatures` columns.
    """
    profiles = store(_build_set_profiles(sets, scheme))
    members = _build_neighbourhoods(sets, profiles, store)
    edges = sets.sparkSession.range(0).select(
        F.col("id").alias("a"), F.col("id").alias("b")
    )
    components = edges.toDF("set_id", "component")
    for n_pivots in _PIVOTS_PER_ROUND:
        unresolved = store(
            _find_unresolved_members(members, components, n_pivots, store)
        )
        if unresolved.isEmpty():
            break
        pairs = _generate_candidate_pairs(unresolved, profiles, scheme)
        edges = edges.union(store(_verified(pairs, sets, scheme).select("a", "b")))
        components = connected_components(edges, store).toDF("set_id", "component")
        members = unresolved.filter(~F.col("is_pivot")).select(
            "leader", "set_id", "slack"
        )
    return components


def find_similar_pairs(sets: DataFrame, scheme: PartEnum, store: Store) -> DataFrame:
    """Return each pair of similar sets once, as `a` and `b` with their `jaccard` similarity."""
    profiles = store(_build_set_profiles(sets, scheme))
    members = _build_neighbourhoods(sets, profiles, store)
    empty_components = sets.select("set_id", F.col("set_id").alias("component")).limit(
        0
    )
    unresolved = store(
        _find_unresolved_members(members, empty_components, _ALL_PIVOTS, store)
    )
    return store(
        _verified(_generate_candidate_pairs(unresolved, profiles, scheme), sets, scheme)
    )


def _build_set_profiles(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Build profiles that give a lower bound on set differences, dropping sets that cannot match.

    Features unique to a set (`private`) always count as differences. The rest are XORed into a
    sketch, and the Hamming distance between two sketches never exceeds the number of differing
    features. `slack` is the set's share of the allowed differences minus its unique features; the
    slacks of two similar sets sum to at least 0.
    """
    features = sets.select("set_id", "size", F.explode("features").alias("feature"))
    unique_features = (
        features.groupBy("feature")
        .agg(F.min("set_id").alias("set_id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .select("set_id", F.lit(0), "feature")
    )
    word_index = F.pmod(F.shiftright("feature", 6), F.lit(len(_SKETCH_COLUMNS)))
    bit_mask = F.expr("shiftleft(1L, int(pmod(feature, 64)))")
    sketch = [
        F.bit_xor(F.when(word_index == index, bit_mask).otherwise(0)).alias(name)
        for index, name in enumerate(_SKETCH_COLUMNS)
    ]
    difference_budget = F.col("size") * (100 - scheme.percent)
    # Unique features appear twice after the union, so XOR cancels them out of the sketch.
    return (
        features.union(unique_features)
        .groupBy("set_id")
        .agg(
            F.max("size").alias("size"),
            (F.count("*") - F.max("size")).alias("private"),
            *sketch,
        )
        .filter(F.col("private") * 100 <= difference_budget)
        .withColumn(
            "slack", difference_budget - F.col("private") * (100 + scheme.percent)
        )
    )


def _build_neighbourhoods(
    sets: DataFrame, profiles: DataFrame, store: Store
) -> DataFrame:
    """Group the sets that share each signature under a `leader`, the one with the most slack.

    Near-duplicates share hundreds of signatures but only a few leaders.
    """
    postings = sets.join(profiles.select("set_id", "slack"), "set_id").select(
        "set_id", "slack", F.explode("signatures").alias("signature")
    )
    # Pack slack and a tie-breaker that is consistent across signatures into one sort key.
    priority = F.shiftleft("slack", 24) + F.pmod(F.xxhash64("set_id"), F.lit(1 << 24))
    leaders = store(
        postings.groupBy("signature")
        .agg(
            F.max_by("set_id", priority).alias("leader"), F.count("*").alias("holders")
        )
        .filter("holders > 1")
    )
    return store(
        postings.join(leaders, "signature")
        .select("leader", "set_id", "slack")
        .distinct()
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, n_pivots: int, store: Store
) -> DataFrame:
    """Return the members that could still connect two components, and flag the pivots.

    `outsiders` counts the members outside their neighbourhood's largest component.
    """
    members = members.join(components, "set_id", "left")
    members = members.withColumn("component", F.coalesce("component", "set_id"))
    unresolved_neighbourhoods = store(
        members.groupBy("leader", "component")
        .agg(F.count("*").alias("members"), F.max("slack").alias("slack"))
        .groupBy("leader")
        .agg(
            F.ceil(F.sum("members") / _BLOCK_MEMBERS).alias("blocks"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            F.max_by("component", "members").alias("largest"),
            F.max("slack").alias("most_slack"),
        )
        .filter("outsiders > 0")
    )
    is_sampled = F.pmod(F.xxhash64("set_id"), F.col("outsiders")) < n_pivots
    is_outside_largest = F.col("component") != F.col("largest")
    is_pivot = (F.col("set_id") == F.col("leader")) | (is_outside_largest & is_sampled)
    return (
        members.join(unresolved_neighbourhoods, "leader")
        .filter(F.col("slack") + F.col("most_slack") >= 0)
        .select(
            "leader",
            "set_id",
            "slack",
            "component",
            "blocks",
            is_pivot.alias("is_pivot"),
        )
    )


def _generate_candidate_pairs(
    unresolved: DataFrame, profiles: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Pair pivots with members of other components, pruning pairs that their profiles rule out."""

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"pivot.{name}"), F.col(f"member.{name}")

    def equal_on(name: str) -> Column:
        return F.col(f"pivot.{name}") == F.col(f"member.{name}")

    with_profiles = unresolved.join(profiles.drop("slack"), "set_id")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pivots = with_profiles.filter("is_pivot").withColumn("block", all_blocks)
    members = with_profiles.withColumn(
        "block", F.pmod(F.hash("set_id"), F.col("blocks"))
    )
    bit_diffs = (
        F.bit_count(left.bitwiseXOR(right))
        for left, right in map(get_column_pair, _SKETCH_COLUMNS)
    )
    is_candidate = scheme.allows(
        reduce(add, [*get_column_pair("private"), *bit_diffs]),
        add(*get_column_pair("size")),
    )
    join_condition = equal_on("leader") & equal_on("block") & ~equal_on("component")
    return (
        pivots.alias("pivot")
        .join(members.alias("member"), join_condition & is_candidate)
        .select(
            F.least(*get_column_pair("set_id")).alias("a"),
            F.greatest(*get_column_pair("set_id")).alias("b"),
        )
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, scheme: PartEnum) -> DataFrame:
    features = sets.select("set_id", "features")
    total_size = F.size("of_a").cast("bigint") + F.size("of_b")
    intersection_size = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(features.toDF("a", "of_a"), "a")
        .join(features.toDF("b", "of_b"), "b")
        .filter(scheme.allows(total_size - 2 * intersection_size, total_size))
        .select(
            "a",
            "b",
            (intersection_size / (total_size - intersection_size)).alias("jaccard"),
        )
    )
