"""Point-in-time lookups against a versioned registry.

A registry's validity intervals may overlap. Among the versions valid at a given time, the effective
one has the latest `valid_from`, with ties broken by the highest `version_id`. Joining facts to the
raw intervals would fan out rows and need a second shuffle to deduplicate, so overlaps are resolved
on the registry side first. The lookup is then a stateless join, which also works on streams.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.time import epoch_micros, timestamp_literal
from kerbline.operators.keys import first_per_key, look_up
from kerbline.sources.scratch import materialize

# Each key's timeline is split into buckets of this many intervals, regardless of their duration.
# A fact is compared only with the intervals in its bucket.
INTERVALS_PER_BUCKET = 8

# Buckets grow if the boundary count across all keys would exceed this. That keeps the boundaries
# small enough to broadcast, so facts are shuffled at most once, for the interval join.
_MAX_BOUNDARIES = 250_000

# A key with more versions than this has its timeline built in chunks, across multiple tasks.
VERSIONS_PER_STRETCH = 20_000
_MAX_CHUNKS = 256

_FIRST_BUCKET = -(2**63)


def get_versions_as_of(versions: DataFrame, key: str, time: datetime) -> DataFrame:
    """Return each key's effective version at `time`. Keys without one are omitted."""
    is_valid = (F.col("valid_from") <= timestamp_literal(time)) & (
        timestamp_literal(time) < F.col("valid_to")
    )
    precedence = [F.desc("valid_from"), F.desc("version_id")]
    return first_per_key(versions.filter(is_valid), [key], precedence)


def join_version_as_of(
    facts: DataFrame, versions: DataFrame, key: str, attributes: Mapping[str, str]
) -> DataFrame:
    """Add the attributes of the version effective at each fact's `ts`, or nulls if there is none.

    `attributes` maps output columns to registry columns. No fact is dropped or duplicated.
    The timeline is materialized first, so that it is broadcast only if its actual size allows.
    """
    attribute_struct = F.struct(
        *(F.col(source).alias(name) for name, source in attributes.items())
    )
    version_count = versions.count()
    bucket_size = max(
        INTERVALS_PER_BUCKET, math.ceil(2 * version_count / _MAX_BOUNDARIES)
    )
    intervals = _build_timeline(
        versions.withColumn("held", attribute_struct), key, version_count
    )
    timeline = materialize(_assign_buckets(intervals, key, bucket_size), "timeline")
    boundaries = _collect_boundaries(
        timeline.filter(F.col("start") == F.col("cell")), key
    )
    fact_time = F.col("fact_time")
    facts_with_boundaries, max_boundaries = _with_boundaries(
        facts.withColumn("fact_time", epoch_micros("ts")), boundaries, key
    )
    bucketed_facts = _with_section(
        facts_with_boundaries, fact_time, "section", max_boundaries
    ).select(
        *facts.columns,
        fact_time,
        F.coalesce(F.get("cuts", F.col("section") - 1), F.lit(_FIRST_BUCKET)).alias(
            "fact_cell"
        ),
    )
    join_condition = (
        (F.col(key) == F.col(f"piece_{key}"))
        & (F.col("fact_cell") == F.col("piece_cell"))
        & (F.col("piece_start") <= fact_time)
        & (fact_time < F.col("piece_end"))
    )
    return (
        look_up(
            bucketed_facts,
            timeline.toDF(*(f"piece_{name}" for name in timeline.columns)),
            join_condition,
        )
        .select(*facts.columns, "piece_held")
        .withColumns({name: F.col("piece_held")[name] for name in attributes})
        .drop("piece_held")
    )


def _build_timeline(versions: DataFrame, key: str, version_count: int) -> DataFrame:
    """Build disjoint intervals per key: `start` and `end` in microseconds, `held` and `stretch`."""
    intervals = versions.filter(F.col("valid_from") < F.col("valid_to")).select(
        key,
        epoch_micros("valid_from").alias("start"),
        epoch_micros("valid_to").alias("end"),
        F.struct("valid_from", "version_id", "held").alias("version"),
    )
    if version_count <= VERSIONS_PER_STRETCH:
        return _resolve_overlaps(intervals, [key]).withColumn("stretch", F.lit(0))
    chunk_size = max(VERSIONS_PER_STRETCH, version_count // _MAX_CHUNKS)
    return _resolve_overlaps(
        _split_into_chunks(intervals, key, chunk_size), [key, "stretch"]
    )


def _assign_buckets(intervals: DataFrame, key: str, size: int) -> DataFrame:
    """Add the bucket id `cell`: the bucket's start time, or `_FIRST_BUCKET` for a key's first."""
    chunk_window = Window.partitionBy(key, "stretch").orderBy("start")
    rank = F.col("rank")
    is_bucket_start = (rank % size == 0) & (rank + F.col("stretch") > 0)
    bucket_id = F.coalesce(
        F.max(F.when(is_bucket_start, F.col("start"))).over(chunk_window),
        F.lit(_FIRST_BUCKET),
    )
    ranked = intervals.withColumn("rank", F.row_number().over(chunk_window) - 1)
    return ranked.select(key, "start", "end", "held", bucket_id.alias("cell"))


def _split_into_chunks(intervals: DataFrame, key: str, length: int) -> DataFrame:
    """Split intervals at the start times of a hash-based sample of one in `length` versions.

    Of the intervals that span a whole chunk, only the one with the highest precedence is needed.
    """
    boundaries = _collect_boundaries(
        intervals.filter(F.xxhash64("version.version_id") % length == 0), key
    )
    indexed, max_boundaries = _with_boundaries(intervals, boundaries, key)
    for name, time in {"first": F.col("start"), "last": F.col("end") - 1}.items():
        indexed = _with_section(indexed, time, name, max_boundaries)
    chunk_id = F.col("stretch")
    clipped = indexed.withColumn(
        "stretch", F.explode(F.sequence("first", "last"))
    ).select(
        key,
        "stretch",
        "version",
        F.greatest("start", F.get("cuts", chunk_id - 1)).alias("start"),
        F.least("end", F.when(chunk_id < F.col("last"), F.get("cuts", chunk_id))).alias(
            "end"
        ),
    )
    return first_per_key(clipped, [key, "stretch", "start", "end"], [F.desc("version")])


def _collect_boundaries(rows: DataFrame, key: str) -> DataFrame:
    """Collect each key's distinct start times into a sorted array."""
    starts = F.sort_array(F.collect_set("start"))
    return rows.groupBy(F.col(key).alias("cut_key")).agg(starts.alias("cuts"))


def _with_boundaries(
    rows: DataFrame, boundaries: DataFrame, key: str
) -> tuple[DataFrame, int]:
    """Return the rows joined to their key's boundary array (`cuts`), and the maximum array size.

    That size bounds the binary search, so its query plan does not grow with the number of keys.
    """
    materialized = materialize(boundaries, "cuts")
    (max_boundaries,) = materialized.agg(F.max(F.size("cuts"))).first()
    return (
        look_up(rows, materialized, F.col(key) == F.col("cut_key")),
        max_boundaries or 0,
    )


def _with_section(
    rows: DataFrame, time: Column, name: str, most_cuts: int
) -> DataFrame:
    """Add the number of boundaries in `cuts` at or before `time`, using binary search.

    Each step references the previous one three times. When Spark traces a join key or a filter back
    to the input, it inlines the steps into one expression on the driver, which would triple in size
    per step. Passing the result through a generator prevents that inlining.
    """
    rows = rows.withColumn(name, F.lit(0))
    for power in reversed(range(most_cuts.bit_length())):
        candidate_count = F.col(name) + 2**power
        is_boundary_reached = F.get("cuts", candidate_count - 1) <= time
        rows = rows.withColumn(
            name, F.when(is_boundary_reached, candidate_count).otherwise(F.col(name))
        )
    return rows.withColumn(name, F.explode_outer(F.array(name)))


def _resolve_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split overlapping intervals into disjoint ones, each with its effective version's attributes.

    The gaps between distinct endpoints are numbered as slots, so a version covers a range of slots.
    Instead of being exploded to every slot, it is inserted into aligned blocks of 1, 2, 4, ...
    slots at both ends of its range, as in a segment tree. Each slot then takes the
    highest-precedence version in the blocks that contain it. This needs O(n log n) rows for n
    versions, and a single shuffle.
    """
    key_window = Window.partitionBy(*keys).orderBy("start")
    version_window = Window.partitionBy(*keys, "version.version_id")
    endpoints = (
        intervals.select(
            *keys, "version", F.explode(F.array("start", "end")).alias("start")
        )
        .withColumn("slot", F.dense_rank().over(key_window) - 1)
        .withColumn("end", F.lead("start").over(key_window))
        .withColumns(
            {
                "slots": F.max("slot").over(Window.partitionBy(*keys)),
                "low": F.min("slot").over(version_window),
                "high": F.max("slot").over(version_window),
            }
        )
    )
    # At each level, an endpoint inserts its version into the outermost fully covered block on its
    # side of the range, and queries the block of its own slot for the highest-precedence version.
    first_block = _block(F.col("low") - 1) + 1
    last_block = _block(F.col("high")) - 1
    tree_insert = F.struct(
        F.when(F.col("slot") == F.col("low"), first_block)
        .otherwise(last_block)
        .alias("block"),
        F.when(first_block <= last_block, F.col("version")).alias("entered"),
        F.lit(False).alias("asks"),
    )
    tree_query = F.struct(
        _block(F.col("slot")).alias("block"),
        F.lit(None).alias("entered"),
        (F.col("start") < F.col("end")).alias("asks"),
    )
    top_level = F.length(F.bin("slots")) - 1
    return (
        endpoints.withColumn("level", F.explode(F.sequence(F.lit(0), top_level)))
        .select(
            *keys, "start", "end", "level", F.inline(F.array(tree_insert, tree_query))
        )
        .filter(F.col("asks") | F.col("entered").isNotNull())
        .withColumn(
            "best", F.max("entered").over(Window.partitionBy(*keys, "level", "block"))
        )
        .filter(F.col("asks") & F.col("best").isNotNull())
        .groupBy(*keys, "start", "end")
        .agg(F.max("best")["held"].alias("held"))
    )


def _block(slot: Column) -> Column:
    return F.call_function("shiftright", slot, F.col("level"))
