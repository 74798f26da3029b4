"""Exact quantiles for arbitrarily large groups.

Spark's `percentile` holds every distinct value of a group in one task's memory. This module instead
builds a histogram of each large group over value ranges (bands). Bands that contain a target rank
are subdivided repeatedly until they are small enough to sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.values import any_of
from kerbline.operators.keys import with_join_strategy_hint
from kerbline.sources.scratch import materialize

# Maximum distinct values to sort in one task. Larger bands are split into `_NUM_BUCKETS` buckets.
BAND_VALUES = 200_000
_NUM_BUCKETS = 1024


def value_counts(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the `count` of each distinct `value` per group, materialized for reuse."""
    return materialize(
        rows.groupBy(*keys, F.col(value).alias("value")).count(), "value-counts"
    )


def compute_exact_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per `value_counts` group, with its size `n` and a column for each quantile.

    Quantile p lies at position p * (n - 1) of the sorted values, interpolated linearly. Keys must
    not be null and values must be finite.
    """
    positions = {name: p * (F.col("n") - 1) for name, p in quantiles.items()}
    has_target_rank = any_of(
        _contains_rank(F.floor(pos)) | _contains_rank(F.ceil(pos))
        for pos in positions.values()
    )
    # A band is identified by the rank of its first value. Each group starts as a single band.
    values = counts.withColumns({"band": F.lit(0), "n": F.lit(None).cast("bigint")})
    max_band_size = counts.count()
    if max_band_size > BAND_VALUES:
        max_band_size = counts.groupBy(*keys).count().agg(F.max("count")).first()[0]
    while max_band_size > BAND_VALUES:
        values, max_band_size = _narrowed(values, keys, has_target_rank)
    ranked = _with_start_rank(values, keys, "value")
    return ranked.groupBy(*keys, "n").agg(
        *(_interpolate_at(pos).alias(name) for name, pos in positions.items())
    )


def _narrowed(
    values: DataFrame, keys: Sequence[str], wanted: Column
) -> tuple[DataFrame, int]:
    """Split each band into buckets and keep those matching `wanted` as the new bands.

    Returns the remaining values and the number of distinct values in the largest new band.
    """
    band_keys = [*keys, "band"]
    # Halve the values so that subtracting two doubles cannot overflow.
    half_value = F.col("value") / 2
    bounds = values.groupBy(band_keys).agg(
        F.min(half_value).alias("low"), F.max(half_value).alias("high")
    )
    scaled = F.try_divide(half_value - F.col("low"), F.col("high") - F.col("low"))
    bucketed = values.join(
        with_join_strategy_hint(materialize(bounds, "bands")), band_keys
    )
    bucketed = bucketed.withColumn(
        "part", F.coalesce(F.floor(scaled * _NUM_BUCKETS), F.lit(0))
    )
    histogram = bucketed.groupBy(*band_keys, "n", "part").agg(
        F.sum("count").alias("count"), F.count("*").alias("size")
    )
    target_buckets = materialize(
        _with_start_rank(histogram, keys, "part").filter(wanted).drop("count"), "bands"
    )
    candidates = bucketed.drop("n").join(
        with_join_strategy_hint(target_buckets), [*band_keys, "part"]
    )
    candidates = candidates.select(
        *keys, "value", "count", F.col("rank").alias("band"), "n"
    )
    return (
        materialize(candidates, "banded-values"),
        target_buckets.agg(F.max("size")).first()[0],
    )


def _with_start_rank(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add the starting `rank` of each row's `count` values, and fill in the group size `n`."""
    band_window = Window.partitionBy(*keys, "band")
    preceding_count = F.sum("count").over(band_window.orderBy(order)) - F.col("count")
    group_size = F.coalesce("n", F.sum("count").over(band_window))
    return rows.withColumns({"rank": F.col("band") + preceding_count, "n": group_size})


def _contains_rank(rank: Column) -> Column:
    return (F.col("rank") <= rank) & (rank < F.col("rank") + F.col("count"))


def _interpolate_at(position: Column) -> Column:
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("value")))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("value")))
    return lower + (upper - lower) * (position - F.floor(position))
