"""Ranking, deduplication and join helpers that operate on keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.values import all_of

# Broadcast threshold for lookup tables in streaming joins (about 100 MB of narrow rows in memory).
BROADCAST_ROWS = 1_000_000

# Number of salt buckets per join key when the lookup table is too large to broadcast.
_NUM_SALT_BUCKETS = 32

# Batch joins can shuffle a lookup table without salting, so their broadcast threshold is lower.
BATCH_BROADCAST_ROWS = 250_000

# Broadcast threshold for key sets. Kept low because a job joins several of them at once.
BROADCAST_KEYS = 100_000


def top_per_key(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based `row_rank`.

    Spark also applies the `row_number` limit before the shuffle, so each task shuffles at most
    `limit` rows for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("row_rank", rank).filter(F.col("row_rank") <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row in `order`. Null keys compare equal."""
    return top_per_key(rows, keys, order, 1).drop("row_rank")


def top_rows(rows: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first `limit` rows with a 1-based `row_rank`. Only these reach the final task."""
    rank = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(limit).select(rank.alias("row_rank"), "*")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def look_up(rows: DataFrame, table: DataFrame, on: Column) -> DataFrame:
    """Left join `rows` to a materialized lookup table, handling skewed join keys in `rows`.

    A table with many rows is shuffled regardless of its file size. In batch queries, adaptive query
    execution (AQE) then splits skewed partitions. Stateful streaming queries run without AQE, so
    large tables are salted instead.
    """
    row_count = table.count()
    if not rows.isStreaming:
        return rows.join(
            table.hint("merge") if row_count > BATCH_BROADCAST_ROWS else table,
            on,
            "left",
        )
    if row_count <= BROADCAST_ROWS:
        return rows.join(F.broadcast(table), on, "left")
    salted = table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    salt_matches = F.pmod(F.hash(*rows.columns), F.lit(_NUM_SALT_BUCKETS)) == F.col(
        "salt"
    )
    return rows.join(salted.hint("merge"), on & salt_matches, "left").drop("salt")


def with_join_strategy_hint(
    rows: DataFrame, made_from: DataFrame | None = None
) -> DataFrame:
    """Add a sort-merge join hint if the materialized row count is too large to broadcast.

    Spark picks a join strategy from file size. Keys compress so well that millions of them could
    fall under the broadcast threshold and be collected on the driver. If `rows` is not
    materialized, pass its materialized source as `made_from` to count that instead.
    """
    materialized = rows if made_from is None else made_from
    return rows.hint("merge") if materialized.count() > BROADCAST_KEYS else rows


def matching(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other` (null-safe left semi join)."""
    return null_safe_join(rows, other.select(*keys), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `other` (null-safe left anti join)."""
    return null_safe_join(rows, other.select(*keys), keys, "left_anti")
