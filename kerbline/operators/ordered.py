"""Skew-tolerant lag, lead and running totals that avoid sorting all of a key's rows in one task.

Callers supply blocks: coarser buckets of the sort order, such as the day of a timestamp. Rows are
sorted within each block, and only per-block summaries are combined across a key's blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.keys import null_safe_join

# A single task sorts this many rows in well under a second.
HOT_KEY_ROWS = 200_000

_SKEW_BUCKETS = 1 << 14


def has_hot_key(
    rows: DataFrame, keys: Sequence[Column | str], limit: int = HOT_KEY_ROWS
) -> bool:
    """Return whether any key has enough rows to cause a straggler task.

    Keys are counted in hash buckets, so the check scans the key columns with minimal shuffle.
    """
    bucket_counts = rows.groupBy(
        F.pmod(F.xxhash64(*keys), F.lit(_SKEW_BUCKETS))
    ).count()
    max_count, total_count = bucket_counts.agg(F.max("count"), F.sum("count")).first()
    return (
        total_count is not None and max_count > limit + 2 * total_count / _SKEW_BUCKETS
    )


def with_lag_and_lead(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    value: Column | str,
    blocks: Sequence[Column] = (),
) -> DataFrame:
    """Add `previous` and `next`: the lag and lead of `value` per key, or null at either end.

    `order` must be unique within a key. `blocks` must go from fine to coarse, each nested within
    the next. Only the first and last row of each block are passed to the next level.
    """
    is_first = F.col("_first")
    is_last = F.col("_last")
    rows = rows.withColumns(
        {
            "previous": F.lit(None),
            "next": F.lit(None),
            "_first": F.lit(True),
            "_last": F.lit(True),
        }
    )
    interior_by_level = []
    for level in range(len(blocks) + 1):
        window = Window.partitionBy(*keys, *blocks[level : level + 1]).orderBy(*order)
        if level:
            interior_by_level.append(rows.filter(~is_first & ~is_last))
            rows = rows.filter(is_first | is_last)
        rows = rows.withColumns(
            {
                "previous": F.when(is_first, F.lag(value).over(window)).otherwise(
                    F.col("previous")
                ),
                "next": F.when(is_last, F.lead(value).over(window)).otherwise(
                    F.col("next")
                ),
                "_first": F.lag(is_first).over(window).isNull(),
                "_last": F.lead(is_last).over(window).isNull(),
            }
        )
    for interior_rows in interior_by_level:
        rows = rows.unionByName(interior_rows)
    return rows.drop("_first", "_last")


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    block: Column | None = None,
) -> DataFrame:
    """Add a per-key running total for each of `amounts`, including the current row.

    `order` must be unique within a key.
    """
    if block is None:
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: F.sum(amount).over(window) for name, amount in amounts.items()}
        )
    rows = rows.withColumn("_block", block)
    window = Window.partitionBy(*keys, "_block").orderBy(*order)
    prior_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        rows.groupBy(*keys, "_block")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *keys,
            "_block",
            F.struct(
                *(F.sum(name).over(prior_blocks).alias(name) for name in amounts)
            ).alias("_carry"),
        )
    )
    totals = {
        name: F.sum(amount).over(window) + F.coalesce(F.col("_carry")[name], F.lit(0))
        for name, amount in amounts.items()
    }
    joined = null_safe_join(rows, block_offsets, [*keys, "_block"], "inner")
    return joined.withColumns(totals).drop("_block", "_carry")
