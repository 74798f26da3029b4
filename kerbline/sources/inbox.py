"""Incremental file ingestion that processes each row once without rereading historical data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.time import timestamp_literal
from kerbline.functions.values import null_to_false
from kerbline.sources.feeds import Feed
from kerbline.sources.tables import Table

_FILE_KEY = ["file", "modified"]


def claim_rows(
    feed: Feed,
    source_path: str,
    checkpoint: Table,
    batch_id: int,
    before: datetime | None = None,
) -> DataFrame:
    """Return unprocessed rows that arrived before the optional cutoff, and checkpoint progress.

    The checkpoint table stores an `ingested_at` high-water mark per file, so files may land in any
    order. A rewritten file counts as a new one. Batch IDs increment from 1. State is kept for the
    current and previous batch, so retrying with the same ID replaces the earlier attempt.
    """
    # List files before reading, so a file that lands in between is not mistaken for an empty one.
    files_df = (
        checkpoint.spark.read.format("binaryFile")
        .load(source_path)
        .select(_file_metadata_columns())
    )
    df = feed.read(checkpoint.spark, source_path)
    columns = df.columns
    df = df.select("*", *_file_metadata_columns())
    previous_state_df = checkpoint.read([f"slot={(batch_id - 1) % 2}"]).drop("slot")
    if batch_id > 1:
        files_df = files_df.join(
            previous_state_df.filter("is_complete"), _FILE_KEY, "left_anti"
        )
        (min_modified,) = files_df.agg(F.min("modified")).first()
        is_recent = F.col("modified") >= F.lit(min_modified)
        watermarks_df = previous_state_df.filter(is_recent).select(
            *_FILE_KEY, F.col("taken_through").alias("taken")
        )
        df = df.filter(is_recent).join(watermarks_df, _FILE_KEY, "left")
        df = df.filter(~null_to_false(F.col("ingested_at") <= F.col("taken")))

    is_before_cutoff = (
        F.lit(True)
        if before is None
        else F.col("ingested_at") < timestamp_literal(before)
    )
    progress_df = df.groupBy(_FILE_KEY).agg(
        F.max(F.when(is_before_cutoff, F.col("ingested_at"))).alias("taken_through"),
        F.bool_and(is_before_cutoff).alias("is_complete"),
    )
    state_df = (
        progress_df.join(files_df, _FILE_KEY, "full")
        .fillna(True, ["is_complete"])
        .unionByName(previous_state_df)
        .groupBy(_FILE_KEY)
        .agg(*(F.max(name).alias(name) for name in ("taken_through", "is_complete")))
    )
    checkpoint.replace(
        state_df.withColumn("slot", F.lit(batch_id % 2)), [f"slot={batch_id % 2}"]
    )
    return df.filter(is_before_cutoff).select(columns)


def _file_metadata_columns() -> list[Column]:
    modified = F.unix_micros("_metadata.file_modification_time")
    return [F.col("_metadata.file_path").alias("file"), modified.alias("modified")]
