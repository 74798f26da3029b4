"""Ingest JSON detection events from the broker into bronze and quarantine malformed messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.operators.detections import parse_messages
from kerbline.session import run_concurrently
from kerbline.sources import layouts
from kerbline.sources.feeds import MESSAGES
from kerbline.sources.streams import read_file_stream
from kerbline.sources.tables import Table
from kerbline.streaming.runtime import finish, start_foreach_batch_query


def start_message_ingest(
    messages_df: DataFrame, root: str, every: timedelta | None = None
) -> StreamingQuery:
    """Write each message exactly once, regardless of delivery order or redelivery delay.

    Deduplicates against the target tables, because a watermark would drop out-of-order messages.
    """
    bronze = layouts.DETECTION_EVENTS.create(messages_df.sparkSession, root)
    quarantine = layouts.MALFORMED_MESSAGES.create(messages_df.sparkSession, root)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: _append_new(bronze, batch_df.filter("readable")),
            lambda: _append_new(quarantine, batch_df.filter(~F.col("readable"))),
        )

    malformed_payload = F.when(~F.col("readable"), F.col("payload"))
    parsed_df = parse_messages(messages_df).withColumn("payload", malformed_payload)
    return start_foreach_batch_query(parsed_df, ingest_batch, bronze, every)


def _append_new(table: Table, messages_df: DataFrame) -> None:
    """Append the messages that are not already in the table.

    Duplicates share the same day and ID, so the lookup can prune most partitions and row groups.
    """
    new_df = messages_df.distinct()
    if not table.is_new():
        min_id, max_id = messages_df.agg(
            F.min("message_id"), F.max("message_id")
        ).first()
        existing_df = table.read(table.partitions_of(messages_df))
        candidates_df = existing_df.filter(F.col("message_id").between(min_id, max_id))
        new_df = new_df.join(candidates_df, "message_id", "left_anti")
    table.append(new_df)


def run_message_ingest(
    spark: SparkSession,
    source: str,
    root: str,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Ingest the message files in `source` into the warehouse under `root`."""
    finish(
        start_message_ingest(
            read_file_stream(spark, MESSAGES, source, files_per_batch), root, every
        )
    )


def read_stored_messages(spark: SparkSession, root: str) -> DataFrame:
    """Return all stored messages with their `destination`. Quarantined rows have null event columns."""
    events_df = layouts.DETECTION_EVENTS.at(spark, root).read()
    malformed_df = layouts.MALFORMED_MESSAGES.at(spark, root).read()
    return events_df.select(
        "message_id", F.lit("bronze").alias("destination"), *events_df.columns[1:]
    ).unionByName(
        malformed_df.select(
            "message_id", F.lit("quarantine").alias("destination"), "ingested_at"
        ),
        allowMissingColumns=True,
    )
