"""Helpers for starting, awaiting and stopping streaming queries.

With a `trigger_interval`, a query processes a micro-batch at that interval until it is stopped.
Without one, it processes all available data and stops. In both cases the checkpoint is stored next
to the target table, and the next run resumes from it.
"""

from __future__ import annotations

import signal
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta
from threading import Event, Lock, current_thread, main_thread

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbline.functions.time import (
    DAY,
    to_utc_instant,
    format_interval,
    timestamp_literal,
)
from kerbline.session import cached
from kerbline.sources.files import Folder
from kerbline.sources.streams import END_OF_INPUT
from kerbline.sources.tables import Table

# How far out of arrival order a feed's rows may be across consecutive micro-batches.
MAX_OUT_OF_ORDER_DELAY = timedelta(seconds=10)

# Defaults, applied only where the session does not already set a value.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each state store (four per partition for a join) preallocates unused megabytes.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Merge a hot key's sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a mounted file system, Spark's default manager spawns several processes for every rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

_QUERY_START_LOCK = Lock()

# Checkpoint folders of the queries started by this process, keyed by query ID.
_CHECKPOINTS: dict[str, Folder] = {}

_ROWS_LOST_FILE = "rows_lost.json"


class LateRowsDroppedError(RuntimeError):
    """Raised when Spark has dropped rows that arrived behind the watermark.

    The query cannot restart until its table is rebuilt elsewhere or the data loss is accepted.
    """


def with_event_time_watermark(
    stream_df: DataFrame, event_time: Column, delay: timedelta
) -> DataFrame:
    """Add an `event_time` column and set a watermark on it.

    The end marker, whose event time may be slightly shifted, advances the watermark and is then
    filtered out. Spark does not push that filter down, because it is on the watermarked column.
    """
    return (
        stream_df.withColumn("event_time", to_utc_instant(event_time))
        .withWatermark("event_time", format_interval(delay))
        .filter(
            F.col("event_time") < to_utc_instant(timestamp_literal(END_OF_INPUT - DAY))
        )
    )


def get_checkpoint_path(table: Table) -> str:
    """Return the checkpoint path of the query that writes to `table`."""
    return f"{table.root}/_checkpoints/{table.layout.name}"


def start_append_query(
    stream_df: DataFrame, table: Table, trigger_interval: timedelta | None
) -> StreamingQuery:
    """Append a stream to a table. Spark's file sink commits each micro-batch exactly once."""
    writer = (
        table.conform(stream_df)
        .writeStream.format("parquet")
        .option("path", table.path)
    )
    return _start(
        writer.partitionBy(*table.layout.partition_by), table, trigger_interval
    )


def start_foreach_batch_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: Table,
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID. A restart may replay the last one."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            process_batch(batch_df, batch_id)

    return _start(
        stream_df.writeStream.foreachBatch(process_cached_batch),
        table,
        trigger_interval,
    )


def finish(*queries: StreamingQuery, unless: Event | None = None) -> None:
    """Await termination. Stop all queries if one fails or drops rows, or if `unless` is set."""
    running = list(queries)
    try:
        while running and not (unless and unless.is_set()):
            query = running.pop(0)
            if not query.awaitTermination(2):
                running.append(query)
            if dropped_count := _record_dropped_rows(query):
                raise LateRowsDroppedError(
                    f"query {query.id} got {dropped_count} or more rows too late"
                )
    finally:
        for query in queries:
            query.stop()
            _record_dropped_rows(query)


def accept_data_loss(table: Table) -> None:
    """Reset the dropped row count so that the query that writes to `table` can restart."""
    Folder(table.spark, get_checkpoint_path(table)).write_json(_ROWS_LOST_FILE, 0)


@contextmanager
def stop_request() -> Iterator[Event]:
    """Yield an event that SIGINT and SIGTERM set within the block, instead of exiting."""
    stop_event = Event()
    signals = (
        (signal.SIGINT, signal.SIGTERM) if current_thread() is main_thread() else ()
    )
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _record_dropped_rows(query: StreamingQuery) -> int:
    dropped_count = sum(
        operator.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    if dropped_count and query.id in _CHECKPOINTS:
        _CHECKPOINTS[query.id].write_json(_ROWS_LOST_FILE, dropped_count)
    return dropped_count


def _start(
    writer: DataStreamWriter, table: Table, trigger_interval: timedelta | None
) -> StreamingQuery:
    trigger = (
        {"processingTime": format_interval(trigger_interval)}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint = Folder(table.spark, get_checkpoint_path(table))
    if dropped_count := checkpoint.note(_ROWS_LOST_FILE):
        raise LateRowsDroppedError(
            f"{table.layout.name} lacks {dropped_count} or more earlier rows"
        )
    defaults = {
        **_STREAM_SETTINGS,
        **(_MOUNTED_CHECKPOINT_SETTINGS if checkpoint.is_mounted() else {}),
        # AQE never coalesces state partitions; one per core limits state store commits.
        "spark.sql.shuffle.partitions": str(
            table.spark.sparkContext.defaultParallelism
        ),
    }
    with _QUERY_START_LOCK, _temporary_conf_defaults(table.spark, defaults):
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint.path)
            .start()
        )
    _CHECKPOINTS[query.id] = checkpoint
    return query


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Set missing config keys temporarily, since a query copies the session config at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
