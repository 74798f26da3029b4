"""Streaming sources for feeds: a landing directory, a Kafka topic, or a replayed table.

A permanently closed feed ends with a marker: one row whose timestamps are `END_OF_INPUT`. It
advances every watermark past all real data, so Spark emits the windows that are still open.
"""

from __future__ import annotations

import math
import posixpath
import time
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.functions.time import to_wall_clock, timestamp_literal
from kerbline.functions.values import null_to_false
from kerbline.sources.feeds import Feed
from kerbline.sources.files import Folder

END_OF_INPUT = datetime(9999, 12, 1)

# Target number of rows per task in a replayed micro-batch.
ROWS_PER_FILE = 500_000

# Cap the files per micro-batch so progress is checkpointed while a backlog is processed.
FILES_PER_BATCH = 1000

# By default Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

_CLOSED_MARKER = "_closed.json"
_REPLAY_READY_MARKER = "_replay.json"


class SourceChangedError(RuntimeError):
    """Raised when a source table assumed to be static has changed since its replay began."""


def read_file_stream(
    spark: SparkSession, feed: Feed, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files from a landing directory, oldest first, regardless of file age."""
    reader = spark.readStream.schema(feed.columns).options(
        maxFilesPerTrigger=files_per_batch or FILES_PER_BATCH, maxFileAge=_MAX_FILE_AGE
    )
    if Folder(spark, path).is_file():
        # The file source requires a directory or glob, so express a single file as a glob.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, f"{{{name}}}")
    return reader.parquet(path).select(*StructType.fromDDL(feed.columns).names)


def close_feed(spark: SparkSession, feed: Feed, path: str) -> None:
    """Append the end marker to a landing directory. Its streams cannot continue afterwards."""
    # Populate the IDs so that pushed-down null filters do not drop the marker.
    values_by_type = {
        "timestamp_ntz": timestamp_literal(END_OF_INPUT),
        "bigint": F.lit(-1),
    }
    marker_columns = [
        values_by_type.get(f.dataType.simpleString(), F.lit(None))
        .cast(f.dataType)
        .alias(f.name)
        for f in StructType.fromDDL(feed.columns)
    ]
    spark.range(1, numPartitions=1).select(marker_columns).write.mode("append").parquet(
        path
    )
    Folder(spark, path).write_json(_CLOSED_MARKER, True)


def resend_end_marker(spark: SparkSession, feed: Feed, path: str) -> None:
    """Resend a closed feed's end marker before restarting a query with multiple feeds.

    A checkpoint stores only the query's minimum watermark. Without a new row, the feed that
    ended first would stall it indefinitely.
    """
    if Folder(spark, path).has(_CLOSED_MARKER):
        close_feed(spark, feed, path)


def is_end_marker(arrival_column: str = "ingested_at") -> Column:
    """Identify the end marker by arrival time alone, since camera clocks can be wrong."""
    return F.col(arrival_column).eqNullSafe(timestamp_literal(END_OF_INPUT))


def drop_end_marker(df: DataFrame, arrival_column: str = "ingested_at") -> DataFrame:
    """Filter out end marker rows."""
    return df.filter(~is_end_marker(arrival_column))


def with_lineage(df: DataFrame) -> DataFrame:
    """Add the source file path and row index, which distinguish exact duplicates."""
    return df.withColumns(
        {
            "source_file": F.col("_metadata.file_path"),
            "source_row": F.col("_metadata.row_index"),
        }
    )


def replay_table(
    spark: SparkSession,
    feed: Feed,
    path: str,
    work_path: str,
    close: bool = True,
    rows_per_file: int = ROWS_PER_FILE,
    files_per_batch: int | None = None,
    cut_at: datetime | None = None,
) -> DataFrame:
    """Stream a static table in arrival order, regardless of its file layout.

    The table is sorted into `work_path` once. A restarted replay reuses that copy and fails if
    the source files have changed. `cut_at` forces a micro-batch boundary at that arrival time.
    """
    work_dir = Folder(spark, work_path)
    fingerprint = _compute_fingerprint(spark, path)
    if not work_dir.has(_REPLAY_READY_MARKER):
        df = feed.read(spark, path)
        attempt_dir = work_dir / f"attempt-{len(work_dir.names())}"
        batch_size = files_per_batch or FILES_PER_BATCH
        is_later = (
            null_to_false(F.col(feed.arrival[0]) >= timestamp_literal(cut_at))
            if cut_at
            else F.lit(False)
        )
        file_names = _write_range_files(
            df.filter(~is_later), feed, attempt_dir, rows_per_file
        )
        if cut_at:
            batch_size = max(
                size for size in range(1, batch_size + 1) if len(file_names) % size == 0
            )
            file_names += _write_range_files(
                df.filter(is_later), feed, attempt_dir, rows_per_file
            )
        replay_path = _set_modification_times(attempt_dir, file_names, batch_size)
        work_dir.write_json(
            _REPLAY_READY_MARKER,
            {"folder": replay_path, "per_batch": batch_size, "source": fingerprint},
        )
    manifest = work_dir.read_json(_REPLAY_READY_MARKER)
    if manifest["source"] != fingerprint:
        raise SourceChangedError(
            f"{path} has changed; follow a growing folder instead of replaying it"
        )
    if close:
        close_feed(spark, feed, manifest["folder"])
    return read_file_stream(spark, feed, manifest["folder"], manifest["per_batch"])


def _compute_fingerprint(spark: SparkSession, path: str) -> int | None:
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def _write_range_files(
    df: DataFrame, feed: Feed, folder: Folder, rows_per_file: int
) -> list[str]:
    """Write files range-partitioned by arrival and return their names in arrival order."""
    existing_files = set(folder.names())
    num_files = max(math.ceil(df.count() / rows_per_file), 1)
    df.repartitionByRange(num_files, *feed.arrival).write.mode("append").parquet(
        folder.path
    )
    return sorted(
        set(folder.names()) - existing_files, key=lambda name: int(name.split("-")[1])
    )


def _set_modification_times(
    folder: Folder, file_names: Sequence[str], files_per_batch: int
) -> str:
    """Assign increasing modification times, since the file source orders by time, not name."""
    base_mtime = int(time.time()) - len(file_names) - 1
    if all(
        folder.set_modified(name, base_mtime + offset)
        for offset, name in enumerate(file_names)
    ):
        return folder.path
    # Object stores set modification times themselves, to the second, so copy batches sequentially.
    # Each copy has exactly one trigger's worth of files, which preserves the batch boundaries.
    copy_path = f"{folder.path}-in-turn"
    for start in range(0, len(file_names), files_per_batch):
        paths = [
            f"{folder.path}/{name}"
            for name in file_names[start : start + files_per_batch]
        ]
        batch_df = folder.spark.read.parquet(*paths).repartition(files_per_batch)
        batch_df.write.mode("append").parquet(copy_path)
        time.sleep(1)
    return copy_path


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to detection messages, with IDs ordered by offset, then partition."""
    return records.select(
        (F.shiftleft("offset", 16) + F.col("partition")).alias("message_id"),
        to_wall_clock("timestamp").alias("ingested_at"),
        F.col("value").cast("string").alias("payload"),
    )


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    messages_per_batch: int = 10_000_000,
) -> DataFrame:
    """Stream detection messages from a Kafka topic. Spark's Kafka connector must be installed."""
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", messages_per_batch)
        .load()
    )
    return parse_kafka_records(records)
