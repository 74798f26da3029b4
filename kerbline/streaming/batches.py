"""State and idempotent writes for micro-batch handlers, whose last batch may be retried."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.sources.files import Folder
from kerbline.sources.tables import DAY, MONTH, Table
from kerbline.streaming.runtime import get_checkpoint_path

_BATCH_STARTED_FILE = "batch_begun.json"
_PROVISIONAL_PARTITIONS_FILE = "provisional_partitions.json"


class BatchState:
    """State passed between micro-batches, stored in two alternating directories prefixed by `path`.

    Batch n reads the state of batch n - 1 and overwrites that of batch n - 2, so a retried batch
    starts from the same state as its first attempt.
    """

    def __init__(self, path: str):
        self._path = path

    def added_to(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Union `rows` with the previous batch's state, which must have the same columns."""
        if batch_id == 0:
            return rows
        reader = rows.sparkSession.read.schema(rows.schema)
        return rows.union(reader.parquet(self._slot(batch_id - 1)))

    def leave(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(self._slot(batch_id))

    def _slot(self, batch_id: int) -> str:
        return f"{self._path}_{batch_id % 2}"


def append_once(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently, checking for existing keys only on a retry."""
    checkpoint_dir = Folder(table.spark, get_checkpoint_path(table))
    if checkpoint_dir.note(_BATCH_STARTED_FILE, -1) >= batch_id:
        table.insert_missing(rows)
    else:
        checkpoint_dir.write_json(_BATCH_STARTED_FILE, batch_id)
        table.append(rows)


def write_batch(
    table: Table,
    rows: DataFrame,
    batch_id: int,
    open_days: Sequence[date] | None = None,
) -> None:
    """Append the `is_final` rows and replace all existing provisional rows with the rest.

    Pass `open_days`, the dates that may contain provisional rows, to avoid an extra scan of `rows`.
    """
    append_once(table, rows.filter("is_final"), batch_id)
    checkpoint_dir = Folder(table.spark, get_checkpoint_path(table))
    provisional_df = rows.filter(~F.col("is_final"))
    stale_partitions = checkpoint_dir.note(_PROVISIONAL_PARTITIONS_FILE, [])
    if open_days is None:
        current_partitions = table.partitions_of(provisional_df)
    else:
        current_partitions = [
            f"{MONTH}={day:%Y%m}/{DAY}={day:%Y%m%d}/is_final=false" for day in open_days
        ]
    if stale_partitions or current_partitions:
        table.replace(provisional_df, stale_partitions)
        checkpoint_dir.write_json(_PROVISIONAL_PARTITIONS_FILE, current_partitions)
