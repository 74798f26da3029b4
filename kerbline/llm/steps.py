"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from kerbline.sources.files import Folder
from kerbline.sources.scratch import get_checkpoint_dir

Store = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its result is checkpointed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Disable auto-broadcast: checkpoints grow with the corpus, and their size on disk is a poor
    # estimate of their size in memory.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Per session: the number of steps running across threads, and the config to restore after the last.
_ACTIVE_STEP_COUNTS: Counter[SparkSession] = Counter()
_ORIGINAL_SETTINGS: dict[SparkSession, dict[str, str | None]] = {}
_SETTINGS_LOCK = Lock()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint a DataFrame to Parquet and keep the files until the application exits."""
    spark = rows.sparkSession
    return _written(rows, Folder(spark, get_checkpoint_dir(spark)).until_exit(label))


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that checkpoints DataFrames. The files are deleted when the context exits."""
    with Folder(spark, get_checkpoint_dir(spark)).temporary(label) as folder:
        yield lambda rows: _written(rows, folder / uuid.uuid4().hex)


def _written(rows: DataFrame, folder: Folder) -> DataFrame:
    spark = rows.sparkSession
    with _step_settings(spark):
        rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    with _SETTINGS_LOCK:
        _ACTIVE_STEP_COUNTS[spark] += 1
        if _ACTIVE_STEP_COUNTS[spark] == 1:
            _ORIGINAL_SETTINGS[spark] = {
                name: spark.conf.get(name, None) for name in _STEP_SETTINGS
            }
            _apply_settings(spark, _STEP_SETTINGS)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            _ACTIVE_STEP_COUNTS[spark] -= 1
            if not _ACTIVE_STEP_COUNTS[spark]:
                del _ACTIVE_STEP_COUNTS[spark]
                _apply_settings(spark, _ORIGINAL_SETTINGS.pop(spark))


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
