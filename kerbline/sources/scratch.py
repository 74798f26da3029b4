"""Materialize intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbline.session import is_local
from kerbline.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    A local session falls back to a temporary directory. On a cluster it must be configured
    explicitly, because nodes cannot access each other's temporary directories.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize rows in the checkpoint directory, keeping them until the application exits.

    This truncates the lineage and gives Spark accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    return _written(rows, Folder(spark, get_checkpoint_dir(spark)).until_exit(label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but keep the rows only for the duration of the `with` block."""
    spark = rows.sparkSession
    with Folder(spark, get_checkpoint_dir(spark)).temporary(label) as folder:
        yield _written(rows, folder)


def _written(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
