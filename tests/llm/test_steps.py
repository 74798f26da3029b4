"""Tests that intermediate results use the checkpoint directory and leave the session unchanged."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kerbline.llm import tasks
from kerbline.llm.steps import workspace
from kerbline.session import run_concurrently
from tests.support import list_data_files


def test_workspace_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_data_files(checkpoint_dir)
    conf_before = spark.conf.getAll
    with workspace(spark, "test") as checkpoint:
        results = run_concurrently(
            spark, *(partial(checkpoint, spark.range(size)) for size in range(4))
        )
        with pytest.raises(Exception, match="broken"):
            checkpoint(
                spark.range(1).select(
                    F.raise_error("broken").cast("int").alias("value")
                )
            )
        assert [df.count() for df in results] == [0, 1, 2, 3]
        assert list_data_files(checkpoint_dir) > files_before
    assert (list_data_files(checkpoint_dir), spark.conf.getAll) == (
        files_before,
        conf_before,
    )


def test_concurrent_operators_ship_package_once(spark, monkeypatch):
    monkeypatch.setattr(tasks, "_ARCHIVE", "shipped-together.zip")
    run_concurrently(spark, *[partial(tasks.ship_package, spark)] * 4)
    assert (
        len(list(Path(spark.conf.get("spark.checkpoint.dir")).rglob(tasks._ARCHIVE)))
        == 1
    )
