from __future__ import annotations

import sys

import pytest

from kerbline.session import build_session
from tests.awkward import write_edge_case_feeds

JAVA_OPTIONS = (
    # Test inputs are too small to benefit from the JVM's optimizing JIT compiler.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=400m",
    "-XX:+UseParallelGC",
    # Without its native library, Hadoop spawns a process for every file it creates.
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "kerbline-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            # Results must not depend on the time zone, so test in one with daylight saving.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            # Many tests share query plans, so a larger codegen cache avoids recompiling them.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Return a directory of edge-case feeds with ties, boundary values and nulls."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_feeds(data_dir)
    return str(data_dir)


@pytest.fixture
def root(tmp_path) -> str:
    """Return a temporary warehouse root path for the test."""
    return str(tmp_path / "warehouse")
