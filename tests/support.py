"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.sources.feeds import Feed

NAN = float("nan")
INF = float("inf")

# A Monday morning.
START_TIME = datetime(2026, 2, 2, 8)


def at(seconds: float) -> datetime:
    """Return `START_TIME` offset by the given number of seconds."""
    return START_TIME + timedelta(seconds=seconds)


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from a DDL schema and dict rows. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str | Feed, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from dict rows. Omitted columns are null."""
    ddl = schema.columns if isinstance(schema, Feed) else schema
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def write_feed(directory: Path, feed: Feed, rows: Iterable[dict]) -> str:
    """Write dict rows to the feed's Parquet file in `directory` and return its path."""
    pq.write_table(make_arrow_table(feed.columns, rows), feed.path(str(directory)))
    return feed.path(str(directory))


def write_landing_file(
    directory: Path, feed: Feed, rows: Iterable[dict], days_old: int = 0
) -> None:
    """Write dict rows to the next numbered Parquet file in a landing directory."""
    directory.mkdir(parents=True, exist_ok=True)
    number = len(list(directory.iterdir()))
    path = directory / f"{number:04d}.parquet"
    pq.write_table(make_arrow_table(feed.columns, rows), path)
    mtime = path.stat().st_mtime - 1000 + number - 86400 * days_old
    os.utime(path, (mtime, mtime))


def detection(number: int, seconds: float | None = 0, lag: float = 1, **other) -> dict:
    """Build a valid car detection with `number` as its detection and object ID; `other` overrides fields."""
    return {
        "detection_id": number,
        "camera_id": 1,
        "segment_id": 1,
        "object_id": number,
        "ts": None if seconds is None else at(seconds),
        "ingested_at": at((seconds or 0) + lag),
        "vehicle_type": "car",
        "speed": 50.0,
        "confidence": 0.9,
        "direction": "north",
        **other,
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(map(tuple, selected_df.collect()))


def list_data_files(directory: str | Path) -> set[str]:
    """Recursively list the Parquet files under a directory."""
    return {str(path) for path in Path(directory).rglob("*.parquet")}


def find_changed_day_partitions(
    files_before: set[str], directory: str | Path
) -> set[str]:
    """Return the day partitions with files added or removed since an earlier `list_data_files` snapshot."""
    return {
        Path(path).parent.name for path in files_before ^ list_data_files(directory)
    }


def corrupt_files(files: Iterable[str]) -> None:
    """Overwrite files with invalid data of the same size, so that any attempt to read them fails."""
    for path in map(Path, files):
        path.write_bytes(b"?" * path.stat().st_size)


def run_sql(sql: str, directory: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the feeds in a directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, directory: str | Path) -> None:
    """Assert that the DataFrame has the same columns and rows as the reference SQL query."""
    columns, expected = run_sql(sql, directory)
    assert expected, "a comparison of no rows proves nothing"
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in any order, tolerating float differences caused by summation order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(_sort_rows(actual), _sort_rows(expected)):
        rows_match = len(got) == len(wanted) and all(map(_values_match, got, wanted))
        assert rows_match, f"{got} instead of {wanted}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        rounded = (
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        return [(0,) if x is None else (2,) if x != x else (1, x) for x in rounded]

    return sorted(rows, key=sort_key)
