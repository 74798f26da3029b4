"""Tables stored as plain Parquet directories with a declared schema, readable by any tool.

Parquet has no MERGE or DELETE, so changes rewrite the affected partitions. A table supports only
one writer at a time.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from kerbline.functions.time import (
    MICROSECOND,
    day_number,
    timestamp_literal,
    month_number,
)
from kerbline.functions.values import all_of, null_to_false
from kerbline.operators.keys import matching, anti_join, with_join_strategy_hint
from kerbline.sources.files import Folder
from kerbline.sources.scratch import materialized

MONTH = "yyyymm"
DAY = "yyyymmdd"

# Partition columns that a table derives from its time column.
_PERIOD_FUNCTIONS = {MONTH: month_number, DAY: day_number}
_PERIOD_FORMATS = {MONTH: "%Y%m", DAY: "%Y%m%d"}

# Metadata files in each table's directory under `root/_tables`.
_DEFINITION_FILE = "definition.json"
_PENDING_FILE = "pending.json"
_AGES_FILE = "ages.json"

# Audit column recording when a row was written. Defaults to the current time if the input omits it.
UPDATE_TIME = "update_time"


def filter_time_range(
    rows: DataFrame, time_column: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return rows in `[start, end)`, also filtering on any date partition columns.

    Spark cannot skip Parquet row groups for `timestamp_ntz` filters; it can only prune partitions.
    """
    period_functions = {
        name: func for name, func in _PERIOD_FUNCTIONS.items() if name in rows.columns
    }
    transforms = {time_column: lambda ts: ts, **period_functions}
    predicates = []
    for name, transform in transforms.items():
        if start is not None:
            predicates.append(F.col(name) >= transform(timestamp_literal(start)))
        if end is not None:
            predicates.append(
                F.col(name) <= transform(timestamp_literal(end - MICROSECOND))
            )
    return rows.filter(all_of(predicates))


def list_partition_paths_since(folder: Folder, start: datetime) -> list[str]:
    """List date partition paths from `start` onwards, or the folder's path if not date-partitioned.

    Spark lists every file under its input path before pruning partitions.
    """
    partition_column = (folder.any_name() or "").partition("=")[0]
    if partition_column not in _PERIOD_FUNCTIONS:
        return [folder.path]
    min_value = int(start.strftime(_PERIOD_FORMATS[partition_column]))
    names = [
        name for name in folder.names() if int(name.partition("=")[2]) >= min_value
    ]
    return [
        path
        for name in names
        for path in list_partition_paths_since(folder / name, start)
    ]


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema, key and storage layout.

    `name` is `layer.table`. `partition_by` may name declared columns as well as `MONTH` and `DAY`,
    which are derived from `time_column`. `sort_by` orders the rows within each file.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    time_column: str | None = None
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def at(self, spark: SparkSession, root: str) -> Table:
        """Return the table under the warehouse `root` for reading."""
        return Table(spark, root, self)

    def create(self, spark: SparkSession, root: str) -> Table:
        """Return the table under the warehouse `root` for writing, creating it if missing."""
        table = self.at(spark, root)
        table.create()
        return table


class Table:
    """A table at `root/layer/table`. A partition is named by its folder, like `yyyymm=202602`."""

    def __init__(self, spark: SparkSession, root: str, layout: TableDefinition):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.layout = layout
        self.path = f"{self.root}/{layout.name.replace('.', '/')}"
        self._folder = Folder(spark, self.path)
        self._journal = Folder(spark, f"{self.root}/_tables/{layout.name}")
        self._declared = StructType.fromDDL(layout.columns)
        self._periods = [
            name for name in layout.partition_by if name in _PERIOD_FUNCTIONS
        ]
        self.schema = StructType(
            [
                *self._declared,
                *(StructField(name, IntegerType()) for name in self._periods),
            ]
        )

    def create(self) -> None:
        """Create the table if it is missing, and recover any interrupted rewrite.

        Reject a directory containing unrelated files, so later writes cannot overwrite them.
        """
        definition = {
            "schema": self.schema.simpleString(),
            "partition_by": list(self.layout.partition_by),
        }
        if not self._journal.has(_DEFINITION_FILE):
            if not self.is_new():
                raise ValueError(
                    f"{self.path} holds files that are not of {self.layout.name}"
                )
            self._journal.write_json(_DEFINITION_FILE, definition)
        elif self._journal.read_json(_DEFINITION_FILE) != definition:
            raise ValueError(
                f"{self.path} was created with another schema or partitioning"
            )
        self._folder.make()
        self._apply_journal()

    def is_new(self) -> bool:
        """Return True if nothing has been written yet."""
        return self._folder.any_name() is None

    def scan(self) -> DataFrame:
        """Read all rows, including the derived partition columns."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        if partitions is None:
            return self.scan().select(*self._declared.names)
        paths = [f"{self.path}/{name}" for name in partitions if self.has(name)]
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self._declared.names)

    def read_between(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Read rows in `[start, end)`, pruning date partitions outside the range."""
        return filter_time_range(self.scan(), self.layout.time_column, start, end).drop(
            *self._periods
        )

    def partitions(self, depth: int | None = None) -> list[str]:
        """List existing partitions, optionally only to the first `depth` levels."""
        paths = [""]
        for _ in self.layout.partition_by[:depth]:
            paths = [
                f"{parent}/{name}"
                for parent in paths
                for name in self._folder.names(parent)
            ]
        return [name.lstrip("/") for name in paths]

    def has(self, partition: str) -> bool:
        """Return whether a partition exists."""
        return self._folder.has(partition)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partitions that `rows` map to."""
        if not self.layout.partition_by:
            return [""]
        return sorted(
            name for (name,) in rows.select(self._partition()).distinct().collect()
        )

    def partitions_on(self, days: Iterable[date]) -> list[str]:
        """Return the partitions covering `days`, for a table partitioned only by date."""
        partition_by = self.layout.partition_by
        return sorted(
            {
                "/".join(
                    f"{p}={int(day.strftime(_PERIOD_FORMATS[p]))}" for p in partition_by
                )
                for day in days
            }
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Cast rows to the table schema and add the derived partition columns."""
        partition_columns = {
            name: self._partition_value(name) for name in self._periods
        }
        return self._typed(rows).withColumns(partition_columns)

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        # Use a fresh attempt ID: Hadoop commits all finished tasks sharing one, even from a killed write.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(rows).mode("append").options(**attempt_options).parquet(self.path)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table. `rows` must not be read from this table."""
        self.replace(rows, self.partitions())

    def replace(self, rows: DataFrame, partitions: Sequence[str] = ()) -> None:
        """Overwrite the partitions that `rows` map to, and truncate the rest of `partitions`."""
        old_files = {name: self._folder.any_name(name) for name in partitions if name}
        writer = (
            self._writer(rows)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.path)
        self.clear(
            [
                name
                for name, old_file in old_files.items()
                if old_file and self._folder.has(f"{name}/{old_file}")
            ]
        )

    def clear(self, partitions: Sequence[str]) -> None:
        """Truncate the given partitions."""
        for name in partitions:
            empty_df = self._no_rows().drop(*self.layout.partition_by)
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{name}")

    def rewrite(
        self, partitions: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite partitions by applying `transform` to their rows, without risking data loss.

        The result is first staged in a write-ahead journal outside the table. If the job fails
        while replacing the partitions, the next writer completes the rewrite from the journal.
        """
        self._apply_journal()
        transformed_df = transform(self.read(partitions))
        if self.layout.partition_by and not any(map(self.has, partitions)):
            self.replace(transformed_df)
            return
        with self._journal.temporary("change") as entry:
            self.conform(transformed_df).write.parquet(f"{entry.path}/rows")
            name = entry.path.rpartition("/")[2]
            self._journal.write_json(
                _PENDING_FILE, {"entry": name, "partitions": list(partitions)}
            )
            self._apply_journal()

    def upsert(self, updates_df: DataFrame, keys: Sequence[str] | None = None) -> None:
        """Upsert rows, replacing all existing matches on `keys` (the table key by default)."""
        keys = keys or self.layout.key
        updates_df = self._typed(updates_df)
        self._apply_journal()
        if self.is_new():
            self.append(updates_df)
        else:
            with materialized(updates_df, "updates") as materialized_df:
                self.exchange(materialized_df, materialized_df, keys)

    def exchange(
        self, deletes_df: DataFrame, inserts_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Delete the rows whose key appears in `deletes_df`, and insert `inserts_df`.

        Only partitions with deletes are rewritten; the others are appended to. Rows with the same
        key must map to the same partition. Both DataFrames are evaluated multiple times.
        """
        self._apply_journal()
        inserts_df = self._typed(inserts_df)
        candidates = [] if self.is_new() else self.partitions_of(deletes_df)
        if candidates:
            deletes_df = with_join_strategy_hint(deletes_df)
        affected_partitions = candidates and self.partitions_of(
            matching(self.read(candidates), deletes_df, keys)
        )
        in_affected_partition = self._partition().isin(affected_partitions)
        if affected_partitions:
            added_df = inserts_df.filter(in_affected_partition)
            self.rewrite(
                affected_partitions,
                lambda df: anti_join(df, deletes_df, keys).union(added_df),
            )
        if affected_partitions != [""]:
            self.append(inserts_df.filter(~in_affected_partition))

    def update(self, rows: DataFrame) -> None:
        """Update rows that are known to exist. Each row must stay in the same partition.

        Unlike `exchange`, this does not scan the table to find the affected partitions. `rows` is
        evaluated multiple times.
        """
        if affected_partitions := self.partitions_of(rows):
            deletes_df = with_join_strategy_hint(rows)
            inserts_df = self._typed(rows)
            keys = self.layout.key
            self.rewrite(
                affected_partitions,
                lambda df: anti_join(df, deletes_df, keys).union(inserts_df),
            )

    def revise(self, existing_df: DataFrame, recomputed_df: DataFrame) -> None:
        """Replace the rows in `existing_df` with `recomputed_df`, writing only the differences.

        Unchanged rows keep their file and their `update_time`.
        """
        if self.is_new():
            self.append(recomputed_df)
            return
        compare_columns = [name for name in self._declared.names if name != UPDATE_TIME]
        update_time_aggs = [
            F.max(name).alias(name)
            for name in self._declared.names
            if name == UPDATE_TIME
        ]
        diff_df = (
            existing_df.withColumn("gained", F.lit(-1))
            .unionByName(self._typed(recomputed_df).withColumn("gained", F.lit(1)))
            .groupBy(compare_columns)
            .agg(F.sum("gained").alias("gained"), *update_time_aggs)
            .filter("gained != 0")
        )
        with materialized(diff_df, "differences") as materialized_df:
            if not materialized_df.isEmpty():
                self.exchange(
                    materialized_df.filter("gained < 0"),
                    materialized_df.filter("gained > 0"),
                    self.layout.key,
                )

    def insert_missing(self, rows: DataFrame) -> None:
        """Insert the rows whose key does not already exist in the target partitions."""
        if not self.is_new():
            rows = anti_join(rows, self.read(self.partitions_of(rows)), self.layout.key)
        self.append(rows)

    def expire(
        self, cutoff: datetime, retention_column: str | None = None
    ) -> list[str]:
        """Delete rows dated at or before `cutoff` and return the affected partitions."""
        retention_column = retention_column or self.layout.time_column
        is_expired = F.col(retention_column) <= timestamp_literal(cutoff)
        self._apply_journal()
        if retention_column == self.layout.time_column:
            affected_partitions = self.partitions_of(
                self.read_between(None, cutoff + MICROSECOND)
            )
        else:
            affected_partitions = [
                name
                for name, min_ts in self._oldest(retention_column).items()
                if min_ts <= cutoff
            ]
        if affected_partitions:
            self.rewrite(
                affected_partitions, lambda df: df.filter(~null_to_false(is_expired))
            )
        return affected_partitions

    def _oldest(self, column: str) -> dict[str, datetime]:
        """Return each partition's minimum timestamp, using cached values for unchanged partitions."""
        cache = self._journal.note(_AGES_FILE, {})
        fingerprints = {
            name: [column, *self._folder.extent(name)] for name in self.partitions()
        }
        changed_partitions = [
            name
            for name in fingerprints
            if cache.get(name, {}).get("state") != fingerprints[name]
        ]
        min_timestamps = dict(
            self.read(changed_partitions)
            .groupBy(self._partition())
            .agg(F.min(column))
            .collect()
        )
        for name in changed_partitions:
            cache[name] = {
                "state": fingerprints[name],
                "oldest": str(min_timestamps.get(name) or datetime.max),
            }
        self._journal.write_json(_AGES_FILE, cache)
        return {
            name: datetime.fromisoformat(cache[name]["oldest"]) for name in fingerprints
        }

    def _typed(self, rows: DataFrame) -> DataFrame:
        if UPDATE_TIME in self._declared.names and UPDATE_TIME not in rows.columns:
            rows = rows.withColumn(UPDATE_TIME, timestamp_literal(datetime.now()))
        return rows.select(*(F.col(f.name).cast(f.dataType) for f in self._declared))

    def _apply_journal(self) -> None:
        if pending := self._journal.note(_PENDING_FILE):
            path = f"{self._journal.path}/{pending['entry']}/rows"
            self.replace(
                self.spark.read.schema(self.schema).parquet(path), pending["partitions"]
            )
            self._journal.write_json(_PENDING_FILE, None)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        partition_by = self.layout.partition_by
        sort_by = self.layout.sort_by
        rows = self.conform(rows)
        if DAY in partition_by:
            # Rebalance to avoid writing one file per task per day. Skewed days are split.
            rows = rows.hint("rebalance", DAY)
        if sort_by:
            rows = rows.sortWithinPartitions(*partition_by, *sort_by)
        return rows.write.partitionBy(*partition_by)

    def _partition_value(self, name: str) -> Column:
        return (
            _PERIOD_FUNCTIONS[name](self.layout.time_column)
            if name in _PERIOD_FUNCTIONS
            else F.col(name)
        )

    def _partition(self) -> Column:
        path_segments = (
            F.concat(F.lit(f"{name}="), self._partition_value(name).cast("string"))
            for name in self.layout.partition_by
        )
        return F.concat_ws("/", *path_segments)

    def _no_rows(self) -> DataFrame:
        null_columns = (
            F.lit(None).cast(f.dataType).alias(f.name) for f in self._declared
        )
        return self.spark.range(0).select(*null_columns).limit(0)
