"""Refresh scopes that define which segments and hours of the marts a run recomputes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.time import HOUR, floor_time
from kerbline.operators.keys import with_join_strategy_hint
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import Table


@dataclass(frozen=True)
class SegmentHours:
    """Incremental refresh scope: hourly (`segment_id`, `ts`) keys and their distinct start times."""

    hours: DataFrame
    starts: frozenset[datetime]

    @classmethod
    def touched_by(cls, df: DataFrame) -> SegmentHours:
        """Return the segment-hours that the rows of `df` fall in."""
        hours_df = (
            df.select("segment_id", floor_time("ts", HOUR).alias("ts"))
            .dropna()
            .distinct()
        )
        hours_df = materialize(hours_df, "touched-hours")
        start_times = frozenset(
            start for (start,) in hours_df.select("ts").distinct().collect()
        )
        return cls(with_join_strategy_hint(hours_df), start_times)

    def with_shifts(self, *offsets: timedelta) -> SegmentHours:
        """Return these segment-hours plus those at each offset. Offsets must be whole hours."""
        timestamps = F.array("ts", *(F.col("ts") + F.lit(offset) for offset in offsets))
        return SegmentHours(
            self.hours.select("segment_id", F.explode(timestamps).alias("ts")),
            self.starts
            | {start + offset for start in self.starts for offset in offsets},
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Filter `df` to these segment-hours."""
        hours_df = self.hours.withColumnRenamed("ts", "hour_start")
        keyed_df = df.withColumn("hour_start", floor_time("ts", HOUR))
        return keyed_df.join(
            hours_df, ["segment_id", "hour_start"], "left_semi"
        ).select(*df.columns)

    def read(self, table: Table) -> DataFrame:
        """Read a table's rows in these segment-hours, scanning only the matching day partitions."""
        return self.select(table.read(table.partitions_on(self.starts)))

    def replace(self, mart: Table, df: DataFrame) -> None:
        """Replace the mart's rows in these segment-hours with `df`, writing only the differences."""
        mart.revise(self.read(mart), df)


class AllHours:
    """Full refresh scope: all segments and hours. Unlike `SegmentHours`, it needs no key list or join."""

    def with_shifts(self, *offsets: timedelta) -> AllHours:
        return self

    def select(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("segment_id").isNotNull() & F.col("ts").isNotNull())

    def read(self, table: Table) -> DataFrame:
        return self.select(table.read())

    def replace(self, mart: Table, df: DataFrame) -> None:
        mart.revise(self.read(mart), df)
