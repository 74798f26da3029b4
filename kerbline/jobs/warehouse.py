"""Load the warehouse: from bronze detections through silver to the gold marts."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.rules import DEFAULT_RULES, QualityRules
from kerbline.functions.time import MINUTE, WEEK, floor_time, timestamp_literal
from kerbline.jobs.periods import AllHours, SegmentHours
from kerbline.jobs.runs import Run, RunLog
from kerbline.operators import marts
from kerbline.operators.congestion import congestion, merge_partials
from kerbline.operators.keys import with_join_strategy_hint
from kerbline.operators.silver import (
    placement_changes,
    silver_changes,
    build_silver_detections,
)
from kerbline.session import run_concurrently
from kerbline.sources import layouts
from kerbline.sources.feeds import CAMERA_VERSIONS, DETECTIONS
from kerbline.sources.inbox import claim_rows
from kerbline.sources.scratch import materialized
from kerbline.sources.tables import Table

# Silver detection columns required by the marts.
_MART_INPUT_COLUMNS = (
    "segment_id",
    "ts",
    "camera_id",
    "object_id",
    "vehicle_type",
    "speed",
)


class Warehouse:
    """Silver detections and the marts built from them, stored under `root`.

    A run first stages the silver changes derived from its bronze rows. Applying those changes and
    refreshing the affected segments and hours are idempotent, so an interrupted run can be retried.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: QualityRules = DEFAULT_RULES
    ):
        self._spark = spark
        self._rules = rules
        self.runs = RunLog(spark, root, "warehouse")
        self.files = layouts.BRONZE_FILES.create(spark, root)
        self.changes = layouts.SILVER_CHANGES.create(spark, root)
        self.restated = layouts.RESTATED_VERSIONS.create(spark, root)
        self.silver = layouts.SILVER_DETECTIONS.create(spark, root)
        self.congestion = layouts.CONGESTION.create(spark, root)
        self.trends = layouts.HISTORICAL_TRENDS.create(spark, root)
        self.flow_structure = layouts.FLOW_STRUCTURE.create(spark, root)
        self.truck_hours = layouts.TRUCK_HOURS.create(spark, root)

    def refresh(
        self,
        source: str,
        camera_versions: DataFrame,
        as_of: datetime,
        before: datetime | None = None,
    ) -> Run:
        """Complete the last run if it was interrupted, then run an incremental load of new rows."""
        if interrupted_run := self.runs.unfinished():
            self.complete(interrupted_run)
        return self.complete(self.stage(source, camera_versions, as_of, before))

    def restate(self, camera_versions: DataFrame, as_of: datetime) -> Run:
        """Run a restatement that reassigns stored detections to their current registry segments.

        Only cameras and days covered by versions that have not been restated yet are scanned.
        """
        if interrupted_run := self.runs.unfinished():
            self.complete(interrupted_run)
        restated_versions = with_join_strategy_hint(self.restated.read())
        new_versions = camera_versions.join(
            restated_versions, "version_id", "left_anti"
        )
        start, end = new_versions.agg(F.min("valid_from"), F.max("valid_to")).first()
        in_range_df = (
            self.silver.read_between(start, end) if start else self.silver.read([])
        )
        camera_ids = with_join_strategy_hint(
            new_versions.select("camera_id").distinct()
        )
        affected_df = in_range_df.join(camera_ids, "camera_id", "left_semi")
        self.changes.overwrite(placement_changes(affected_df, camera_versions))
        run = self.complete(
            self.runs.start({"as_of": as_of.isoformat(), "moves_only": True})
        )
        self.restated.append(new_versions)
        return run

    def stage(
        self,
        source: str,
        camera_versions: DataFrame,
        as_of: datetime,
        before: datetime | None = None,
    ) -> Run:
        """Stage the silver changes for the unprocessed rows in `source` and start a run."""
        bronze_df = claim_rows(
            DETECTIONS, source, self.files, self.runs.next_id(), before
        )
        incoming_df = build_silver_detections(
            bronze_df, camera_versions, as_of, self._rules
        )
        if self.silver.is_new():
            self.changes.overwrite(incoming_df.withColumn("superseded", F.lit(False)))
        else:
            with materialized(incoming_df, "fresh-silver") as materialized_df:
                existing_df = self.silver.read(
                    self.silver.partitions_of(materialized_df)
                )
                self.changes.overwrite(silver_changes(existing_df, materialized_df))
        return self.runs.start({"as_of": as_of.isoformat()})

    def complete(self, run: Run) -> Run:
        """Apply the staged changes to silver and the marts.

        The initial load refreshes every hour. Incremental runs read the affected hours from silver
        once and reuse them for all marts.
        """
        changes = self.changes.read()
        as_of = datetime.fromisoformat(run.claim["as_of"])
        tables = (
            self.silver,
            self.congestion,
            self.trends,
            self.flow_structure,
            self.truck_hours,
        )
        if all(table.is_new() for table in tables):
            apply_silver_changes(self.silver, changes)
            all_hours = AllHours()
            self._refresh_marts(all_hours, all_hours.read(self.silver), as_of)
            return self.runs.finish(run)
        _, affected_hours = run_concurrently(
            self._spark,
            lambda: apply_silver_changes(
                self.silver, changes, run.claim.get("moves_only", False)
            ),
            lambda: SegmentHours.touched_by(changes),
        )
        if affected_hours.starts:
            affected_df = affected_hours.read(self.silver).select(*_MART_INPUT_COLUMNS)
            with materialized(affected_df, "touched-detections") as detections:
                self._refresh_marts(affected_hours, detections, as_of)
        return self.runs.finish(run)

    def changed_minutes(self) -> DataFrame:
        """Return current metrics for the minutes that gained or lost detections in the last run."""
        return (
            self.changes.read()
            .filter(F.col("segment_id").isNotNull())
            .groupBy("segment_id", floor_time("ts", MINUTE).alias("ts"))
            .agg(
                F.count_if(~F.col("superseded")).alias("moved_in"),
                F.count_if("superseded").alias("moved_out"),
            )
            .join(self.congestion.read(), ["segment_id", "ts"], "left")
            .select(
                "segment_id", "ts", "moved_in", "moved_out", "intensity", "avg_speed"
            )
            .fillna(0, ["intensity"])
        )

    def contents(self) -> DataFrame:
        """Return the row count and the underlying silver detection count per mart and day."""
        mart_specs = [
            ("congestion", self.congestion, "intensity"),
            ("trends", self.trends, "intensity"),
            ("flow_structure", self.flow_structure, "count"),
            ("truck_hours", self.truck_hours, "detections"),
        ]
        mart_dfs = [
            table.read().select(
                F.lit(mart).alias("mart"), "ts", F.col(count_col).alias("boxes")
            )
            for mart, table, count_col in mart_specs
        ]
        return (
            reduce(DataFrame.unionByName, mart_dfs)
            .groupBy("mart", F.to_date("ts").alias("day"))
            .agg(F.count("*").alias("mart_rows"), F.sum("boxes").alias("detections"))
        )

    def _refresh_marts(
        self,
        affected_hours: SegmentHours | AllHours,
        detections: DataFrame,
        as_of: datetime,
    ) -> None:
        def refresh_congestion_and_trends() -> None:
            congestion_df = congestion(detections).withColumn(
                "update_time", timestamp_literal(as_of)
            )
            affected_hours.replace(self.congestion, congestion_df)
            # A changed hour is also the week-over-week baseline for the same hour of the next week.
            stale_hours = affected_hours.with_shifts(WEEK)
            minutes_df = affected_hours.with_shifts(-WEEK, WEEK).read(self.congestion)
            trends_df = marts.compute_historical_trends(
                merge_partials(minutes_df, marts.TREND_PERIOD)
            )
            stale_hours.replace(self.trends, stale_hours.select(trends_df))

        run_concurrently(
            self._spark,
            refresh_congestion_and_trends,
            lambda: affected_hours.replace(
                self.flow_structure, marts.flow_structure(detections)
            ),
            lambda: affected_hours.replace(
                self.truck_hours, marts.truck_hours(detections)
            ),
        )


def apply_silver_changes(
    silver: Table, changes: DataFrame, moves_only: bool = False
) -> None:
    """Delete superseded detections and upsert new ones, replacing rows from any earlier attempt.

    With `moves_only`, each new detection is a superseded one reassigned to another segment.
    """
    upserts_df = changes.filter(~F.col("superseded"))
    if moves_only:
        silver.update(upserts_df)
    else:
        silver.exchange(changes, upserts_df, silver.layout.key)


def load_silver(
    spark: SparkSession,
    source: str,
    cameras: str,
    root: str,
    as_of: datetime,
    rules: QualityRules = DEFAULT_RULES,
) -> Table:
    """Merge all bronze detections in `source` into the silver table, without refreshing the marts.

    Existing detections keep their `valid_from`.
    """
    silver = layouts.SILVER_DETECTIONS.create(spark, root)
    bronze_df = DETECTIONS.read(spark, source)
    camera_versions = CAMERA_VERSIONS.read(spark, cameras)
    incoming_df = build_silver_detections(bronze_df, camera_versions, as_of, rules)
    if silver.is_new():
        silver.append(incoming_df)
    else:
        with materialized(incoming_df, "fresh-silver") as materialized_df:
            existing_df = silver.read(silver.partitions_of(materialized_df))
            with materialized(
                silver_changes(existing_df, materialized_df), "silver-changes"
            ) as changes:
                apply_silver_changes(silver, changes)
    return silver


def refresh_warehouse(
    spark: SparkSession,
    source: str,
    cameras: str,
    root: str,
    as_of: datetime,
    before: datetime | None = None,
) -> Warehouse:
    """Incrementally load new bronze rows from `source` into the warehouse under `root`."""
    warehouse = Warehouse(spark, root)
    warehouse.refresh(source, CAMERA_VERSIONS.read(spark, cameras), as_of, before)
    return warehouse
