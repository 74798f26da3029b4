"""Batch job that cleans, audits and enriches staged loads, then aggregates them by hour and camera."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.rules import DEFAULT_RULES, QualityRules
from kerbline.functions.time import HOUR, floor_time, timestamp_literal
from kerbline.jobs.runs import Run, RunLog
from kerbline.operators import loads
from kerbline.operators.keys import matching
from kerbline.session import run_concurrently
from kerbline.sources import layouts
from kerbline.sources.feeds import STAGED
from kerbline.sources.inbox import claim_rows
from kerbline.sources.scratch import materialized
from kerbline.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StationWeather:
    """Inputs for enriching detections with measured weather instead of assumed values."""

    camera_versions: DataFrame
    readings: DataFrame


class HourlyEtl:
    """Manages the hourly ETL's tables under `root` and runs its steps.

    A run first persists a change set: the changes that the staged rows make to the cleaned table.
    Every later step works from that change set and is idempotent. Staging is cleared last.

    A load may arrive in parts across several runs, in which case a later part replaces the cleaned
    rows it supersedes. Redelivered rows have no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: QualityRules = DEFAULT_RULES,
        weather: StationWeather | None = None,
    ):
        self._spark = spark
        self._rules = rules
        self._weather = weather
        self.runs = RunLog(spark, root, "hourly_etl")
        self.files = layouts.STAGED_FILES.create(spark, root)
        self.consumed = layouts.CONSUMED_LOADS.create(spark, root)
        self.staging = layouts.STAGING.create(spark, root)
        self.changes = layouts.CLEANING_CHANGES.create(spark, root)
        self.cleaned = layouts.CLEANED_DETECTIONS.create(spark, root)
        self.audit = layouts.RUN_AUDIT.create(spark, root)
        self.enriched = layouts.ENRICHED_DETECTIONS.create(spark, root)
        self.mart = layouts.HOURLY_TRAFFIC.create(spark, root)

    def run(self, source: str, as_of: datetime, before: datetime | None = None) -> Run:
        """Stage the unclaimed rows in `source`, then process all staged rows as one run."""
        self._resume()
        return self._complete(self.extract(source, as_of, before))

    def deliver(self, df: DataFrame) -> None:
        """Append rows to staging for the next run."""
        self._resume()
        self.staging.append(df.withColumn("via", F.lit("delivery")))

    def drain(self, as_of: datetime) -> Run:
        """Process the rows already in staging as one run."""
        self._resume()
        return self._complete(self._start(as_of, self._claims_made()))

    def extract(
        self, source: str, as_of: datetime, before: datetime | None = None
    ) -> Run:
        """Stage the new rows in `source` and start a run. `before` is an optional arrival time cutoff."""
        claim_id = self._claims_made() + 1
        incoming_df = claim_rows(STAGED, source, self.files, claim_id, before)
        self.staging.replace(
            incoming_df.withColumn("via", F.lit("files")), ["via=files"]
        )
        return self._start(as_of, claim_id)

    def transform(self, run: Run) -> None:
        """Apply the run's change set to the cleaned and enriched tables, and audit the result.

        Failed audit checks do not stop the run.
        """
        as_of = _run_time(run)
        changes_df = self.changes.read()
        inserts_df = changes_df.filter("change > 0")
        # On a retry, delete the inserts too: an earlier attempt may have written some of them.
        deletes_df = changes_df.filter(
            "change != 0" if self.runs.attempt(run) > 1 else "change < 0"
        )
        enriched_df = loads.enrich_valid_detections(inserts_df).withColumn(
            "enriched_at", as_of
        )
        if self._weather:
            enriched_df = loads.with_measured_weather(
                enriched_df, self._weather.camera_versions, self._weather.readings
            )
        audit_df = loads.build_incremental_audit(
            changes_df, self.audit.read([f"run_id={run.run_id - 1}"]), as_of
        )
        run_concurrently(
            self._spark,
            lambda: self.cleaned.exchange(
                deletes_df, inserts_df, self.cleaned.layout.key
            ),
            lambda: self.enriched.exchange(
                deletes_df, enriched_df, self.enriched.layout.key
            ),
            lambda: self.audit.replace(
                audit_df.withColumn("run_id", F.lit(run.run_id))
            ),
            lambda: self._note_consumed(run, changes_df),
        )

    def update_mart(self, run: Run) -> None:
        """Recompute the (hour, camera) aggregates affected by the run, regardless of their age."""
        key_cols = list(self.mart.layout.key)
        hour = floor_time("detected_at", HOUR)
        changed_df = (
            self.changes.read()
            .filter("is_valid AND change != 0")
            .withColumn("hour", hour)
        )
        affected_df = changed_df.select(key_cols).dropna().distinct()
        partitions = self.mart.partitions_of(affected_df)
        totals_df = loads.aggregate_hourly_totals(self.enriched.read(partitions)).join(
            affected_df, key_cols, "left_semi"
        )
        self.mart.revise(
            self.mart.read(partitions).join(affected_df, key_cols, "left_semi"),
            loads.hourly_traffic(totals_df).withColumn("updated_at", _run_time(run)),
        )

    def load_counts(self, run: Run) -> DataFrame:
        """Return the delivered, replaced and current per-table row counts for each load in a run."""
        tables = {
            "cleaned_rows": self.cleaned,
            "enriched_rows": self.enriched,
            "staged_rows": self.staging,
        }
        report_df = self.consumed.read().filter(F.col("run_id") == run.run_id)
        for count_col, table in tables.items():
            report_df = report_df.join(
                _count_per_load(table.read(), count_col), "ingested_at", "left"
            )
        count_cols = "delivered_rows", *tables, "replaced_rows"
        return report_df.select(
            F.col("run_id").alias("run"), "ingested_at", *count_cols
        ).fillna(0)

    def _start(self, as_of: datetime, claim_count: int) -> Run:
        run_id = self.runs.next_id()
        audit_cols = {"processed_at": timestamp_literal(as_of), "run_id": F.lit(run_id)}
        staged_df = (
            self.staging.read().drop("raw_payload", "via").withColumns(audit_cols)
        )
        if self.cleaned.is_new():
            record_count = staged_df.count()
            cleaned_df = loads.clean_staged_loads(staged_df, self._rules)
            self.changes.overwrite(cleaned_df.withColumn("change", F.lit(1)))
        else:
            existing_df = self.cleaned.read(self.cleaned.partitions_of(staged_df))
            keys_df = staged_df.select(*loads.RECORD_KEY).distinct()
            with materialized(
                matching(existing_df, keys_df, loads.RECORD_KEY), "related"
            ) as matched_df:
                new_df = staged_df.join(matched_df, "detection_id", "left_anti")
                record_count = new_df.count()
                self.changes.overwrite(
                    loads.cleaning_changes(matched_df, new_df, self._rules)
                )
        logger.info("Run %d staged %d records", run_id, record_count)
        run_metadata = {
            "as_of": as_of.isoformat(),
            "records_extracted": record_count,
            "claims": claim_count,
        }
        return self.runs.start(run_metadata)

    def _note_consumed(self, run: Run, changes_df: DataFrame) -> None:
        self.consumed.insert_missing(
            _count_per_load(self.staging.read(), "delivered_rows")
            .join(
                _count_per_load(changes_df.filter("change < 0"), "replaced_rows"),
                "ingested_at",
                "left",
            )
            .fillna(0, ["replaced_rows"])
            .withColumn("run_id", F.lit(run.run_id))
        )

    def _claims_made(self) -> int:
        last_run = self.runs.last_finished()
        return last_run.claim["claims"] if last_run else 0

    def _resume(self) -> None:
        if interrupted_run := self.runs.unfinished():
            self._complete(interrupted_run)

    def _complete(self, run: Run) -> Run:
        self.transform(run)
        self.update_mart(run)
        self.staging.clear(self.staging.partitions())
        finished_run = self.runs.finish(run)
        self.changes.clear(self.changes.partitions())
        return finished_run


def run_hourly_etl(
    spark: SparkSession,
    source: str,
    root: str,
    as_of: datetime,
    before: datetime | None = None,
    weather: StationWeather | None = None,
) -> Table:
    """Ingest the new loads in `source` into the warehouse under `root` and return the hourly mart."""
    etl = HourlyEtl(spark, root, weather=weather)
    etl.run(source, as_of, before)
    return etl.mart


def _count_per_load(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("ingested_at").agg(F.count("*").alias(count_col))


def _run_time(run: Run) -> Column:
    return timestamp_literal(datetime.fromisoformat(run.claim["as_of"]))
