"""Bronze-to-silver transformation of detections and change detection against the silver table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.rules import DEFAULT_RULES, QualityRules
from kerbline.functions.time import OPEN_END, timestamp_literal
from kerbline.functions.traffic import normalised_type
from kerbline.functions.values import nan_to_null
from kerbline.operators.keys import matching, with_join_strategy_hint
from kerbline.operators.registry import with_registered_segment
from kerbline.operators.repeats import BOX_KEY, box_dedup_keys, deduplicate_keep_latest


def build_silver_detections(
    bronze: DataFrame,
    camera_versions: DataFrame,
    as_of: datetime,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Normalise, validate and deduplicate raw detections, and look up their road segment.

    Late-arriving detections are kept, since history is corrected regardless of the delay.
    """
    valid = bronze.withColumn(
        "vehicle_type", normalised_type("vehicle_type", rules.vehicle_types)
    ).filter(
        F.col("ts").isNotNull()
        & F.col("vehicle_type").isNotNull()
        & rules.speed_in_range()
        & ~rules.low_confidence()
    )
    missing_id_error = F.raise_error(
        "a detection without an id could not be told from others"
    )
    return with_registered_segment(
        deduplicate_keep_latest(valid), camera_versions
    ).select(
        F.coalesce("detection_id", missing_id_error).alias("detection_id"),
        "camera_id",
        "segment_id",
        "object_id",
        "ts",
        "vehicle_type",
        "speed",
        nan_to_null("confidence").alias("confidence"),
        "direction",
        timestamp_literal(as_of).alias("valid_from"),
        timestamp_literal(OPEN_END).alias("valid_to"),
    )


def silver_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows to insert and the existing rows they replace, flagged `superseded`.

    Incoming rows that already exist, or are older than the existing row, are ignored. Both inputs
    are already deduplicated, so each box has at most two rows.
    """
    incoming_keys = with_join_strategy_hint(incoming).select(*BOX_KEY).distinct()
    matched_existing = matching(existing, incoming_keys, BOX_KEY).withColumn(
        "superseded", F.lit(True)
    )
    box_window = Window.partitionBy(*box_dedup_keys())
    existing_id = F.max(F.when(F.col("superseded"), F.col("detection_id"))).over(
        box_window
    )
    incoming_id = F.max(F.when(~F.col("superseded"), F.col("detection_id"))).over(
        box_window
    )
    return (
        incoming.withColumn("superseded", F.lit(False))
        .unionByName(matched_existing)
        .withColumn(
            "changes", F.coalesce(incoming_id > existing_id, incoming_id.isNotNull())
        )
        .filter("changes")
        .drop("changes")
    )


def placement_changes(existing: DataFrame, camera_versions: DataFrame) -> DataFrame:
    """Return the updated and `superseded` versions of each row whose registered segment changed."""
    with_old_segment = existing.withColumn("was_on", F.col("segment_id"))
    reassigned = with_registered_segment(with_old_segment, camera_versions)
    segment = F.when(F.col("superseded"), F.col("was_on")).otherwise(
        F.col("segment_id")
    )
    return (
        reassigned.filter(~F.col("segment_id").eqNullSafe(F.col("was_on")))
        .withColumn("superseded", F.explode(F.lit([True, False])))
        .withColumn("segment_id", segment)
        .drop("was_on")
    )
