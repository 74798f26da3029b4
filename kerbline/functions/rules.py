"""Data quality rules for detections, expressed as column predicates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.traffic import VEHICLE_TYPES
from kerbline.functions.values import null_to_false, nan_to_null


def arrival_lag() -> Column:
    """Return ingestion time minus event time, which is negative if the camera clock runs ahead."""
    return F.col("ingested_at") - F.col("ts")


@dataclass(frozen=True)
class QualityRules:
    """Data quality thresholds, all inclusive.

    `timely` and `speed_in_range` are filters that exclude missing values. The violation predicates
    never return null, and the only missing value they flag is a missing vehicle type.
    """

    max_lag: timedelta = timedelta(seconds=60)
    max_lead: timedelta = timedelta(seconds=5)
    min_speed: float = 0
    max_speed: float = 180
    min_confidence: float = 0.3
    vehicle_types: tuple[str, ...] = VEHICLE_TYPES

    def timely(self) -> Column:
        """Check that the event time is present and is neither stale nor in the future."""
        return arrival_lag().between(F.lit(-self.max_lead), F.lit(self.max_lag))

    def speed_in_range(self, speed_col: str = "speed") -> Column:
        """Check that the speed is present and within the valid range."""
        return F.col(speed_col).between(self.min_speed, self.max_speed)

    def stale(self) -> Column:
        return null_to_false(arrival_lag() > F.lit(self.max_lag))

    def future(self) -> Column:
        return null_to_false(arrival_lag() < F.lit(-self.max_lead))

    def negative_speed(self, speed_col: str = "speed") -> Column:
        return null_to_false(F.col(speed_col) < self.min_speed)

    def excessive_speed(self, speed_col: str = "speed") -> Column:
        return null_to_false(nan_to_null(speed_col) > self.max_speed)

    def invalid_type(self) -> Column:
        return ~null_to_false(F.col("vehicle_type").isin(*self.vehicle_types))

    def low_confidence(self) -> Column:
        return null_to_false(F.col("confidence") < self.min_confidence)

    def faultless(self) -> Column:
        """Check that the detection passes every row-level rule."""
        return ~(
            self.stale()
            | self.future()
            | self.negative_speed()
            | self.excessive_speed()
            | self.invalid_type()
            | self.low_confidence()
        )


DEFAULT_RULES = QualityRules()
