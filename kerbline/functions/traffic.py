"""Constants and expressions for object classes, camera names, congestion levels and weather."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.values import to_column, finite, null_to_false, nan_to_null

# Object classes that count as traffic.
VEHICLE_TYPES = ("car", "truck", "bus", "motorcycle", "bicycle", "person")

# Tracker class names, indexed by class id.
CLASS_NAMES = (*VEHICLE_TYPES, "road cone", "tram", "dog", "signpost")

# Weather types supported by the speed model, indexed by their encoded value.
WEATHER_TYPES = ("clear", "cloudy", "rain", "fog")

# Minimum speeds in km/h for congestion levels 0 to 3. Anything slower is level 4.
CONGESTION_SPEEDS = (60, 40, 20, 10)

# Statuses shown to road users, as (minimum speed in km/h, status, colour, recommendation).
TRAFFIC_STATUSES = (
    (60, "free", "green", "go"),
    (40, "moderate", "orange", "small delays"),
    (20, "dense", "orange", "leave early"),
    (float("-inf"), "jam", "red", "postpone"),
)

# Temperature reported by a weather station when its sensor is broken.
BROKEN_SENSOR_SENTINEL = -999

# Translation table covering every character that lowercases to an ASCII letter.
_UPPERCASE_LETTERS = string.ascii_uppercase + "\N{KELVIN SIGN}"
_LOWERCASE_LETTERS = string.ascii_lowercase + "k"


def is_tracked(object_id: Column | str = "object_id") -> Column:
    """Check whether the tracker assigned the object an id. Null and 0 both mean untracked."""
    return to_column(object_id).isNotNull() & (to_column(object_id) != 0)


def class_name(class_id: Column | str, names: Sequence[str] = CLASS_NAMES) -> Column:
    """Return the name for a tracker class id, or null if the id is unknown."""
    return F.get(F.array(*map(F.lit, names)), to_column(class_id))


def normalised_type(
    vehicle_type: Column | str, known: Sequence[str] = VEHICLE_TYPES
) -> Column:
    """Trim and lowercase a vehicle type, returning null if it is not in `known`.

    The known names are ASCII, so no Unicode case tables are needed.
    """
    raw = to_column(vehicle_type)
    normalised = F.translate(F.trim(raw), _UPPERCASE_LETTERS, _LOWERCASE_LETTERS)
    return F.when(raw.isin(*known), raw).when(normalised.isin(*known), normalised)


def camera_name(number: Column | str) -> Column:
    """Format a camera number as its batch feed name, e.g. CAM_07 for camera 7."""
    prefix = F.when(to_column(number).between(0, 9), "CAM_0").otherwise("CAM_")
    return F.concat(prefix, to_column(number).cast("string"))


def camera_number(name: Column | str) -> Column:
    """Extract the number from a camera name, or null if the name is malformed."""
    digits = F.regexp_extract(name, r"\ACAM_([0-9]{1,18})\z", 1)
    return F.when(digits != "", digits.cast("bigint"))


def congestion_level(speed: Column | str) -> Column:
    """Map a speed to a level from 0 (free flow) to 4 (standstill), or null if it is missing."""
    clean_speed = nan_to_null(speed)
    return sum((clean_speed < min_speed).cast("int") for min_speed in CONGESTION_SPEEDS)


def traffic_status(speed: Column | str) -> Column:
    """Map a speed to a struct of status, color and recommendation, or null if it is missing."""
    return F.coalesce(
        *(
            F.when(
                nan_to_null(speed) >= min_speed,
                F.struct(
                    F.lit(status).alias("status"),
                    F.lit(color).alias("color"),
                    F.lit(recommendation).alias("recommendation"),
                ),
            )
            for min_speed, status, color, recommendation in TRAFFIC_STATUSES
        )
    )


def trend(change: Column | str) -> Column:
    """Classify a change as up, down or unchanged."""
    change = to_column(change)
    return (
        F.when(change > 0, "up").when(change < 0, "down").when(change == 0, "unchanged")
    )


def encode_weather(weather_type: Column | str) -> Column:
    """Label-encode a weather type for the model, returning null for unknown types."""
    position = F.array_position(
        F.array(*map(F.lit, WEATHER_TYPES)), to_column(weather_type)
    )
    return F.when(position > 0, (position - 1).cast("int"))


def default_weather(ts: Column | str) -> Column:
    """Return the fallback for missing readings: clear for hours 6 through 18, otherwise cloudy."""
    return F.when(null_to_false(F.hour(ts).between(6, 18)), "clear").otherwise("cloudy")


def measured_temperature(temperature: Column | str) -> Column:
    """Return the station temperature, or null if it is non-finite or the broken-sensor sentinel."""
    return F.when(to_column(temperature) != BROKEN_SENSOR_SENTINEL, finite(temperature))
