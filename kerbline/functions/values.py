"""Column helpers for missing values, number formatting and key comparison."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with OR."""
    return reduce(or_, conditions, F.lit(False))


def null_to_false(condition: Column | str) -> Column:
    """Replace null with false in a boolean column."""
    return F.coalesce(to_column(condition), F.lit(False))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than every number."""
    return F.when(~F.isnan(value), to_column(value))


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinite values, and null for null."""
    return (to_column(value) > -math.inf) & (to_column(value) < math.inf)


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), to_column(value))


def plain_decimal(value: Column | str) -> Column:
    """Format a double in its shortest form with at least one decimal place and no exponent."""
    optional_decimals = "#" * 339
    formatted = F.call_function(
        "format_number", to_column(value), F.lit(f"0.0{optional_decimals}")
    )
    return F.replace(formatted, F.lit("\N{INFINITY}"), F.lit("inf"))
