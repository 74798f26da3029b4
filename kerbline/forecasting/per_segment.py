"""Per-segment speed models fitted with ridge regression.

The normal equations consist of sums, so Spark computes them with a regular aggregation and no task
has to hold a segment's rows in memory. Only the resulting small linear systems are solved in Python.
"""

from __future__ import annotations

import math
import sys
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.forecasting.features import TARGET
from kerbline.forecasting.model import error_measures
from kerbline.functions.traffic import WEATHER_TYPES
from kerbline.operators.ordered import with_running_totals
from kerbline.operators.series import SLOT_KEY
from kerbline.sources.scratch import materialize

MIN_ROWS = 50

# The last 1 / _TEST_DIVISOR of each segment's rows is held out for testing.
_TEST_DIVISOR = 5

# L2 penalty on standardised coefficients, equivalent to this many zero-effect pseudo-observations.
_RIDGE_PENALTY = 2.0

# Pickle the solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _regressor_columns() -> list[Column]:
    """Return the regressors, including squared volume because speed falls faster as volume grows."""
    volume = F.col("intensity_30min").cast("double")
    hour_angle = F.col("hour") * (2 * math.pi / 24)
    return [
        F.lit(1.0),
        volume,
        volume * volume,
        F.col("trucks").cast("double"),
        F.col("temperature"),
        F.col("precipitation"),
        *(
            (F.col("weather_type") == weather).cast("double")
            for weather in WEATHER_TYPES[1:]
        ),
        F.sin(hour_angle),
        F.cos(hour_angle),
    ]


def solve_ridge(moments: pd.Series) -> pd.Series:
    """Solve for the ridge coefficients given the upper triangle of each Gram matrix Z'Z.

    The columns of Z are [1, regressors..., target].
    """
    upper_triangles = np.stack(moments.to_numpy())
    size = math.isqrt(2 * upper_triangles.shape[1])
    gram = np.zeros((len(upper_triangles), size, size))
    row_idx, col_idx = np.triu_indices(size)
    gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = upper_triangles
    count, sums = gram[:, :1, :1], gram[:, :1, 1:]
    centred_gram = gram[:, 1:, 1:] - sums.transpose(0, 2, 1) * sums / count
    means = (sums / count)[:, 0]
    variances = np.einsum("nii->ni", centred_gram)[:, :-1] / count[:, 0]
    # Give constant regressors an infinite scale so that their coefficients are zero.
    scales = np.sqrt(
        np.where(variances > 1e-12 * (1 + means[:, :-1] ** 2), variances, np.inf)
    )
    xtx = centred_gram[:, :-1, :-1] / scales[:, :, None] / scales[:, None, :]
    xty = centred_gram[:, :-1, -1:] / scales[:, :, None]
    slopes = (
        np.linalg.solve(xtx + _RIDGE_PENALTY * np.eye(size - 2), xty)[:, :, 0] / scales
    )
    intercepts = means[:, -1] - (slopes * means[:, :-1]).sum(axis=1)
    return pd.Series(list(np.column_stack([intercepts, slopes])))


def fit_segment_models(train_df: DataFrame) -> DataFrame:
    """Return one row per segment with its fitted coefficients and training speed statistics.

    Input rows must have no missing feature or target values.
    """
    z_columns = [*_regressor_columns(), F.col(TARGET)]
    z_names = [f"z{index}" for index in range(len(z_columns))]
    moments = (
        F.sum(F.col(a) * F.col(b)) for a, b in combinations_with_replacement(z_names, 2)
    )
    return (
        train_df.withColumns(dict(zip(z_names, z_columns)))
        .groupBy("segment_id")
        .agg(
            F.count("*").alias("train_rows"),
            F.avg(TARGET).alias("mean_speed"),
            F.min(TARGET).alias("min_speed"),
            F.max(TARGET).alias("max_speed"),
            F.array(*moments).alias("moments"),
        )
        .withColumn(
            "coefficients", F.pandas_udf(solve_ridge, "array<double>")("moments")
        )
        .drop("moments")
    )


def predict_with_segment_models(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Join rows to their segment's model and add `predicted_speed`, clipped to the training range."""
    prediction = sum(
        term * F.col("coefficients")[index]
        for index, term in enumerate(_regressor_columns())
    )
    clipped_prediction = F.least(F.greatest(prediction, "min_speed"), "max_speed")
    return df.join(models_df, "segment_id").withColumn(
        "predicted_speed", clipped_prediction
    )


def find_training_cutoffs(
    complete_df: DataFrame, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Find the chronological 80/20 split point of each segment with at least `min_rows` rows.

    `cut` holds the ts and fact_id of the last training row. Per-slot counts locate the cutoff slot,
    so only the rows in that slot need row numbers.
    """
    segment_window = Window.partitionBy("segment_id")
    total_rows = F.sum("count").over(segment_window)
    preceding_rows = F.sum("count").over(segment_window.orderBy("ts")) - F.col("count")
    cutoff_slots_df = (
        complete_df.groupBy(*SLOT_KEY)
        .count()
        .withColumns(
            {
                "rows": total_rows,
                "wanted": total_rows
                - F.floor(total_rows / _TEST_DIVISOR)
                - preceding_rows,
            }
        )
        .where((F.col("rows") >= min_rows) & F.col("wanted").between(1, F.col("count")))
    )
    candidates_df = complete_df.join(cutoff_slots_df, list(SLOT_KEY)).select(
        *SLOT_KEY, "fact_id", "wanted"
    )
    numbered_df = with_running_totals(
        materialize(candidates_df, "cut-slots"),
        keys=["segment_id"],
        order=["fact_id"],
        amounts={"position": F.lit(1)},
        block=F.shiftright("fact_id", 16),
    )
    return numbered_df.where(F.col("position") == F.col("wanted")).select(
        "segment_id", F.struct("ts", "fact_id").alias("cut")
    )


def evaluate_segment_models(
    complete_df: DataFrame, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Train on the first 80% and test on the last 20% of each segment with at least `min_rows` rows."""
    with_cutoff_df = complete_df.join(
        materialize(find_training_cutoffs(complete_df, min_rows), "cuts"), "segment_id"
    )
    is_test = F.struct("ts", "fact_id") > F.col("cut")
    models_df = materialize(
        fit_segment_models(with_cutoff_df.where(~is_test)), "segment-models"
    )
    return (
        predict_with_segment_models(with_cutoff_df.where(is_test), models_df)
        .groupBy("segment_id", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            *error_measures(F.col("predicted_speed"), F.col("mean_speed")),
        )
    )
