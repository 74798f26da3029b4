"""Aggregate per-minute congestion across micro-batches so open windows are visible immediately."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from kerbline.operators.congestion import congestion, merge_partials
from kerbline.sources.scratch import materialized
from kerbline.streaming.batches import BatchState


@contextmanager
def running_minutes(
    counted: DataFrame,
    batch_id: int,
    folder: str,
    still_open: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield running aggregates for previously open minutes and those with detections in `counted`.

    `still_open` selects the minutes whose state is saved in `folder` for the next batch. Detections
    that are not `is_final` are excluded from that state, since the next batch includes them again.
    """
    state = BatchState(f"{folder}/open_minutes")
    combined_df = state.added_to(congestion(counted, by=["is_final"]), batch_id)
    with materialized(combined_df, "minutes") as partials_df:
        finalized_df = merge_partials(partials_df.filter("is_final"), by=["is_final"])
        state.leave(still_open(finalized_df).select(partials_df.columns), batch_id)
        yield merge_partials(partials_df)
