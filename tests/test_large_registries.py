"""Test that large-registry lookups can be planned on a small driver and match the reference SQL."""

from __future__ import annotations

import pytest

from kerbline.operators import timeline
from kerbline.plans import (
    batch,
    batch_sql,
    live,
    live_sql,
    marts,
    marts_sql,
    registry,
    registry_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    registry.detections_with_segment: registry_sql.DETECTIONS_WITH_SEGMENT,
    registry.detections_with_weather: registry_sql.DETECTIONS_WITH_WEATHER,
    batch.enrich_with_station_weather: batch_sql.ENRICHED_WITH_STATION_WEATHER,
    warehouse.silver_detections_job: warehouse_sql.SILVER_DETECTIONS,
    marts.speed_limit_compliance: marts_sql.SPEED_LIMIT_COMPLIANCE,
    warehouse.warehouse_refresh_job: warehouse_sql.MART_CONTENTS,
    warehouse.registry_restatement_job: warehouse_sql.RESTATED_MINUTES,
    live.congestion_stream: live_sql.CONGESTION_ON_REGISTERED_SEGMENTS,
    registry.registry_mismatch_audit: registry_sql.REGISTRY_MISMATCHES,
}


@pytest.fixture
def deepest_search(monkeypatch) -> None:
    """Force every lookup to the search depth of a registry with millions of versions."""
    original_with_section = timeline._with_section

    def with_max_search_depth(df, time_col, name, _):
        return original_with_section(df, time_col, name, timeline._MAX_BOUNDARIES)

    monkeypatch.setattr(timeline, "_with_section", with_max_search_depth)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_at_max_search_depth(
    spark, awkward, deepest_search, query
):
    assert_matches_sql(query(spark, awkward), REFERENCE_SQL[query], awkward)
