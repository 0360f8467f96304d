"""Physical plans keep their shape: no nested-loop or cartesian joins, no Python in batch
jobs, no window over a single partition, and one shuffle of rides for the as-of join."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from fareline.plans import changelog, enrichment, lifecycle, records, reports, weather

BATCH_JOBS = [
    enrichment.fare_predictions,
    enrichment.city_fare_predictions,
    enrichment.asof_weather_join,
    enrichment.enriched_records,
    enrichment.unmatched_rides,
    enrichment.weather_age_at_ride,
    enrichment.snapshot_weather_join,
    changelog.latest_per_key,
    records.decode_enriched,
    records.topic_lateness_report,
    records.fare_records,
    weather.weather_coverage_by_city,
    lifecycle.active_rides,
    reports.fare_summary_by_city_day,
    reports.driver_activity,
    reports.weather_gaps_by_city,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_plan_shape(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    # A window fed by a single-partition exchange would put a whole table in one task.
    windows = re.findall(r"\(\d+\) Window\n", plan)
    assert len(windows) == 0 or "Exchange SinglePartition" not in plan


def test_asof_join_shuffles_rides_once(spark, data_root):
    plan = _plan(enrichment.fare_predictions(spark, os.path.join(data_root, "sf0.001")))
    assert len(re.findall(r"\(\d+\) Exchange\n", plan)) == 1
    assert "_salt" in plan


@pytest.mark.parametrize(
    "job, most", [(records.fare_records, 9), (records.encode_rides, 2), (weather.encode_weather, 4)], ids=lambda j: getattr(j, "__name__", "")
)
def test_records_are_not_read_again_for_a_filter(spark, data_root, job, most):
    """Each pattern is matched once per field, and JSON is read once per use."""
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") <= most
    assert plan.count("from_json") <= 11
