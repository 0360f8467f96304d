"""Paths taken when a table is too large to broadcast, and the command-line runner."""

from __future__ import annotations

import os
import uuid

from fareline.__main__ import find_job, main
from fareline.plans import changelog, enrichment
from fareline.session import checkpoint_root


def test_asof_join_without_broadcast_equals_with(spark, data_root):
    tables = os.path.join(data_root, "odd")
    shuffled = enrichment.asof_weather_join(spark, tables, broadcast_rows=0, rows_per_task=50)
    broadcast = enrichment.asof_weather_join(spark, tables)
    assert shuffled.count() == broadcast.count()
    assert shuffled.exceptAll(broadcast).count() == 0


def test_fares_with_narrow_buckets_and_heavy_salting(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    narrow = enrichment.fare_predictions(spark, tables, bucket_seconds=600, rows_per_task=7)
    wide = enrichment.fare_predictions(spark, tables, bucket_seconds=86400)
    assert narrow.count() == wide.count()
    assert narrow.exceptAll(wide).count() == 0


def test_snapshot_join_without_broadcast(spark, data_root):
    tables = os.path.join(data_root, "odd")
    shuffled = enrichment.snapshot_weather_join(spark, tables, broadcast_rows=0)
    broadcast = enrichment.snapshot_weather_join(spark, tables)
    # Compared on the driver: Spark's exceptAll over these two plans fails to bind an
    # attribute, although each plan runs correctly on its own.
    assert sorted(shuffled.collect()) == sorted(broadcast.collect())


def test_command_line_runner_writes_the_job_result(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    out = f"{checkpoint_root(spark)}/tests/cli/{uuid.uuid4().hex}"
    main(["latest_per_key", tables, out])
    written = spark.read.parquet(out)
    expected = changelog.latest_per_key(spark, tables)
    assert written.exceptAll(expected).count() == 0
    assert written.count() == expected.count()
    assert find_job("fare_predictions") is enrichment.fare_predictions


def test_asof_join_with_many_cells_equals_default(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    narrow = enrichment.asof_weather_join(spark, tables, bucket_seconds=600, broadcast_rows=200, rows_per_task=3)
    default = enrichment.asof_weather_join(spark, tables)
    assert narrow.count() == default.count()
    assert narrow.exceptAll(default).count() == 0
