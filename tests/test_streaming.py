"""Streaming jobs: results independent of how input is cut into batches and of restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators.changelog import latest_per_key
from fareline.operators.enrich import joined_rides
from fareline.operators.lifecycle import first_registrations
from fareline.plans import changelog
from fareline.schemas import ENVELOPE, RIDE_LIFECYCLE
from fareline.session import checkpoint_root
from fareline.sources.tables import read_table
from fareline.streaming import jobs
from fareline.streaming.io import BatchFolderSink, TextLogSink, read_topic_stream, run_to_end
from fareline.streaming.tables import History, KeyedTable, MergedTable


def _folder(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}/{uuid.uuid4().hex}"


def _envelope(spark, rows):
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    data = [(seq, 0, base + dt.timedelta(seconds=t), key, value) for seq, t, key, value in rows]
    return spark.createDataFrame(data, ENVELOPE)


def _run_join(spark, rides_dir, weather_dir, sink, checkpoint):
    query = jobs.stream_table_join_job(
        read_topic_stream(spark, rides_dir), read_topic_stream(spark, weather_dir), sink, checkpoint
    )
    run_to_end(query)


def test_join_timeline_survives_restart(spark):
    # Timeline made up for the test; the job is stopped after the ride at time 3.
    weather = [(102, 2, "NY", "|280.0|1000|50"), (105, 5, "NY", "|281.0|1000|50"), (107, 7, "NY", None),
               (109, 9, "NY", "|283.0|1000|50")]
    rides = [(1, 1, "NY", "r1|x"), (3, 3, "NY", "r2|x"), (4, 4, "NY", "r3|x"), (6, 6, "NY", "r4|x"),
             (8, 8, "NY", "r5|x"), (9, 9, "NY", "r6|x"), (10, 10, "LA", "r7|x")]
    root = _folder(spark, "timeline")
    sink = BatchFolderSink(f"{root}/out", T._parse_datatype_string(jobs.JOINED_SINK_SCHEMA))
    for lo, hi in ((0, 4), (4, 100)):
        _envelope(spark, [r for r in rides if lo <= r[1] < hi]).write.mode("append").parquet(f"{root}/rides")
        _envelope(spark, [w for w in weather if lo <= w[1] < hi]).write.mode("append").parquet(f"{root}/weather")
        _run_join(spark, f"{root}/rides", f"{root}/weather", sink, f"{root}/checkpoint")
    got = {r.seq: r.weather_seq for r in sink.read(spark).collect()}
    assert got == {3: 102, 4: 102, 6: 105, 9: 109}


def test_stream_join_equals_asof_join_when_cut_by_time(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rides = read_table(spark, tables, "ride_topic")
    weather = read_table(spark, tables, "weather_topic")
    root = _folder(spark, "cut")
    sink = BatchFolderSink(f"{root}/out", T._parse_datatype_string(jobs.JOINED_SINK_SCHEMA))
    cuts = ["2024-03-01", "2024-03-08", "2024-03-15", "2024-03-22", "2024-04-01"]
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        cond = (F.col("ts") >= F.lit(lo).cast("timestamp")) & (F.col("ts") < F.lit(hi).cast("timestamp"))
        rides.where(cond).write.mode("append").parquet(f"{root}/rides")
        weather.where(cond).write.mode("append").parquet(f"{root}/weather")
        _run_join(spark, f"{root}/rides", f"{root}/weather", sink, f"{root}/checkpoint")
    streamed = sink.read(spark).drop("batch_id")
    batch = joined_rides(rides, weather)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0


def test_registration_dedup_across_restart(spark, data_root):
    tables = os.path.join(data_root, "odd")
    log = read_table(spark, tables, "ride_lifecycle")
    root = _folder(spark, "registrations")
    schema = T._parse_datatype_string("driver string, ride_id string, seq long, ts timestamp")
    sink = BatchFolderSink(f"{root}/out", schema)
    low, high = log.agg(F.min("seq"), F.max("seq")).first()
    mid = (low + high) // 2
    for cond in (F.col("seq") <= mid, F.col("seq") > mid):
        log.where(cond).write.mode("append").parquet(f"{root}/log")
        stream = read_topic_stream(spark, f"{root}/log", schema=RIDE_LIFECYCLE)
        run_to_end(jobs.registration_dedup_job(stream, sink, f"{root}/checkpoint"))
    got = sink.read(spark).drop("batch_id")
    expected = first_registrations(log)
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_latest_weather_stream_across_batches(spark, data_root):
    tables = os.path.join(data_root, "odd")
    log = read_table(spark, tables, "weather_topic")
    root = _folder(spark, "latest")
    table = KeyedTable(f"{root}/table", changelog.CURRENT_WEATHER_SCHEMA)
    for low, high in changelog.seq_ranges(log, 3):
        log.where((F.col("seq") >= low) & (F.col("seq") < high)).write.mode("append").parquet(f"{root}/log")
        run_to_end(jobs.latest_weather_job(read_topic_stream(spark, f"{root}/log"), table, f"{root}/checkpoint"))
    got = table.newest(spark).where("value is not null")
    expected = latest_per_key(log)
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


@pytest.mark.parametrize("batches", [1, 5])
def test_upsert_result_does_not_depend_on_batches(spark, data_root, batches):
    tables = os.path.join(data_root, "odd")
    got = changelog.weather_table_upsert(spark, tables, batches=batches)
    expected = latest_per_key(read_table(spark, tables, "weather_topic"))
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_old_batches_applied_again_and_deletions_hold(spark):
    # A changelog made up for the test.
    table = KeyedTable(f"{_folder(spark, 'reapply')}/table", changelog.CURRENT_WEATHER_SCHEMA)
    old = _envelope(spark, [(1, 1, "NY", "|280.0|1000|50")])
    table.apply(old, 0)
    table.apply(_envelope(spark, [(2, 2, "NY", None)]), 1)
    table.apply(old, 2)
    assert [(r.key, r.seq, r.value) for r in table.newest(spark).collect()] == [("NY", 2, None)]
    # Batches 0 to 49 are merged into one block and read from there.
    table.apply(_envelope(spark, [(3, 3, "LA", "|281.0|1000|50")]), 49)
    table.apply(_envelope(spark, [(4, 4, "SF", "|282.0|1000|50")]), 50)
    assert list(table.tier(50).batches(spark)) == [0] and table.blocks(51) == [(50, 0), (1, 50)]
    assert sorted((r.key, r.seq) for r in table.newest(spark).collect()) == [("LA", 3), ("NY", 2), ("SF", 4)]


def test_a_failed_write_is_made_good_once(spark):
    root = _folder(spark, "retry")
    sink = BatchFolderSink(f"{root}/out", T._parse_datatype_string("id long"))
    fail = F.when(F.col("id") == 99, F.raise_error(F.lit("made up for the test"))).otherwise(F.col("id"))
    with pytest.raises(Exception, match="made up for the test"):
        sink.write(spark.range(100).select(fail.cast("long").alias("id")), 0)
    assert sink.read(spark).count() == 0
    for _ in range(2):
        sink.write(spark.range(100), 0)
    assert sorted(r.id for r in sink.read(spark).collect()) == list(range(100))


def test_restart_after_a_failure_between_outputs(spark, data_root):
    root, stream = _folder(spark, "between"), os.path.join(data_root, "sf0.001", "enriched_topic.parquet")
    fares, rejects = (
        BatchFolderSink(f"{root}/{name}", T._parse_datatype_string(schema))
        for name, schema in (("fares", jobs.FARES_SCHEMA), ("rejects", jobs.REJECTS_SCHEMA))
    )
    log = TextLogSink(f"{root}/log")

    class Broken(BatchFolderSink):
        def write(self, df, batch_id):
            raise RuntimeError("made up for the test")

    for broken in (True, False):
        target = Broken(rejects.path, rejects.schema) if broken else rejects
        try:
            run_to_end(jobs.fare_scoring_job(read_topic_stream(spark, stream), fares, target, log, f"{root}/checkpoint"))
        except Exception:
            assert broken
    records = read_table(spark, os.path.join(data_root, "sf0.001"), "enriched_topic").where("value is not null")
    written = [r.seq for s in (fares, rejects) for r in s.read(spark).select("seq").collect()]
    assert sorted(written) == sorted(r.seq for r in records.select("seq").distinct().collect())
    assert log.read(spark).count() == fares.read(spark).count()
    assert rejects.read(spark).where("reason is null").count() == 0


def test_a_live_job_stops_and_resumes(spark):
    # Rides and weather made up for the test; the first run is live and is stopped.
    root = _folder(spark, "live")
    sink = BatchFolderSink(f"{root}/out", T._parse_datatype_string(jobs.JOINED_SINK_SCHEMA))
    _envelope(spark, [(101, 1, "NY", "|280.0|1000|50")]).write.parquet(f"{root}/weather")
    for live, seq in ((True, 1), (False, 2)):
        _envelope(spark, [(seq, 10 * seq, "NY", "r|x")]).write.mode("append").parquet(f"{root}/rides")
        streams = [read_topic_stream(spark, f"{root}/{name}") for name in ("rides", "weather")]
        query = jobs.stream_table_join_job(*streams, sink, f"{root}/checkpoint", available_now=not live)
        if live:
            query.processAllAvailable()
            query.stop()
        else:
            run_to_end(query)
    assert sorted((r.seq, r.weather_seq) for r in sink.read(spark).collect()) == [(1, 101), (2, 101)]


def test_a_ride_ten_days_late_gets_the_weather_of_its_time(spark):
    # Daily weather made up for the test.
    root, day = _folder(spark, "ten-days"), 86_400
    sink = BatchFolderSink(f"{root}/out", T._parse_datatype_string(jobs.JOINED_SINK_SCHEMA))
    weather = [(100 + d, d * day, "NY", f"|28{d % 10}.0|1000|50") for d in range(12)]
    for rides, arrived in (([(1, 11 * day + 5, "NY", "r|x")], weather), ([(2, day + 5, "NY", "r|x")], [])):
        _envelope(spark, rides).write.mode("append").parquet(f"{root}/rides")
        _envelope(spark, arrived).write.mode("append").parquet(f"{root}/weather")
        _run_join(spark, f"{root}/rides", f"{root}/weather", sink, f"{root}/checkpoint")
    assert {r.seq: r.weather_seq for r in sink.read(spark).collect()} == {1: 111, 2: 101}


def test_late_ride_in_a_later_batch_gets_the_weather_of_its_time(spark):
    # Made up for the test: the ride at time 4 lands after weather at times 2 and 6.
    root = _folder(spark, "late")
    sink = BatchFolderSink(f"{root}/out", T._parse_datatype_string(jobs.JOINED_SINK_SCHEMA))
    steps = [
        ([(1, 5, "NY", "r1|x")], [(102, 2, "NY", "|280.0|1000|50"), (106, 6, "NY", "|281.0|1000|50")]),
        ([(2, 4, "NY", "r2|x"), (3, 7, "NY", "r3|x")], []),
    ]
    for rides, weather in steps:
        _envelope(spark, rides).write.mode("append").parquet(f"{root}/rides")
        _envelope(spark, weather).write.mode("append").parquet(f"{root}/weather")
        _run_join(spark, f"{root}/rides", f"{root}/weather", sink, f"{root}/checkpoint")
    got = {r.seq: r.weather_seq for r in sink.read(spark).collect()}
    assert got == {1: 102, 2: 102, 3: 106}


def test_kafka_records_map_to_the_envelope(spark):
    from fareline.streaming.io import kafka_to_envelope

    # Records made up for the test, in the column layout of Spark's Kafka source.
    schema = (
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int"
    )
    rows = [
        (b"NY", b"|280.32|1012|81", "weather", 1, 41, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), 0),
        (None, None, "weather", 0, 7, dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc), 0),
    ]
    envelope = kafka_to_envelope(spark.createDataFrame(rows, schema))
    assert envelope.schema == ENVELOPE
    got = sorted(envelope.collect())
    assert [(r.seq, r.partition, r.key, r.value) for r in got] == [(7, 0, None, None), (41, 1, "NY", "|280.32|1012|81")]


def test_reads_do_not_grow_with_the_number_of_batches():
    table = MergedTable("unused", "id long", lambda rows: rows)
    assert table.blocks(10_000) == [(2500, k) for k in range(4)]
    for batches in (0, 1, 49, 50, 7_777, 999_999):
        blocks = table.blocks(batches)
        held = sorted((size * k, size * (k + 1)) for size, k in blocks)
        assert [a for a, _ in held] == [0, *[b for _, b in held]][: len(held)] and sum(b - a for a, b in held) == batches
        assert len(blocks) <= 4 * 49


def test_rides_of_any_day_meet_the_weather_of_their_time(spark):
    # Records made up for the test: eight days of weather in nine batches, some of it late.
    rng = random.Random(7)
    weather = [(s, "ABC"[s % 3], dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=rng.choice([2, 30, 31, 100, 150, 190]) + s / 50), str(s)) for s in range(90)]
    schema = "seq long, key string, ts timestamp, value string"
    history = History(_folder(spark, "history"), T._parse_datatype_string(schema), block=3)
    for k in range(9):
        history.add(spark.createDataFrame(weather[k::9], schema), k)
    for hours in ([101], [1], [33, 191.5], [60, 61, 120], []):
        times = [dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h) for h in hours]
        found = history.around(spark.createDataFrame([(t,) for t in times], "ts timestamp"), 8).collect()
        assert len({r.seq for r in found}) == len(found) < len(weather)
        for t in times:
            for key in "ABC":
                latest = lambda rows: max(((w[2], w[0]) for w in rows if w[1] == key and w[2] <= t), default=None)
                assert latest([(r.seq, r.key, r.ts.astimezone(dt.timezone.utc), r.value) for r in found]) == latest(weather)


@pytest.mark.parametrize("finite_inputs", [True, False])
def test_numbers_too_large_to_read_can_be_rejected(spark, finite_inputs):
    # Records made up for the test: the second one scores minus infinity, a fare of 0.0.
    root = _folder(spark, "finite")
    rows = [(1, 1, "NY", "1|2|3|4|1|280.0|1000|50"), (2, 2, "NY", "1|1e999|3|4|1|280.0|1000|50"), (3, 3, "NY", "1|2|3|4|1|280.0|1e999|50")]
    _envelope(spark, rows).write.parquet(f"{root}/topic")
    fares = BatchFolderSink(f"{root}/fares", T._parse_datatype_string(jobs.FARES_SCHEMA))
    rejects = BatchFolderSink(f"{root}/rejects", T._parse_datatype_string(jobs.REJECTS_SCHEMA))
    stream = read_topic_stream(spark, f"{root}/topic")
    run_to_end(jobs.fare_scoring_job(stream, fares, rejects, TextLogSink(f"{root}/log"), f"{root}/checkpoint", finite_inputs=finite_inputs))
    rejected = {r.seq: r.reason for r in rejects.read(spark).collect()}
    assert rejected == ({2: "not_finite"} if finite_inputs else {})
    assert {r.seq for r in fares.read(spark).collect()} == {1, 2, 3} - set(rejected)
