"""Live jobs on missing stretches: results don't depend on how the input is cut into files, in
which order files land, or on restarts. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from itertools import pairwise

import pytest

from fareline.schemas import ENVELOPE, RIDE_LIFECYCLE
from fareline.streaming import intervals
from fareline.streaming.io import read_topic_stream, run_to_end

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))


def utc(t):
    """Collected timestamps come in the zone of the machine."""
    return t and t.astimezone(dt.timezone.utc)


@pytest.mark.parametrize("deliveries", [1, 4])
def test_missing_positions_are_found_whatever_lands_first(spark, tmp_path, deliveries):
    rng = random.Random(deliveries)
    edge = 1 << 20
    landed = [*range(-3, 4), 6, 7, edge - 1, edge, edge + 2, 5 * 10**9, 5 * 10**9 + 1, 1 << 45]
    rows = [(s, 0, at(s % 97), "k", "v") for s in landed] * 2
    rng.shuffle(rows)
    for k in range(deliveries):
        land(spark, rows[k::deliveries], ENVELOPE, tmp_path / "topic")
        found = intervals.missing_topic_records(spark, str(tmp_path / "topic"), str(tmp_path / "known"))
    expected = {(a + 1, b - 1, b - a - 1, at(a % 97), at(b % 97)) for a, b in pairwise(landed) if b > a + 1}
    got = found.collect()
    assert {(*r[:3], utc(r.before_ts), utc(r.after_ts)) for r in got} == expected and len(got) == len(expected)
    # What fills the ranges near the border of a block makes them disappear.
    land(spark, [(s, 0, at(0), None, None) for s in (4, 5, edge + 1)], ENVELOPE, tmp_path / "topic")
    more = intervals.missing_topic_records(spark, str(tmp_path / "topic"), str(tmp_path / "known"))
    assert {r.first_seq for r in more.collect()} == {r[0] for r in expected} - {4, edge + 1}


def plain_shifts(entries, pause=8):
    out = set()
    for driver in {e[2] for e in entries}:
        own = sorted({(e[1], e[0], e[3], e[4]) for e in entries if e[2] == driver}, key=lambda e: e[:2])
        shift = [own[0]]
        for before, entry in pairwise([*own, None]):
            if entry is None or entry[0] - before[0] > dt.timedelta(hours=pause):
                rides = {e[2] for e in shift if e[2] is not None and e[3].strip().lower() == "register"}
                out.add((driver, shift[0][0], shift[-1][0], len(shift), len(rides)))
                shift = []
            shift.append(entry)
    return out


def test_late_entries_join_shifts_across_restarts(spark, tmp_path):
    rng = random.Random(5)
    hours = [0, 8, 16.001, 30, 37, 46, 46, 54.0, 100]
    entries = [
        (i, at(rng.choice(hours) + rng.choice([0, 0, 1, 4])), rng.choice("AB"), rng.choice(["r1", "r2", None]), rng.choice([" Register", "end", "odd"]))
        for i in range(40)
    ]
    rng.shuffle(entries)
    table = intervals.shift_table(str(tmp_path / "shifts"))
    table.block = 2
    for k in range(5):
        land(spark, [*entries[k::5], *entries[:3]], RIDE_LIFECYCLE, tmp_path / "log")
        stream = read_topic_stream(spark, str(tmp_path / "log"), RIDE_LIFECYCLE)
        run_to_end(intervals.driver_shifts_job(stream, table, str(tmp_path / "progress")))
        seen = [e for j in range(k + 1) for e in entries[j::5]] + entries[:3]
        got = [(r.driver, utc(r.start_ts), utc(r.end_ts), r.entries, r.rides) for r in intervals.current_shifts(spark, table).collect()]
        assert set(got) == plain_shifts(seen) and len(got) == len(set(got))


def test_each_silence_is_told_once_while_it_lasts(spark, tmp_path):
    cities = spark.createDataFrame([("NY",), ("LA",), ("SF",)], "city string")
    reports = [(0, "NY"), (1, "XX"), (5.9, "NY"), (6.5, "LA"), (12, "XX"), (12.5, "LA"), (13, "NY"), (18.4, "NY"), (19, "XX"), (40, "LA")]
    alerts = intervals.alert_topic(str(tmp_path / "alerts"))
    told = []
    for seq, (hour, city) in enumerate(reports):
        land(spark, [(seq, 0, at(hour), city, "text"), (seq, 0, at(hour), "SF", None)], ENVELOPE, tmp_path / "topic")
        stream = read_topic_stream(spark, str(tmp_path / "topic"))
        run_to_end(intervals.silent_cities_job(stream, cities, alerts, str(tmp_path / "progress")))
        rows = [(r.city, utc(r.last_report_ts), utc(r.resumed_ts)) for r in alerts.read(spark).collect()]
        assert len(rows) == len(set(rows))
        told.append(set(rows))
    silence = [("SF", None, None), ("LA", None, at(6.5)), ("NY", at(5.9), at(13)), ("LA", at(6.5), at(12.5)), ("LA", at(12.5), at(40)), ("NY", at(18.4), None)]
    assert told[-1] == set(silence) | {(c, since, None) for c, since, _ in silence}
    assert ("NY", at(5.9), None) in told[4] and ("NY", at(5.9), at(13)) not in told[5]
    got = {(r.city, utc(r.last_report_ts), utc(r.resumed_ts)) for r in intervals.silences(spark, alerts).collect()}
    assert got == set(silence)
