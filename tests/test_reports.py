"""Reports compared with plain versions, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fareline.operators.lifecycle import peaks
from fareline.operators.shifts import level_shifts
from fareline.plans.reports import QUANTILES, daily_fare_summaries, quantiles_by

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def test_merged_summaries_keep_their_error_bound(spark):
    rng = random.Random(1)
    fares = [max(0.0, rng.gauss(10, 15)) for _ in range(30_000)]
    rows = [("NY", START + dt.timedelta(hours=k % 240), f) for k, f in enumerate(fares)] + [("LA", START, 7.5)]
    days = daily_fare_summaries(spark.createDataFrame(rows, "key string, ts timestamp, fare double").repartition(7))
    assert days.count() == 11
    for period, chosen in (([], fares), ([F.dayofmonth("day").alias("day")], fares[:24] + fares[240:264])):
        for row in quantiles_by(days, *period).where("key = 'NY'").collect():
            own = chosen if not period else [f for k, f in enumerate(fares) if (k % 240) // 24 + 1 == row.day]
            assert row.rides == len(own) and row.p50 <= row.p90 <= row.p99
            for name, q in QUANTILES.items():
                assert sum(f < row[name] for f in own) <= (q + 0.01) * len(own)
                assert sum(f <= row[name] for f in own) >= (q - 0.01) * len(own)
    assert [tuple(r)[1:] for r in quantiles_by(days).where("key = 'LA'").collect()] == [(1, 7.5, 7.5, 7.5)]


def test_peaks_add_up_over_blocks(spark):
    rng = random.Random(2)
    log = [(s, START, rng.choice("AB"), f"r{rng.randrange(6)}", rng.choice(["register", "register", "end"])) for s in range(120)]
    log.append((200, START, "C", "r", "end"))
    expected, active = {}, {}
    for seq, _, driver, ride, action in log:
        now = active.setdefault(driver, set())
        now.add(ride) if action == "register" else now.discard(ride)
        if len(now) > expected.get(driver, (0,))[0]:
            expected[driver] = (len(now), seq)
    table = spark.createDataFrame(log, "seq long, ts timestamp, driver string, ride_id string, action string")
    for size in (7, 1000):
        assert {r.driver: (r.most_rides, r.peak_seq) for r in peaks(table, size).collect()} == expected


def test_level_shift_is_the_strongest_cut(spark):
    rng = random.Random(3)
    series = {"up": [rng.gauss(5 + 3 * (k > 40), 1) for k in range(60)], "tie": [1.0, 2.0, 2.0, 1.0], "flat": [4.0] * 9, "one": [1.0]}
    rows = [(g, k, x) for g, xs in series.items() for k, x in enumerate(xs)]

    def strength(xs, k):
        mean = sum(xs) / len(xs)
        m1, m2 = sum(xs[:k]) / k, sum(xs[k:]) / (len(xs) - k)
        return k * (len(xs) - k) * (m1 - m2) ** 2 / len(xs) / sum((x - mean) ** 2 for x in xs)

    table = spark.createDataFrame(rows, "name string, at long, x double")
    got = {r.name: r for r in level_shifts(table, ["name"], ["at"], F.floor(F.col("at") / 8)).collect()}
    assert set(got) == {"up", "tie"}
    for name, row in got.items():
        xs = series[name]
        all_ = [strength(xs, k) for k in range(1, len(xs))]
        assert row["at"] == next(k for k, s in enumerate(all_, 1) if s >= max(all_) - 1e-9)
        assert abs(row.strength - max(all_)) < 1e-12 and abs(row.mean_before - sum(xs[: row["at"]]) / row["at"]) < 1e-12
