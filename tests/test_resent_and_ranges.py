"""Rides sent twice against all pairs, and fare ranges against their promise. All rides and fares
are made up for the tests, but for those of the landed tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from itertools import combinations

import pytest

from fareline.operators.resent import sent_twice
from fareline.plans.ranges import fare_intervals, fit_ranges
from fareline.schemas import FEATURES, LABEL

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def test_pairs_equal_all_pairs(spark):
    rng = random.Random(1)
    rides = []
    for seq in range(600):
        # Multiples of a quarter of the limit, around borders of cells and on both sides of zero.
        at = [rng.choice([0, -73.956, 40.004]) + 0.000125 * rng.randrange(-4, 5) + 0.00001 for _ in range(4)]
        at = at if seq % 3 else [0.0] * 4
        rides.append((seq, rng.randrange(0, 2000) if seq % 5 else 480, at, rng.choice(["1", "1.0", "2"])))
    rows = [(seq, START + dt.timedelta(seconds=t), "|".join(["x", *map(repr, at), n])) for seq, t, at, n in rides]
    odd = [(900, START, None), (901, START, "x|0|0|0|0"), (902, START, "x|1e999|0|0|0|1"), (903, START, "x|1e999|0|0|0|1")]
    table = spark.createDataFrame(rows + rows[:50] + odd, "seq long, ts timestamp, value string")
    expected = set()
    for a, b in combinations(sorted(rides, key=lambda r: (r[1], r[0])), 2):
        if b[1] - a[1] <= 60 and float(a[3]) == float(b[3]) and all(abs(x - y) <= 0.0005 for x, y in zip(a[2], b[2])):
            expected.add((a[0], b[0], float(b[1] - a[1])))
    got = [tuple(r) for r in sent_twice(table).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 100


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranges_hold_nine_in_ten_fares(spark, data_root, folder, tmp_path):
    rows = fare_intervals(spark, os.path.join(data_root, folder), str(tmp_path)).collect()
    assert all(0 <= r.fare_low <= r.fare <= r.fare_high for r in rows)
    inside = sum(r.fare_low <= r.fare_amount <= r.fare_high for r in rows) / len(rows)
    assert abs(inside - 0.9) <= 0.01 + 1.5 / len(rows) ** 0.5
    report = json.loads("".join(p.read_text() for p in (tmp_path / "report").glob("*.json")))
    assert report["held_out_rows"] == len(rows) and report["inside"] == pytest.approx(inside)
    assert spark.read.parquet(f"{tmp_path}/fares").where("fare_low <= fare and fare <= fare_high").count() > 0


def test_ranges_follow_the_features(spark):
    """Fares of far rides vary ten times as much; some refunds are below zero."""
    rng = random.Random(2)

    def trip():
        far = rng.random()
        fare = 10 + 40 * far + rng.gauss(0, 0.5 + 5 * far)
        return [far, *[rng.random() for _ in FEATURES[1:]], -5.0 if rng.random() < 0.02 else fare]

    parts = [spark.createDataFrame([trip() for _ in range(4000)], [*FEATURES, LABEL]) for _ in range(3)]
    rows = fit_ranges(*parts[:2]).add_ranges(parts[2]).collect()
    width = lambda chosen: sum(r.fare_high - r.fare_low for r in chosen) / len(chosen)
    assert abs(sum(r.fare_low <= r[LABEL] <= r.fare_high for r in rows) / len(rows) - 0.9) < 0.02
    assert width([r for r in rows if r[FEATURES[0]] > 0.9]) > 3 * width([r for r in rows if r[FEATURES[0]] < 0.1])
