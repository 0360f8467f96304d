"""Property tests: the as-of join against a brute-force search over random timelines,
for any bucket width and salt count; wire encoding read back; fares never negative."""

from __future__ import annotations

import datetime as dt

import numpy as np

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareline.functions.fields import as_double, field, split_fields
from fareline.functions.text import decimal_text
from fareline.operators.asof import asof_join
from fareline.operators.decode import decode_enriched, enriched_fare
from fareline.schemas import ENVELOPE

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
KEYS = ["NY", "LA", None]

# Random timelines made up for the test: (seconds, key, has_value) per record.
records = st.lists(
    st.tuples(st.integers(0, 40), st.sampled_from(KEYS), st.booleans()), min_size=0, max_size=25
)


def _frame(spark, rows, seq_base):
    data = [
        (seq_base + i, 0, BASE + dt.timedelta(seconds=t), key, f"v{seq_base + i}" if has else None)
        for i, (t, key, has) in enumerate(rows)
    ]
    return spark.createDataFrame(data, ENVELOPE).select("seq", "key", "ts", "value")


def _brute_force(rides, weather):
    """Per ride with a key: seq of the weather record of its key with the greatest
    (ts, seq) at or before it, or None."""
    out = {}
    for i, (t, key, _) in enumerate(rides):
        if key is None:
            continue
        best = None
        for j, (wt, wkey, _) in enumerate(weather):
            if wkey == key and wt <= t and (best is None or (wt, 1000 + j) > best):
                best = (wt, 1000 + j)
        out[i] = None if best is None else best[1]
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rides=records,
    weather=records,
    bucket_seconds=st.sampled_from([1, 3, 7, 60]),
    rows_per_task=st.sampled_from([1, 2, 5, 1000]),
    copies=st.booleans(),
)
def test_asof_join_matches_brute_force(spark, rides, weather, bucket_seconds, rows_per_task, copies):
    left = _frame(spark, rides, 0)
    if copies:
        left = left.unionByName(left)
    right = _frame(spark, weather, 1000)
    if copies:
        right = right.unionByName(right)
    joined = asof_join(left, right, match_col="w", bucket_seconds=bucket_seconds, rows_per_task=rows_per_task)
    got = {r.seq: (r.w.seq if r.w is not None else None) for r in joined.collect()}
    assert got == _brute_force(rides, weather)
    assert joined.count() == len(got)


coordinate = st.floats(min_value=-180, max_value=180, allow_nan=False, allow_infinity=False)
any_double = st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(coordinate, any_double), min_size=1, max_size=20))
def test_decimal_text_reads_back(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", decimal_text(F.col("x")).alias("t")).collect():
        assert float(r.t) == r.x
        assert "e" not in r.t.lower() and r.t.split(".")[1] != ""
        if r.x == 0 or 1e-3 <= abs(r.x) < 1e7:
            # numpy's shortest positional text that reads back, with a digit after the point.
            shortest = np.format_float_positional(r.x, unique=True, trim="-")
            assert r.t == (shortest if "." in shortest else shortest + ".0")


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(coordinate, coordinate, coordinate, coordinate, st.integers(0, 6), st.floats(200, 330), st.integers(0, 100)),
        min_size=1,
        max_size=15,
    )
)
def test_encoded_records_decode_back_and_fares_are_never_negative(spark, rows):
    data = []
    for i, (a, b, c, d, p, t, h) in enumerate(rows):
        data.append((i, 0, BASE, "NY", None, a, b, c, d, float(p), t, float(h)))
    schema = (
        "seq long, partition int, ts timestamp, key string, value string, a double, b double, c double, "
        "d double, p double, t double, h double"
    )
    df = spark.createDataFrame(data, schema)
    text = F.concat_ws(
        "|",
        *[decimal_text(F.col(c)) for c in ("a", "b", "c", "d")],
        F.col("p").cast("long").cast("string"),
        decimal_text(F.col("t")),
        F.lit("1012"),
        F.col("h").cast("long").cast("string"),
    )
    encoded = df.withColumn("value", text)
    decoded = decode_enriched(encoded)
    out = decoded.select(
        "ok", "a", "b", "c", "d", "t", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
        "dropoff_latitude", "temp_k", enriched_fare(decoded).alias("fare"),
    ).collect()
    for r in out:
        assert r.ok
        assert (r.pickup_longitude, r.pickup_latitude, r.dropoff_longitude, r.dropoff_latitude, r.temp_k) == (
            r.a, r.b, r.c, r.d, r.t
        )
        assert r.fare >= 0.0
    fields = encoded.select(split_fields(F.col("value")).alias("f")).select(
        *[as_double(field(F.col("f"), i)).alias(f"x{i}") for i in range(1, 5)]
    )
    assert fields.count() == len(rows)
