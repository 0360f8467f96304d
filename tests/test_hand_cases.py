"""Small hand-built inputs with known answers: fares, field splitting, number checks,
weather text patterns and the as-of join timeline. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fareline.functions.fields import as_double, drop_first_field, is_number, split_fields
from fareline.functions.text import decimal_text, integer_text
from fareline.operators.asof import asof_join
from fareline.operators.changelog import latest_per_key, newest_per_key
from fareline.operators.decode import decode_enriched, decode_rides, decode_weather, enriched_fare
from fareline.operators import weather as W
from fareline.operators.lifecycle import check_ride_ids
from fareline.plans import records, weather
from fareline.plans.training import read_training
from fareline.schemas import ENVELOPE, FARE_TRAINING, WEATHER_RESPONSES
from fareline.streaming import jobs

FARE_CASES = [
    ("-73.99|40.75|-73.98|40.76|1|280.32|1012|81", 10.853796977331513),
    ("-73.78|40.64|-73.99|40.75|2|280.32|1012|81", 40.89798455993878),
    ("-73.78|40.64|-73.99|40.75|2|295.15|1012|40", 41.18943685689737),
    ("-72.99|40.56|-72.99|40.56|3|273.15|1012|50", 203.48117348975939),
    ("-74.25|41.7|-74.25|41.7|0|295.15|1012|40", 0.0),
    ("-73.99|40.75|-73.98|40.76|1|280.32|junk|81", 10.853796977331513),
    ("-73.99|40.75|-73.98|40.76|1|280.32|1012|81|extra", 10.853796977331513),
    ("-73.99|40.75|-73.98|40.76|1|280,|1012|81", None),
    ("-73.99|40.75|-73.98|40.76|1|280.32|1012|", None),
    ("-73.99|40.75", None),
    (None, None),
]


def _envelope(spark, rows):
    """rows: (seq, ts_seconds, key, value)"""
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    data = [(seq, 0, base + dt.timedelta(seconds=t), key, value) for seq, t, key, value in rows]
    return spark.createDataFrame(data, ENVELOPE)


def test_fares_of_hand_records(spark):
    df = _envelope(spark, [(i, i, "NY", v) for i, (v, _) in enumerate(FARE_CASES)])
    decoded = decode_enriched(df)
    got = {r.seq: r.fare for r in decoded.select("seq", enriched_fare(decoded).alias("fare")).collect()}
    for i, (_, expected) in enumerate(FARE_CASES):
        assert got[i] == expected, (FARE_CASES[i][0], got[i])


def test_raw_score_keeps_negative_values(spark):
    from fareline.operators.decode import enriched_score

    decoded = decode_enriched(_envelope(spark, [(1, 0, "NY", "-74.25|41.7|-74.25|41.7|0|295.15|1012|40")]))
    assert decoded.select(enriched_score(decoded)).first()[0] == -138.29289143510687


@pytest.mark.parametrize(
    "value, fields",
    [
        ("id|1|2|3|4|5", ["id", "1", "2", "3", "4", "5"]),
        ("id|1|2|3|4|5||", ["id", "1", "2", "3", "4", "5"]),
        ("id|1||3|4|5", ["id", "1", "", "3", "4", "5"]),
        ("id", ["id"]),
        ("", [""]),
        ("||", []),
        ("|280.32|1012|81", ["", "280.32", "1012", "81"]),
        (" a | b ", [" a ", " b "]),
    ],
)
def test_split_fields(spark, value, fields):
    got = spark.createDataFrame([(value,)], "v string").select(split_fields(F.col("v"))).first()[0]
    assert got == fields


@pytest.mark.parametrize(
    "value, expected",
    [("id|1|2|3|4|5", "1|2|3|4|5"), ("id|1|2|3|4|5||", "1|2|3|4|5"), ("id|1||3|4|5", "1||3|4|5"), ("id", "")],
)
def test_drop_first_field(spark, value, expected):
    got = spark.createDataFrame([(value,)], "v string").select(drop_first_field(F.col("v"))).first()[0]
    assert got == expected


def test_drop_first_field_keeps_at_most_998(spark):
    value = "id|" + "|".join(str(i) for i in range(1200))
    got = spark.createDataFrame([(value,)], "v string").select(drop_first_field(F.col("v"))).first()[0]
    assert got == "|".join(str(i) for i in range(998))


@pytest.mark.parametrize(
    "text, number",
    [
        ("1", 1.0),
        (" -73.95 ", -73.95),
        ("+2.5", 2.5),
        ("1e3", 1000.0),
        ("1.5E-2", 0.015),
        ("3 \t", 3.0),
        ("280,", None),
        ("n/a", None),
        ("", None),
        ("1.", None),
        (".5", None),
        ("1_000", None),
        ("1.5d", None),
        (None, None),
    ],
)
def test_number_check(spark, text, number):
    row = spark.createDataFrame([(text,)], "t string").select(is_number(F.col("t")), as_double(F.col("t"))).first()
    assert row[0] == (number is not None)
    assert row[1] == number


@pytest.mark.parametrize("x", [280.0, -73.95, 40.654185, -74.0070249352115, 0.1 + 0.2, 1012.0, 0.0, 203.48117348975939])
def test_decimal_text_reads_back(spark, x):
    text = spark.createDataFrame([(x,)], "x double").select(decimal_text(F.col("x"))).first()[0]
    assert float(text) == x
    # Python's repr is the shortest text that reads back, and these values need no exponent.
    assert text == repr(x)


def test_decimal_text_is_shortest_for_plain_values(spark):
    got = spark.createDataFrame([(280.0,), (-73.95,), (40.5,)], "x double").select(decimal_text(F.col("x"))).collect()
    assert [r[0] for r in got] == ["280.0", "-73.95", "40.5"]


def test_ride_decoding_reasons(spark):
    rows = [
        (1, 0, "NY", "r-1-1|-73.9|40.7|-73.8|40.6|2"),
        (2, 0, "NY", "r-1-1|-73.9|40.7|-73.8|40.6"),
        (3, 0, "NY", "r-1-1|-73.9|x|-73.8|40.6|2"),
        (4, 0, "NY", None),
        (5, 0, "NY", "r-1-1|-73.9|40.7|-73.8|40.6|2.5||"),
    ]
    got = {r.seq: (r.reason, r.passenger_count) for r in decode_rides(_envelope(spark, rows)).collect()}
    assert got == {
        1: (None, 2.0),
        2: ("field_count", None),
        3: ("not_number", None),
        4: ("null_value", None),
        5: (None, 2.5),
    }


def test_weather_decoding_kinds(spark):
    rows = [
        (1, 0, "NY", "|280.32|1012|81"),
        (2, 0, "NY", "|280,|1012|81"),
        (3, 0, "NY", "|280.32|1012|"),
        (4, 0, "NY", "280.32|1012|81"),
        (5, 0, "NY", None),
    ]
    got = {r.seq: r.kind for r in decode_weather(_envelope(spark, rows)).collect()}
    assert got == {1: "ok", 2: "bad", 3: "bad", 4: "bad", 5: "deletion"}


BODIES = [
    ('{"main":{"temp":280.32,"pressure":1012,"humidity":81}}', ("280.32", "1012", "81"), (280.32, 1012.0, 81.0)),
    (
        '{"main":{"temp_min":279.15,"temp":280.32,"pressure":1012,"humidity":81}}',
        ("280.32", "1012", "81"),
        (280.32, 1012.0, 81.0),
    ),
    ('{"main":{"temp":280,"pressure":1012,"humidity":81}}', ("280,", "1012", "81"), (280.0, 1012.0, 81.0)),
    ('{"main":{"temp":-3.5,"pressure":1012,"humidity":81}}', ("-3", "1012", "81"), (-3.5, 1012.0, 81.0)),
    ('{"main":{"temp":280.32,"pressure":1012.7,"humidity":81.5}}', ("280.32", "1012", "81"), (280.32, 1012.7, 81.5)),
    ('{"main":{"temp":280.32,"pressure":1012,"humidity":null}}', ("280.32", "1012", ""), None),
    ('{"cod":401,"message":"denied"}', (None, None, None), None),
    ('{"main":', (None, None, None), None),
]


@pytest.mark.parametrize("body, texts, parsed", BODIES)
def test_weather_patterns_and_json(spark, body, texts, parsed):
    df = spark.createDataFrame([(1, body, 200)], "response_id long, body string, status int")
    c = W.unquoted(F.col("body"))
    row = df.select(W.extract_temperature(c), W.extract_pressure(c), W.extract_humidity(c)).first()
    # The temperature pattern takes a digit run, any one character and a digit run, so
    # '-3.5' gives '-3' and '280,' keeps its comma.
    assert tuple(row) == texts
    obs = W.with_observation(df).first()
    if parsed is None:
        assert obs.reason is not None
    else:
        assert obs.reason is None
        assert (obs.temp_k, obs.pressure, obs.humidity) == parsed


def test_json_reasons(spark):
    rows = [
        (1, 200, '{"main":{"temp":280.32,"pressure":1012,"humidity":81}}'),
        (2, 401, '{"cod":401}'),
        (3, 200, "<html>bad gateway</html>"),
        (4, 200, ""),
        (5, 200, None),
        (6, 200, '{"main":{"temp":"280","pressure":1012,"humidity":81}}'),
        (7, 200, '{"main":{"temp":280.32,"pressure":1012,"humidity":81}} trailing'),
        (8, 200, '{\n  "main": {\n    "humidity": 81,\n    "temp": 280.32,\n    "pressure": 1012\n  }\n}'),
        (9, 200, "[1, 2]"),
    ]
    df = spark.createDataFrame(rows, "response_id long, status int, body string")
    got = {r.response_id: r.reason for r in W.with_observation(df).collect()}
    assert got == {
        1: None,
        2: "http_status",
        3: "bad_body",
        4: "bad_body",
        5: "bad_body",
        6: "missing_field",
        7: "bad_body",
        8: None,
        9: "bad_body",
    }


def test_clean_response_text(spark):
    df = spark.createDataFrame(
        [("Entity(application/json," + '{"main":{"temp":1}}' + ")",), ("Entity(application/json,)",)], "e string"
    )
    got = [r[0] for r in df.select(W.clean_response_text(F.col("e"))).collect()]
    assert got == ["{main:{temp:1}}", ""]


# The join timeline: rides r1..r7 and weather w1..w3 for two cities (made up for the test).
TIMELINE_WEATHER = [(102, 2, "NY", "|280.0|1000|50"), (105, 5, "NY", "|281.0|1000|50"), (107, 7, "NY", None),
                    (109, 9, "NY", "|283.0|1000|50")]
TIMELINE_RIDES = [(1, 1, "NY", "r1"), (3, 3, "NY", "r2"), (4, 4, "NY", "r3"), (6, 6, "NY", "r4"), (8, 8, "NY", "r5"),
                  (9, 9, "NY", "r6"), (10, 10, "LA", "r7"), (3, 3, "NY", "r2")]
TIMELINE_EXPECTED = {3: 102, 4: 102, 6: 105, 9: 109}


@pytest.mark.parametrize("bucket_seconds, rows_per_task", [(3600, 1_000_000), (1, 1), (3, 2), (2, 1)])
def test_asof_timeline(spark, bucket_seconds, rows_per_task):
    rides = _envelope(spark, TIMELINE_RIDES).select("seq", "key", "ts", "value")
    weather = _envelope(spark, TIMELINE_WEATHER).select("seq", "key", "ts", "value")
    joined = asof_join(rides, weather, match_col="w", bucket_seconds=bucket_seconds, rows_per_task=rows_per_task)
    got = {r.seq: (r.w.seq if r.w is not None and r.w.value is not None else None) for r in joined.collect()}
    live = {k: v for k, v in got.items() if v is not None}
    assert live == TIMELINE_EXPECTED
    assert joined.count() == 7


def test_asof_same_time_ties_take_greatest_seq(spark):
    weather = _envelope(spark, [(5, 10, "NY", "|1.0|1|1"), (7, 10, "NY", "|2.0|2|2"), (6, 10, "NY", None)])
    rides = _envelope(spark, [(1, 10, "NY", "r")])
    joined = asof_join(rides.select("seq", "key", "ts", "value"), weather.select("seq", "key", "ts", "value"))
    assert joined.first().match.seq == 7


def test_latest_per_key_and_merge(spark):
    log = _envelope(
        spark,
        [(1, 1, "NY", "|1|1|1"), (2, 2, "NY", None), (3, 0, "LA", "|3|3|3"), (4, 1, "SF", None), (5, 5, None, "|x"),
         (6, 0, "SF", "|6|6|6")],
    )
    got = {r.key: r.seq for r in latest_per_key(log).collect()}
    assert got == {"LA": 3, "SF": 6}
    rows = log.select("key", "seq", "ts", "value")
    first = newest_per_key(rows.where("seq <= 3"), "key")
    assert {r.key: r.value for r in first.collect()} == {"NY": None, "LA": "|3|3|3"}
    # An older record applied again does not revive a deleted key.
    again = newest_per_key(first.union(rows.where("seq = 1")), "key")
    assert sorted(again.collect(), key=str) == sorted(first.collect(), key=str)


@pytest.mark.parametrize(
    "x, text",
    [(1e-05, "0.00001"), (12345678.9, "12345678.9"), (15000000.0, "15000000.0"), (0.000123, "0.000123"), (-0.0005, "-0.0005")],
)
def test_decimal_text_of_values_printed_with_exponents(spark, x, text):
    got = spark.createDataFrame([(x,)], "x double").select(decimal_text(F.col("x"))).first()[0]
    assert got == text


@pytest.mark.parametrize(
    "driver, ride_id, slot, n, conforms",
    [
        ("Karemo17", "karemo17-2-5", 2, 5, True),
        ("Karemo17", "KAREMO17-2-5", 2, 5, False),
        ("Karemo17", "karemo17-2-05", 2, 5, False),
        ("Karemo17", "karemo17-6-5", None, 5, False),
        ("Karemo17", "karemo17-2-100", 2, None, False),
        ("Karemo17", "karemo17", None, None, False),
        ("Karemo17", " karemo17-2-5", 2, 5, False),
    ],
)
def test_ride_id_rule(spark, driver, ride_id, slot, n, conforms):
    from fareline.operators.lifecycle import check_ride_ids

    # Lifecycle entries made up for the test.
    log = spark.createDataFrame([(1, driver, ride_id)], "seq long, driver string, ride_id string")
    row = check_ride_ids(log).first()
    assert (row.slot, row.n, row.conforms) == (slot, n, conforms)
    assert row.composed == (f"{driver.lower()}-{slot}-{n}" if slot is not None and n is not None else None)


# Bodies made up for the test: text that only looks like one JSON object with numbers.
@pytest.mark.parametrize(
    "body, valid, temp",
    [
        ('{"main": {"temp": 280.5, "pressure": 1000, "humidity": 5}}', True, 280.5),
        ('  {"main": {"temp": 280, "pressure": 1000, "humidity": 5}}\n', True, 280.0),
        ('{"main": {"temp": 1}} {"main": {"temp": 2}}', False, None),
        ('{"main": {"temp": 1}}, {"main": {"temp": 2}}', False, None),
        ('{"main": {"temp": 1}} and more}', False, None),
        ("{'main': {'temp': 1}}", False, None),
        ('{"main": {"temp": NaN}}', False, None),
        ('{"main": {"temp": "NaN", "pressure": 1000, "humidity": 5}}', True, None),
        ('[{"main": {"temp": 1}}]', False, None),
        ("", False, None),
    ],
)
def test_only_one_json_object_with_numbers_is_read(spark, body, valid, temp):
    got = spark.createDataFrame([(body,)], "body string").select(W.parse_body(F.col("body")).alias("p")).first().p
    assert (got.valid_object, got.temp_k) == (valid, temp)


def test_numbers_without_wire_text_are_null(spark):
    row = spark.range(1).select(
        decimal_text(F.lit(float("inf"))), decimal_text(F.lit(float("nan"))), integer_text(F.lit(1e30)), integer_text(F.lit(1012.7))
    ).first()
    assert list(row) == [None, None, "1" + "0" * 30, "1012"]


def test_a_record_with_huge_numbers_stops_no_job(spark, tmp_path):
    # Records made up for the test.
    huge = "r|1|2|3|4|" + "9" * 20
    _envelope(spark, [(1, 1, "NY", "r|1|2|3|4|5"), (2, 2, "NY", huge), (3, 3, "NY", "r|1e999|2|3|4|5")]).write.parquet(
        f"{tmp_path}/ride_topic.parquet"
    )
    _envelope(spark, [(1, 1, "NY", "1|2|3|4|1|280.0|1000|50"), (2, 2, "NY", "-1e999|2|3|4|1|280.0|1000|50")]).write.parquet(
        f"{tmp_path}/enriched_topic.parquet"
    )
    _envelope(spark, [(1, 1, "NY", "|280.0|1000|50"), (2, 2, "NY", "|280.0|1e30|50")]).write.parquet(f"{tmp_path}/weather_topic.parquet")
    folder = str(tmp_path)
    assert [r.seq for r in records.encode_rides(spark, folder).collect()] == [1]
    unkeyed = records.unkeyed_topic_write(spark, folder).collect()
    assert [(r.source_seq, r.key, r.value) for r in unkeyed] == [(1, None, "r|1.0|2.0|3.0|4.0|5")]
    keyed = records.keyed_topic_write(spark, folder).collect()
    whole = "|280.0|1" + "0" * 30 + "|50"
    assert [(r.source_seq, r.key, r.value) for r in keyed] == [(1, "NY", "|280.0|1000|50"), (2, "NY", whole)]
    finite = {r.seq for r in records.fare_records(spark, folder).collect()}
    assert finite == {r.seq for r in jobs.fare_scoring_stream(spark, folder).collect()}
    assert 1 in finite


def test_every_response_is_published_or_rejected(spark, tmp_path):
    # Responses made up for the test: ordinary, huge and infinite pressures, and an error.
    body = '{"main": {"temp": 280.5, "pressure": %s, "humidity": 50}}'
    bodies = [body % "1012.7", body % "1e30", body % "1e999", "<html>"]
    rows = [(i, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), "NY", 200, "application/json", b) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, WEATHER_RESPONSES).write.parquet(f"{tmp_path}/weather_responses.parquet")
    published = weather.weather_provider_ingest(spark, str(tmp_path), rejects_dir=f"{tmp_path}/rejects")
    expected = {0: "|280.5|1012|50", 1: "|280.5|1" + "0" * 30 + "|50"}
    assert {r.response_id: r.value for r in published.collect()} == expected
    assert {r.response_id: r.value for r in weather.encode_weather(spark, str(tmp_path)).collect()} == expected
    rejects = spark.read.parquet(f"{tmp_path}/rejects").collect()
    assert {r.response_id: r.reason for r in rejects} == {2: "not_finite", 3: "bad_body"}


def test_keyed_topic_keeps_each_city_together_in_time_order(spark, tmp_path):
    # Records made up for the test, landed in no order.
    rows = [(s, (s * 7) % 40, "abc"[s % 3], f"|{s}.5|1000|50") for s in range(60)]
    _envelope(spark, rows).repartition(6).write.parquet(f"{tmp_path}/weather_topic.parquet")
    written = records.keyed_topic_write(spark, str(tmp_path)).withColumn("file", F.input_file_name()).collect()
    assert sorted(r.source_seq for r in written) == list(range(60))
    for key in "abc":
        own = [r for r in written if r.key == key]
        assert len({r.file for r in own}) == 1
        assert [(r.ts, r.source_seq) for r in own] == sorted((r.ts, r.source_seq) for r in own)


def test_ride_id_parts_are_plain_digits(spark):
    log = spark.createDataFrame([("Ann", "ann-5-7"), ("Ann", "ann-5\n-7"), ("Ann", "ann-5-7\n")], "driver string, ride_id string")
    assert [r.conforms for r in check_ride_ids(log).collect()] == [True, False, False]


def test_training_csv_is_read_by_its_header(spark, tmp_path):
    names = [f.name for f in FARE_TRAINING.fields]
    row = {n: float(i) for i, n in enumerate(names)}
    for folder, order in (("a", names), ("b", ["extra", *reversed(names)])):
        (tmp_path / folder).mkdir()
        values = ",".join(str(row.get(n, "x")) for n in order)
        (tmp_path / folder / "trips.csv").write_text(",".join(order) + "\n" + values + "\n")
    a, b = (read_training(spark, str(tmp_path / f), "csv").first() for f in ("a", "b"))
    assert a == b and a.asDict() == row
    (tmp_path / "c").mkdir()
    (tmp_path / "c" / "trips.csv").write_text("fare_amount\n1\n")
    with pytest.raises(AnalysisException):
        read_training(spark, str(tmp_path / "c"), "csv")
