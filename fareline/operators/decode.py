"""Decoders from wire records to typed columns, with a reason for each rejected record.

All checks are column expressions: a record is split once, each field is tested
against the number pattern and cast only when it passes. Rejected records keep their
envelope columns and a reason, so they can be written to a rejects table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.fields import NUMBER_PATTERN, field, is_number, split_fields, trim_space
from fareline.functions.scoring import clip_fare, kelvin_to_celsius, linear_score

RIDE_NUMERIC = [
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "passenger_count",
]

ENRICHED_COLUMNS = RIDE_NUMERIC + ["temp_k", "pressure", "humidity"]


def _null_double() -> Column:
    return F.lit(None).cast("double")


# Whole-record checks, one anchored pattern per record shape. A field is a number when,
# trimmed of white space, it is an optional sign, digits, an optional fraction and an
# optional exponent; trailing empty fields are ignored. Filters on these stay one
# pattern match per row even where the optimizer moves them below the projections that
# split the record.
_WS = r"[ \t\n\r\f\x0B]*"
_NUM = _WS + r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?" + _WS
# Six fields, fields 2-6 numbers.
RIDE_RECORD_PATTERN = r"\A[^|]*(?:\|" + _NUM + r"){5}\|*\z"
# Four fields, the first empty, fields 2-4 numbers.
WEATHER_RECORD_PATTERN = r"\A\|" + _NUM + r"\|" + _NUM + r"\|" + _NUM + r"\|*\z"
# Four fields, the first empty, fields 2 and 4 numbers (pressure is not read).
USABLE_WEATHER_PATTERN = r"\A\|" + _NUM + r"\|[^|]*\|" + _NUM + r"\|*\z"
# At least eight fields, fields 1-6 and 8 numbers; anything after the eighth.
SCORABLE_ENRICHED_PATTERN = r"(?s)\A(?:" + _NUM + r"\|){6}[^|]*\|" + _NUM + r"(?:\|.*)?\z"


def matches(value: Column, pattern: str) -> Column:
    """True when the whole value has the given record shape; false for null."""
    return F.coalesce(F.regexp_like(value, F.lit(pattern)), F.lit(False))


def good_ride(value: Column) -> Column:
    return matches(value, RIDE_RECORD_PATTERN)


def good_weather(value: Column) -> Column:
    return matches(value, WEATHER_RECORD_PATTERN)


def scorable_enriched(value: Column) -> Column:
    return matches(value, SCORABLE_ENRICHED_PATTERN)


def parse_fields(df: DataFrame, value_col: str, positions) -> DataFrame:
    """Add ``_fields`` (the split record), ``_n`` (its field count), and for each 1-based
    position ``p``: ``_t<p>`` (the field, trimmed) and ``_x<p>`` (its number, or null).

    Each step is its own projection over the previous one, so a record is split once and
    each field is trimmed and checked once, however many columns read it.
    """
    out = df.withColumn("_fields", split_fields(F.col(value_col)))
    out = out.withColumn("_n", F.size("_fields"))
    out = out.select("*", *[trim_space(field(F.col("_fields"), p)).alias(f"_t{p}") for p in positions])
    return out.select(
        "*",
        *[
            F.when(
                F.coalesce(F.regexp_like(F.col(f"_t{p}"), F.lit(NUMBER_PATTERN)), F.lit(False)),
                F.col(f"_t{p}").try_cast("double"),
            ).alias(f"_x{p}")
            for p in positions
        ],
    )


def select_where(df: DataFrame, condition: Column, *columns: Column) -> DataFrame:
    """``columns`` of the rows that meet ``condition``, both computed in one step.

    A filter on numbers read from a record would be moved below the steps that split the
    record, and would repeat them for every number.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def _drop_parsed(df: DataFrame, positions) -> DataFrame:
    return df.drop("_fields", "_n", *[f"_t{p}" for p in positions], *[f"_x{p}" for p in positions])


RIDE_POSITIONS = (2, 3, 4, 5, 6)


def ride_reason(value: Column) -> Column:
    """Why a ride record cannot be decoded, or null when it can.

    ``null_value``, ``field_count`` (not exactly six fields) or ``not_number``
    (fields 2-6 not all numbers).
    """
    fields = split_fields(value)
    numbers_ok = F.lit(True)
    for pos in RIDE_POSITIONS:
        numbers_ok = numbers_ok & is_number(field(fields, pos))
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.size(fields) != 6, F.lit("field_count"))
        .when(~numbers_ok, F.lit("not_number"))
    )


def decode_rides(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``reason`` (``null_value``, ``field_count``, ``not_number`` or null) and the
    typed ride columns, null unless the record is good."""
    out = parse_fields(df, value_col, RIDE_POSITIONS)
    reason = (
        F.when(good_ride(F.col(value_col)), F.lit(None).cast("string"))
        .when(F.col(value_col).isNull(), F.lit("null_value"))
        .when(F.col("_n") != 6, F.lit("field_count"))
        .otherwise(F.lit("not_number"))
    )
    out = out.withColumn("reason", reason)
    good = F.col("reason").isNull()
    out = out.select(
        "*",
        F.when(good, field(F.col("_fields"), 1)).alias("ride_id"),
        *[F.when(good, F.col(f"_x{p}")).alias(name) for p, name in zip(RIDE_POSITIONS, RIDE_NUMERIC)],
    )
    return _drop_parsed(out, RIDE_POSITIONS)


WEATHER_POSITIONS = (2, 3, 4)


def weather_kind(value: Column) -> Column:
    """``deletion`` for a null value, ``ok`` for ``|temp|pressure|humidity``, else ``bad``."""
    fields = split_fields(value)
    ok = (F.size(fields) == 4) & (field(fields, 1) == F.lit(""))
    for pos in WEATHER_POSITIONS:
        ok = ok & is_number(field(fields, pos))
    return F.when(value.isNull(), F.lit("deletion")).when(ok, F.lit("ok")).otherwise(F.lit("bad"))


def decode_weather(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``kind`` and ``temp_k, pressure, humidity`` (null unless ``kind`` is ``ok``)."""
    out = parse_fields(df, value_col, WEATHER_POSITIONS)
    out = out.withColumn(
        "kind",
        F.when(F.col(value_col).isNull(), F.lit("deletion"))
        .when(good_weather(F.col(value_col)), F.lit("ok"))
        .otherwise(F.lit("bad")),
    )
    is_ok = F.col("kind") == "ok"
    out = out.select(
        "*",
        *[
            F.when(is_ok, F.col(f"_x{p}")).alias(name)
            for p, name in zip(WEATHER_POSITIONS, ("temp_k", "pressure", "humidity"))
        ],
    )
    return _drop_parsed(out, WEATHER_POSITIONS)


def usable_weather(value: Column) -> Column:
    """True for a weather record the scorer can use: 4 fields, the first empty, and
    temperature and humidity numbers. Pressure is never read by the model."""
    return matches(value, USABLE_WEATHER_PATTERN)


SCORED_POSITIONS = (1, 2, 3, 4, 5, 6, 8)
ENRICHED_POSITIONS = (1, 2, 3, 4, 5, 6, 7, 8)


def enriched_reason(value: Column) -> Column:
    """Why an enriched record cannot be scored, or null when it can.

    ``null_value``, ``too_few_fields`` (under eight) or ``not_number`` (any of fields
    1-6 and 8). Field 7, the pressure, and fields after the eighth never reject.
    """
    fields = split_fields(value)
    numbers_ok = F.lit(True)
    for pos in SCORED_POSITIONS:
        numbers_ok = numbers_ok & is_number(field(fields, pos))
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.size(fields) < 8, F.lit("too_few_fields"))
        .when(~numbers_ok, F.lit("not_number"))
    )


def decode_enriched(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``ok``, ``reason`` and the eight enriched columns read by position.

    When ``ok`` the seven model inputs are set and ``pressure`` is field 7 if it is a
    number; when not ``ok`` all eight are null.
    """
    out = parse_fields(df, value_col, ENRICHED_POSITIONS)
    reason = (
        F.when(scorable_enriched(F.col(value_col)), F.lit(None).cast("string"))
        .when(F.col(value_col).isNull(), F.lit("null_value"))
        .when(F.col("_n") < 8, F.lit("too_few_fields"))
        .otherwise(F.lit("not_number"))
    )
    out = out.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())
    out = out.select(
        "*",
        *[
            F.when(F.col("ok"), F.col(f"_x{p}")).otherwise(_null_double()).alias(name)
            for p, name in zip(ENRICHED_POSITIONS, ENRICHED_COLUMNS)
        ],
    )
    return _drop_parsed(out, ENRICHED_POSITIONS)


def enriched_score(df: DataFrame) -> Column:
    """Unclipped fixed-model score of decoded enriched columns (Kelvin converted)."""
    return linear_score(
        [
            F.col("pickup_longitude"),
            F.col("pickup_latitude"),
            F.col("dropoff_longitude"),
            F.col("dropoff_latitude"),
            F.col("passenger_count"),
            kelvin_to_celsius(F.col("temp_k")),
            F.col("humidity"),
        ]
    )


def enriched_fare(df: DataFrame) -> Column:
    """Fixed-model fare of decoded enriched columns, floored at zero."""
    return clip_fare(enriched_score(df))
