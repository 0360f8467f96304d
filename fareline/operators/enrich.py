"""Rides joined with the weather of their city, and fares scored from the pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.fields import as_double, drop_first_field, field, split_fields
from fareline.functions.scoring import clip_fare, kelvin_to_celsius, linear_score
from fareline.operators.asof import asof_join
from fareline.operators.decode import RIDE_NUMERIC, decode_rides, good_ride, usable_weather


def weather_at_ride(rides: DataFrame, weather: DataFrame, **asof_options) -> DataFrame:
    """Each ride (``seq, key, ts, value``) with ``weather``: the weather record of its
    key with the greatest ``(ts, seq)`` at or before the ride, or null.

    Rides are returned once per ``seq``; rides with a null key are not returned. The
    matched record may be a deletion (null ``weather.value``).
    """
    left = rides.select("seq", "key", "ts", F.col("value").alias("ride_value"))
    right = weather.select("seq", "key", "ts", "value")
    return asof_join(left, right, match_col="weather", **asof_options)


def joined_rides(rides: DataFrame, weather: DataFrame, **asof_options) -> DataFrame:
    """Rides with a value that meet a live (non-deleted) weather record:
    ``seq, key, ts, ride_value, weather_seq, weather_ts, weather_value``."""
    valued = rides.where(F.col("value").isNotNull())
    pairs = weather_at_ride(valued, weather, left_times=rides, **asof_options)
    return pairs.where(F.col("weather.value").isNotNull()).select(
        "seq",
        "key",
        "ts",
        "ride_value",
        F.col("weather.seq").alias("weather_seq"),
        F.col("weather.ts").alias("weather_ts"),
        F.col("weather.value").alias("weather_value"),
    )


def enriched_text(ride_value, weather_value):
    """The ride text without its id followed directly by the weather text."""
    return F.concat(drop_first_field(ride_value), weather_value)


def score_rides(
    rides: DataFrame,
    weather: DataFrame,
    *,
    city: str | None = None,
    **asof_options,
) -> DataFrame:
    """Fares of decodable rides joined with usable weather.

    With ``city`` set every ride is re-keyed to it and only that city's weather is
    used; otherwise each ride meets the weather of its own key. A ride whose latest
    weather is missing, deleted or unusable gives no row. Returns
    ``seq, key, ride_id, ts, fare, weather_seq``.
    """
    if city is not None:
        rides = rides.withColumn("key", F.lit(city))
        weather = weather.where(F.col("key") == F.lit(city))
    decoded = decode_rides(rides.where(good_ride(F.col("value"))))
    left = decoded.select("seq", "key", "ts", "ride_id", *RIDE_NUMERIC)
    right = weather.select("seq", "key", "ts", "value")
    pairs = asof_join(left, right, match_col="weather", left_times=rides, **asof_options)
    wf = split_fields(F.col("weather.value"))
    temp_k = as_double(field(wf, 2))
    humidity = as_double(field(wf, 4))
    fare = clip_fare(
        linear_score(
            [F.col(c) for c in RIDE_NUMERIC] + [kelvin_to_celsius(temp_k), humidity]
        )
    )
    return pairs.where(usable_weather(F.col("weather.value"))).select(
        "seq",
        "key",
        "ride_id",
        "ts",
        fare.alias("fare"),
        F.col("weather.seq").alias("weather_seq"),
    )
