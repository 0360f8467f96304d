"""Jobs that join historical rides with weather and score them.

Each job takes a session and the folder holding the landed tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.changelog import join_current, latest_per_key
from fareline.operators.enrich import enriched_text, joined_rides, score_rides, weather_at_ride
from fareline.operators.sizing import materialize
from fareline.schemas import DEFAULT_CITY
from fareline.sources.tables import once_per, read_table


def _topics(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "ride_topic"), read_table(spark, tables_dir, "weather_topic")


def fare_predictions(spark: SparkSession, tables_dir: str, **asof_options) -> DataFrame:
    """Every historical ride, re-keyed to NY, with the NY weather current at its time and
    its predicted fare: ``seq, ride_id, ts, fare``."""
    rides, weather = _topics(spark, tables_dir)
    fares = score_rides(rides, weather, city=DEFAULT_CITY, **asof_options)
    return fares.select("seq", "ride_id", "ts", "fare")


def city_fare_predictions(spark: SparkSession, tables_dir: str, **asof_options) -> DataFrame:
    """Like ``fare_predictions`` but each ride meets the weather of its own city:
    ``seq, key, ride_id, ts, fare``."""
    rides, weather = _topics(spark, tables_dir)
    fares = score_rides(rides.where(F.col("key").isNotNull()), weather, **asof_options)
    return fares.select("seq", "key", "ride_id", "ts", "fare")


def asof_weather_join(spark: SparkSession, tables_dir: str, **asof_options) -> DataFrame:
    """Each keyed ride with the last weather record of its city at or before its time:
    ``seq, key, ts, ride_value, weather_seq, weather_ts, weather_value``."""
    rides, weather = _topics(spark, tables_dir)
    return joined_rides(rides, weather, **asof_options)


def enriched_records(spark: SparkSession, tables_dir: str, **asof_options) -> DataFrame:
    """Eight-field enriched records: the ride text without its id followed by the weather
    text of its city at its time: ``seq, key, ts, value``."""
    rides, weather = _topics(spark, tables_dir)
    joined = joined_rides(rides, weather, **asof_options)
    return joined.select(
        "seq", "key", "ts", enriched_text(F.col("ride_value"), F.col("weather_value")).alias("value")
    )


def unmatched_rides(spark: SparkSession, tables_dir: str, **asof_options) -> DataFrame:
    """Rides the weather join drops, with the reason: ``no_key``, ``no_weather`` or
    ``deleted``: ``seq, key, ts, reason``."""
    rides, weather = _topics(spark, tables_dir)
    rides = rides.where(F.col("value").isNotNull())
    keyless = once_per(
        rides.where(F.col("key").isNull()).select("seq", "key", "ts"), "seq"
    ).withColumn("reason", F.lit("no_key"))
    pairs = weather_at_ride(rides, weather, **asof_options)
    dropped = pairs.where(F.col("weather").isNull() | F.col("weather.value").isNull()).select(
        "seq",
        "key",
        "ts",
        F.when(F.col("weather").isNull(), F.lit("no_weather")).otherwise(F.lit("deleted")).alias("reason"),
    )
    return dropped.unionByName(keyless)


def weather_age_at_ride(spark: SparkSession, tables_dir: str, **asof_options) -> DataFrame:
    """Per city, how old the weather was when rides met it: ``key, rides, mean_age_s,
    max_age_s, stale_rides`` (stale: older than an hour)."""
    rides, weather = _topics(spark, tables_dir)
    joined = joined_rides(rides, weather, **asof_options)
    age = (F.unix_micros("ts") - F.unix_micros("weather_ts")) / F.lit(1_000_000.0)
    return (
        joined.withColumn("_age", age)
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.avg("_age").alias("mean_age_s"),
            F.max("_age").alias("max_age_s"),
            F.count(F.when(F.col("_age") > 3600, 1)).alias("stale_rides"),
        )
    )


def snapshot_weather_join(
    spark: SparkSession, tables_dir: str, broadcast_rows: int = 500_000
) -> DataFrame:
    """Every keyed ride with the current weather of its city, whatever the ride's time:
    ``seq, key, ride_value, weather_seq, weather_value``."""
    rides, weather = _topics(spark, tables_dir)
    current = materialize(latest_per_key(weather)).select(
        "key", F.col("seq").alias("weather_seq"), F.col("value").alias("weather_value")
    )
    keyed = once_per(
        rides.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
            "seq", "key", F.col("value").alias("ride_value")
        ),
        "seq",
    )
    joined = join_current(keyed, current, broadcast_rows=broadcast_rows)
    return joined.select("seq", "key", "ride_value", "weather_seq", "weather_value")
