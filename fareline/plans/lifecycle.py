"""Jobs over the log of drivers registering and ending rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.lifecycle import active, check_ride_ids, first_registrations, peaks
from fareline.sources.tables import once_per, read_table


def dedup_ride_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First registration of each ride per driver: ``driver, ride_id, seq, ts``."""
    return first_registrations(read_table(spark, tables_dir, "ride_lifecycle"))


def active_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides registered and not ended since, per driver: ``driver, ride_id, seq, ts``."""
    return active(read_table(spark, tables_dir, "ride_lifecycle"))


def compose_ride_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride ids recomposed from driver, slot and number, flagging ids off the rule:
    ``seq, slot, n, composed, conforms``."""
    log = once_per(read_table(spark, tables_dir, "ride_lifecycle"), "seq").where(
        F.col("ride_id").isNotNull()
    )
    return check_ride_ids(log).select("seq", "slot", "n", "composed", "conforms")


def driver_peak_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each driver had the most rides active at once, and how many:
    ``driver, most_rides, peak_seq, peak_ts``."""
    return peaks(once_per(read_table(spark, tables_dir, "ride_lifecycle"), "seq"))
