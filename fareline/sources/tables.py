"""Batch readers for the landed tables.

Every reader declares its schema, so nothing is inferred and Spark prunes unread
columns and pushes filters into the parquet scan. ``table_path`` maps a table name to
its file under a folder of tables; callers pass the folder, the library names none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fareline.schemas import (
    ENVELOPE,
    FARE_TRAINING,
    POLL_LOCATIONS,
    RIDE_LIFECYCLE,
    WEATHER_RESPONSES,
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "ride_topic": ENVELOPE,
    "weather_topic": ENVELOPE,
    "enriched_topic": ENVELOPE,
    "weather_responses": WEATHER_RESPONSES,
    "ride_lifecycle": RIDE_LIFECYCLE,
    "fare_training": FARE_TRAINING,
    "poll_locations": POLL_LOCATIONS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one parquet dataset per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed topic (``seq, partition, ts, key, value``) from a parquet path."""
    return spark.read.schema(ENVELOPE).parquet(path)


def once_per(df: DataFrame, *ids: str) -> DataFrame:
    """One row per id, for tables where rows sharing an id are landed copies.

    Copies are identical, so any one may stand for the group. The aggregate combines
    copies map-side before the shuffle, so even a record landed very many times sends at
    most one row per input partition across the network.
    """
    return df.dropDuplicates(list(ids))
