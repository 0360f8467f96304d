"""Jobs that keep the current weather per city from the weather changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.changelog import latest_per_key as compact
from fareline.session import job_folder
from fareline.sources.tables import read_table
from fareline.streaming.tables import KeyedTable

CURRENT_WEATHER_SCHEMA = "key string, seq long, ts timestamp, value string"


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compacted weather changelog: ``key, seq, ts, value`` per live key."""
    return compact(read_table(spark, tables_dir, "weather_topic"))


def seq_ranges(log: DataFrame, batches: int) -> list[tuple[int, int]]:
    """``batches`` consecutive, equally wide ``[low, high)`` ranges covering every seq."""
    low, high = log.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        return []
    width = max(1, -(-(int(high) - int(low) + 1) // batches))
    return [(int(low) + i * width, int(low) + (i + 1) * width) for i in range(batches)]


def weather_table_upsert(
    spark: SparkSession, tables_dir: str, batches: int = 4, table_dir: str | None = None
) -> DataFrame:
    """Merge the weather changelog into a stored current-weather table in consecutive
    ``seq`` ranges, inserting, replacing and deleting by key; returns the stored table."""
    log = read_table(spark, tables_dir, "weather_topic")
    table = KeyedTable(table_dir or f"{job_folder(spark, 'weather_table_upsert')}/table", CURRENT_WEATHER_SCHEMA)
    for batch_id, (low, high) in enumerate(seq_ranges(log, batches)):
        batch = log.where((F.col("seq") >= low) & (F.col("seq") < high))
        table.apply(batch, batch_id)
    return table.newest(spark).where(F.col("value").isNotNull())
