"""Replay landed topics through a streaming job, stopping and restarting it.

The ride and weather tables are landed into stream folders in consecutive time
chunks, as a live topic would deliver them. After each chunk the enrichment job is
started live on the same checkpoint, takes up what has landed and is stopped, so every
chunk after the first is a restart from saved progress with the weather state intact.
With the default of one micro-batch per chunk, batches arrive in time order across both
topics, and the result equals the batch as-of join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.session import job_folder
from fareline.sources.tables import read_table
from fareline.streaming.io import BatchFolderSink, TextLogSink, read_topic_stream, stop_cleanly
from fareline.streaming.jobs import ENRICHED_SINK_SCHEMA, enrichment_job


def time_cuts(tables: list[DataFrame], chunks: int) -> list:
    """``chunks + 1`` rising timestamps spanning every ``ts`` of ``tables``."""
    bounds = None
    for t in tables:
        b = t.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
        bounds = b if bounds is None else bounds.unionByName(b)
    lo, hi = bounds.agg(F.min("lo"), F.max("hi")).first()
    if lo is None:
        return []
    step = (hi - lo) / chunks
    cuts = [lo + step * i for i in range(chunks)]
    return cuts + [None]


def land_chunk(df: DataFrame, lo, hi, folder: str) -> None:
    cond = F.col("ts") >= F.lit(lo)
    if hi is not None:
        cond = cond & (F.col("ts") < F.lit(hi))
    df.where(cond).write.mode("append").parquet(folder)


def stream_resume(
    spark: SparkSession, tables_dir: str, chunks: int = 3, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The enrichment stream stopped after every chunk of input and restarted from its
    checkpoint: ``seq, ts, weather_seq, value``, equal to an uninterrupted run."""
    folder = job_folder(spark, "stream_resume")
    rides = read_table(spark, tables_dir, "ride_topic")
    weather = read_table(spark, tables_dir, "weather_topic")
    sink = BatchFolderSink(f"{folder}/topic", T._parse_datatype_string(ENRICHED_SINK_SCHEMA))
    log_sink = TextLogSink(f"{folder}/log")
    cuts = time_cuts([rides, weather], chunks)
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        land_chunk(rides, lo, hi, f"{folder}/landing/ride_topic")
        land_chunk(weather, lo, hi, f"{folder}/landing/weather_topic")
        query = enrichment_job(
            read_topic_stream(spark, f"{folder}/landing/ride_topic", max_files_per_trigger=max_files_per_trigger),
            read_topic_stream(spark, f"{folder}/landing/weather_topic", max_files_per_trigger=max_files_per_trigger),
            sink,
            log_sink,
            f"{folder}/checkpoint",
            available_now=False,
        )
        query.processAllAvailable()
        stop_cleanly(query)
    return sink.read(spark).select("seq", "ts", "weather_seq", "value")
