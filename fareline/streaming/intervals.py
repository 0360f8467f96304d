"""Live jobs that watch where records are missing: lost log positions, drivers' pauses and
cities whose weather stops.

Each batch is reduced to a few stretches, which are appended to a store; stretches of several
batches are merged when they are read. So a batch never reads the records of earlier ones,
and records count at their own place however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fareline.operators.intervals import gaps_between, merged_runs, with_group
from fareline.operators.lifecycle import normalized_action
from fareline.schemas import RIDE_LIFECYCLE
from fareline.session import job_folder
from fareline.sources.tables import read_table, table_path
from fareline.streaming.io import (
    BatchFolderSink,
    distinct_records,
    read_topic_stream,
    run_to_end,
    start_foreach_batch,
)
from fareline.streaming.tables import MergedTable

# --- log positions that never landed ---------------------------------------------------


def landed_positions(path: str) -> MergedTable:
    """Runs of log positions whose records have landed, stored under ``path``."""
    return MergedTable(path, "first_seq long, first_ts timestamp, last_seq long, last_ts timestamp", merged_runs)


def landed_positions_job(
    stream: DataFrame, table: MergedTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Note the log positions of newly landed records; files noted before aren't read again."""
    runs = stream.select(
        F.col("seq").alias("first_seq"), F.col("ts").alias("first_ts"), F.col("seq").alias("last_seq"), F.col("ts").alias("last_ts")
    )
    return start_foreach_batch(runs, table.add, checkpoint, available_now)


def missing_topic_records(spark: SparkSession, topic_dir: str, folder: str) -> DataFrame:
    """Ranges of log positions between landed records of a topic that never landed themselves:
    ``first_seq, last_seq, missing, before_ts, after_ts``, the times being those of the landed
    records around the range.

    ``topic_dir`` is a folder of parquet files. What is known of them is kept in ``folder``: a
    further call with the same folder reads only the files that have landed since.
    """
    table = landed_positions(f"{folder}/positions")
    run_to_end(landed_positions_job(read_topic_stream(spark, topic_dir), table, f"{folder}/progress"))
    return gaps_between(table.read(spark))


# --- shifts of drivers -----------------------------------------------------------------

SHIFT_PAUSE = 8 * 3600
_SHIFT_PIECES = "driver string, block long, start_ts timestamp, end_ts timestamp, entries long, rides array<string>"


def _shift_pieces(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("driver", "block").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("entries").alias("entries"),
        F.array_distinct(F.flatten(F.collect_set("rides"))).alias("rides"),
    )


def shift_table(path: str) -> MergedTable:
    """What shifts are made of, stored under ``path``: a driver's entries by stretches of time
    no longer than the pause between two shifts, so that a stretch never spans two of them."""
    return MergedTable(path, _SHIFT_PIECES, _shift_pieces)


def driver_shifts_job(
    stream: DataFrame,
    table: MergedTable,
    checkpoint: str,
    pause_seconds: int = SHIFT_PAUSE,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the shifts of ``table`` current with a stream of lifecycle entries."""
    registered = normalized_action(F.col("action")) == "register"
    entries = distinct_records(stream).select(
        "driver",
        F.floor(F.unix_micros("ts") / (pause_seconds * 1_000_000)).alias("block"),
        "ts",
        F.when(registered, F.col("ride_id")).alias("ride_id"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Few different rides are left of a busy driver's entries before anything is moved.
        pieces = batch.groupBy("driver", "block").agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("entries"),
            F.collect_set("ride_id").alias("rides"),
        )
        table.add(pieces, batch_id)

    return start_foreach_batch(entries, handle, checkpoint, available_now)


def current_shifts(spark: SparkSession, table: MergedTable, pause_seconds: int = SHIFT_PAUSE) -> DataFrame:
    """``driver, start_ts, end_ts, entries, rides`` of every shift: an entry more than
    ``pause_seconds`` after the driver's previous one begins a new shift."""
    pause = F.expr(f"INTERVAL {int(pause_seconds)} SECONDS")
    grouped = with_group(table.read(spark), ["driver"], "start_ts", "end_ts", lambda end, start: start > end + pause)
    shifts = grouped.groupBy("driver", "group").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("entries").alias("entries"),
        F.size(F.array_distinct(F.flatten(F.collect_list("rides")))).cast("long").alias("rides"),
    )
    return shifts.drop("group")


def driver_shifts(spark: SparkSession, tables_dir: str, pause_seconds: int = SHIFT_PAUSE) -> DataFrame:
    """Shifts of every driver from the lifecycle log read as a stream, with the number of
    entries and of different rides registered in each."""
    folder = job_folder(spark, "driver_shifts")
    table = shift_table(f"{folder}/shifts")
    stream = read_topic_stream(spark, table_path(tables_dir, "ride_lifecycle"), schema=RIDE_LIFECYCLE)
    run_to_end(driver_shifts_job(stream, table, f"{folder}/progress", pause_seconds))
    return current_shifts(spark, table, pause_seconds)


# --- cities whose weather stops --------------------------------------------------------

SILENCE = 6 * 3600
_CITY_STATE = "city string, topic_start timestamp, clock timestamp, last_report_ts timestamp, alerted boolean"
_ALERTS = "city string, last_report_ts timestamp, resumed_ts timestamp"


def _silent(since: Column, until: Column, seconds: int) -> Column:
    return F.unix_micros(until) - F.unix_micros(since) >= seconds * 1_000_000


def silent_cities_job(
    stream: DataFrame,
    cities: DataFrame,
    alerts: BatchFolderSink,
    checkpoint: str,
    silence_seconds: int = SILENCE,
    available_now: bool = True,
) -> StreamingQuery:
    """Publish an alert when a city of ``cities`` (column ``city``) has had no weather for
    ``silence_seconds``, and its return when it has again.

    The clock is the latest time in the stream, whose records arrive in time order. An alert
    is a row of ``city, last_report_ts`` (null if the city never reported), its return the same
    row with ``resumed_ts``. Each batch leaves one row per city for the next one, so a restart
    neither loses nor repeats an alert, and a batch reads nothing older.
    """
    state = BatchFolderSink(f"{checkpoint}-cities", T._parse_datatype_string(_CITY_STATE))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = state.read_batch(spark, batch_id - 1).drop("batch_id")
        batch.persist()
        first, last = (F.lit(t).cast("timestamp") for t in batch.agg(F.min("ts"), F.max("ts")).first())
        cities_now = cities.select("city").distinct().join(known, "city", "left").select(
            "city",
            F.least("topic_start", first).alias("topic_start"),
            F.greatest("clock", last).alias("clock"),
            "last_report_ts",
            F.coalesce("alerted", F.lit(False)).alias("alerted"),
        )
        # Reports within one stretch of that length leave no silence between them.
        stretch = F.floor(F.unix_micros("ts") / (silence_seconds * 1_000_000))
        reports = batch.where(F.col("value").isNotNull()).groupBy(F.col("key").alias("city"), stretch.alias("block"))
        reports = reports.agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))
        by_city = reports.groupBy("city").agg(F.array_sort(F.collect_list(F.struct("start_ts", "end_ts"))).alias("reports"))
        row = cities_now.join(by_city, "city", "left").withColumn("reports", F.coalesce("reports", F.array()))
        # From report to report: the end of the stretch before, and the start of this one.
        before = lambda i: F.when(i == 0, F.col("last_report_ts")).otherwise(F.get("reports", i - 1).getField("end_ts"))
        steps = F.transform("reports", lambda r, i: F.struct(before(i).alias("last_report_ts"), r.start_ts.alias("resumed_ts"), (i == 0).alias("first")))
        ended = F.filter(steps, lambda s: _silent(F.coalesce(s.last_report_ts, F.col("topic_start")), s.resumed_ts, silence_seconds))
        latest = F.greatest("last_report_ts", F.array_max(F.transform("reports", lambda r: r.end_ts)))
        row = row.select("*", ended.alias("ended"), latest.alias("latest")).withColumn(
            "open", _silent(F.coalesce("latest", "topic_start"), F.col("clock"), silence_seconds)
        )
        row = row.persist()
        returns = row.select("city", "alerted", F.inline("ended"))
        seen = F.col("alerted") & F.col("first")
        never = F.lit(None).cast("timestamp").alias("resumed_ts")
        told = row.where(F.col("open") & ~(F.col("alerted") & (F.size("reports") == 0)))
        alerts.write(
            returns.select("city", "last_report_ts", "resumed_ts")
            .union(returns.where(~seen).select("city", "last_report_ts", never))
            .union(told.select("city", F.col("latest").alias("last_report_ts"), never)),
            batch_id,
        )
        state.write(
            row.select("city", "topic_start", "clock", F.col("latest").alias("last_report_ts"), F.coalesce("open", F.lit(False)).alias("alerted")),
            batch_id,
        )
        row.unpersist()
        batch.unpersist()

    return start_foreach_batch(stream.select("ts", "key", "value"), handle, checkpoint, available_now)


def alert_topic(path: str) -> BatchFolderSink:
    return BatchFolderSink(path, T._parse_datatype_string(_ALERTS))


def silences(spark: SparkSession, alerts: BatchFolderSink) -> DataFrame:
    """``city, last_report_ts, resumed_ts``: one row per silence, open ones without a return."""
    return alerts.read(spark).groupBy("city", "last_report_ts").agg(F.max("resumed_ts").alias("resumed_ts"))


def silent_cities(spark: SparkSession, tables_dir: str, silence_seconds: int = SILENCE) -> DataFrame:
    """Silences of the polled cities over the weather topic read as a stream."""
    folder = job_folder(spark, "silent_cities")
    alerts = alert_topic(f"{folder}/alerts")
    stream = read_topic_stream(spark, table_path(tables_dir, "weather_topic"))
    cities = read_table(spark, tables_dir, "poll_locations")
    run_to_end(silent_cities_job(stream, cities, alerts, f"{folder}/progress", silence_seconds))
    return silences(spark, alerts)
