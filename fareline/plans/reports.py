"""Monitoring reports over priced rides and the ride lifecycle log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.fields import field, split_fields, trim_space
from fareline.operators.decode import good_ride, good_weather
from fareline.operators.lifecycle import active, normalized_action
from fareline.operators.running import running_max_before
from fareline.operators.sizing import materialize
from fareline.plans.enrichment import city_fare_predictions
from fareline.session import job_folder
from fareline.sources.tables import once_per, read_table


def fare_summary_by_city_day(spark: SparkSession, tables_dir: str, **asof_options) -> DataFrame:
    """Per city and UTC day, the rides priced with their city's weather: how many, the
    mean and largest fare, and how many the model floored at zero. A rising floored
    share or a falling mean flags drift between the model and the rides it prices.

    Returns ``key, day, rides, mean_fare, max_fare, floored_rides``.
    """
    fares = city_fare_predictions(spark, tables_dir, **asof_options)
    return (
        fares.withColumn("day", F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int")))
        .groupBy("key", "day")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.avg("fare").alias("mean_fare"),
            F.max("fare").alias("max_fare"),
            F.count(F.when(F.col("fare") == 0.0, 1)).alias("floored_rides"),
        )
    )


def driver_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver: lifecycle entries (once per seq), registrations, ends, other actions,
    entries without a ride id, and rides active now (latest counted entry a
    registration).

    Returns ``driver, entries, registrations, ends, other_actions, missing_ride_id,
    active_rides``.
    """
    log = once_per(read_table(spark, tables_dir, "ride_lifecycle"), "seq")
    action = normalized_action(F.col("action"))
    counts = log.groupBy("driver").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(action == "register", 1)).alias("registrations"),
        F.count(F.when(action == "end", 1)).alias("ends"),
        F.count(F.when(~action.isin("register", "end"), 1)).alias("other_actions"),
        F.count(F.when(F.col("ride_id").isNull(), 1)).alias("missing_ride_id"),
    )
    open_rides = active(log).groupBy("driver").agg(F.count(F.lit(1)).alias("active_rides"))
    return counts.join(open_rides, "driver", "left").select(
        "driver",
        "entries",
        "registrations",
        "ends",
        "other_actions",
        "missing_ride_id",
        F.coalesce("active_rides", F.lit(0)).cast("long").alias("active_rides"),
    )


def weather_gaps_by_city(spark: SparkSession, tables_dir: str, block_days: int = 1) -> DataFrame:
    """Per city, how long it went without a usable weather record: usable records (once
    per seq), the first and last record time, and the longest gap in seconds between
    consecutive record times (0.0 with a single time). Long gaps are stretches where rides
    were priced with stale weather.

    The previous record time comes from a running maximum cut into day-long blocks, so a
    city with most of the weather is not handled by one task.

    Returns ``key, records, first_ts, last_ts, max_gap_s``.
    """
    weather = read_table(spark, tables_dir, "weather_topic")
    usable = weather.where(F.col("key").isNotNull() & good_weather(F.col("value"))).select(
        "key", "seq", "ts", F.unix_micros("ts").alias("_us")
    )
    per_key = usable.groupBy("key").agg(
        F.countDistinct("seq").alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    times = usable.select("key", "_us").distinct()
    with_prior = running_max_before(times, "key", "_us", "_us", "_prior", block_size=block_days * 86_400_000_000)
    gaps = with_prior.groupBy("key").agg(
        F.coalesce(F.max((F.col("_us") - F.col("_prior")) / F.lit(1_000_000.0)), F.lit(0.0)).alias("max_gap_s")
    )
    return per_key.join(gaps, "key").select("key", "records", "first_ts", "last_ts", "max_gap_s")


# Size of a daily summary of fares: about 25 KB at most, and ranks within 0.4% of the right ones.
SKETCH_K = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_fare_summaries(fares: DataFrame) -> DataFrame:
    """``key, day, rides, summary``: the fares of every key and UTC day as a quantile sketch,
    whose size doesn't grow with their number. Combined before the shuffle."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    return fares.groupBy("key", day.alias("day")).agg(
        F.count("fare").alias("rides"), F.kll_sketch_agg_double("fare", SKETCH_K).alias("summary")
    )


def quantiles_by(summaries: DataFrame, *period: Column) -> DataFrame:
    """``key``, the columns of ``period``, ``rides`` and the fare's ``p50, p90, p99`` of any
    periods made of whole days, from the stored daily summaries alone."""
    merged = summaries.groupBy("key", *period).agg(
        F.sum("rides").alias("rides"), F.kll_merge_agg_double("summary", SKETCH_K).alias("_all")
    )
    found = [F.kll_sketch_get_quantile_double("_all", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("*", *found).drop("_all")


def fare_quantiles(spark: SparkSession, tables_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Fare quantiles per city and week (from Monday): ``key, week_start, rides, p50, p90, p99``.

    The daily summaries they are merged from are written to ``summary_dir``, by default a fresh
    folder of the job, and serve any other period as well.
    """
    path = summary_dir or f"{job_folder(spark, 'fare_quantiles')}/days"
    daily_fare_summaries(city_fare_predictions(spark, tables_dir)).write.parquet(path)
    week = F.date_trunc("week", F.col("day")).cast("date").alias("week_start")
    return quantiles_by(spark.read.parquet(path), week)


# The grid of pickups: hundredths of a degree from the first to the last, both included.
CELLS_X, CELLS_Y = (-7425, -7299), (4056, 4170)


def pickup_hot_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the pickups of each area and day, and of those next to it, exceed chance (the
    Getis-Ord statistic): ``cell_x, cell_y, day, pickups, score``.

    An area is a hundredth of a degree wide and high. Rides are first counted per cell, so a
    dense area costs one row per task; only these counts meet those of the cells around.
    """
    rides = once_per(read_table(spark, tables_dir, "ride_topic"), "seq").where(good_ride(F.col("value")))
    fields = split_fields(F.col("value"))
    # Cut in decimal: as doubles, some coordinates would fall into the next cell.
    cell = lambda k: F.floor(trim_space(field(fields, k)).try_cast("decimal(38,33)") * 100).cast("int")
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int"))
    cells = rides.select(cell(2).alias("cell_x"), cell(3).alias("cell_y"), day.alias("day"))
    cells = cells.where(F.col("cell_x").between(*CELLS_X) & F.col("cell_y").between(*CELLS_Y))
    counts = materialize(cells.groupBy("cell_x", "cell_y", "day").agg(F.count("*").alias("pickups")), "cells")
    total, squares, first, last = counts.agg(
        F.sum("pickups"), F.sum(F.col("pickups") * F.col("pickups")), F.min("day"), F.max("day")
    ).first()
    if total is None:
        return counts.withColumn("score", F.lit(None).cast("double"))
    size = (CELLS_X[1] - CELLS_X[0] + 1) * (CELLS_Y[1] - CELLS_Y[0] + 1) * ((last - first).days + 1)
    mean = total / size
    spread = (squares / size - mean * mean) ** 0.5
    # Each cell's count is handed to the cells around it and to itself.
    beside = lambda c: F.explode(F.array(*[F.col(c) + k for k in (-1, 0, 1)])).alias(c)
    around = counts.select(beside("cell_x"), "cell_y", "day", F.col("pickups").alias("near"))
    around = around.select("cell_x", beside("cell_y"), "day", "near")
    days = F.explode(F.array(*[F.date_add("day", k) for k in (-1, 0, 1)])).alias("day")
    around = around.select("cell_x", "cell_y", days, "near")
    sums = around.groupBy("cell_x", "cell_y", "day").agg(F.sum("near").alias("near"))
    inside = lambda c, low, high: 3 - (F.col(c) == F.lit(low)).cast("int") - (F.col(c) == F.lit(high)).cast("int")
    k = inside("cell_x", *CELLS_X) * inside("cell_y", *CELLS_Y) * inside("day", first, last)
    score = F.try_divide(F.col("near") - mean * k, spread * F.sqrt((size * k - k * k) / (size - 1)))
    return counts.join(sums, ["cell_x", "cell_y", "day"]).select("cell_x", "cell_y", "day", "pickups", score.alias("score"))
