"""Audits of what live jobs could not see: rides outside their registration, weather that
arrived too late, and features that have moved away from the training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.operators.asof import asof_join
from fareline.operators.enrich import enriched_text
from fareline.operators.lifecycle import END, REGISTER, normalized_action
from fareline.operators.running import running_max_before
from fareline.operators.sizing import materialize
from fareline.plans.records import feature_frame
from fareline.schemas import FARE_TRAINING, FEATURES
from fareline.session import job_folder
from fareline.sources.tables import read_table, table_path

# Ride ids are many and each has few entries, so a bucket holds a whole month of one.
RIDE_BUCKET_SECONDS = 30 * 86_400


def ride_registration_audit(spark: SparkSession, tables_dir: str, **asof_options) -> DataFrame:
    """Ride records sent while their ride was not registered.

    Every ride record meets the last lifecycle entry of its ride id at or before its time.
    Returns ``seq, ride_id, ts, state, entry_seq`` where that entry is an end (``ended``)
    or missing (``unregistered``).
    """
    rides = read_table(spark, tables_dir, "ride_topic").select(
        "seq", F.substring_index("value", "|", 1).alias("ride_id"), "ts"
    )
    entries = read_table(spark, tables_dir, "ride_lifecycle").select(
        "seq", "ride_id", "ts", normalized_action(F.col("action")).alias("action")
    )
    options = {"bucket_seconds": RIDE_BUCKET_SECONDS, **asof_options}
    pairs = asof_join(
        rides.where("ride_id <> ''"), entries.where(F.col("action").isin(REGISTER, END)), key="ride_id", match_col="entry", **options
    )
    state = F.when(F.col("entry").isNull(), "unregistered").when(F.col("entry.action") == END, "ended")
    return pairs.select("seq", "ride_id", "ts", state.alias("state"), F.col("entry.seq").alias("entry_seq")).where(
        F.col("state").isNotNull()
    )


def _with_arrival(topic: DataFrame) -> DataFrame:
    """Records once per ``seq`` with ``arrival``: the greatest time that their partition
    had reached when they came."""
    reached = running_max_before(topic, "partition", "seq", "ts", "_before")
    return reached.withColumn("arrival", F.greatest("_before", "ts")).drop("_before", "partition")


def late_weather_corrections(
    spark: SparkSession, tables_dir: str, topic_dir: str | None = None, **asof_options
) -> DataFrame:
    """Corrected enriched records of rides whose weather arrived only after them.

    A live join never revises a ride, so one whose right weather came later was joined with
    older weather. Returns ``seq, key, ts, weather_seq, value``; a null value withdraws the
    ride's record, because its right weather is a deletion. Corrections that ``topic_dir``
    (a fresh folder by default) does not hold yet are appended to it, so running the job
    again publishes nothing twice.
    """
    rides = _with_arrival(read_table(spark, tables_dir, "ride_topic"))
    weather = _with_arrival(read_table(spark, tables_dir, "weather_topic"))
    pairs = asof_join(rides.where("value is not null"), weather, match_col="weather", **asof_options)
    late = pairs.where(F.col("weather.arrival") > F.col("arrival"))
    text = enriched_text(F.col("value"), F.col("weather.value"))
    corrections = materialize(
        late.select("seq", "key", "ts", F.col("weather.seq").alias("weather_seq"), text.alias("value")), "corrections"
    )
    topic_dir = topic_dir or f"{job_folder(spark, 'late_weather_corrections')}/topic"
    # Appending nothing makes the topic folder where there is none yet.
    corrections.limit(0).write.mode("append").parquet(topic_dir)
    known = spark.read.schema(corrections.schema).parquet(topic_dir).select("seq", "weather_seq")
    corrections.join(known, ["seq", "weather_seq"], "left_anti").select(corrections.columns).write.mode("append").parquet(topic_dir)
    return corrections


def _values(table: DataFrame, training: int) -> DataFrame:
    """``feature, x, training, live``: one row per finite value, counted on its side."""
    named = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("x")) for c in FEATURES])
    finite = F.abs("x") < F.lit(float("inf"))
    return table.select(F.inline(named)).where(finite).select(
        "feature", "x", F.lit(training).alias("training"), F.lit(1 - training).alias("live")
    )


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the features of live enriched records have moved from the training data.

    Returns, for each feature, ``training_values, live_values`` (counts), both means, and
    ``distance``: the greatest difference between the shares of values up to any number
    (the Kolmogorov-Smirnov distance), from 0 (alike) to 1 (apart).

    Equal values are counted before they are shuffled. The distinct ones are dealt into
    ranges, so the running counts of a feature are taken range by range and not in one task.
    """
    past = spark.read.schema(FARE_TRAINING).parquet(table_path(tables_dir, "fare_training"))
    scored = feature_frame(spark, tables_dir)
    for name in FEATURES:
        scored = scored.where(F.abs(name) < F.lit(float("inf")))
    sides = ["training", "live"]
    counts = _values(past, 1).unionByName(_values(scored, 0)).groupBy("feature", "x").agg(*[F.sum(s).alias(s) for s in sides])
    ranges = materialize(
        counts.repartitionByRange("feature", "x").withColumn("part", F.spark_partition_id()), "feature_values"
    )

    sums = ranges.groupBy("feature", "part").agg(
        *[F.sum(s).alias(f"{s}_in_part") for s in sides], *[F.sum(F.col("x") * F.col(s)).alias(f"{s}_sum") for s in sides]
    )
    whole = Window.partitionBy("feature")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sums.select(
        "feature",
        "part",
        *[F.coalesce(F.sum(f"{s}_in_part").over(before), F.lit(0)).alias(f"{s}_before") for s in sides],
        *[F.sum(f"{s}_in_part").over(whole).alias(f"{s}_values") for s in sides],
        *[F.try_divide(F.sum(f"{s}_sum").over(whole), F.sum(f"{s}_in_part").over(whole)).alias(f"{s}_mean") for s in sides],
    )

    upto = Window.partitionBy("feature", "part").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    running = ranges.select("feature", "part", *[F.sum(s).over(upto).alias(s) for s in sides])

    def share(side: str) -> Column:
        return F.try_divide(F.col(side) + F.col(f"{side}_before"), F.col(f"{side}_values"))

    found = running.join(parts, ["feature", "part"]).groupBy("feature").agg(
        *[F.first(f"{s}_values").alias(f"{s}_values") for s in sides],
        *[F.first(f"{s}_mean").alias(f"{s}_mean") for s in sides],
        F.max(F.abs(share("training") - share("live"))).alias("distance"),
    )
    features = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in FEATURES])).alias("feature"))
    return features.join(found, "feature", "left").select(
        "feature",
        *[F.coalesce(f"{s}_values", F.lit(0)).cast("long").alias(f"{s}_values") for s in sides],
        "training_mean",
        "live_mean",
        "distance",
    )
