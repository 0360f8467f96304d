"""Jobs over wire records of the ride, weather and enriched topics.

Each job reads a landed topic, counts landed copies once (rows equal in ``seq``), and
applies column expressions from ``fareline.functions``; all of it runs in generated
JVM code. Jobs with a rejects step append rejected records with their reason to
``rejects_dir``, by default a fresh folder of the job under the checkpoint root; they
write the decoded records once and take both outputs from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.fields import (
    as_double,
    drop_first_field,
    field,
    is_whole_number,
    split_fields,
    trim_space,
)
from fareline.functions import scoring
from fareline.functions.scoring import kelvin_to_celsius
from fareline.functions.text import decimal_text, integer_text, is_finite, join_fields
from fareline.operators.decode import (
    ENRICHED_COLUMNS,
    RIDE_NUMERIC,
    decode_enriched as decode_enriched_columns,
    decode_rides,
    decode_weather,
    enriched_score,
    good_ride,
    select_where,
)
from fareline.operators.running import running_max_before
from fareline.operators.sizing import materialize
from fareline.schemas import DEFAULT_CITY, FEATURES
from fareline.session import job_folder
from fareline.sources.tables import once_per, read_table


def _distinct(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return once_per(read_table(spark, tables_dir, name), "seq")


def _write_rejects(df: DataFrame, rejects_dir: str | None, job: str) -> str:
    """Append rejected records to ``rejects_dir``, by default a fresh folder of the job
    under the checkpoint root; returns the folder."""
    rejects_dir = rejects_dir or f"{job_folder(df.sparkSession, job)}/rejects"
    df.write.mode("append").parquet(rejects_dir)
    return rejects_dir


def decode_ride_records(
    spark: SparkSession, tables_dir: str, rejects_dir: str | None = None
) -> DataFrame:
    """Typed rides with a reason for every rejected record (``null_value``,
    ``field_count``, ``not_number``); rejected records are appended to ``rejects_dir``."""
    all_rides = materialize(decode_rides(_distinct(spark, tables_dir, "ride_topic")), "decoded")
    decoded = all_rides.select("seq", "key", "ts", "reason", "ride_id", *RIDE_NUMERIC)
    _write_rejects(
        all_rides.where(F.col("reason").isNotNull())
        .select("seq", "partition", "ts", "key", "value", "reason"),
        rejects_dir,
        "decode_ride_records",
    )
    return decoded


def decode_weather_records(
    spark: SparkSession, tables_dir: str, rejects_dir: str | None = None
) -> DataFrame:
    """Typed weather observations; ``kind`` is ``ok``, ``deletion`` or ``bad``."""
    decoded = materialize(decode_weather(_distinct(spark, tables_dir, "weather_topic")), "decoded")
    _write_rejects(
        decoded.where(F.col("kind") == "bad").select("seq", "partition", "ts", "key", "value", "kind"),
        rejects_dir,
        "decode_weather_records",
    )
    return decoded.select("seq", "key", "ts", "kind", "temp_k", "pressure", "humidity")


def decode_enriched(
    spark: SparkSession, tables_dir: str, rejects_dir: str | None = None
) -> DataFrame:
    """Enriched records read by position as doubles, with ``ok`` marking scorable ones."""
    decoded = materialize(decode_enriched_columns(_distinct(spark, tables_dir, "enriched_topic")), "decoded")
    _write_rejects(
        decoded.where(~F.col("ok")).select("seq", "partition", "ts", "key", "value", "reason"),
        rejects_dir,
        "decode_enriched",
    )
    return decoded.select("seq", "key", "ok", *ENRICHED_COLUMNS)


def enriched_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unscorable enriched records counted per key and reason."""
    decoded = decode_enriched_columns(_distinct(spark, tables_dir, "enriched_topic"))
    return (
        decoded.where(F.col("reason").isNotNull())
        .groupBy("key", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def split_ride_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per field of every ride record: ``seq, pos, field``."""
    rides = _distinct(spark, tables_dir, "ride_topic").where(F.col("value").isNotNull())
    return rides.select("seq", F.posexplode(split_fields(F.col("value"))).alias("pos", "field")).select(
        "seq", (F.col("pos") + 1).cast("int").alias("pos"), "field"
    )


def drop_ride_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride records without their first field (at most 998 following fields kept)."""
    rides = _distinct(spark, tables_dir, "ride_topic").where(F.col("value").isNotNull())
    return rides.select("seq", drop_first_field(F.col("value")).alias("value"))


def rekey_rides(spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Every ride record keyed to ``city``, values unchanged."""
    rides = _distinct(spark, tables_dir, "ride_topic")
    return rides.select("seq", "ts", F.lit(city).alias("key"), "value")


def dedup_topic_records(spark: SparkSession, tables_dir: str, topic: str = "ride_topic") -> DataFrame:
    """One row per ``seq`` with the number of landed copies."""
    return (
        read_table(spark, tables_dir, topic)
        .groupBy("seq")
        .agg(
            F.first("partition").alias("partition"),
            F.first("ts").alias("ts"),
            F.first("key").alias("key"),
            F.first("value").alias("value"),
            F.count(F.lit(1)).cast("int").alias("copies"),
        )
    )


def topic_lateness_report(
    spark: SparkSession, tables_dir: str, topic: str = "ride_topic", block_size: int = 1_000_000
) -> DataFrame:
    """Per topic partition: records, how many arrived with a time earlier than an earlier
    record of the partition, the largest such gap in seconds, and the late share."""
    records = read_table(spark, tables_dir, topic).select("partition", "seq", "ts")
    with_prior = running_max_before(records, "partition", "seq", "ts", "_prior", block_size)
    lateness = (F.unix_micros("_prior") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    late = F.col("_prior").isNotNull() & (F.col("ts") < F.col("_prior"))
    return (
        with_prior.groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(late, 1)).alias("late_records"),
            F.coalesce(F.max(F.when(late, lateness)), F.lit(0.0)).alias("max_lateness_s"),
        )
        .withColumn("p_late", F.col("late_records") / F.col("records"))
    )


def _typed_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides whose record has six fields, four coordinates and a whole passenger count."""
    rides = _distinct(spark, tables_dir, "ride_topic").where(good_ride(F.col("value")))
    fields = rides.select("seq", split_fields(F.col("value")).alias("_f"))
    typed = fields.select(
        "seq",
        field(F.col("_f"), 1).alias("ride_id"),
        *[trim_space(field(F.col("_f"), pos)).try_cast("double").alias(RIDE_NUMERIC[pos - 2]) for pos in range(2, 6)],
        F.when(is_whole_number(field(F.col("_f"), 6)), trim_space(field(F.col("_f"), 6)).try_cast("long")).alias("passenger_count"),
    )
    # Numbers too large to hold have no wire text, so such rides are no typed rides.
    held = is_finite(*[F.col(c) for c in RIDE_NUMERIC[:4]]) & F.col("passenger_count").isNotNull()
    return select_where(typed, held, *[F.col(c) for c in typed.columns])


def ride_wire_text() -> F.Column:
    """Six-field wire text of a typed ride."""
    return join_fields(
        [F.col("ride_id")]
        + [decimal_text(F.col(c)) for c in RIDE_NUMERIC[:4]]
        + [F.col("passenger_count").cast("long").cast("string")]
    )


def encode_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rides written back as six-field wire records: ``seq, value``."""
    return _typed_rides(spark, tables_dir).select("seq", ride_wire_text().alias("value"))


def unkeyed_topic_write(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Append typed rides to the topic folder ``topic_dir`` (a fresh folder under the
    checkpoint root by default) as wire records with a null key, then read back what
    was appended: ``source_seq, key, value``."""
    topic_dir = topic_dir or f"{job_folder(spark, 'unkeyed_topic_write')}/topic"
    records = _typed_rides(spark, tables_dir).select(
        F.col("seq").alias("source_seq"),
        F.lit(None).cast("string").alias("key"),
        ride_wire_text().alias("value"),
    )
    records.write.mode("append").parquet(topic_dir)
    return spark.read.schema(records.schema).parquet(topic_dir)


def weather_wire_text(temp: F.Column, pressure: F.Column, humidity: F.Column) -> F.Column:
    """``|temp|pressure|humidity``: shortest decimal temperature, whole pressure and
    humidity with any fraction cut off."""
    return join_fields(
        [decimal_text(temp), integer_text(pressure), integer_text(humidity)], leading_separator=True
    )


def keyed_topic_write(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Append good weather observations to ``topic_dir`` (a fresh folder under the
    checkpoint root by default) under their city key, all records of a key in one
    partition and in ``(ts, seq)`` order; read back what was appended:
    ``source_seq, key, ts, value``."""
    topic_dir = topic_dir or f"{job_folder(spark, 'keyed_topic_write')}/topic"
    observations = decode_weather(_distinct(spark, tables_dir, "weather_topic")).where(
        F.col("key").isNotNull() & (F.col("kind") == "ok") & is_finite(F.col("temp_k"), F.col("pressure"), F.col("humidity"))
    )
    records = observations.select(
        F.col("seq").alias("source_seq"),
        "key",
        "ts",
        weather_wire_text(F.col("temp_k"), F.col("pressure"), F.col("humidity")).alias("value"),
    )
    (
        records.repartition("key")
        .sortWithinPartitions("key", "ts", "source_seq")
        .write.mode("append")
        .parquet(topic_dir)
    )
    return spark.read.schema(records.schema).parquet(topic_dir)


def kelvin_to_celsius_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather records whose second field is a number, as Celsius: ``seq, temp_c``."""
    weather = _distinct(spark, tables_dir, "weather_topic").withColumn("_f", split_fields(F.col("value")))
    temp = as_double(field(F.col("_f"), 2))
    return weather.where(temp.isNotNull()).select("seq", kelvin_to_celsius(temp).alias("temp_c"))


def _scorable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_enriched_columns(_distinct(spark, tables_dir, "enriched_topic"))


def linear_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unclipped fixed-model score of every scorable enriched record: ``seq, score``."""
    decoded = _scorable(spark, tables_dir)
    return decoded.where("ok").select("seq", enriched_score(decoded).alias("score"))


def clip_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and fare floored at zero for every enriched record (nulls when unscorable)."""
    decoded = _scorable(spark, tables_dir)
    score = enriched_score(decoded)
    return decoded.select("seq", score.alias("score"), scoring.clip_fare(score).alias("fare"))


def feature_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model features of scorable enriched records, named as in training, Celsius
    temperature, pressure left out."""
    decoded = _scorable(spark, tables_dir).where("ok")
    sources = [
        F.col("pickup_longitude"),
        F.col("pickup_latitude"),
        F.col("dropoff_longitude"),
        F.col("dropoff_latitude"),
        F.col("passenger_count"),
        kelvin_to_celsius(F.col("temp_k")),
        F.col("humidity"),
    ]
    return decoded.select("seq", *[c.alias(name) for c, name in zip(sources, FEATURES)])


def fare_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare records for scorable enriched records, keeping the key: ``seq, key, value,
    fare`` with the fare also as exact decimal text."""
    decoded = _scorable(spark, tables_dir).where("ok")
    scored = decoded.select("seq", "key", enriched_score(decoded).alias("score"))
    # Only a score that is no number or above all numbers has no text; below them it is 0.0.
    fare = scoring.clip_fare(F.col("score")).alias("fare")
    priced = select_where(scored, F.col("score") < float("inf"), F.col("seq"), F.col("key"), fare)
    return priced.select("seq", "key", decimal_text(F.col("fare")).alias("value"), "fare")
