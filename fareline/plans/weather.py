"""Jobs over landed weather service responses.

Responses are counted once per ``response_id`` (rows sharing it are landed copies).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.text import is_finite
from fareline.operators import weather as W
from fareline.operators.decode import decode_weather, select_where
from fareline.operators.shifts import level_shifts
from fareline.operators.sizing import materialize
from fareline.plans.records import weather_wire_text
from fareline.session import job_folder
from fareline.sources.tables import once_per, read_table


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return once_per(read_table(spark, tables_dir, "weather_responses"), "response_id")


def clean_response_text(entities: DataFrame) -> DataFrame:
    """``response_id, text``: the JSON text cut out of printed response entities
    (a column ``entity`` holding text such as ``Entity(application/json,{...})``)."""
    return entities.select("response_id", W.clean_response_text(F.col("entity")).alias("text"))


def _extracted(spark: SparkSession, tables_dir: str, name: str, extractor) -> DataFrame:
    responses = _responses(spark, tables_dir).where(F.col("body").isNotNull())
    return responses.select("response_id", extractor(W.unquoted(F.col("body"))).alias(name))


def extract_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First temperature of every response by the service's fixed pattern, as text."""
    return _extracted(spark, tables_dir, "temp_text", W.extract_temperature)


def extract_humidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First humidity of every response by the fixed pattern, integer part, as text."""
    return _extracted(spark, tables_dir, "humidity_text", W.extract_humidity)


def extract_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First pressure of every response by the fixed pattern, integer part, as text."""
    return _extracted(spark, tables_dir, "pressure_text", W.extract_pressure)


def weather_response_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every response read as JSON, unfiltered: ``response_id, ts, key, status, temp_k,
    pressure, humidity`` (fields null where the body does not hold a number)."""
    parsed = W.with_observation(_responses(spark, tables_dir))
    return parsed.select(
        "response_id", "ts", F.col("city").alias("key"), "status", "temp_k", "pressure", "humidity"
    )


def filter_failed_weather(
    spark: SparkSession, tables_dir: str, rejects_dir: str | None = None
) -> DataFrame:
    """``response_id, accepted, reason`` for every response; rejected responses with
    their reason are appended to ``rejects_dir`` (a fresh folder by default)."""
    parsed = materialize(W.with_observation(_responses(spark, tables_dir)), "parsed")
    rejects_dir = rejects_dir or f"{job_folder(spark, 'filter_failed_weather')}/rejects"
    parsed.where(F.col("reason").isNotNull()).drop("temp_k", "pressure", "humidity").write.mode(
        "append"
    ).parquet(rejects_dir)
    return parsed.select("response_id", F.col("reason").isNull().alias("accepted"), "reason")


def _finite() -> Column:
    """False for numbers such as 1e999, which are read as infinite and have no wire text."""
    return is_finite(F.col("temp_k"), F.col("pressure"), F.col("humidity"))


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable responses as keyed observations with their wire text."""
    parsed = W.with_observation(_responses(spark, tables_dir))
    numbers = [F.col(c) for c in ("temp_k", "pressure", "humidity")]
    columns = [F.col("response_id"), F.col("ts"), F.col("city").alias("key"), *numbers]
    usable = select_where(parsed, F.col("reason").isNull() & _finite(), *columns)
    return usable.withColumn("value", weather_wire_text(*numbers))


def encode_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable responses as weather wire records ``|temp|pressure|humidity`` under their
    city: ``response_id, key, value``."""
    return observations(spark, tables_dir).select("response_id", "key", "value")


def weather_provider_ingest(
    spark: SparkSession,
    tables_dir: str,
    topic_dir: str | None = None,
    rejects_dir: str | None = None,
) -> DataFrame:
    """Publish usable responses as weather records keyed by city.

    Rejected responses go to ``rejects_dir`` with their reason (``not_finite`` for numbers too
    large to read), so that every response is either published or rejected; observations are
    appended to ``topic_dir`` with every city in one partition, in ``ts`` order (both
    default to fresh folders under the checkpoint root). Returns
    ``response_id, ts, key, temp_k, pressure, humidity, value``.
    """
    folder = job_folder(spark, "weather_provider_ingest")
    read = W.with_observation(_responses(spark, tables_dir))
    reason = F.when(F.col("reason").isNull() & ~_finite(), F.lit("not_finite")).otherwise(F.col("reason"))
    parsed = read.withColumn("reason", reason).persist()
    parsed.where(F.col("reason").isNotNull()).drop("temp_k", "pressure", "humidity").write.mode(
        "append"
    ).parquet(rejects_dir or f"{folder}/rejects")
    published = parsed.where(F.col("reason").isNull()).select(
        "response_id",
        "ts",
        F.col("city").alias("key"),
        "temp_k",
        "pressure",
        "humidity",
        weather_wire_text(F.col("temp_k"), F.col("pressure"), F.col("humidity")).alias("value"),
    )
    target = topic_dir or f"{folder}/topic"
    (
        published.repartition("key")
        .sortWithinPartitions("key", "ts", "response_id")
        .write.mode("append")
        .parquet(target)
    )
    parsed.unpersist()
    if topic_dir:
        # The topic may hold earlier records; return this run's, recomputed.
        return published
    return spark.read.schema(published.schema).parquet(target)


def weather_coverage_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per polled city: usable and rejected responses and the time of the last usable one.

    Every city of ``poll_locations`` appears, also without responses; responses of
    other cities are left out. The per-city counts are a partial aggregate, so the
    join is between two tables of one row per city.
    """
    parsed = W.with_observation(_responses(spark, tables_dir))
    usable = F.col("reason").isNull()
    per_city = parsed.groupBy("city").agg(
        F.count(F.when(usable, 1)).alias("usable"),
        F.count(F.when(~usable, 1)).alias("rejected"),
        F.max(F.when(usable, F.col("ts"))).alias("last_usable_ts"),
    )
    locations = read_table(spark, tables_dir, "poll_locations").select("city", "name")
    return locations.join(per_city, "city", "left").select(
        "city",
        "name",
        F.coalesce("usable", F.lit(0)).cast("long").alias("usable"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        "last_usable_ts",
    )


def weather_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each city's temperature, pressure and humidity most clearly moved to another level:
    ``key, reading, observations, shift_seq, shift_ts, mean_before, mean_after, strength``.
    Readings too large to hold are left out."""
    topic = once_per(read_table(spark, tables_dir, "weather_topic"), "seq")
    observed = decode_weather(topic).where((F.col("kind") == "ok") & F.col("key").isNotNull())
    names = ("temp_k", "pressure", "humidity")
    each = F.inline(F.array(*[F.struct(F.lit(n).alias("reading"), F.col(n).alias("x")) for n in names]))
    readings = observed.select("key", "seq", "ts", each).where(is_finite(F.col("x")))
    found = level_shifts(readings, ["key", "reading"], ["ts", "seq"], F.to_date("ts"))
    return found.withColumnsRenamed({"seq": "shift_seq", "ts": "shift_ts"}).select(
        "key", "reading", "observations", "shift_seq", "shift_ts", "mean_before", "mean_after", "strength"
    )
