"""Structured Streaming jobs over landed topics.

Every job is a real streaming query: topics are read with ``readStream``, state lives
in the checkpoint, and sinks are written per micro-batch, replaced on retry. Each
``*_job`` function starts a query for given input and output folders; the functions of
``(spark, tables_dir)`` run that job over landed tables with an available-now trigger
in a fresh folder under ``spark.checkpoint.dir`` and return the final sink content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.fields import as_double, field, split_fields
from fareline.functions.scoring import clip_fare, kelvin_to_celsius, linear_score
from fareline.functions.text import decimal_text, is_finite
from fareline.operators import model as M
from fareline.operators.decode import (
    ENRICHED_COLUMNS,
    decode_enriched,
    decode_rides,
    enriched_score,
    good_ride,
    usable_weather,
)
from fareline.operators.enrich import enriched_text, joined_rides
from fareline.operators.lifecycle import normalized_action
from fareline.schemas import DEFAULT_CITY, FEATURES, RIDE_LIFECYCLE
from fareline.session import job_folder
from fareline.sources.tables import table_path
from fareline.streaming.io import (
    BatchFolderSink,
    TextLogSink,
    audit_line,
    distinct_records,
    print_records,
    read_topic_stream,
    run_to_end,
    start_foreach_batch,
)
from fareline.streaming.tables import History, KeyedTable


def _topic(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    return read_topic_stream(spark, table_path(tables_dir, name), max_files_per_trigger=max_files)


# --- scans and sinks -------------------------------------------------------------


def topic_stream_scan(spark: SparkSession, tables_dir: str, topic: str = "ride_topic") -> DataFrame:
    """The topic read as a stream with the declared envelope schema and copied to a file
    sink unchanged (copies and nulls kept); returns the sink content."""
    folder = job_folder(spark, "topic_stream_scan")
    stream = _topic(spark, tables_dir, topic)
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{folder}/out")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.schema(stream.schema).parquet(f"{folder}/out")


def topic_sink_job(stream: DataFrame, sink: BatchFolderSink, checkpoint: str, available_now: bool = True):
    """Records once per ``seq`` written as ``seq, ts, key, value``; progress committed
    every five seconds when live."""
    records = distinct_records(stream).select("seq", "ts", "key", "value")
    return start_foreach_batch(records, sink.write, checkpoint, available_now)


def topic_stream_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched topic streamed to a topic folder once per ``seq``."""
    folder = job_folder(spark, "topic_stream_sink")
    stream = _topic(spark, tables_dir, "enriched_topic")
    schema = stream.select("seq", "ts", "key", "value").schema
    sink = BatchFolderSink(f"{folder}/topic", schema)
    run_to_end(topic_sink_job(stream, sink, f"{folder}/checkpoint"))
    return sink.read(spark).drop("batch_id")


def stream_peek(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched stream passed on unchanged while each record's key and value are
    printed on the console."""
    folder = job_folder(spark, "stream_peek")
    stream = _topic(spark, tables_dir, "enriched_topic")
    sink = BatchFolderSink(f"{folder}/out", stream.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        print_records(batch, ["key", "value"])
        sink.write(batch, batch_id)

    run_to_end(start_foreach_batch(stream, handle, f"{folder}/checkpoint"))
    return sink.read(spark).drop("batch_id")


def stream_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``main record <key>-><value>`` line per enriched record, written to a text log;
    returns ``seq, line``."""
    folder = job_folder(spark, "stream_audit_log")
    stream = distinct_records(_topic(spark, tables_dir, "enriched_topic"))
    lines = stream.select("seq", audit_line(F.col("key"), F.col("value")).alias("line"))
    log_sink = TextLogSink(f"{folder}/log")
    table = BatchFolderSink(f"{folder}/lines", lines.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        log_sink.write(batch.select("line"), batch_id)
        table.write(batch, batch_id)
        batch.unpersist()

    run_to_end(start_foreach_batch(lines, handle, f"{folder}/checkpoint"))
    return table.read(spark).drop("batch_id")


def stream_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One enriched stream fed to a topic, an audit log and the console in one pass per
    batch; every output replaced as a whole on retry. Returns the topic output."""
    folder = job_folder(spark, "stream_fan_out")
    records = distinct_records(_topic(spark, tables_dir, "enriched_topic")).select(
        "seq", "ts", "key", "value"
    )
    topic = BatchFolderSink(f"{folder}/topic", records.schema)
    log_sink = TextLogSink(f"{folder}/log")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        print_records(batch, ["key", "value"])
        log_sink.write(batch.select(audit_line(F.col("key"), F.col("value")).alias("value")), batch_id)
        topic.write(batch, batch_id)
        batch.unpersist()

    run_to_end(start_foreach_batch(records, handle, f"{folder}/checkpoint"))
    return topic.read(spark).drop("batch_id")


# --- keyed tables kept current -----------------------------------------------------


def latest_weather_job(stream: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True):
    """Keep the per-city weather table current: each batch's greatest ``seq`` per key is
    merged into the stored table (a null value deletes the key)."""
    changes = (
        stream.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max_by(F.struct("seq", "ts", "value"), F.col("seq")).alias("_r"))
        .select("key", "_r.seq", "_r.ts", "_r.value")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, batch_id)

    return start_foreach_batch(changes, handle, checkpoint, available_now, output_mode="update")


def stream_latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current weather per city from the weather stream: ``key, seq, ts, value``."""
    folder = job_folder(spark, "stream_latest_per_key")
    schema = "key string, seq long, ts timestamp, value string"
    table = KeyedTable(f"{folder}/table", schema)
    run_to_end(latest_weather_job(_topic(spark, tables_dir, "weather_topic"), table, f"{folder}/checkpoint"))
    return table.newest(spark).where(F.col("value").isNotNull())


def _lifecycle_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_stream(spark, table_path(tables_dir, "ride_lifecycle"), schema=RIDE_LIFECYCLE)


def active_rides_job(stream: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True):
    """Keep the deciding lifecycle entry of every ride current; a ride is active while
    that entry is a registration."""
    action = normalized_action(F.col("action"))
    changes = (
        stream.withColumn("_a", action)
        .where(F.col("ride_id").isNotNull() & F.col("_a").isin("register", "end"))
        .groupBy("driver", "ride_id")
        .agg(F.max_by(F.struct("seq", "ts", "_a"), F.col("seq")).alias("_r"))
        .select("driver", "ride_id", "_r.seq", "_r.ts", F.col("_r._a").alias("action"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, batch_id)

    return start_foreach_batch(changes, handle, checkpoint, available_now, output_mode="update")


def active_rides_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active rides per driver kept current from the lifecycle stream:
    ``driver, ride_id, seq, ts``."""
    folder = job_folder(spark, "active_rides_stream")
    schema = "driver string, ride_id string, seq long, ts timestamp, action string"
    table = KeyedTable(f"{folder}/table", schema, ("driver", "ride_id"))
    run_to_end(active_rides_job(_lifecycle_stream(spark, tables_dir), table, f"{folder}/checkpoint"))
    return table.newest(spark).where(F.col("action") == "register").drop("action")


def registration_dedup_job(stream: DataFrame, sink: BatchFolderSink, checkpoint: str, available_now: bool = True):
    """Pass on the first registration of each ``(driver, ride_id)``.

    A streaming aggregate per pair keeps its smallest-``seq`` registration and the
    timestamps of the first and latest micro-batch that touched it. In update mode a
    batch sees every pair it touched; a pair is new exactly when both timestamps are this
    batch's, so it is passed on once and never withdrawn. Landed copies share ``seq`` and
    change nothing. The state is one small row per pair, kept in the checkpoint.
    """
    action = normalized_action(F.col("action"))
    regs = stream.where(F.col("ride_id").isNotNull() & (action == "register"))
    pairs = (
        regs.withColumn("_batch_ts", F.current_timestamp())
        .groupBy("driver", "ride_id")
        .agg(
            F.min_by(F.struct("seq", "ts"), F.col("seq")).alias("_r"),
            F.min("_batch_ts").alias("_first_batch"),
            F.max("_batch_ts").alias("_last_batch"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first_batch") == F.col("_last_batch"))
        sink.write(new.select("driver", "ride_id", "_r.seq", "_r.ts"), batch_id)

    return start_foreach_batch(pairs, handle, checkpoint, available_now, output_mode="update")


def registration_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First registrations streamed out of the lifecycle log: ``driver, ride_id, seq, ts``."""
    folder = job_folder(spark, "registration_dedup_stream")
    schema = T.StructType(
        [
            T.StructField("driver", T.StringType()),
            T.StructField("ride_id", T.StringType()),
            T.StructField("seq", T.LongType()),
            T.StructField("ts", T.TimestampType()),
        ]
    )
    sink = BatchFolderSink(f"{folder}/out", schema)
    run_to_end(registration_dedup_job(_lifecycle_stream(spark, tables_dir), sink, f"{folder}/checkpoint"))
    return sink.read(spark).drop("batch_id")


# --- scoring -------------------------------------------------------------------------


FARES_SCHEMA = "seq long, key string, ts timestamp, fare double, value string"
REJECTS_SCHEMA = "seq long, key string, ts timestamp, value string, reason string"


def fare_scoring_job(
    stream: DataFrame,
    fares: BatchFolderSink,
    rejects: BatchFolderSink,
    log_sink: TextLogSink,
    checkpoint: str,
    available_now: bool = True,
    finite_inputs: bool = False,
):
    """Score each enriched record with the fixed model: fares (with their exact text) to
    the fares topic under the input key, unscorable records with a reason to rejects,
    and one audit line per fare. With ``finite_inputs``, records that hold a number too large
    to read are rejected as ``not_finite`` even if their fare would be floored at zero."""
    decoded = decode_enriched(distinct_records(stream.where(F.col("value").isNotNull())))
    fare = clip_fare(enriched_score(decoded))
    inputs = is_finite(*[F.col(c) for c in ENRICHED_COLUMNS if c != "pressure"])
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.lit(finite_inputs) & ~inputs, F.lit("not_finite"))
        .when(~is_finite(fare), F.lit("no_fare"))
    )
    out = decoded.select(
        "seq",
        "key",
        "ts",
        fare.alias("fare"),
        decimal_text(fare).alias("fare_text"),
        F.col("value").alias("record"),
        reason.alias("reason"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good = batch.where(F.col("reason").isNull())
        fares.write(good.select("seq", "key", "ts", "fare", F.col("fare_text").alias("value")), batch_id)
        log_sink.write(good.select(audit_line(F.col("key"), F.col("fare_text")).alias("value")), batch_id)
        rejects.write(
            batch.where(F.col("reason").isNotNull()).select(
                "seq", "key", "ts", F.col("record").alias("value"), "reason"
            ),
            batch_id,
        )
        batch.unpersist()

    return start_foreach_batch(out, handle, checkpoint, available_now)


def fare_scoring_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fares of the enriched stream: ``seq, key, ts, fare, value``."""
    folder = job_folder(spark, "fare_scoring_stream")
    fares = BatchFolderSink(f"{folder}/fares", T._parse_datatype_string(FARES_SCHEMA))
    rejects = BatchFolderSink(f"{folder}/rejects", T._parse_datatype_string(REJECTS_SCHEMA))
    log_sink = TextLogSink(f"{folder}/log")
    run_to_end(
        fare_scoring_job(
            _topic(spark, tables_dir, "enriched_topic"), fares, rejects, log_sink, f"{folder}/checkpoint"
        )
    )
    return fares.read(spark).drop("batch_id")


def model_scoring_job(
    stream: DataFrame, model_dir: str, sink: BatchFolderSink, checkpoint: str, available_now: bool = True
):
    """Score enriched records with the fare model saved in ``model_dir``, floored at zero."""
    model = M.load_model(model_dir)
    decoded = decode_enriched(distinct_records(stream)).where("ok")
    features = decoded.select(
        "seq",
        "key",
        F.col("pickup_longitude").alias(FEATURES[0]),
        F.col("pickup_latitude").alias(FEATURES[1]),
        F.col("dropoff_longitude").alias(FEATURES[2]),
        F.col("dropoff_latitude").alias(FEATURES[3]),
        F.col("passenger_count").alias(FEATURES[4]),
        kelvin_to_celsius(F.col("temp_k")).alias(FEATURES[5]),
        F.col("humidity").alias(FEATURES[6]),
    )
    scored = model.transform(features).select("seq", "key", clip_fare(F.col("prediction")).alias("fare"))
    return start_foreach_batch(scored, sink.write, checkpoint, available_now)


def stream_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the ridge model, then score the enriched stream with the model loaded
    from its folder: ``seq, key, fare``."""
    from fareline.plans.training import complete_training_rows

    folder = job_folder(spark, "stream_model_scoring")
    model_dir = M.save_model(M.fare_pipeline().fit(complete_training_rows(spark, tables_dir)), f"{folder}/model")
    sink = BatchFolderSink(f"{folder}/fares", T._parse_datatype_string("seq long, key string, fare double"))
    run_to_end(
        model_scoring_job(_topic(spark, tables_dir, "enriched_topic"), model_dir, sink, f"{folder}/checkpoint")
    )
    return sink.read(spark).drop("batch_id")


# --- rides meet weather ---------------------------------------------------------------


JOINED_SINK_SCHEMA = (
    "seq long, key string, ts timestamp, ride_value string, weather_seq long, weather_value string"
)


def weather_join_job(
    rides: DataFrame,
    weather: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
):
    """Hand each micro-batch's rides, joined with the weather of their key current at their
    time, to ``handle``.

    Both streams have ``seq, key, ts, value``. Weather is appended to a history beside the
    checkpoint and never expires, so a ride meets the weather of its own time however late it
    lands. A batch reads the days of its rides and the last record of each key before them. The join is the batch as-of join, which splits a hot key over
    tasks. Weather that lands after a ride was joined does not revise it.
    """
    side = lambda stream, name: stream.where(F.col("key").isNotNull()).select(
        F.lit(name).alias("side"), "seq", "key", "ts", "value"
    )
    both = side(rides.where(F.col("value").isNotNull()), "ride").unionByName(side(weather, "weather"))
    history = History(f"{checkpoint}-weather", both.drop("side").schema)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        history.add(batch.where("side = 'weather'").drop("side"), batch_id)
        new = batch.where("side = 'ride'").drop("side")
        joined = joined_rides(new, history.around(new, batch_id)).drop("weather_ts").persist()
        handle(joined, batch_id)
        joined.unpersist()
        batch.unpersist()

    return start_foreach_batch(distinct_records(both, "side", "seq"), step, checkpoint, available_now)


def stream_table_join_job(
    rides: DataFrame, weather: DataFrame, sink: BatchFolderSink, checkpoint: str, available_now: bool = True
):
    """Rides of the stream joined with the weather of their key current at their time."""
    return weather_join_job(rides, weather, sink.write, checkpoint, available_now)


def stream_table_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live rides with their city's weather: ``seq, key, ts, ride_value, weather_seq,
    weather_value``."""
    folder = job_folder(spark, "stream_table_join")
    sink = BatchFolderSink(f"{folder}/out", T._parse_datatype_string(JOINED_SINK_SCHEMA))
    rides, weather = _topic(spark, tables_dir, "ride_topic"), _topic(spark, tables_dir, "weather_topic")
    run_to_end(stream_table_join_job(rides, weather, sink, f"{folder}/checkpoint"))
    return sink.read(spark).drop("batch_id")


ENRICHED_SINK_SCHEMA = "seq long, ts timestamp, key string, value string, weather_seq long"


def enrichment_job(
    rides: DataFrame,
    weather: DataFrame,
    sink: BatchFolderSink,
    log_sink: TextLogSink,
    checkpoint: str,
    city: str = DEFAULT_CITY,
    available_now: bool = True,
):
    """Every ride re-keyed to ``city`` meets that city's weather; enriched records (ride
    text without its id, then the weather text) go to the enriched topic, one audit
    line each."""

    def handle(joined: DataFrame, batch_id: int) -> None:
        value = enriched_text(F.col("ride_value"), F.col("weather_value")).alias("value")
        enriched = joined.select("seq", "ts", "key", value, "weather_seq")
        sink.write(enriched, batch_id)
        log_sink.write(enriched.select(audit_line(F.col("key"), F.col("value")).alias("value")), batch_id)

    return weather_join_job(
        rides.withColumn("key", F.lit(city)), weather.where(F.col("key") == city), handle, checkpoint, available_now
    )


def rides_weather_enrichment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched eight-field records from the ride and weather streams, all keyed NY:
    ``seq, ts, key, value, weather_seq``."""
    folder = job_folder(spark, "rides_weather_enrichment_stream")
    sink = BatchFolderSink(f"{folder}/topic", T._parse_datatype_string(ENRICHED_SINK_SCHEMA))
    rides, weather = _topic(spark, tables_dir, "ride_topic"), _topic(spark, tables_dir, "weather_topic")
    run_to_end(enrichment_job(rides, weather, sink, TextLogSink(f"{folder}/log"), f"{folder}/checkpoint"))
    return sink.read(spark).drop("batch_id")


FARE_SINK_SCHEMA = "seq long, ride_id string, ts timestamp, fare double, key string"
QUARANTINE_SCHEMA = "seq long, key string, ts timestamp, value string, reason string, source string"


def ride_fares_job(
    rides: DataFrame,
    weather: DataFrame,
    fares: BatchFolderSink,
    quarantine: BatchFolderSink,
    checkpoints: str,
    city: str = DEFAULT_CITY,
    available_now: bool = True,
):
    """Raw rides and weather to fares in one streaming query (no intermediate topic),
    plus a second query quarantining rejected rides and weather records with a reason.
    Returns both queries."""
    weather = weather.where(F.col("key") == city)

    def handle(joined: DataFrame, batch_id: int) -> None:
        rf, wf = split_fields(F.col("ride_value")), split_fields(F.col("weather_value"))
        features = [as_double(field(rf, pos)) for pos in range(2, 7)]
        score = linear_score([*features, kelvin_to_celsius(as_double(field(wf, 2))), as_double(field(wf, 4))])
        scored = joined.where(usable_weather(F.col("weather_value"))).select(
            "seq", field(rf, 1).alias("ride_id"), "ts", clip_fare(score).alias("fare"), "key"
        )
        fares.write(scored, batch_id)

    good = rides.where(good_ride(F.col("value"))).withColumn("key", F.lit(city))
    fares_query = weather_join_job(good, weather, handle, f"{checkpoints}/fares", available_now)

    bad_rides = decode_rides(rides).where(F.col("reason").isNotNull()).select(
        "seq", "key", "ts", "value", "reason", F.lit("ride_topic").alias("source")
    )
    bad_weather = weather.where(F.col("value").isNotNull() & ~usable_weather(F.col("value"))).select(
        "seq", "key", "ts", "value", F.lit("bad_weather").alias("reason"), F.lit("weather_topic").alias("source")
    )
    bad = distinct_records(bad_rides.unionByName(bad_weather), "source", "seq")
    return fares_query, start_foreach_batch(bad, quarantine.write, f"{checkpoints}/quarantine", available_now)


def streaming_ride_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fares from the raw ride and weather streams: ``seq, ride_id, ts, fare``."""
    folder = job_folder(spark, "streaming_ride_fares")
    fares = BatchFolderSink(f"{folder}/fares", T._parse_datatype_string(FARE_SINK_SCHEMA))
    quarantine = BatchFolderSink(f"{folder}/quarantine", T._parse_datatype_string(QUARANTINE_SCHEMA))
    rides, weather = _topic(spark, tables_dir, "ride_topic"), _topic(spark, tables_dir, "weather_topic")
    for query in ride_fares_job(rides, weather, fares, quarantine, f"{folder}/checkpoint"):
        run_to_end(query)
    return fares.read(spark).select("seq", "ride_id", "ts", "fare")
