"""Enrichment and fare scoring as two live jobs linked by the topic of enriched records.

    python -m fareline.streaming.live /data/topics/rides /data/topics/weather /data/fares
    python -m fareline.streaming.live rides weather /data/fares --kafka host:9092 --fare-topic fares

Both jobs save their progress every five seconds in the output folder. On an interrupt or
termination signal they finish the batch at hand and stop; started again on the same
folder, they go on with what has landed since.
"""

from __future__ import annotations

import argparse
import signal
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fareline.session import build_session, job_folder
from fareline.sources.tables import read_table
from fareline.streaming import jobs
from fareline.streaming.io import (
    BatchFolderSink,
    KafkaTopicSink,
    TextLogSink,
    read_kafka_topic,
    read_topic_stream,
    stop_cleanly,
)
from fareline.streaming.replay import land_chunk, time_cuts


def fare_topic(folder: str) -> BatchFolderSink:
    """The fares that the services write in ``folder``."""
    return BatchFolderSink(f"{folder}/fares", T._parse_datatype_string(jobs.FARES_SCHEMA))


def start_fare_services(
    rides: DataFrame, weather: DataFrame, folder: str, fares: BatchFolderSink | KafkaTopicSink | None = None
) -> list[StreamingQuery]:
    """Start both jobs and return them, enrichment first.

    Rides and weather are streams in the envelope schema. ``folder`` keeps the enriched
    topic, the unscorable records with a reason, the audit logs and the progress of both
    jobs, and the fares unless another sink is given for them.
    """
    spark = rides.sparkSession
    enriched = BatchFolderSink(f"{folder}/enriched", T._parse_datatype_string(jobs.ENRICHED_SINK_SCHEMA))
    rejects = BatchFolderSink(f"{folder}/rejects", T._parse_datatype_string(jobs.REJECTS_SCHEMA))
    enrichment = jobs.enrichment_job(
        rides, weather, enriched, TextLogSink(f"{folder}/enriched-log"), f"{folder}/progress/enrichment", available_now=False
    )
    scoring = jobs.fare_scoring_job(
        enriched.follow(spark),
        fares or fare_topic(folder),
        rejects,
        TextLogSink(f"{folder}/fares-log"),
        f"{folder}/progress/scoring",
        available_now=False,
        finite_inputs=True,
    )
    return [enrichment, scoring]


def live_fare_services(spark: SparkSession, tables_dir: str, chunks: int = 2) -> DataFrame:
    """Fares of all landed rides by both services: ``ts, key, value, fare``.

    The ride and weather topics land in consecutive stretches of time. The services run
    on each until they have caught up, and are stopped while the next one lands.
    """
    folder = job_folder(spark, "live_fare_services")
    topics = {name: read_table(spark, tables_dir, name) for name in ("weather_topic", "ride_topic")}
    cuts = time_cuts(list(topics.values()), chunks)
    for start, end in zip(cuts, cuts[1:]):
        for name, table in topics.items():
            land_chunk(table, start, end, f"{folder}/landing/{name}")
        streams = [read_topic_stream(spark, f"{folder}/landing/{name}") for name in ("ride_topic", "weather_topic")]
        services = start_fare_services(*streams, folder)
        for query in services:
            query.processAllAvailable()
        for query in services:
            stop_cleanly(query)
    return fare_topic(folder).read(spark).select("ts", "key", "value", "fare")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fareline.streaming.live", description=__doc__.splitlines()[0])
    parser.add_argument("rides", help="folder of landed ride records, or a Kafka topic")
    parser.add_argument("weather", help="folder of landed weather records, or a Kafka topic")
    parser.add_argument("folder", help="shared folder for outputs and progress")
    parser.add_argument("--kafka", metavar="SERVERS", help="read rides and weather from these Kafka servers")
    parser.add_argument("--fare-topic", help="Kafka topic for the fares, instead of the folder")
    args = parser.parse_args(argv)
    if args.fare_topic and not args.kafka:
        parser.error("--fare-topic needs --kafka")
    spark = build_session("fareline-live")
    if args.kafka:
        streams = [read_kafka_topic(spark, args.kafka, topic) for topic in (args.rides, args.weather)]
    else:
        streams = [read_topic_stream(spark, path) for path in (args.rides, args.weather)]
    stop = threading.Event()
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: stop.set())
    fares = KafkaTopicSink(args.kafka, args.fare_topic) if args.fare_topic else None
    services = start_fare_services(*streams, args.folder, fares)
    while all(query.isActive for query in services) and not stop.wait(1):
        pass
    for query in services:
        stop_cleanly(query)
    for query in services:
        if failure := query.exception():
            raise failure


if __name__ == "__main__":
    main()
