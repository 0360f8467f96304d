"""Streaming sources and sinks for landed topics.

Topics are read as file streams with the envelope schema declared, so nothing is
inferred and finished files are never re-read after a restart (the checkpoint records
them). A Kafka topic can be read instead with ``format="kafka"`` and its usual options;
the Kafka connector is not part of this package.

Sinks write each attempt at a micro-batch to a folder of its own, and readers take one
finished attempt per batch. A failed write leaves an unfinished attempt, which is never
read; the retry makes a new one. A batch whose output was finished but whose progress was
not writes nothing again. So a retry or restart neither loses nor repeats output, and no
sink ever deletes files.
"""

from __future__ import annotations

import os
import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fareline.schemas import ENVELOPE

# How often a live job commits progress; replays use an available-now trigger instead.
COMMIT_INTERVAL = "5 seconds"


def read_topic_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType = ENVELOPE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A landed topic (folder of parquet files, or one parquet file) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not path.endswith("/"):
        # A single file: stream it through a one-file pattern under its folder.
        parent, name = os.path.split(path.rstrip("/"))
        return reader.option("basePath", parent or ".").parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def read_kafka_topic(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """A Kafka topic as a stream in the envelope schema: the record offset becomes
    ``seq``, the producer timestamp ``ts``, and key and value are read as text.

    Needs the Spark Kafka connector on the classpath; ``options`` are passed to the
    reader (for example ``startingOffsets`` or ``maxOffsetsPerTrigger``).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
    )
    for name, value in options.items():
        reader = reader.option(name, value)
    return kafka_to_envelope(reader.load())


def kafka_to_envelope(records: DataFrame) -> DataFrame:
    """Kafka's record columns (binary key and value, partition, offset, timestamp) in
    the envelope schema ``seq, partition, ts, key, value``."""
    return records.select(
        F.col("offset").alias("seq"),
        F.col("partition").cast("int").alias("partition"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def write_kafka_topic(batch: DataFrame, servers: str, topic: str) -> None:
    """Append a batch of ``key, value`` text records to a Kafka topic (a null key lets
    the producer spread records over partitions). Needs the Spark Kafka connector."""
    (
        batch.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def distinct_records(stream: DataFrame, *ids: str) -> DataFrame:
    """Landed copies (rows equal in ``ids``, by default ``seq``) passed on once.

    The ids seen are streaming state in the checkpoint, so copies are caught however far
    apart they land and across restarts. Filter the stream first: only ids that pass are
    remembered.
    """
    return stream.dropDuplicates(list(ids) or ["seq"])


def trigger_options(available_now: bool) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": COMMIT_INTERVAL}


class BatchFolderSink:
    """A folder of per-batch outputs that counts only finished writes.

    ``write`` creates ``<path>/batch_id=<n>/attempt=<id>``, whose success marker Spark
    writes last; ``read`` returns every batch once, with the ``batch_id`` column.
    """

    def __init__(self, path: str, schema: T.StructType, fmt: str = "parquet"):
        self.path = path.rstrip("/")
        self.schema = schema
        self.fmt = fmt

    def batches(self, spark: SparkSession, wanted: list[int] | None = None) -> dict[int, str]:
        """The folder of a finished attempt for every batch that has one, or for those ``wanted``,
        which looks into their folders alone."""
        which = "*" if wanted is None else "{" + ",".join(map(str, wanted)) + "}"
        marker = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch_id={which}/attempt=*/_SUCCESS")
        files = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
        folders = sorted((str(f.getPath().getParent()) for f in files or []), reverse=True)
        return {int(re.search(r"/batch_id=(-?\d+)/attempt=[^/]+$", f)[1]): f for f in folders}

    def write(self, df: DataFrame, batch_id: int) -> None:
        if not self.batches(df.sparkSession, [batch_id]):
            df.write.format(self.fmt).save(f"{self.path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    def read(self, spark: SparkSession, wanted: Callable[[int], bool] = lambda batch_id: True) -> DataFrame:
        return self._load(spark, [f for b, f in self.batches(spark).items() if wanted(b)])

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one batch, none if it isn't written."""
        return self._load(spark, list(self.batches(spark, [batch_id]).values()))

    def read_batches(self, spark: SparkSession, wanted: list[int]) -> DataFrame:
        """The rows of the batches ``wanted``, as far as they are written."""
        return self._load(spark, list(self.batches(spark, wanted).values())).drop("batch_id")

    def _load(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        columns = [*self.schema.names, "batch_id"]
        schema = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).format(self.fmt).option("basePath", self.path).load(folders).select(*columns)

    def follow(self, spark: SparkSession) -> DataFrame:
        """The written records as a stream for another job, while batches are being added.

        An attempt that failed while its files were moved into place may show rows that
        its retry shows again: pass them on once by id (``distinct_records``).
        """
        return spark.readStream.schema(self.schema).format(self.fmt).load(f"{self.path}/batch_id=*/attempt=*")


class KafkaTopicSink:
    """A Kafka topic that takes the ``key`` and ``value`` of each batch.

    Kafka has no transactions for Spark, so a retried batch may publish records twice;
    readers tell them apart by their content. Needs the Spark Kafka connector.
    """

    def __init__(self, servers: str, topic: str):
        self.servers = servers
        self.topic = topic

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_kafka_topic(df, self.servers, self.topic)


class TextLogSink(BatchFolderSink):
    """Per-batch text log files, one line per record."""

    def __init__(self, path: str):
        super().__init__(path, T.StructType([T.StructField("value", T.StringType())]), "text")


def audit_line(key: F.Column, value: F.Column) -> F.Column:
    """``main record <key>-><value>``, nulls written as ``null``, nothing trimmed."""
    return F.concat(
        F.lit("main record "),
        F.coalesce(key, F.lit("null")),
        F.lit("->"),
        F.coalesce(value, F.lit("null")),
    )


def print_records(df: DataFrame, columns: list[str]) -> None:
    """Print the given columns of every row on the console of the task that holds it."""
    rows = df.select(F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns]))

    def show(partition):
        for row in partition:
            print(f"({row[0]})")

    rows.foreachPartition(show)


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``handler``."""
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now))
        .start()
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its failure if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def stop_cleanly(query: StreamingQuery, patience_seconds: float = 60) -> None:
    """Stop a live query between two micro-batches. A batch that runs longer than
    ``patience_seconds`` is interrupted and done again at the next start."""
    end = time.monotonic() + patience_seconds
    while query.isActive and query.status["isTriggerActive"] and time.monotonic() < end:
        time.sleep(0.05)
    query.stop()
