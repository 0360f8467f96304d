"""Tables kept current by appending what each batch changes.

Appended rows are merged in tiers: every ``BLOCK`` batches become one block, every ``BLOCK``
blocks a greater one, and so on. All batches so far are thus covered by a few folders of each
size, whose names follow from the last batch's number, so neither a write nor a read lists or
opens more of them the longer a job runs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators.changelog import newest_per_key
from fareline.streaming.io import BatchFolderSink

BLOCK = 50


class MergedTable:
    """Rows of ``schema`` stored under ``path`` and put together by ``merge``.

    ``merge`` takes and gives rows of ``schema``, and its result doesn't depend on the steps or
    the order in which rows are merged. Batches are numbered from 0.
    """

    def __init__(self, path: str, schema: str | T.StructType, merge: Callable[[DataFrame], DataFrame], block: int = BLOCK):
        self.path = path.rstrip("/")
        self.schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
        self.merge = lambda rows: merge(rows).select(*self.schema.names)
        self.block = block

    def tier(self, size: int) -> BatchFolderSink:
        """Blocks of ``size`` batches each, by their number."""
        return BatchFolderSink(f"{self.path}/batches={size}", self.schema)

    def blocks(self, batches: int) -> list[tuple[int, int]]:
        """Size and number of the blocks that hold the first ``batches`` batches."""
        found, size, done = [], 1, 0
        while size * self.block <= batches:
            size *= self.block
        while size:
            number = (batches - done) // size
            found += [(size, done // size + k) for k in range(number)]
            done += number * size
            size //= self.block
        return found

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch; again with the same number, nothing changes."""
        self.tier(1).write(self.merge(rows), batch_id)
        size = 1
        while (batch_id + 1) % (size * self.block) == 0:
            last = (batch_id + 1) // size
            merged = self._read(rows.sparkSession, [(size, k) for k in range(last - self.block, last)])
            size *= self.block
            self.tier(size).write(merged, (batch_id + 1) // size - 1)

    def _read(self, spark: SparkSession, blocks: list[tuple[int, int]], where: Column | None = None) -> DataFrame:
        sizes = sorted({size for size, _ in blocks})
        parts = [self.tier(s).read_batches(spark, [k for size, k in blocks if size == s]) for s in sizes]
        rows = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], self.schema)
        return self.merge(rows if where is None else rows.where(where))

    def batches(self, spark: SparkSession) -> int:
        """How many batches have been added; the only step that lists them."""
        return max(self.tier(1).batches(spark), default=-1) + 1

    def read(self, spark: SparkSession, upto: int | None = None, where: Column | None = None) -> DataFrame:
        """All rows after batch ``upto``, by default the last one; of stored rows, only those
        that meet ``where`` are read."""
        return self._read(spark, self.blocks(self.batches(spark) if upto is None else upto + 1), where)


class KeyedTable(MergedTable):
    """The newest row of each key; the schema has ``keys`` and ``seq``.

    The row with the greatest ``seq`` wins, deletions included, so an older batch applied late,
    or again under another number, changes nothing.
    """

    def __init__(self, path: str, schema: str | T.StructType, keys: tuple[str, ...] = ("key",), block: int = BLOCK):
        super().__init__(path, schema, lambda rows: newest_per_key(rows, *keys), block)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Store the changes of a batch."""
        self.add(batch.select(*self.schema.names), batch_id)

    def newest(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The newest row of every key after batch ``upto``, deleted keys included."""
        return self.read(spark, upto)


class History:
    """All records of a keyed topic (``seq, key, ts, value``), never dropped, of which a reader
    takes whole days and, for the time before, each key's last record of a day."""

    def __init__(self, path: str, schema: T.StructType, block: int = BLOCK):
        # In order of time, files of many batches can be skipped by the times they hold.
        self.records = MergedTable(f"{path}/records", schema, lambda rows: rows.sortWithinPartitions("ts"), block)
        self.lasts = MergedTable(f"{path}/lasts", schema, lambda rows: _last(rows, "key", _day("ts")), block)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        self.records.add(rows, batch_id)
        self.lasts.add(rows, batch_id)

    def around(self, times: DataFrame, batch_id: int) -> DataFrame:
        """The records after batch ``batch_id`` that can be the last of their key at one of the
        ``ts`` of ``times``."""
        spark = times.sparkSession
        days = sorted(r[0] for r in times.select(_day("ts")).distinct().dropna().collect())
        if not days:
            return spark.createDataFrame([], self.records.schema)
        # Days one after another are one stretch of time.
        cuts = [k for k, day in enumerate(days) if k == 0 or day != days[k - 1] + 1]
        spans = [(days[a], days[b - 1] + 1) for a, b in zip(cuts, [*cuts[1:], len(days)])]
        start = lambda day: F.timestamp_seconds(F.lit(day * 86400))
        within = reduce(Column.__or__, [(F.col("ts") >= start(a)) & (F.col("ts") < start(b)) for a, b in spans])
        whole = self.records.read(spark, batch_id, within)
        earlier = self.lasts.read(spark, batch_id, ~within & (F.col("ts") < start(days[-1])))
        # Before each stretch, one record per key is enough.
        gap = sum((F.col("ts") >= start(end)).cast("int") for _, end in spans)
        return whole.unionByName(_last(earlier, "key", gap))


def _day(ts: str) -> Column:
    """Days since 1970 in UTC."""
    return F.floor(F.unix_micros(ts) / 86_400_000_000)


def _last(rows: DataFrame, *groups: Column | str) -> DataFrame:
    """The latest row of each group, by ``ts`` and then ``seq``."""
    last = F.max_by(F.struct(*rows.columns), F.struct("ts", "seq")).alias("_last")
    return rows.groupBy(*groups).agg(last).select("_last.*")
