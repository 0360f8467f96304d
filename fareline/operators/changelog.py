"""Changelog compaction: the current value of every key of a keyed topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.sizing import broadcast_if_small


def latest_per_key(log: DataFrame, key: str = "key", seq: str = "seq") -> DataFrame:
    """Per key, the record with the greatest ``seq``; a null ``value`` deletes the key.

    Returns ``key, seq, ts, value`` for keys whose winning record has a value. Arrival
    order decides, not ``ts``. Records with a null key are ignored and landed copies are
    harmless (they tie with themselves). The aggregate is partial, so a hot key costs
    one row per input partition in the shuffle.
    """
    return (
        log.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(F.col(seq).alias("seq"), "ts", "value"), F.col(seq)).alias("_r"))
        .where(F.col("_r.value").isNotNull())
        .select(F.col(key).alias("key"), "_r.seq", "_r.ts", "_r.value")
    )


def newest_per_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Per key, the row with the greatest ``seq``, deletions (a null value) included.

    Merging a table with later or repeated changes is this on both together.
    """
    payload = F.struct(*[c for c in rows.columns if c not in keys])
    present = rows.dropna(subset=list(keys)).groupBy(*keys).agg(F.max_by(payload, "seq").alias("_r"))
    return present.select(*[F.col(c) if c in keys else F.col(f"_r.{c}") for c in rows.columns])


def join_current(
    records: DataFrame, current: DataFrame, key: str = "key", broadcast_rows: int = 500_000
) -> DataFrame:
    """Inner join of records with a current-value table on ``key``.

    The table has one row per key; it is broadcast when its measured row count is
    within ``broadcast_rows`` and joined by shuffle otherwise (adaptive execution then
    splits a hot key of ``records``).
    """
    return records.join(broadcast_if_small(current, broadcast_rows), key)
