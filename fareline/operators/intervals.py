"""Stretches of time or of log positions, merged where they touch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Log positions are counted in blocks of a million, blocks in blocks of a million, and so on,
# so that no task ever orders more than a million of them.
LEVELS = (20, 40, 60, 64)


def with_group(
    pieces: DataFrame, keys: list[str], start: str, end: str, apart: Callable[[Column, Column], Column]
) -> DataFrame:
    """``pieces`` plus ``group``, a number shared by pieces that belong together.

    Per ``keys`` and in order of ``start``, a piece begins a new group if ``apart`` is true for
    the latest ``end`` before it and its own ``start``. All pieces of one key meet in one task:
    combine them beforehand so that their number doesn't grow with the rows behind them.
    """
    order = Window.partitionBy(*keys).orderBy(start, end)
    latest = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(apart(latest, F.col(start)), F.lit(True)).cast("int")
    counted = F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return pieces.withColumn("_begins", begins).withColumn("group", counted).drop("_begins")


def _block(position: Column | str, bits: int) -> Column:
    return F.lit(0).cast("long") if bits == 64 else F.shiftright(position, bits)


def merged_runs(runs: DataFrame) -> DataFrame:
    """``first_seq, first_ts, last_seq, last_ts``: runs of log positions without the overlaps.

    Runs that overlap or follow each other are one, but a run never goes beyond a block of
    2^20 positions; those given must not either. Single records are runs of one position.
    """
    blocks = runs.withColumn("_block", _block("first_seq", LEVELS[0]))
    grouped = with_group(blocks, ["_block"], "first_seq", "last_seq", lambda end, start: start > end + 1)
    merged = grouped.groupBy("_block", "group").agg(
        F.min("first_seq").alias("first_seq"),
        F.min_by("first_ts", "first_seq").alias("first_ts"),
        F.max("last_seq").alias("last_seq"),
        F.max_by("last_ts", "last_seq").alias("last_ts"),
    )
    return merged.drop("_block", "group")


def gaps_between(runs: DataFrame) -> DataFrame:
    """``first_seq, last_seq, missing, before_ts, after_ts``: the longest stretches of positions
    between merged ``runs`` that no run covers.

    Neighbours are found block by block; of each block only its first and last position then
    take part in the search among blocks, however many positions lie between two of them.
    """
    found = []
    for bits in LEVELS:
        blocks = runs.withColumn("_block", _block("first_seq", bits))
        order = Window.partitionBy("_block").orderBy("first_seq")
        following = blocks.select(
            (F.col("last_seq") + 1).alias("first_seq"),
            (F.lead("first_seq").over(order) - 1).alias("last_seq"),
            F.col("last_ts").alias("before_ts"),
            F.lead("first_ts").over(order).alias("after_ts"),
        )
        found.append(following.where("last_seq >= first_seq"))
        runs = blocks.groupBy("_block").agg(
            F.min("first_seq").alias("first_seq"),
            F.min_by("first_ts", "first_seq").alias("first_ts"),
            F.max("last_seq").alias("last_seq"),
            F.max_by("last_ts", "last_seq").alias("last_ts"),
        )
    gaps = found[0]
    for more in found[1:]:
        gaps = gaps.unionByName(more)
    missing = F.col("last_seq") - F.col("first_seq") + 1
    return gaps.select("first_seq", "last_seq", missing.alias("missing"), "before_ts", "after_ts")
