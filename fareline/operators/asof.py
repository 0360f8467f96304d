"""As-of join: each left row takes the right row of its key with the greatest
``(ts, seq)`` among those with ``ts`` at or before its own.

Spark has no as-of join, a range join grows as left x right, and a window over the
key alone would put a hot key (one city can carry a large share of all rides) in one
task. The join is therefore built from a time bucket, a small carry table and one
salted window:

1. Every row gets ``bucket = floor(ts / width)``. A bucket holding more than
   ``rows_per_task`` right rows is cut into that many equal time parts; a cell is a
   (key, bucket, part), numbered in time order.
2. Per cell: the number of left rows, and the last right row (greatest ``(ts, seq)``).
   Both are partial aggregates, combined map-side.
3. On that small cell table, each cell with left rows takes the last right row of the
   earlier cells of its key ("carry"). The cell table has one row per key and cell,
   not per record. Each cell also gets a salt count from its left row count, so a cell
   hot in left rows is spread over several tasks; one hot in right rows is already cut
   into parts.
4. Left rows get a salt by hashing ``seq``; right rows and carry rows are copied to every
   salt of their cell. One window per ``(key, cell, salt)``, ordered by
   ``(ts, side, seq)`` with right before left on equal times, takes the running last
   right row. Landed copies of a left row are adjacent in that order and are dropped in
   the same pass.

Left rows are shuffled once. The cell table is written to the shared checkpoint folder.
Only the exceptions are looked up per row: buckets cut into parts and cells spread over
several tasks, at most one for every ``rows_per_task`` records. Their tables are broadcast
when their row count is within ``broadcast_rows`` and joined by shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators.sizing import broadcast_if_small, materialize


# Most parts a bucket is cut into; cells are numbered bucket * _MAX_PARTS + part.
_MAX_PARTS = 1 << 20


def _bucket(ts: Column, width_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_us)).cast("long")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    key: str = "key",
    ts: str = "ts",
    seq: str = "seq",
    match_col: str = "match",
    bucket_seconds: int = 3600,
    rows_per_task: int = 1_000_000,
    broadcast_rows: int = 500_000,
    drop_left_copies: bool = True,
    left_times: DataFrame | None = None,
) -> DataFrame:
    """Left rows with a non-null key, plus ``match_col``: a struct of the matched right
    row (``seq``, ``ts`` and its other columns), or null when no right row of the key
    has ``ts`` at or before the left row's.

    Left rows with a null key are not returned. With ``drop_left_copies``, left rows
    equal in ``(key, ts, seq)`` are returned once.

    ``left_times`` may give the key and time of every left row, and of more rows, from a
    cheaper plan than ``left`` (say, without its filters); it is only counted.
    """
    if bucket_seconds <= 0 or rows_per_task <= 0:
        raise ValueError("bucket_seconds and rows_per_task must be positive")
    width_us = int(bucket_seconds) * 1_000_000

    left_cols = left.columns
    right_payload = [c for c in right.columns if c not in (key, ts, seq)]

    keyed_left = left.where(F.col(key).isNotNull())
    keyed_right = right.where(F.col(key).isNotNull()).withColumn(
        "_w",
        F.struct(
            F.col(seq).alias("seq"),
            F.col(ts).alias("ts"),
            *[F.col(c) for c in right_payload],
        ),
    )

    if left_times is None:
        left_times = left
    # Buckets holding many right rows are cut into equal time parts, each with at most
    # about ``rows_per_task`` of them.
    per_bucket = keyed_right.groupBy(key, _bucket(F.col(ts), width_us).alias("_bucket")).agg(F.count("*").alias("_nr"))
    cut = F.least(F.lit(_MAX_PARTS), F.ceil(F.col("_nr") / rows_per_task)).cast("long")
    parts = per_bucket.where(F.col("_nr") > rows_per_task).select(key, "_bucket", cut.alias("_parts"))
    parts = broadcast_if_small(materialize(parts, "asof_parts"), broadcast_rows)

    def with_cell(df: DataFrame) -> DataFrame:
        sub_width = F.ceil(F.lit(width_us) / F.coalesce(F.col("_parts"), F.lit(1))).cast("long")
        offset = F.unix_micros(F.col(ts)) - F.col("_bucket") * F.lit(width_us)
        sub = F.floor(offset / sub_width).cast("long")
        return (
            df.withColumn("_bucket", _bucket(F.col(ts), width_us))
            .join(parts, [key, "_bucket"], "left")
            .withColumn("_cell", F.col("_bucket") * F.lit(_MAX_PARTS) + sub)
            .withColumn("_start", F.col("_bucket") * F.lit(width_us) + sub * sub_width)
            .drop("_bucket", "_parts")
        )

    lk = with_cell(keyed_left)
    rk = with_cell(keyed_right)
    # Per-cell statistics: left row counts and the last right row of each cell.
    counted = with_cell(left_times.where(F.col(key).isNotNull()).select(key, ts))
    left_cells = counted.groupBy(key, "_cell", "_start").agg(F.count("*").alias("_n"))
    right_cells = rk.groupBy(key, "_cell", "_start").agg(
        F.max_by("_w", F.struct(F.col(ts), F.col(seq))).alias("_last")
    )
    earlier = Window.partitionBy(key).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        left_cells.join(right_cells, [key, "_cell", "_start"], "full")
        .withColumn("_prev", F.last("_last", ignorenulls=True).over(earlier))
        .where(F.col("_n").isNotNull())
        .select(key, "_cell", "_start", F.ceil(F.col("_n") / rows_per_task).cast("int").alias("_salts"), "_prev")
    )
    carry = materialize(carry, "asof_cells")
    spread = broadcast_if_small(carry.where("_salts > 1").select(key, "_cell", "_salts"), broadcast_rows)

    def with_salts(df: DataFrame) -> DataFrame:
        return df.join(spread, [key, "_cell"], "left").withColumn("_salts", F.coalesce("_salts", F.lit(1)))

    w_type = rk.schema["_w"].dataType
    l_type = lk.select(F.struct(*[F.col(c) for c in left_cols]).alias("_l")).schema["_l"].dataType

    left_u = with_salts(lk).select(
        F.col(key),
        "_cell",
        F.pmod(F.xxhash64(F.col(seq)), F.col("_salts")).cast("int").alias("_salt"),
        F.col(ts).alias("_t"),
        F.lit(1).alias("_side"),
        F.col(seq).alias("_seq"),
        F.lit(None).cast(w_type).alias("_w"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_l"),
    )
    right_u = with_salts(rk).select(
        F.col(key),
        "_cell",
        F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt"),
        F.col(ts).alias("_t"),
        F.lit(0).alias("_side"),
        F.col(seq).alias("_seq"),
        "_w",
        F.lit(None).cast(l_type).alias("_l"),
    )
    carry_u = carry.where(F.col("_prev").isNotNull()).select(
        F.col(key),
        "_cell",
        F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt"),
        F.timestamp_micros(F.col("_start")).alias("_t"),
        F.lit(-1).alias("_side"),
        F.col("_prev.seq").alias("_seq"),
        F.col("_prev").alias("_w"),
        F.lit(None).cast(l_type).alias("_l"),
    )

    order = Window.partitionBy(key, "_cell", "_salt").orderBy("_t", "_side", "_seq")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = (
        left_u.unionByName(right_u)
        .unionByName(carry_u)
        .withColumn("_m", F.last("_w", ignorenulls=True).over(running))
        .withColumn(
            "_copy",
            F.coalesce(
                (F.lag("_side").over(order) == F.col("_side"))
                & (F.lag("_seq").over(order) == F.col("_seq"))
                & (F.lag("_t").over(order) == F.col("_t")),
                F.lit(False),
            ),
        )
        .where(F.col("_side") == 1)
    )
    if drop_left_copies:
        joined = joined.where(~F.col("_copy"))
    return joined.select(*[F.col(f"_l.{c}").alias(c) for c in left_cols], F.col("_m").alias(match_col))
