"""Finding rides that were sent twice under different log positions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.operators.decode import RIDE_NUMERIC, decode_rides
from fareline.operators.sizing import materialize
from fareline.sources.tables import once_per

COORDINATES = RIDE_NUMERIC[:4]
# Cells are this many times as wide as two copies may be apart, so most rides lie far enough
# from the borders to be looked up in one cell only.
CELL_WIDTHS = 8


def sent_twice(records: DataFrame, seconds: float = 60, degrees: float = 0.0005) -> DataFrame:
    """Pairs of ride records (``seq, ts, value``) that are one ride sent twice: at most
    ``seconds`` apart, each coordinate by at most ``degrees``, with equal passenger counts.

    Returns ``first_seq`` (the earlier ride; at equal times the one with the smaller seq),
    ``second_seq`` and ``gap_s``. Records that are no valid ride are left out, and landed
    copies of one record count once.

    Rides meet in cells of time, pickup and dropoff: each lies in one cell and is looked up in
    those that its partner can be in. A cell holds few rides that are not pairs, also where
    many start at one place, and nothing is grouped, so Spark can split a busy one over tasks.
    """
    rides = decode_rides(once_per(records, "seq")).where("reason is null")
    rides = materialize(rides.select("seq", F.unix_micros("ts").alias("us"), *RIDE_NUMERIC), "rides")
    reach = {"us": seconds * 1e6} | dict.fromkeys(COORDINATES, degrees)

    def cell(name: str, moved: float) -> Column:
        return F.floor((F.col(name) + F.lit(moved * reach[name])) / F.lit(CELL_WIDTHS * reach[name]))

    cells = [f"cell_{name}" for name in reach]
    first = rides.select("*", *[cell(name, 0).alias(c) for name, c in zip(reach, cells)])
    second = rides
    for name, c in zip(reach, cells):
        # Slightly further than copies may be apart, so that rounding loses none.
        found = F.array(cell(name, -1.01), cell(name, 0 if name == "us" else 1.01))
        second = second.select("*", F.explode(F.array_distinct(found)).alias(c))
    a, b = first.alias("a"), second.alias("b")
    col = lambda side, name: F.col(f"{side}.{name}")
    gap = col("b", "us") - col("a", "us")
    same = [col("a", c) == col("b", c) for c in [*cells, "passenger_count"]]
    near = [F.abs(col("a", c) - col("b", c)) <= degrees for c in COORDINATES]
    later = (gap > 0) | ((gap == 0) & (col("a", "seq") < col("b", "seq")))
    return a.join(b, reduce(and_, [*same, *near, later, gap <= seconds * 1e6])).select(
        col("a", "seq").alias("first_seq"), col("b", "seq").alias("second_seq"), (gap / F.lit(1e6)).alias("gap_s")
    )
