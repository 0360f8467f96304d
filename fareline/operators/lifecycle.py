"""Per-ride lifecycle state from the log of drivers registering and ending rides.

Per-ride state is a single partial aggregate keyed by ``(driver, ride_id)``: the
first registration (``min_by``) or the deciding entry (``max_by`` on ``seq``). Landed
copies share ``seq`` and are identical, so they never change a ``min_by``/``max_by``
and need no separate pass. Busy drivers spread over many ride ids, and the map-side
combine keeps even a hot pair to one row per input partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.fields import trim_space
from fareline.operators.running import running_sums

# Lifecycle actions that count, after trimming and lower-casing.
REGISTER = "register"
END = "end"


def normalized_action(action: Column) -> Column:
    """The action trimmed of white space and lower-cased."""
    return F.lower(trim_space(action))


def first_registrations(log: DataFrame) -> DataFrame:
    """Per ``(driver, ride_id)``, the registration with the smallest ``seq``."""
    regs = log.where(F.col("ride_id").isNotNull() & (normalized_action(F.col("action")) == REGISTER))
    return (
        regs.groupBy("driver", "ride_id")
        .agg(F.min_by(F.struct("seq", "ts"), F.col("seq")).alias("_r"))
        .select("driver", "ride_id", "_r.seq", "_r.ts")
    )


def active(log: DataFrame) -> DataFrame:
    """Rides whose latest counted entry (greatest ``seq``) is a registration."""
    counted = log.withColumn("_a", normalized_action(F.col("action"))).where(
        F.col("ride_id").isNotNull() & F.col("_a").isin(REGISTER, END)
    )
    return (
        counted.groupBy("driver", "ride_id")
        .agg(F.max_by(F.struct("seq", "ts", "_a"), F.col("seq")).alias("_r"))
        .where(F.col("_r._a") == REGISTER)
        .select("driver", "ride_id", "_r.seq", "_r.ts")
    )


def compose_ride_id(driver: Column, slot: Column, n: Column) -> Column:
    """``<lower-case driver>-<slot>-<n>``."""
    return F.concat_ws("-", F.lower(driver), slot.cast("string"), n.cast("string"))


def _bounded_int(text: Column, low: int, high: int) -> Column:
    value = text.try_cast("int")
    plain = F.coalesce(F.regexp_like(text, F.lit(r"\A[0-9]+\z")), F.lit(False))
    return F.when(plain & value.between(low, high), value)


def check_ride_ids(log: DataFrame) -> DataFrame:
    """``log`` plus ``slot`` and ``n`` (the last two ``-``-separated parts of ``ride_id``
    when they are plain digits with slot 1-5 and n 0-99), ``composed`` (the id the rule
    gives for the driver) and ``conforms`` (the logged id is exactly the composed one)."""
    parts = F.split(F.col("ride_id"), "-")
    slot = _bounded_int(F.try_element_at(parts, F.lit(-2)), 1, 5)
    n = _bounded_int(F.try_element_at(parts, F.lit(-1)), 0, 99)
    composed = F.when(slot.isNotNull() & n.isNotNull(), compose_ride_id(F.col("driver"), slot, n))
    return log.select(
        "*",
        slot.alias("slot"),
        n.alias("n"),
        composed.alias("composed"),
        F.coalesce(composed == F.col("ride_id"), F.lit(False)).alias("conforms"),
    )


def peaks(log: DataFrame, block_size: int = 1_000_000) -> DataFrame:
    """``driver, most_rides, peak_seq, peak_ts``: the greatest number of a driver's rides active
    at once and the entry that first brought it. Entries take effect in the order of ``seq``.

    Only entries that start or end a ride change the number, which is decided ride by ride.
    The changes of a driver are then added up in blocks of ``seq``.
    """
    entries = log.select("driver", "ride_id", "seq", "ts", normalized_action(F.col("action")).alias("a"))
    entries = entries.where(F.col("ride_id").isNotNull() & F.col("a").isin(REGISTER, END))
    before = F.coalesce(F.lag("a").over(Window.partitionBy("driver", "ride_id").orderBy("seq")), F.lit(END))
    changes = entries.withColumn("before", before).where("a <> before")
    step = F.when(F.col("a") == REGISTER, 1).otherwise(-1)
    active_now = running_sums(
        changes.select("driver", "seq", "ts", step.alias("step")),
        ["driver"],
        F.floor(F.col("seq") / block_size),
        ["seq"],
        {"rides": F.col("step")},
    )
    best = F.max(F.struct("rides", -F.col("seq"), "ts")).alias("best")
    return active_now.groupBy("driver").agg(best).select(
        "driver", F.col("best.rides").alias("most_rides"), (-F.col("best.col2")).alias("peak_seq"), F.col("best.ts").alias("peak_ts")
    )
