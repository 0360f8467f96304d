"""Where a series of readings moved to another level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.operators.running import running_sums
from fareline.operators.sizing import broadcast_if_small, materialize

# Cuts whose strengths are this close count as equal; the earliest of them is taken.
TIE = 1e-9


def level_shifts(readings: DataFrame, groups: list[str], order: list[str], block: Column) -> DataFrame:
    """Per group, the cut of its readings into an earlier and a later part that explains most of
    their spread: ``*groups, observations, *order`` (the later part's first reading),
    ``mean_before, mean_after, strength``.

    ``readings`` has a column ``x`` of finite numbers. ``strength`` is the share of the sum of
    squares that lies between the two parts, 0 to 1. Groups whose readings are all equal have
    none. ``block`` cuts the order into stretches that tasks add up apart from each other.
    """
    readings = materialize(readings, "readings")
    all_ = readings.groupBy(*groups).agg(
        F.count("*").alias("observations"), F.avg("x").alias("_mean"), (F.var_pop("x") * F.count("*")).alias("_squares"), F.min("x").alias("_least"), F.max("x").alias("_most")
    )
    all_ = broadcast_if_small(materialize(all_.where("_least < _most").drop("_least", "_most"), "groups"), 500_000)
    # Sums of differences from the mean stay small, so that no digits are lost.
    away = F.col("x") - F.col("_mean")
    summed = running_sums(readings.join(all_, groups), groups, block, order, {"_n": F.lit(1), "_sum": away})
    n1, n = F.col("_n") - 1, F.col("observations")
    before = F.col("_sum") - away
    cuts = summed.where("_n > 1").select(
        *groups,
        "observations",
        *order,
        (F.col("_mean") + before / n1).alias("mean_before"),
        (F.col("_mean") - before / (n - n1)).alias("mean_after"),
        (before * before * n / (n1 * (n - n1)) / F.col("_squares")).alias("strength"),
    )
    cuts = materialize(cuts, "cuts")
    greatest = broadcast_if_small(materialize(cuts.groupBy(*groups).agg(F.max("strength").alias("_best")), "best"), 500_000)
    close = cuts.join(greatest, groups).where(F.col("strength") >= F.col("_best") - TIE)
    columns = [c for c in cuts.columns if c not in groups]
    first = F.min_by(F.struct(*columns), F.struct(*order)).alias("_cut")
    return close.groupBy(*groups).agg(first).select(*groups, *[f"_cut.{c}" for c in columns])
