"""Running maximum and sums along a sequence without a window over a whole group.

``running_max_before`` gives every row the greatest value among rows of its group with
a smaller order key. A window partitioned by the group alone would put a large group
(one topic partition can hold a third of a topic) in one task, so rows are cut into
blocks of the order key: per ``(group, block)`` the block maximum is a partial
aggregate, the maximum of earlier blocks comes from a window over that small table,
and the running maximum inside each block is a window over the block only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(
    df: DataFrame,
    group: str,
    order: str,
    value: str,
    out: str,
    block_size: int = 1_000_000,
) -> DataFrame:
    """``df`` plus ``out``: max of ``value`` over rows of the same ``group`` whose
    ``order`` is smaller (null for the first row). ``order`` must be an integer key;
    rows equal in ``group`` and ``order`` are landed copies and are returned once,
    found in the same window pass rather than by a separate shuffle."""
    if block_size <= 0:
        raise ValueError("block_size must be positive")
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block_size)).cast("long"))
    block_max = blocked.groupBy(group, "_block").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select(group, "_block", F.max("_bmax").over(earlier).alias("_carry"))
    inside = Window.partitionBy(group, "_block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ordered = Window.partitionBy(group, "_block").orderBy(order)
    copy = F.coalesce(F.lag(order).over(ordered) == F.col(order), F.lit(False))
    return (
        blocked.withColumn("_inner", F.max(value).over(inside))
        .withColumn("_copy", copy)
        .where(~F.col("_copy"))
        .drop("_copy")
        .join(carry, [group, "_block"])
        .withColumn(
            out,
            F.when(F.col("_carry").isNull(), F.col("_inner"))
            .when(F.col("_inner").isNull(), F.col("_carry"))
            .otherwise(F.greatest("_inner", "_carry")),
        )
        .drop("_block", "_inner", "_carry")
    )


def running_sums(df: DataFrame, groups: list[str], block: Column, order: list[str], sums: dict[str, Column]) -> DataFrame:
    """``df`` plus, for each name in ``sums``, the sum of its column over the rows of the same
    ``groups`` up to and including each row, in the order of ``order``.

    ``block`` cuts a group into stretches of that order (it never falls along it), each of which
    a task of its own adds up; ``order`` has no ties.
    """
    blocked = df.select("*", block.alias("_block"), *[c.alias(f"_{name}") for name, c in sums.items()])
    totals = blocked.groupBy(*groups, "_block").agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in sums])
    earlier = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*groups, "_block", *[F.sum(f"_{name}").over(earlier).alias(f"_before_{name}") for name in sums])
    inside = Window.partitionBy(*groups, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = blocked.select("*", *[F.sum(f"_{name}").over(inside).alias(name) for name in sums])
    joined = summed.join(carry, [*groups, "_block"])
    zero = F.lit(0)
    return joined.select(*df.columns, *[(F.col(name) + F.coalesce(f"_before_{name}", zero)).alias(name) for name in sums])
