"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.sizing import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node; ``root`` is the smallest node reachable.

    ``links`` has two columns of node numbers. Large-star and small-star steps (Kiveris
    et al., 2014) take turns until no link changes: each hangs a node's neighbours below
    the smallest of them, so every component ends as one star. A node with very many
    neighbours is aggregated map-side, and each step starts from a written table.
    """
    a, b = links.columns
    links = materialize(links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v"), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        large = materialize(large.distinct(), "links")
        # Now u > v in every link: hang v and u below the smallest neighbour of u.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        links = materialize(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(links.select("v", "v").distinct())
