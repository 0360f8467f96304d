"""Placing rows in shards by a tree of regions, racks and shards with weighted draws.

At every level each child of the current node draws a waiting time from a hash of the
row's key and the child's name; the time is exponential with the child's weight as its
rate, and the shortest wins. A child so wins in proportion to its weight, and changing
one child's weight changes only its own draw: rows move into or out of that subtree and
never between its siblings. Shards added as a region of their own therefore take rows
only into themselves.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators.sizing import materialize

# Rows numbered by one task; the number of parts of a shard grows with its rows.
ROWS_PER_PART = 50_000


@dataclass(frozen=True)
class Shard:
    shard: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, racks: int = 4, shards_per_rack: int = 5) -> list[Shard]:
    """Shards 0, 1, ... filled into racks, and racks into regions, in order."""
    return [
        Shard(s, f"region{s // (racks * shards_per_rack)}", f"rack{s // shards_per_rack}")
        for s in range(shards)
    ]


def grown_tree(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a new region so that no other row moves."""
    new = max(s.shard for s in tree) + 1
    return [*tree, Shard(new, f"region-of-{new}", f"rack-of-{new}", weight)]


def _drawn(key: Column, children: Column) -> Column:
    """Name of the child with the shortest waiting time."""

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11)
        unit = (bits.cast("double") + 0.5) / F.lit(float(1 << 53))
        return F.struct((-F.log(unit) / child["weight"]).alias("wait"), child["name"].alias("name"))

    return F.array_min(F.transform(children, draw))["name"]


def place(key: Column, tree: list[Shard]) -> Column:
    """Shard of each key. A null key is a key like any other."""
    levels: list[dict] = [defaultdict(lambda: defaultdict(float)) for _ in range(3)]
    for s in tree:
        path = ["", s.region, f"{s.region}/{s.rack}", f"{s.region}/{s.rack}/{s.shard}"]
        for level, parent, child in zip(levels, path, path[1:]):
            level[parent][child] += s.weight
    node = F.lit("")
    for level in levels:
        children = F.create_map(
            *[
                x
                for parent, weights in level.items()
                for x in (
                    F.lit(parent),
                    F.array(
                        *[F.struct(F.lit(n).alias("name"), F.lit(w).alias("weight")) for n, w in weights.items()]
                    ),
                )
            ]
        )
        node = _drawn(key, F.element_at(children, node))
    return F.element_at(F.split(node, "/"), -1).cast("int")


def number_within(rows: DataFrame, group: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, in no single task.

    Groups are cut into parts by a hash of ``order``; equal rows are counted before they
    are shuffled and take consecutive numbers. Which order the numbers follow is not
    defined, but it is the same in every run.
    """
    parts = max(1, rows.count() // ROWS_PER_PART)
    copies = (
        rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
        .groupBy("_part", *rows.columns)
        .agg(F.count("*").alias("_copies"))
    )
    sizes = copies.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.sum("_copies").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1))
    firsts = sizes.select("_group", "_of", F.coalesce(before, F.lit(0)).alias("_first"))
    upto = F.sum("_copies").over(
        Window.partitionBy(group, "_part").orderBy(*order, *[c for c in rows.columns if c not in order]).rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = copies.withColumn("_upto", upto).join(
        firsts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_of"))
    )
    last = F.col("_first") + F.col("_upto")
    return placed.select(*rows.columns, F.explode(F.sequence(last - F.col("_copies"), last - 1)).alias(slot))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, and its shard if one more is added.

    Columns: ``doc_id, size`` (UTF-8 bytes of the text plus 16), ``text_crc32, law``
    (always ``key``: the document's id and the shards decide), ``shard, slot``
    (gapless from 0 in each shard) and ``grown_shard``. A null text counts as empty,
    documents with a null id share one shard, and repeated rows get a slot each.
    """
    tree = even_tree(shards)
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        F.col("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        place(F.col("doc_id"), tree).alias("shard"),
        place(F.col("doc_id"), grown_tree(tree)).alias("grown_shard"),
    )
    numbered = number_within(materialize(placed, "placed"), "shard", ["doc_id", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
