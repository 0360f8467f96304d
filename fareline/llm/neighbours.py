"""Approximate nearest neighbours by inner product: NN-descent and greedy graph search.

Every distinct vector is a node of a graph that keeps its best known neighbours. The
graph starts from groups of vectors that lie near the same pivots, a bounded sample of
the vectors, and improves in rounds: a node's neighbours, and
those that count it as theirs, are joined at the node and compared with each other, as a
neighbour's neighbour is likely a neighbour. Queries walk the graph from where they lie,
expanding the best nodes seen so far. Both use vectors packed in a byte per dimension;
the nearest found are ranked by exact products of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators.sizing import materialize

DEGREE = 32
# One pivot for so many vectors, up to a bound; each vector joins its nearest pivots.
PER_PIVOT = 100
MOST_PIVOTS = 4096
JOINED = 12
# About the most members of a group that is compared at once.
GROUP = PER_PIVOT * JOINED
ROUNDS = 2
# Scores that a task holds at once.
BLOCK = 4_000_000
# Nodes a query keeps, expands in each step, and steps.
KEPT = 128
EXPANDED = 24
STEPS = 5


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of the vectors that take part: those with the most
    frequent length, only finite components, and not all of them zero."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = finite & F.exists(value, lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(good, F.lit(False)))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (length.n if length else 0)).select(
        "vec_id", value.cast("array<double>").alias("vector")
    )


def _arrays(column: pa.Array, dtype) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    return np.asarray(column.flatten(), dtype).reshape(len(column), -1)


def _pack(vectors: np.ndarray) -> list[bytes]:
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(vectors / scale).astype(np.int8)
    return [s.tobytes() + c.tobytes() for s, c in zip(scale, codes)]


def _unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes as floats, and the scale of each vector."""
    raw = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(len(packed), -1)
    return raw[:, 8:].view(np.int8).astype(np.float32), raw[:, :8].copy().view(np.float64)[:, 0]


def pack_nodes(nodes: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``node, packed`` and ``near``: the pivots at the smallest angles to the vector."""
    pivots = pivots / np.abs(pivots).max(axis=1, keepdims=True)
    pivots = (pivots / np.linalg.norm(pivots, axis=1, keepdims=True)).astype(np.float32)
    joined = min(JOINED, len(pivots))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                vectors = _arrays(part.column(1), np.float64)
                scores = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32) @ pivots.T
                near = np.argpartition(-scores, joined - 1, axis=1)[:, :joined]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(_pack(vectors), pa.binary()), pa.array(list(near), pa.list_(pa.int64()))],
                    names=["node", "packed", "near"],
                )

    return nodes.select("node", "vector").mapInArrow(pack, "node long, packed binary, near array<long>")


def _compared(groups: DataFrame, best: int) -> DataFrame:
    """Compare all members of each group with each other.

    ``groups`` has ``members``, a short array of ``node, packed, worst``. Returns
    ``node, other, score``: for each member up to ``best`` others that score over its
    ``worst``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column(0).value_lengths(), np.int64)
            step = max(1, BLOCK // int(lengths.max(initial=1)) ** 2)
            for start in range(0, len(batch), step):
                members, sizes = batch.column(0).slice(start, step).flatten(), lengths[start : start + step]
                node, worst = (np.asarray(members.field(k)) for k in (0, 2))
                codes, scale = _unpack(members.field(1))
                # Groups are padded to the longest; padding scores below everything.
                row, most = np.repeat(np.arange(len(sizes)), sizes), int(sizes.max())
                place = np.arange(len(node)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                block = np.zeros((len(sizes), most, codes.shape[1]), np.float32)
                ids, scales = np.full((len(sizes), most), -1, np.int64), np.zeros((len(sizes), most))
                floors = np.full((len(sizes), most), np.inf)
                block[row, place], ids[row, place], scales[row, place], floors[row, place] = codes, node, scale, worst
                scores = (block @ block.transpose(0, 2, 1)) * scales[:, :, None] * scales[:, None, :]
                scores[(ids[:, None, :] < 0) | (ids[:, None, :] == ids[:, :, None])] = -np.inf
                take = min(best, most)
                top = np.argpartition(-scores, take - 1, axis=2)[:, :, :take]
                found = np.take_along_axis(scores, top, 2)
                g, i, k = np.nonzero(found > floors[:, :, None])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[g, i]), pa.array(ids[g, top[g, i, k]]), pa.array(found[g, i, k])], names=["node", "other", "score"]
                )

    return groups.select("members").mapInArrow(compare, "node long, other long, score double")


def _best(links: DataFrame, by: str, order: list[Column], keep: int, rank: str = "_rank") -> DataFrame:
    return links.withColumn(rank, F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col(rank) <= keep)


def _both_ways(graph: DataFrame, degree: int, turn: int) -> DataFrame:
    """``node, other``: each node's neighbours and up to ``degree`` nodes, drawn anew in
    each turn, that have it as theirs."""
    back = graph.select(F.col("other").alias("node"), F.col("node").alias("other"))
    drawn = _best(back, "node", [F.xxhash64("other", F.lit(turn)), F.col("other")], degree).drop("_rank")
    return graph.select("node", "other").union(drawn).distinct()


def build_graph(nodes: DataFrame, degree: int = DEGREE, rounds: int = ROUNDS) -> DataFrame:
    """``node, other, score``: each node's best neighbours after ``rounds`` rounds.

    ``nodes`` has ``node, packed, near``. The groups around pivots are cut to about
    ``GROUP`` members; later groups have at most twice ``degree``.
    """
    lowest = F.lit(float("-inf"))
    dealt = nodes.select("node", "packed", F.explode("near").alias("pivot"))
    parts = dealt.groupBy("pivot").agg(F.round(F.count("*") / GROUP / 1.5).alias("parts"))
    parts = parts.select("pivot", F.greatest("parts", F.lit(1)).cast("long").alias("parts"))
    groups = (
        dealt.join(parts, "pivot")
        .groupBy("pivot", F.pmod(F.xxhash64("node", "pivot"), F.col("parts")).alias("part"))
        .agg(F.collect_list(F.struct("node", "packed", lowest.alias("worst"))).alias("members"))
    )
    ranked = [F.desc("score"), F.col("other")]

    def improved(links: DataFrame) -> DataFrame:
        once = links.groupBy("node", "other").agg(F.max("score").alias("score"))
        return materialize(_best(once, "node", ranked, degree).drop("_rank"), "graph")

    graph = improved(_compared(groups, degree // 2))
    for turn in range(rounds):
        meet = _both_ways(graph, degree, turn).toDF("at", "member")
        full = F.when(F.count("*") >= degree, F.min("score")).otherwise(lowest)
        worst = graph.groupBy("node").agg(full.alias("worst"))
        known = nodes.select("node", "packed").join(worst, "node", "left")
        member = F.struct(F.col("node"), F.col("packed"), F.coalesce("worst", lowest).alias("worst"))
        groups = meet.join(known, meet.member == known.node).groupBy("at").agg(F.collect_list(member).alias("members"))
        graph = improved(graph.union(_compared(groups, 8)))
    return graph


def search_graph(graph: DataFrame, nodes: DataFrame, starts: DataFrame, keep: int = KEPT) -> DataFrame:
    """``query, node``: the best nodes met by each query's walk, itself included.

    ``starts`` has ``query``, a node whose vector is the query and where its walk begins.
    """
    packed = nodes.select("node", "packed")
    around = _both_ways(graph, DEGREE, ROUNDS).join(packed.withColumnRenamed("node", "other"), "other").groupBy("node").agg(
        F.collect_list(F.struct("other", "packed")).alias("others")
    )
    around = materialize(around, "around")
    asked = materialize(starts.join(packed, starts.query == packed.node).select("query", F.col("packed").alias("asked")), "asked")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                query, vector, lists, floor = (batch.column(k).slice(start, 2000) for k in range(4))
                others = lists.flatten()
                if not len(others):
                    continue
                row = np.repeat(np.arange(len(query)), np.asarray(lists.value_lengths(), np.int64))
                (a, a_scale), (b, b_scale) = _unpack(vector), _unpack(others.field(1))
                scores = np.einsum("ij,ij->i", a[row], b) * a_scale[row] * b_scale
                good = np.flatnonzero(scores > np.asarray(floor)[row])
                yield pa.RecordBatch.from_arrays(
                    [query.take(pa.array(row[good])), others.field(0).take(pa.array(good)), pa.array(scores[good])], names=["query", "node", "score"]
                )

    best = [F.desc("score"), F.col("node")]
    seen = asked.select("query", F.col("query").alias("node"), F.lit(float("inf")).alias("score"), F.lit(False).alias("open"))
    front = seen.select("query", "node", F.lit(float("-inf")).alias("floor"))
    for _ in range(STEPS):
        near = front.join(asked, "query").join(around, "node").select("query", "asked", "others", "floor")
        met = near.mapInArrow(score, "query long, node long, score double").withColumn("open", F.lit(True))
        once = seen.union(met).groupBy("query", "node").agg(F.max("score").alias("score"), F.min("open").alias("open"))
        ranked = _best(once, "query", best, keep).drop("_rank")
        turn = F.row_number().over(Window.partitionBy("query", "open").orderBy(*best))
        chosen = F.col("open") & (turn <= EXPANDED)
        # A node below the worst of a full list can't enter it.
        everything = Window.partitionBy("query")
        floor = F.when(F.count("*").over(everything) >= keep, F.min("score").over(everything)).otherwise(float("-inf"))
        ranked = materialize(ranked.withColumns({"chosen": chosen, "floor": floor}), "walk")
        seen = ranked.select("query", "node", "score", (F.col("open") & ~F.col("chosen")).alias("open"))
        front = ranked.where("chosen").select("query", "node", "floor")
    return seen.select("query", "node")


def nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors found for each row that ``queries`` selects.

    ``vectors`` has ``vec_id, embedding``. Returns ``query_id, rank`` (from 1),
    ``vec_id, score`` (inner product in double precision), ties to the smaller id.
    Equal vectors are one node of the graph, of which a result can need only the
    ``k + 1`` smallest ids. Null and zero vectors, and those with null or non-finite
    components or an unusual length, take no part.
    """
    rows = materialize(usable(vectors), "vectors")
    nodes = materialize(rows.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "nodes")
    number = min(max(nodes.count() // PER_PIVOT, JOINED), MOST_PIVOTS)
    pivots = nodes.orderBy(F.xxhash64("node")).limit(number).select("vector").collect()
    pivots = np.array([p.vector for p in pivots]) if pivots else np.ones((1, 1))
    packed = materialize(pack_nodes(nodes, pivots), "packed")
    graph = build_graph(packed)
    asked = materialize(rows.where(queries).join(nodes, "vector").select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")), "queries")
    found = search_graph(graph, packed, asked.select("query").distinct())

    vector = nodes.select("node", "vector")
    pairs = found.join(vector, "node").join(vector.toDF("query", "asked"), "query")
    product = F.aggregate(F.zip_with("vector", "asked", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    scored = pairs.select("query", "node", product.alias("score"))
    scored = _best(scored, "query", [F.desc("score"), F.col("node")], k + 1).drop("_rank")
    copied = rows.join(nodes.where("copies > 1"), "vector").select("node", "vec_id")
    single = nodes.where("copies = 1").select("node", F.col("node").alias("vec_id"))
    members = _best(copied, "node", [F.col("vec_id")], k + 1).select("node", "vec_id").union(single)
    order = [F.desc("score"), F.col("vec_id")]
    each = _best(scored.join(members, "node").select("query", "vec_id", "score"), "query", order, k + 1).drop("_rank")
    entry = F.struct((-F.col("score")).alias("below"), F.col("vec_id"), F.col("score"))
    lists = each.groupBy("query").agg(F.array_sort(F.collect_list(entry)).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    ranked = asked.join(lists, "query").select("query_id", F.posexplode(others).alias("at", "hit"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")
