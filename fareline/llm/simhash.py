"""Near-duplicate documents by SimHash fingerprints compared through pivot distances.

Two fingerprints differ in at most three bits exactly if they are equal outside three of
five fixed bit blocks, so fingerprints that share two blocks meet in one group. Every
fingerprint brings a row of Hamming distances to pivot fingerprints, computed once: if two
fingerprints lie within ``b`` bits, none of these distances differs by more than ``b``.
Pairs that pass this test are compared bit by bit. Only links that join groups not joined before
leave a task, so a large group of near copies gives as many links as it has members.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.components import connected_components
from fareline.operators.sizing import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS = 5
SEED = 42
# Fingerprints of one group that a task compares; a larger group is cut into slices and
# every two slices are compared in a task of their own.
SLICE = 8192
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
# Bytes of a text whose words are held at once.
PART_BYTES = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _shingles(text: str, shingle: int) -> Iterator[list[bytes]]:
    """The shingles of a text, part by part."""
    raw, start, words, found = text.encode().lower(), 0, [], False
    while start < len(raw):
        space = SPACE.search(raw, start + PART_BYTES)
        end = space.start() if space else len(raw)
        words += raw[start:end].split()
        start = end
        if len(words) >= shingle:
            found = True
            yield [b" ".join(g) for g in zip(*[words[k:] for k in range(shingle)])]
            words = words[len(words) - shingle + 1 :]
    if words and not found:
        yield [b" ".join(words)]


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if more than half the shingle hashes have it. Case A-Z is ignored; a
    text with fewer words than a shingle is one shingle, one without words gives 0."""
    ones, total = np.zeros(64, np.int64), 0
    for grams in _shingles(text or "", shingle):
        hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in grams], "<u8")
        ones += np.add.reduce(np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"), axis=0, dtype=np.int64)
        total += len(grams)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed 64-bit number)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, bits long")


def _masks(max_bits: int, blocks: int) -> list[int]:
    """Every choice of blocks that two fingerprints within ``max_bits`` may share."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    chosen = [sum(c) for c in combinations(parts, blocks - max_bits)]
    return [m - 2**64 if m >= 2**63 else m for m in chosen]


def _pivot_distances() -> list[Column]:
    """Distances of ``bits`` to all pivots, a byte each, in two numbers."""
    bytes_ = [F.shiftleft(F.bit_count(F.col("bits").bitwiseXOR(F.lit(int(p)))).cast("long"), 8 * (k % 8)) for k, p in enumerate(PIVOTS.view(np.int64))]
    return [reduce(Column.bitwiseOR, bytes_[:8]).alias("low"), reduce(Column.bitwiseOR, bytes_[8:]).alias("high")]


def _near(bits: np.ndarray, table: np.ndarray, a, b, max_bits: int) -> np.ndarray:
    """Which pairs of places ``a, b`` are within ``max_bits``: the largest difference of their
    pivot distances rules out most, the others are compared."""
    open_ = np.abs(table[a] - table[b]).max(axis=1) <= max_bits
    open_[open_] = np.bitwise_count((bits[a] ^ bits[b])[open_]) <= max_bits
    return open_


def _joined(bits: np.ndarray, table: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints of one group within ``max_bits``."""
    n = len(bits)
    order = np.argsort(table[:, 0], kind="stable")
    bits, table = bits[order], table[order]
    ends = np.searchsorted(table[:, 0], table[:, 0] + max_bits, side="right")
    group = np.arange(n)
    for i in range(n - 1):
        open_ = np.flatnonzero(group[i + 1 : ends[i]] != group[i]) + i + 1
        for j in open_[_near(bits, table, open_, i, max_bits)]:
            if group[j] != group[i]:
                yield int(bits[i]), int(bits[j])
                group[group == group[j]] = group[i]


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``bits``) whose connected
    groups are exactly those of all pairs within ``max_bits``."""
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(_masks(max_bits, blocks))]))
    keyed = distinct.select("bits", *_pivot_distances()).select("bits", "low", "high", keys.alias("key"))
    shared = materialize(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    slices = F.ceil(F.col("n") / SLICE)
    own = F.pmod(F.xxhash64("bits"), slices)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), slices - 1), lambda s: F.struct(F.least(own, s).alias("x"), F.greatest(own, s).alias("y")))
    tasks = keyed.join(shared, "key").select("key", F.explode(pairs).alias("slices"), "bits", "low", "high")
    dealt = tasks.select(F.xxhash64("key", "slices").alias("task"), "bits", "low", "high").repartition("task").sortWithinPartitions("task", "bits")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.empty((0, 4), np.int64)

        def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            task, bits = rows[:, 0], rows[:, 1].astype(np.uint64)
            table = np.ascontiguousarray(rows[:, 2:]).view(np.int8)
            cuts = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1], [True]]))
            sizes = np.diff(cuts)
            pairs = cuts[:-1][sizes == 2]
            near = pairs[_near(bits, table, pairs, pairs + 1, max_bits)]
            links = [np.stack([bits[near], bits[near + 1]], axis=1)]
            for a, b in zip(cuts[:-1][sizes > 2], cuts[1:][sizes > 2]):
                if got := list(_joined(bits[a:b], table[a:b], max_bits)):
                    links.append(np.array(got, np.uint64))
            links = np.concatenate(links).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

        for batch in batches:
            rows = np.concatenate([rows, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            if len(rows) and rows[0, 0] != rows[-1, 0]:
                cut = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
                yield from found(rows[:cut])
                rows = rows[cut:]
        if len(rows):
            yield from found(rows)

    return dealt.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) and ``component_id``: the smallest id that
    links of at most ``max_bits`` differing bits reach, the document's own included.

    Null and empty texts have fingerprint 0 and are linked like others. Documents with a
    null id are reported and linked, but never give a component its id unless it has no
    other. Repeated rows are reported as often as they occur.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("least")), "distinct")
    groups = connected_components(near_links(distinct.select("bits"), max_bits))
    root = F.coalesce("root", "bits")
    placed = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").select("bits", root.alias("root"), "least")
    placed = materialize(placed, "placed")
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.select("bits", "root").join(least, "root").select("bits", "component_id")
    text = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return prints.join(named, "bits").select("doc_id", text.alias("fingerprint"), "component_id")
