"""Finding passages that texts repeat, with suffix arrays over the places that can match.

A byte is repeated if a string of ``LENGTH`` bytes around it also starts earlier: in a
document with a smaller id, or earlier in the same one. Sorting every suffix of a large
corpus would shuffle many times its size, so only places that can match are compared:

1. Anchors: of the short grams in every stretch of ``LENGTH`` bytes, the one with the
   smallest hash. Equal stretches have equal anchors, and each lies within the anchor's
   surroundings. Tables of anchors, sorted by hash and mapped into memory by workers,
   tell which surroundings came first. All later equal ones are repeats as a whole.
2. Where an anchor has several different surroundings, these are sorted into an enhanced
   suffix array. A stack scan over its common prefixes gives the tree of intervals, and
   those whose occurrences continue differently to the left are the maximal repeats. In
   each, all occurrences but the earliest are repeats.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.language_model import Arrays, compact, mounted_folder, save
from fareline.llm.texts import Texts, chunks, mixed
from fareline.session import job_folder

LENGTH = 100
GRAM = 32
# Bytes of an anchor's surroundings on each side of its gram.
SIDE = LENGTH - GRAM
# Most different surroundings of one anchor that are compared in one task; with more,
# they are cut into slices and every two slices are compared in a task of their own.
SLICE = 10_000
# Text handled at once, and anchors gathered before they are sent: both bound memory.
CHUNK_BYTES = 500_000
GATHERED = 400_000
# Stretches of surroundings that are compared at once, which bounds memory as well.
STRETCHES = 200_000
LAST_ID = 2**63 - 1
BYTE_VALUES = np.random.default_rng(256).integers(1, 2**64, 256, dtype=np.uint64)


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position on, put together from halves."""
    base, total, done = 0x9E3779B97F4A7C15, None, 0
    part, size = BYTE_VALUES[data], 1
    while True:
        if length & size:
            if total is None:
                total = part
            else:
                n = len(data) - done - size + 1
                total = total[:n] * np.uint64(pow(base, size, 2**64)) + part[done : done + n]
            done += size
        if done == length:
            return mixed(total)
        part = part[:-size] * np.uint64(pow(base, size, 2**64)) + part[size:]
        size *= 2


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Position, gram hash, and start and end of the surroundings of every anchor."""
    data, bounds = texts.data, texts.bounds
    if len(data) < LENGTH:
        return (*[np.empty(0, np.int64)] * 1, np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    grams = rolling_hashes(data, GRAM)
    least = _sliding(grams, SIDE + 1, np.minimum)
    # A stretch that runs past the end of its text has no anchor.
    short = np.zeros(len(least) + LENGTH + 1, np.int32)
    ends = bounds[1:]
    np.add.at(short, np.maximum(np.maximum(ends - LENGTH + 1, bounds[:-1]), 0).clip(max=len(short) - 1), 1)
    np.add.at(short, ends.clip(max=len(short) - 1), -1)
    least[np.cumsum(short[: len(least)]) > 0] = 0
    padded = np.concatenate([np.zeros(SIDE, np.uint64), least, np.zeros(SIDE, np.uint64)])
    at = np.flatnonzero(_sliding(padded, SIDE + 1, np.maximum) == grams)
    owner = texts.owner(at)
    return at, grams[at], np.maximum(at - SIDE, bounds[owner]), np.minimum(at + LENGTH, bounds[owner + 1])


def _keys(texts: Texts, grams: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray, bits: int) -> np.ndarray:
    """A key for each anchor with its surroundings, in the same range as its gram."""
    around = mixed(texts.hashes(starts, ends) ^ mixed(grams + (at - starts).astype(np.uint64)))
    if not bits:
        return around
    high = np.uint64(2**64 - 2 ** (64 - bits))
    return (grams & high) | (around >> np.uint64(bits))


def _ids(column: pa.Array) -> np.ndarray:
    return np.asarray(column.cast(pa.int64()).fill_null(LAST_ID))


def first_places(docs: DataFrame, folder: str, bits: int) -> Arrays:
    """Write where the surroundings of each repeated anchor come first.

    Values: ``docs`` and ``offsets`` of the first place, and ``kinds``, the number of
    different surroundings that the anchor has.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["range", "keys", "grams", "docs", "offsets"]
        gathered, size = [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            keys, grams, docs, offsets = (np.concatenate(c) for c in zip(*gathered))
            order = np.argsort(keys)
            keys, grams, docs, offsets = keys[order], grams[order].astype(np.uint32), docs[order], offsets[order].astype(np.int32)
            edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.empty(0, np.uint64)
            cuts = [0, *np.searchsorted(keys, edges), len(keys)]
            rows = [(p, *[c[a:b].tobytes() for c in (keys, grams, docs, offsets)]) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            if rows:
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]], names=names)

        for batch in batches:
            for part, texts in chunks(batch, size=CHUNK_BYTES):
                at, grams, starts, ends = anchors(texts)
                owner = texts.owner(at)
                gathered.append((_keys(texts, grams, starts, ends, at, bits), grams, _ids(part.column(0))[owner], at - texts.bounds[owner]))
                size += len(at)
                if size >= GATHERED:
                    yield from packed()
                    gathered, size = [], 0
        if gathered:
            yield from packed()

    def write(table: pa.Table) -> pa.Table:
        part = table.column("range")[0].as_py()
        kinds = {"keys": np.uint64, "grams": np.uint32, "docs": np.int64, "offsets": np.int32}
        keys, grams, docs, offsets = (np.concatenate([np.frombuffer(b.as_buffer(), t) for b in table.column(n)]) for n, t in kinds.items())
        order = np.lexsort((offsets, docs, keys))
        keys, grams, docs, offsets = keys[order], grams[order], docs[order], offsets[order]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        other = new | np.concatenate([[True], (docs[1:] != docs[:-1]) | (offsets[1:] != offsets[:-1])])
        _, group = np.unique(grams, return_inverse=True)
        places, surroundings = np.bincount(group[other]), np.bincount(group[new])
        keep = np.flatnonzero(new & (places[group] > 1))
        save(f"{folder}/first-{part}", keys[keep], compact(docs[keep]), compact(offsets[keep]), compact(surroundings[group[keep]]))
        return pa.table({"range": pa.array([part], pa.int32()), "size": [len(keep)]})

    packed = docs.select("doc_id", "text").mapInArrow(find, "range int, keys binary, grams binary, docs binary, offsets binary")
    sizes = {r.range: r["size"] for r in packed.groupBy("range").applyInArrow(write, "range int, size long").collect()}
    return Arrays(folder, "first", bits, _offsets(sizes, bits), ("docs", "offsets", "kinds"))


def _offsets(sizes: dict[int, int], bits: int) -> tuple[int, ...]:
    """First position of each range in the order of all keys, and their number."""
    return tuple(map(int, np.concatenate([[0], np.cumsum([sizes.get(p, 0) for p in range(1 << bits)])])))


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, found in the bits of both as numbers."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differing.bit_length() + 7) // 8


def maximal_repeats(suffixes: list[bytes], before: list[int], least: int = LENGTH) -> Iterator[tuple[int, list[int]]]:
    """Length and all occurrences of each maximal repeat of at least ``least`` bytes.

    ``suffixes`` are texts from each place on, ``before`` the byte before each place (-1
    if there is none). The sorted suffixes and the common prefixes of neighbours are
    scanned with a stack of open intervals; an interval closes where the common prefix
    gets shorter, and is a maximal repeat if its occurrences differ in the byte before.
    """
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    stack: list[tuple[int, int]] = []
    for rank in range(1, len(order) + 1):
        shared = 0
        if rank < len(order):
            a, b = suffixes[order[rank - 1]], suffixes[order[rank]]
            shared = _common(a, b)
            shared = shared if shared >= least else 0
        start = rank - 1
        while stack and stack[-1][0] > shared:
            length, start = stack.pop()
            found = order[start:rank]
            left = {before[i] for i in found}
            if len(left) > 1 or -1 in left:
                yield length, found
        if shared and (not stack or stack[-1][0] < shared):
            stack.append((shared, start))


def _compare(table: dict[str, np.ndarray], around: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes before and after the start of its gram each anchor repeats."""
    sizes = np.array([len(a) for a in around])
    left, right = np.zeros(len(around), np.int64), np.zeros(len(around), np.int64)
    counts, lead = np.maximum(sizes - LENGTH + 1, 0), table["lead"]
    if not counts.any():
        return left, right
    first = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(around), np.uint8)
    hashes = rolling_hashes(data, LENGTH)
    # Members hold equal grams at the same distance, so the order of their anchors is theirs.
    by_place = np.lexsort((table["offset"], table["doc"]))
    moved = (np.diff(table["doc"][by_place]) != 0) | (np.diff(table["offset"][by_place]) != 0)
    place = np.empty(len(around), np.int64)
    place[by_place] = np.concatenate([[0], np.cumsum(moved)])

    # Equal stretches lie at the same distance from equal grams, so a few distances at a time
    # are compared on their own.
    step = max(1, STRETCHES // len(around))
    for distance in range(-SIDE, 1, step):
        begin = np.clip(lead + distance, 0, counts)
        number = np.clip(lead + distance + step, 0, counts) - begin
        owner = np.repeat(np.arange(len(around)), number)
        if not len(owner):
            continue
        start = np.arange(len(owner)) + np.repeat(begin - np.cumsum(number) + number, number)
        at = first[owner] + start
        stretch = mixed(hashes[at] + mixed(table["gram"][owner] + (start - lead[owner]).astype(np.uint64)))
        order = np.argsort(stretch)
        stretch = stretch[order]
        cuts = np.flatnonzero(np.concatenate([[True], stretch[1:] != stretch[:-1], [True]]))
        previous = np.where(start > 0, data[np.maximum(at - 1, 0)].astype(np.int64), -1)[order]
        low, high = np.minimum.reduceat(previous, cuts[:-1]), np.maximum.reduceat(previous, cuts[:-1])
        times, diverse = np.diff(cuts), (low < high) | (low < 0)

        # Two occurrences are one interval, as long as their common prefix.
        first_of, twin = (order[cuts[:-1][diverse & (times == 2)] + k] for k in (0, 1))
        swap = place[owner[first_of]] > place[owner[twin]]
        earlier, later = np.where(swap, twin, first_of), np.where(swap, first_of, twin)
        a, b = owner[earlier], owner[later]
        room = np.minimum(sizes[a] - start[earlier], sizes[b] - start[later]) - LENGTH
        length, going = np.full(len(a), LENGTH), np.flatnonzero(room > 0)
        while len(going):
            going = going[data[at[earlier[going]] + length[going]] == data[at[later[going]] + length[going]]]
            length[going] += 1
            going = going[length[going] - LENGTH < room[going]]
        np.maximum.at(left, b, lead[b] - start[later])
        np.maximum.at(right, b, start[later] + length - lead[b])

        repeated, lengths = [], []
        for k in np.flatnonzero(diverse & (times > 2)):
            found = order[cuts[k] : cuts[k + 1]]
            owners = owner[found]
            suffixes = [around[o][s:] for o, s in zip(owners.tolist(), start[found].tolist())]
            places, longest = place[owners].tolist(), {}
            for length, interval in maximal_repeats(suffixes, previous[cuts[k] : cuts[k + 1]].tolist()):
                earliest = min([places[m] for m in interval])
                # Of the intervals that hold an occurrence, the longest comes first.
                for m in interval:
                    if places[m] != earliest:
                        longest.setdefault(m, length)
            repeated.append(found[np.array(list(longest), np.int64)])
            lengths += longest.values()
        if lengths:
            later = np.concatenate(repeated)
            b = owner[later]
            np.maximum.at(left, b, lead[b] - start[later])
            np.maximum.at(right, b, start[later] + np.array(lengths) - lead[b])
    return left, right


def partial_repeats(docs: DataFrame, first: Arrays, folder: str) -> Arrays:
    """Write how far the first places of different surroundings of the same anchor
    repeat earlier ones: values ``left`` and ``right`` of the start of the gram."""
    bits = first.bits
    tasks = max(1, first.offsets[-1] // SLICE)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up = first.opened("docs", "offsets", "kinds")
        for batch in batches:
            for part, texts in chunks(batch, size=CHUNK_BYTES):
                at, grams, starts, ends = anchors(texts)
                keys, owner = _keys(texts, grams, starts, ends, at, bits), texts.owner(at)
                _, docs, offsets, kinds = look_up(keys)
                ids, own = _ids(part.column(0))[owner], at - texts.bounds[owner]
                open_ = np.flatnonzero((kinds > 1) & (docs == ids) & (offsets == own))
                slices = -(-kinds[open_] // SLICE)
                row, n = np.repeat(open_, slices), np.repeat(slices, slices)
                other = np.arange(len(row)) - np.repeat(np.cumsum(slices) - slices, slices)
                mine = (keys[row] % n.astype(np.uint64)).astype(np.int64)
                pair = np.minimum(mine, other) * n + np.maximum(mine, other)
                task = mixed(grams[row] + pair.astype(np.uint64)) % np.uint64(tasks)
                raw = texts.data.tobytes()
                around = [raw[a:b] for a, b in zip(starts[row].tolist(), ends[row].tolist())]
                columns = [task.astype(np.int64), keys[row].view(np.int64), grams[row].view(np.int64), ids[row], own[row], at[row] - starts[row]]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns), pa.array(around, pa.binary())],
                    names=["task", "key", "gram", "doc", "offset", "lead", "around"],
                )

    def compare(table: pa.Table) -> pa.Table:
        columns = {c: np.asarray(table.column(c).combine_chunks()) for c in ("key", "gram", "doc", "offset", "lead")}
        columns["gram"] = columns["gram"].view(np.uint64)
        left, right = _compare(columns, table.column("around").to_pylist())
        some = left + right > 0
        return pa.table({"key": columns["key"][some], "left": left[some], "right": right[some]})

    def write(table: pa.Table) -> pa.Table:
        keys = np.asarray(table.column("key").combine_chunks()).view(np.uint64)
        order = np.argsort(keys)
        part = int(keys[0] >> np.uint64(64 - bits)) if bits else 0
        sides = (compact(np.asarray(table.column(name).combine_chunks())[order]) for name in ("left", "right"))
        save(f"{folder}/partial-{part}", keys[order], *sides)
        return pa.table({"range": pa.array([part], pa.int32()), "size": [len(keys)]})

    found = (
        docs.select("doc_id", "text")
        .mapInArrow(find, "task long, key long, gram long, doc long, offset long, lead long, around binary")
        .groupBy("task").applyInArrow(compare, "key long, left long, right long")
        .groupBy("key").agg(F.max("left").alias("left"), F.max("right").alias("right"))
    )
    by_range = F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0)
    sizes = {r.range: r["size"] for r in found.groupBy(by_range.alias("_range")).applyInArrow(write, "range int, size long").collect()}
    return Arrays(folder, "partial", bits, _offsets(sizes, bits), ("left", "right"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, spans`` and ``kept_sha256`` of every document.

    ``spans`` are the longest runs of repeated bytes of the UTF-8 text, each with
    ``start`` and ``end``; the hash is that of the bytes outside them, joined. A null
    text is empty. A null id counts as the largest. Rows repeated with the same id are one
    document and do not repeat each other.
    """
    spark = docs.sparkSession
    folder = mounted_folder(job_folder(spark, "repeats"))
    os.makedirs(folder)
    # A range holds the anchors of about a quarter of an input partition.
    bits = 2 + (docs.select("text").rdd.getNumPartitions() - 1).bit_length()
    first = first_places(docs, folder, bits)
    partial = partial_repeats(docs, first, folder)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, parts = first.opened("docs", "offsets"), partial.opened("left", "right")
        for batch in batches:
            for part, texts in chunks(batch, size=CHUNK_BYTES):
                at, grams, starts, ends = anchors(texts)
                keys, owner = _keys(texts, grams, starts, ends, at, bits), texts.owner(at)
                found, docs, offsets = places(keys)
                later = (found >= 0) & ((docs != _ids(part.column(0))[owner]) | (offsets != at - texts.bounds[owner]))
                later &= ends - starts >= LENGTH
                _, left, right = parts(keys)
                begin, end = np.where(later, starts, at - left), np.where(later, ends, at + right)
                marks = np.zeros(len(texts.data) + 1, np.int64)
                np.add.at(marks, begin, 1)
                np.add.at(marks, end, -1)
                removed = np.cumsum(marks[:-1]) > 0
                a, b = texts.runs(removed)
                cuts = np.searchsorted(a, texts.bounds)
                spans, hashes = [], []
                for i, (low, high) in enumerate(zip(texts.bounds, texts.bounds[1:])):
                    mine = slice(cuts[i], cuts[i + 1])
                    spans.append([{"start": int(x - low), "end": int(y - low)} for x, y in zip(a[mine], b[mine])])
                    hashes.append(hashlib.sha256(texts.data[low:high][~removed[low:high]].tobytes()).hexdigest())
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(texts.bounds)), pa.array(spans, kind), pa.array(hashes)],
                    names=["doc_id", "n_bytes", "spans", "kept_sha256"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, spans array<struct<start:bigint,end:bigint>>, kept_sha256 string"
    )


def passage_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256``; see ``repeated_spans``."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeated_spans(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256"
    )
