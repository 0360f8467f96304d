"""Scoring texts with an interpolated modified Kneser-Ney model of any order from 2.

Grams of one word, two words and so on up to the order are counted in Spark: tasks send
their distinct keys, sorted and packed by hash range, and one task per range merges them
and writes a sorted array of keys. A gram's key holds the positions, in the arrays of the
next shorter grams, of all its words but the last and of all but the first. The longest
grams are weighed by their counts, shorter ones by how many different words come before
them; these numbers are handed down from each length to the next. The arrays lie in the shared checkpoint folder, which must be a
mounted path; workers map them into memory and look keys up by binary search, so a
worker holds only the pages that it touches.
"""

from __future__ import annotations

import json
import mmap
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.texts import LOWER, Texts, chunks, mixed
from fareline.session import job_folder

# Two tokens that no word's hash stands for: the start of a text (only a context) and
# its end (scored like a word).
START, END = np.uint64(1), np.uint64(2)
# Words in the longest grams: each word is scored by the two before it.
ORDER = 3
# Keys that a task gathers before it merges and sends them.
GATHERED = 4_000_000
# Grams of one range at most, repeated ones too: bounds the memory of the task that merges it.
RANGE_GRAMS = 2_000_000
PACKED = "range int, keys binary, counts binary"
PASSED_DOWN = f"{PACKED}, facts array<long>"
# What is kept of a gram as the beginning of longer ones: their weights in all, and how
# many of them weigh 1, 2 and more.
FOLLOWS = ("total", "ones", "twos", "more")
# These and how many different longer grams it ends.
WEIGHTS = ("ends", *FOLLOWS)
FOLDS = 10


def fold(doc_id: Column) -> Column:
    """Fold 0 to 9 of a document; fold 0 is held out of training. Null ids count as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within it, what a query has shuffled is deleted as soon as the query ends, instead of
    whenever the driver collects its garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def mounted_folder(path: str) -> str:
    """The folder as a path that Python can open."""
    parts = urlparse(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"workers map model files into memory, so {path} must be a mounted folder")
    return parts.path


def save(path: str, *arrays: np.ndarray) -> None:
    """Write arrays to one file so that others see all of it or nothing, also if a task runs
    twice. A first line names their types and lengths."""
    part = f"{path}.{uuid.uuid4().hex}"
    head = json.dumps([(a.dtype.str, len(a)) for a in arrays]).encode()
    with open(part, "wb") as f:
        f.write(head + b" " * (-(len(head) + 1) % 8) + b"\n")
        for array in arrays:
            f.write(np.ascontiguousarray(array).data)
            f.write(bytes(-array.nbytes % 8))
    os.replace(part, path)


def opened(path: str) -> list[np.ndarray]:
    """The saved arrays, mapped into memory at once. The file is closed again: a large model
    has more files than a process may hold open."""
    with open(path, "rb") as f:
        head = f.readline()
        held = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False)
    arrays, at = [], len(head)
    for kind, size in json.loads(head):
        arrays.append(np.ndarray(size, kind, held, at))
        at += -(-arrays[-1].nbytes // 8) * 8
    return arrays


def compact(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], *[np.add.reduceat(v[order], first) if len(keys) else v for v in values]


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, A-Z lower-cased, each text closed by its end;
    and each text's first position, with the total last."""
    low = Texts(LOWER[texts.data], texts.bounds)
    starts, ends = low.words()
    upto = np.searchsorted(starts, low.bounds[1:])
    first = np.concatenate([[0], upto + np.arange(1, len(texts) + 1)])
    return np.insert(low.hashes(starts, ends), upto, END), first


def contexts(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each token the value of the one before it. The last of ``values`` belongs to
    the start of a text, which comes before first tokens and before itself."""
    before = np.empty_like(values)
    before[1:] = values[:-1]
    before[first] = values[-1]
    return before


def longer(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Keys of the grams one word longer than those at positions ``ids``, which end at
    each token and, last, at the start of a text. A position of -1 (unknown) gives a key
    that no known gram has."""
    ids = ids.astype(np.uint64)
    return mixed((contexts(ids, first) << np.uint64(32)) | ids)


class Numbers:
    """Numbers below 15 in half a byte each; the few greater ones are in a table of their own."""

    def __init__(self, held: str | list[np.ndarray]):
        self.small, self.places, self.great = opened(held) if isinstance(held, str) else held

    @classmethod
    def columns(cls, path: str) -> list[Numbers]:
        """All columns saved in one file."""
        held = opened(path)
        return [cls(held[k : k + 3]) for k in range(0, len(held), 3)]

    @staticmethod
    def save(path: str, *columns: np.ndarray) -> None:
        arrays = []
        for numbers in columns:
            places = np.flatnonzero(numbers >= 15)
            halves = np.zeros((len(numbers) + 1) // 2 * 2, np.uint8)
            halves[: len(numbers)] = np.minimum(numbers, 15)
            arrays += [halves[::2] | halves[1::2] << 4, places.astype(np.uint32), compact(numbers[places])]
        save(path, *arrays)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        found = (self.small[at >> 1].astype(np.int64) >> ((at & 1) << 2)) & 15
        great = np.flatnonzero(found == 15)
        if len(great):
            found[great] = self.great[np.searchsorted(self.places, at[great])]
        return found


class Keys:
    """Sorted keys that share their first ``bits`` bits, in about six bytes each.

    The next bits of a key choose a bucket of few keys. They follow from where the bucket
    starts, so only the rest of each key, at most 48 bits, is stored.
    """

    def __init__(self, path: str, part: int, bits: int):
        self.starts, self.low, self.high = opened(f"{path}-keys-{part}")
        self.part, self.bits = part, bits
        self.spread = (len(self.starts) - 1).bit_length() - 1
        self.rest = 64 - bits - self.spread
        self.steps = int(np.diff(self.starts.astype(np.int64)).max(initial=0)).bit_length()

    @staticmethod
    def save(path: str, part: int, bits: int, keys: np.ndarray) -> None:
        spread = max(1, 16 - bits, len(keys).bit_length() - 4)
        buckets = (keys << np.uint64(bits)) >> np.uint64(64 - spread)
        starts = np.searchsorted(buckets, np.arange((1 << spread) + 1, dtype=np.uint64))
        high = (keys & np.uint64((1 << 64 - bits - spread) - 1)) >> np.uint64(32)
        save(f"{path}-keys-{part}", starts.astype(np.uint32), keys.astype(np.uint32), high.astype(np.uint16))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key stands if it is there, and whether it is."""
        bucket = ((keys << np.uint64(self.bits)) >> np.uint64(64 - self.spread)).astype(np.int64)
        at, end = self.starts[bucket].astype(np.int64), self.starts[bucket + 1].astype(np.int64)
        rest, last = keys & np.uint64((1 << self.rest) - 1), len(self.low) - 1
        stored = lambda k: (self.high[k].astype(np.uint64) << np.uint64(32)) | self.low[k]
        limit = end.copy()
        for _ in range(self.steps):
            middle = (at + limit) >> 1
            less = (at < limit) & (stored(np.minimum(middle, last)) < rest)
            at, limit = np.where(less, middle + 1, at), np.where(less, limit, np.minimum(middle, limit))
        found = np.minimum(at, last)
        return found, (at < end) & (stored(found) == rest)

    def all(self) -> np.ndarray:
        buckets = np.repeat(np.arange(1 << self.spread, dtype=np.uint64), np.diff(self.starts))
        keys = (buckets << np.uint64(self.rest)) | (self.high[:].astype(np.uint64) << np.uint64(32)) | self.low
        return keys | np.uint64(self.part << (64 - self.bits) if self.bits else 0)


class SortedKeys:
    """Sorted keys as they are."""

    def __init__(self, keys: np.ndarray):
        self.held = keys

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key stands if it is there, and whether it is."""
        at = np.minimum(np.searchsorted(self.held, keys), len(self.held) - 1)
        return at, self.held[at] == keys


@dataclass(frozen=True)
class Arrays:
    """Sorted keys with columns of values, in a file for each range of their top bits."""

    folder: str
    name: str
    bits: int
    offsets: tuple[int, ...]
    columns: tuple[str, ...] = ()

    def held(self, part: int, names: tuple[str, ...]) -> list:
        """The keys of a range and the columns of these names."""
        keys, *values = opened(f"{self.folder}/{self.name}-{part}")
        return [SortedKeys(keys), *[values[self.columns.index(n)] for n in names]]

    def opened(self, *names: str) -> Callable[[np.ndarray], list[np.ndarray]]:
        """A look-up of keys: the position of each (-1 if missing) and its values (0)."""
        parts = [p for p, (a, b) in enumerate(zip(self.offsets, self.offsets[1:])) if a < b]
        files = {p: self.held(p, names) for p in parts}
        limits = np.array(parts, np.uint64) << np.uint64(64 - self.bits) if self.bits else np.zeros(len(parts), np.uint64)

        def look_up(keys: np.ndarray) -> list[np.ndarray]:
            order = np.argsort(keys)
            keys = keys[order]
            out = [np.full(len(keys), -1, np.int64), *[np.zeros(len(keys), np.int64) for _ in names]]
            cuts = [*np.searchsorted(keys, limits), len(keys)]
            for p, a, b in zip(parts, cuts, cuts[1:]):
                if a == b:
                    continue
                held, *columns = files[p]
                at, hit = held.find(keys[a:b])
                to, at = order[a:b][hit], at[hit]
                out[0][to] = at + self.offsets[p]
                for values, column in zip(out[1:], columns):
                    values[to] = column[at]
            return out

        return look_up


class PackedArrays(Arrays):
    """The same with keys and small numbers packed. Keys, ``counts`` and ``WEIGHTS`` are found
    one after the other, so each has a file for every range."""

    def held(self, part: int, names: tuple[str, ...]) -> list:
        values = {}
        for file, columns in (("counts", ("counts",)), ("weights", WEIGHTS)):
            if set(columns) & set(names):
                values |= zip(columns, Numbers.columns(f"{self.folder}/{self.name}-{file}-{part}"))
        return [self.keys(part), *[values[n] for n in names]]

    def keys(self, part: int) -> Keys:
        return Keys(f"{self.folder}/{self.name}", part, self.bits)


def squeezed(values: np.ndarray) -> bytes:
    """The numbers compressed, with equal bytes of all of them side by side."""
    flat = compact(values.reshape(-1))
    planes = np.ascontiguousarray(flat.view(np.uint8).reshape(-1, flat.itemsize).T)
    return np.array([flat.size, flat.itemsize], np.int64).tobytes() + pa.compress(planes, "zstd", asbytes=True)


def restored(blob: pa.Scalar) -> np.ndarray:
    """The numbers of ``squeezed``, as 64-bit ones."""
    raw = blob.as_buffer()
    size, width = map(int, np.frombuffer(raw[:16], np.int64))
    planes = np.frombuffer(pa.decompress(raw[16:], size * width, "zstd"), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(f"u{width}").reshape(-1).astype(np.uint64)


def steps(ordered: np.ndarray) -> np.ndarray:
    """What each number adds to the one before it; ``np.cumsum`` undoes this."""
    return np.diff(ordered, prepend=np.uint64(0))


def _packed(keys: np.ndarray, counts: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """Sorted keys with counts, a row for each range. In a row they are in the order of
    the values that were mixed, whose steps take about half the room."""
    cuts = [0, *np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)), len(keys)] if bits else [0, len(keys)]
    rows = []
    for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            plain = unmixed(keys[a:b])
            order = np.argsort(plain)
            rows.append((p, squeezed(steps(plain[order])), squeezed(counts[a:b][order])))
    if rows:
        ranges, blobs, numbers = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(ranges, pa.int32()), pa.array(blobs, pa.binary()), pa.array(numbers, pa.binary())], names=["range", "keys", "counts"])


def _counted(docs: DataFrame, keys_of: Callable[[], Callable[[Texts], np.ndarray]], bits: int) -> DataFrame:
    """Counts of the keys that ``keys_of()`` finds in texts, packed by range."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, found, size = keys_of(), [], 0
        for batch in batches:
            for _, texts in chunks(batch):
                found.append(find(texts))
                size += len(found[-1])
                if size >= GATHERED:
                    yield from _packed(*np.unique(np.concatenate(found), return_counts=True), bits)
                    found, size = [], 0
        if found:
            yield from _packed(*np.unique(np.concatenate(found), return_counts=True), bits)

    return docs.select("text").mapInArrow(count, PACKED)


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([mixed(np.cumsum(restored(k))) for k in table.column("keys")])
    counts = np.concatenate([restored(k) for k in table.column("counts")])
    return summed(keys, counts.astype(np.int64))


def discounts(ones: int, twos: int, threes: int, fours: int) -> tuple[float, float, float, float]:
    """What modified Kneser-Ney takes from counts of 0, 1, 2, and 3 or more.

    A discount that a small corpus doesn't give, because no gram has one of the counts it is
    made of, is replaced by the usual one.
    """
    found, usual = [0.0], (0.7, 1.0, 1.3)
    y = ones / (ones + 2 * twos) if ones else 0.0
    for k, (count, above) in enumerate([(ones, twos), (twos, threes), (threes, fours)], 1):
        known = k - (k + 1) * y * above / count if ones and twos and count and above else usual[k - 1]
        found.append(min(max(known, 0.1), k - 0.05))
    return tuple(found)


def _gram_finder(levels: list[Arrays]) -> Callable[[Texts], np.ndarray]:
    """Finds the keys of grams one word longer than those of the last level, at each
    token and, last, at the start of a text."""
    words, *others = [level.opened() for level in levels]

    def find(texts: Texts) -> np.ndarray:
        found, first = tokens(texts)
        distinct, inverse = np.unique(np.append(found, START), return_inverse=True)
        ids = words(distinct)[0][inverse]
        for look_up in others:
            ids = look_up(longer(ids, first))[0]
        return longer(ids, first)

    return find


def _facts(size: int, part: int, weights: np.ndarray) -> tuple:
    """A row on the grams of one range: their length, range and number, how many weigh 1,
    2, 3 and 4, how many weigh 3 or more, and all weights."""
    of = [int((weights == k).sum()) for k in (1, 2, 3, 4)]
    return -1, b"", b"", [size, part, len(weights), *of, int((weights > 2).sum()), int(weights.sum())]


def _handed_down(keys: np.ndarray, weights: np.ndarray, below: Arrays) -> Iterator[tuple]:
    """Rows for the ranges of the next shorter grams: for each gram how many of these it
    ends, and its ``FOLLOWS`` among them."""
    real = weights > 0  # grams of nothing but starts are only contexts
    gram, weights = unmixed(keys[real]), weights[real]
    before, after = gram >> np.uint64(32), gram & np.uint64(2**32 - 1)
    none = np.zeros(len(gram), np.uint8)
    kinds = [np.concatenate([none, np.minimum(weights, 3) == k]) for k in (1, 2, 3)]
    ids, *columns = summed(np.concatenate([after, before]), np.concatenate([none + 1, none]), np.concatenate([none, weights]), *kinds)
    cuts = [0, *np.searchsorted(ids, np.array(below.offsets[1:-1], np.uint64)), len(ids)]
    for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            yield p, squeezed(steps(ids[a:b])), squeezed(np.stack([c[a:b] for c in columns])), None


def _table(rows: list[tuple]) -> pa.Table:
    ranges, keys, counts, facts = zip(*rows)
    return pa.table({"range": pa.array(ranges, pa.int32()), "keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary()), "facts": pa.array(facts, pa.list_(pa.int64()))})


@dataclass(frozen=True)
class LanguageModel:
    """``levels`` and ``discounts`` are those of grams of one word, two words and so on."""

    levels: tuple[Arrays, ...]
    discounts: tuple[tuple[float, ...], ...]
    tokens: int
    distinct: int
    contexts: int
    lower_mass: float

    def scorer(self) -> Callable[[Texts], dict[str, np.ndarray]]:
        """Opens the model's files and returns a function that scores texts."""
        shortest, *inner, longest = self.levels
        words = shortest.opened("counts", *WEIGHTS)
        others = [*[level.opened(*WEIGHTS) for level in inner], longest.opened("counts")]
        of_words, *of_others = map(np.array, self.discounts)

        def score(texts: Texts) -> dict[str, np.ndarray]:
            found, first = tokens(texts)
            distinct, inverse = np.unique(np.append(found, START), return_inverse=True)
            ids, counts, ends, *follows = [values[inverse] for values in words(distinct)]
            chance = (ends - of_words[np.minimum(ends, 3)]) / max(self.contexts, 1) + self.lower_mass / (self.distinct + 1)
            for look_up, taken in zip(others, of_others):
                total, *kinds = [contexts(values, first) for values in follows]
                spared = np.where(total > 0, sum(d * k for d, k in zip(taken[1:], kinds)) / np.maximum(total, 1), 1.0)
                ids, weights, *follows = look_up(longer(ids, first))
                chance = (weights - taken[np.minimum(weights, 3)]) / np.maximum(total, 1) + spared * chance
            counts = counts[:-1]
            base = np.log10((counts + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))
            add = lambda values: np.add.reduceat(values, first[:-1])
            return {
                "n_tokens": np.diff(first), "n_known": add((counts > 0).astype(np.int64)),
                "base_score": add(base), "score": add(np.log10(chance[:-1])),
            }

        return score


def train(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Count all ``text`` of ``docs`` (null: empty) and write the model's arrays."""
    if order < 2:
        raise ValueError("the order must be at least 2")
    # Grams of each length are shuffled once and then only read from the arrays.
    with shuffles_freed(docs.sparkSession):
        return _train(docs, order)


def _train(docs: DataFrame, order: int) -> LanguageModel:
    folder = mounted_folder(job_folder(docs.sparkSession, "language-model"))
    os.makedirs(folder)
    parts = docs.select("text").rdd.getNumPartitions()
    bits = max(0, (parts - 1).bit_length())

    def words_of() -> Callable[[Texts], np.ndarray]:
        def find(texts: Texts) -> np.ndarray:
            found, first = tokens(texts)
            return np.concatenate([found, np.full(len(texts), START)])

        return find

    def write_words(table: pa.Table) -> pa.Table:
        part = table.column("range")[0].as_py()
        keys, counts = _merged(table)
        Keys.save(f"{folder}/1", part, bits, keys)
        Numbers.save(f"{folder}/1-counts-{part}", counts)
        return pa.table({"range": pa.array([part], pa.int32()), "keys": [len(keys)], "total": [int(counts.sum())], "starts": [int(counts[keys == START].sum())]})

    sizes = _counted(docs, words_of, bits).groupBy("range").applyInArrow(write_words, "range int, keys long, total long, starts long").collect()
    levels = [PackedArrays(folder, "1", bits, _offsets(sizes, bits))]
    n_tokens = sum(r.total for r in sizes) - sum(r.starts for r in sizes)
    gram_bits = max(0, (n_tokens // RANGE_GRAMS).bit_length())

    def write_inner(size: int) -> Callable[[pa.Table], pa.Table]:
        def write(table: pa.Table) -> pa.Table:
            part = table.column("range")[0].as_py()
            keys, _ = _merged(table)
            Keys.save(f"{folder}/{size}", part, gram_bits, keys)
            return pa.table({"range": pa.array([part], pa.int32()), "keys": [len(keys)]})

        return write

    for size in range(2, order):
        _check_positions(levels[-1])
        shorter = tuple(levels)
        counted = _counted(docs, lambda shorter=shorter: _gram_finder(shorter), gram_bits)
        sizes = counted.groupBy("range").applyInArrow(write_inner(size), "range int, keys long").collect()
        levels.append(PackedArrays(folder, str(size), gram_bits, _offsets(sizes, gram_bits)))
    _check_positions(levels[-1])

    def longest_of() -> Callable[[Texts], np.ndarray]:
        find = _gram_finder(levels)
        return lambda texts: find(texts)[:-1]

    def write_longest(table: pa.Table) -> pa.Table:
        part = table.column("range")[0].as_py()
        keys, counts = _merged(table)
        Keys.save(f"{folder}/{order}", part, gram_bits, keys)
        Numbers.save(f"{folder}/{order}-counts-{part}", counts)
        return _table([*_handed_down(keys, counts, levels[-1]), _facts(order, part, counts)])

    def write_weights(size: int) -> Callable[[pa.Table], pa.Table]:
        level = levels[size - 1]

        def write(table: pa.Table) -> pa.Table:
            part = table.column("range")[0].as_py()
            if part < 0:
                return table
            total = np.zeros((len(WEIGHTS), level.offsets[part + 1] - level.offsets[part]), np.int64)
            for ids, values in zip(table.column("keys"), table.column("counts")):
                at = np.cumsum(restored(ids)).astype(np.int64) - level.offsets[part]
                total[:, at] += restored(values).reshape(-1, len(at)).astype(np.int64)
            Numbers.save(f"{folder}/{size}-weights-{part}", *total)
            down = _handed_down(level.keys(part).all(), total[0], levels[size - 2]) if size > 1 else []
            return _table([*down, _facts(size, part, total[0])])

        return write

    passed = _counted(docs, longest_of, gram_bits).groupBy("range").applyInArrow(write_longest, PASSED_DOWN)
    for size in range(order - 1, 0, -1):
        passed = passed.groupBy("range").applyInArrow(write_weights(size), PASSED_DOWN)
    facts = [r.facts for r in passed.select("facts").collect()]
    sums = [[sum(r[k] for r in facts if r[0] == size) for k in range(3, 9)] for size in range(1, order + 1)]
    taken = [discounts(*found[:4]) for found in sums]
    longest = [{"range": r[1], "keys": r[2]} for r in facts if r[0] == order]
    levels.append(PackedArrays(folder, str(order), gram_bits, _offsets(longest, gram_bits)))
    ones, twos, _, _, more, total = sums[0]
    spared = taken[0][1] * ones + taken[0][2] * twos + taken[0][3] * more
    return LanguageModel(
        tuple(levels), tuple(taken), n_tokens, max(levels[0].offsets[-1] - 1, 0), total, spared / total if total else 1.0
    )


def _check_positions(level: Arrays) -> None:
    if level.offsets[-1] >= 2**32 - 1:
        raise ValueError("a gram is stored as two positions of 32 bits, which allows 4 billion distinct shorter grams")


def _offsets(sizes: list, bits: int) -> tuple[int, ...]:
    """First position of each range in the order of all keys, and their number."""
    counts = {r["range"]: r["keys"] for r in sizes}
    return tuple(map(int, np.concatenate([[0], np.cumsum([counts.get(p, 0) for p in range(1 << bits)])])))


def unmixed(h: np.ndarray) -> np.ndarray:
    """The values that ``mixed`` turned into these."""
    h = h ^ (h >> np.uint64(31)) ^ (h >> np.uint64(62))
    h = h * np.uint64(pow(0x94D049BB133111EB, -1, 2**64))
    h = h ^ (h >> np.uint64(27)) ^ (h >> np.uint64(54))
    h = h * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 2**64))
    return h ^ (h >> np.uint64(30)) ^ (h >> np.uint64(60))


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score`` and ``perplexity``.

    ``score`` is the model's log10 probability of the text and its end, ``base_score``
    that of single words with 0.1 added to their counts. A null text is empty and has
    one token, its end. Repeated rows are scored alike.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            for part, texts in chunks(batch):
                found = scorer(texts)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *map(pa.array, found.values())], names=["doc_id", "held_out", *found])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "text").mapInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def held_out_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Train on the documents outside fold 0 and score all; see ``score_documents``."""
    return score_documents(docs, train(docs.where(fold(F.col("doc_id")) != 0), order))
