"""Document fingerprints by one-permutation MinHash, in Spark expressions.

Every shingle of a text is hashed once. The top bits of a hash choose one of 256 bins, and
each bin keeps its smallest hash. An empty bin takes the hash of another bin, tried in an
order of its own that is the same for every text, so that two texts alike fill it alike
(optimal densification). Of each bin eight bits are stored, mixed with the bin's number so
that bins filled from one hash stay independent. Two bins of different hashes agree by
chance once in 256; ``likeness`` takes that share out again.

A fingerprint is an array of 32 longs, eight bins each. Nothing here depends on other texts,
so fingerprints of different runs can be compared.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
STORED_BITS = 8
BINS_PER_LONG = 64 // STORED_BITS
# Other bins that an empty one tries before it finds the first full bin in its order from
# the places of all full bins. With fewer full bins than this it does so at once.
TRIES = 12

# Bin i tries the bins START[i] + t * STEP[i] for t = 0, 1, 2, ...; an odd step reaches all.
_draws = random.Random(BINS)
START = [_draws.randrange(BINS) for _ in range(BINS)]
STEP = [_draws.randrange(1, BINS, 2) for _ in range(BINS)]
# INVERSE[i] * STEP[i] is 1 modulo the number of bins: tells at which try a bin is reached.
INVERSE = [pow(step, -1, BINS) for step in STEP]
OFFSET = [-start * inverse % BINS for start, inverse in zip(START, INVERSE)]


def _numbers(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingle_hashes(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Hash of every ``shingle`` consecutive words; of all words if there are fewer; none
    for a null text or one without words."""
    plain = F.translate(text, "\t\n\x0b\f\r", "     ")
    words = F.filter(F.split(plain, " "), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def joined(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - shingle)
        return (
            F.when(F.size(h) >= shingle, F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(shingle)])))
            .when(F.size(h) > 0, F.array(F.xxhash64(h)))
            .otherwise(F.array().cast("array<long>"))
        )

    return F.coalesce(_with(hashes, joined), F.array().cast("array<long>"))


def smallest_by_bin(hashes: Column) -> Column:
    """The smallest hash of every bin, null for an empty bin."""
    # The largest value that a bin can hold marks its place, so that no bin is missing.
    last = [((i - BINS // 2) << (64 - BIN_BITS)) + (1 << (64 - BIN_BITS)) - 1 for i in range(BINS)]
    held = F.sort_array(F.concat(hashes, _numbers(last)))
    firsts = lambda all_: F.filter(all_, lambda h, i: (i == 0) | (F.shiftright(h.bitwiseXOR(F.get(all_, i - 1)), 64 - BIN_BITS) != 0))
    return F.transform(_with(held, firsts), lambda h, i: F.when(h != F.get(_numbers(last), i), h))


def densified(bins: Column) -> Column:
    """Every empty bin filled with the hash of the first full bin in its order."""
    starts, steps = _numbers(START), _numbers(STEP)
    inverses, offsets = _numbers(INVERSE), _numbers(OFFSET)

    def at(all_: Column, i: Column, t: Column | int) -> Column:
        return F.get(all_, (F.get(starts, i) + F.get(steps, i) * t).bitwiseAND(BINS - 1))

    def fill(all_: Column, full: Column) -> Column:
        def search(i: Column) -> Column:
            tries = F.transform(full, lambda j: (j * F.get(inverses, i) + F.get(offsets, i)).bitwiseAND(BINS - 1))
            return at(all_, i, F.array_min(tries))

        one_by_one = lambda i: F.coalesce(*[at(all_, i, t) for t in range(TRIES)], search(i))
        return F.transform(
            all_,
            lambda h, i: F.when(h.isNotNull(), h).when(F.size(full) < TRIES, search(i)).otherwise(one_by_one(i)),
        )

    places = lambda all_: F.filter(_numbers(list(range(BINS))), lambda i: F.get(all_, i).isNotNull())
    return _with(bins, lambda all_: _with(places(all_), lambda full: fill(all_, full)))


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text, ``array<long>``. Texts with the same words in the same order
    have the same one. Null, empty and blank texts share one that is like no other."""
    filled = densified(smallest_by_bin(shingle_hashes(text, shingle)))
    bits = F.transform(filled, lambda h, i: F.xxhash64(h, i).bitwiseAND((1 << STORED_BITS) - 1))

    def packed(all_: Column, first: Column) -> Column:
        parts = [F.shiftleft(F.get(all_, first + k), STORED_BITS * k) for k in range(BINS_PER_LONG)]
        return reduce(Column.bitwiseOR, parts)

    firsts = F.array(*[F.lit(k) for k in range(0, BINS, BINS_PER_LONG)])
    return _with(bits, lambda all_: F.transform(firsts, lambda k: packed(all_, k)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles common to two texts, from their fingerprints: 0 to 1.

    The standard error is at most 0.032 for texts of many shingles.
    """

    def different(x: Column) -> Column:
        any_bit = reduce(Column.bitwiseOR, [F.shiftrightunsigned(x, k) for k in range(STORED_BITS)])
        return F.bit_count(any_bit.bitwiseAND(sum(1 << k for k in range(0, 64, STORED_BITS))))

    changed = F.aggregate(F.zip_with(a, b, lambda x, y: different(x.bitwiseXOR(y))), F.lit(0), lambda sum_, n: sum_ + n)
    by_chance = 2.0**-STORED_BITS
    return F.greatest(F.lit(0.0), (1 - changed / BINS - by_chance) / (1 - by_chance))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint in hexadecimal digits, two per bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")


def document_fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row, repeated rows and null ids included."""
    return docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint"))
