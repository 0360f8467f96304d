"""Words of texts, as Spark expressions and as numpy arrays over Arrow batches.

A word is a longest run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A null text has no words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Text handled at once by the array code: bounds its memory whatever the batch holds.
# A single longer text is still taken whole.
CHUNK_BYTES = 2_000_000

_LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(8)] + [2**64 - 1], np.uint64)


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Texts:
    """Some texts as one byte array; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes marked ``inside``, cut at texts."""
        before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        cuts = self.bounds[(self.bounds > 0) & (self.bounds < len(inside))]
        before[cuts], after[cuts - 1] = False, False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte starts and ends of all words."""
        return self.runs(~IS_SPACE[self.data])

    def owner(self, starts: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.bounds, starts, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte range, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        at = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        left = ends - starts
        h = mixed(at[starts] & _LOW_BYTES[np.minimum(left, 8)] ^ mixed(left.astype(np.uint64)))
        more, done = np.flatnonzero(left > 8), 8
        while len(more):
            size = left[more] - done
            h[more] = mixed(h[more] + (at[starts[more] + done] & _LOW_BYTES[np.minimum(size, 8)]))
            done += 8
            more = more[size > 8]
        return h

    def sums(self, marks: np.ndarray) -> np.ndarray:
        """Number of marked bytes in each text."""
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def chunks(
    batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """The batch in slices of about ``size`` bytes of text, each with its texts."""
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(bounds, bounds[start] + size, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield (
            batch.slice(start, end - start),
            Texts(data[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start]),
        )
        start = end


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive word hashes (order matters)."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    h = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        h = mixed(h + np.uint64(0x9E3779B97F4A7C15)) + words[k : len(words) - n + 1 + k]
    return mixed(h)
