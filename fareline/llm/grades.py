"""Grading documents with an ordinal regression on hashed text features.

A cumulative-link model: one weight per hashed feature gives a document a score, and
ordered thresholds cut the scores into grades, so all grades share the weights. Grades
are 0 (toxic), 1 (poor) and 2 (good). The model is fitted on a bounded sample of rated
documents and applied to all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.texts import IS_SPACE, LOWER, Texts, chunks, mixed

GRADES = 3
BUCKET_BITS = 18
# Most rated documents that the model is fitted on, taken by a hash of their ids.
SAMPLE = 12_000

_BYTES = np.arange(256)
IS_LETTER = (_BYTES >= 0x80) | ((_BYTES >= ord("a")) & (_BYTES <= ord("z")))
IS_MARK = ~IS_LETTER & ~IS_SPACE[_BYTES] & ~((_BYTES >= ord("0")) & (_BYTES <= ord("9")))


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text: its words without case, their first four
    and five bytes, runs of punctuation, and words said twice in a row.

    Returns the features of all texts in one array and each text's first position in it.
    """
    low = Texts(LOWER[texts.data], texts.bounds)
    starts, ends = low.runs(IS_LETTER[low.data])
    owner, words = low.owner(starts), low.hashes(starts, ends)
    echo = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1])) + 1
    found = [(owner, words), (owner[echo], np.full(len(echo), 4, np.uint64))]
    for size in (4, 5):
        long = np.flatnonzero(ends - starts > size)
        found.append((owner[long], low.hashes(starts[long], starts[long] + size) + np.uint64(size)))
    marks, mark_ends = low.runs(IS_MARK[low.data])
    found.append((low.owner(marks), low.hashes(marks, np.minimum(mark_ends, marks + 8)) + np.uint64(3)))
    shift = np.uint64(BUCKET_BITS)
    keys = [(o.astype(np.uint64) << shift) | (mixed(h) >> np.uint64(64 - BUCKET_BITS)) for o, h in found]
    keys = np.unique(np.concatenate(keys))
    first = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << shift)
    return (keys & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int32), first


def _segment_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of grade 1 or more, of grade 2 or more, ... for each text."""
        scores = _segment_sums(self.weights[buckets], first)
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def _loss(
    parameters: np.ndarray, buckets: np.ndarray, first: np.ndarray, grades: np.ndarray, ridge: float
) -> tuple[float, np.ndarray]:
    """Mean negative log-likelihood with a ridge penalty, and its gradient.

    ``parameters`` holds the weights, the first threshold, and the logarithms of the gaps
    to the following ones, which keeps them in order.
    """
    steps = GRADES - 1
    weights, cuts = parameters[:-steps], parameters[-steps:]
    gaps = np.exp(cuts[1:])
    cuts = np.concatenate([[-np.inf], cuts[0] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
    scores = _segment_sums(weights[buckets], first)
    low = np.where(grades == 0, 1.0, _sigmoid(scores - cuts[grades]))
    high = np.where(grades == GRADES - 1, 0.0, _sigmoid(scores - cuts[grades + 1]))
    likelihood = np.maximum(low - high, 1e-12)
    by_low, by_high = low * (1 - low) / likelihood, high * (1 - high) / likelihood
    n = len(grades)
    slope = ridge * weights - np.bincount(buckets, np.repeat(by_low - by_high, np.diff(first)), len(weights)) / n
    moves = (np.bincount(grades, by_low, GRADES)[1:] - np.bincount(grades, by_high, GRADES)[:-1]) / n
    after = np.cumsum(moves[::-1])[::-1]
    loss = -np.log(likelihood).mean() + ridge * (weights @ weights) / 2
    return float(loss), np.concatenate([slope, after[:1], after[1:] * gaps])


def fit(buckets: np.ndarray, first: np.ndarray, grades: np.ndarray, steps: int = 80, ridge: float = 3e-4) -> GradeModel:
    """Maximum likelihood with a ridge penalty, by limited-memory quasi-Newton steps.

    The thresholds start at the grades' shares. Without rated documents the model calls
    every text good.
    """
    share = np.bincount(grades, minlength=GRADES) + np.array([0.01, 0.01, 1.0])
    above = 1 - np.cumsum(share)[:-1] / share.sum()
    cuts = -np.log(above / (1 - above))
    at = np.concatenate([np.zeros(1 << BUCKET_BITS), cuts[:1], np.log(np.diff(cuts))])
    past: list[tuple[np.ndarray, np.ndarray]] = []
    if len(grades):
        loss, gradient = _loss(at, buckets, first, grades, ridge)
    for _ in range(steps if len(grades) else 0):
        move, used = -gradient, []
        for step, change in reversed(past):
            used.append((step @ move) / (step @ change))
            move = move - used[-1] * change
        if past:
            step, change = past[-1]
            move = move * (step @ change) / (change @ change)
        for (step, change), part in zip(past, reversed(used)):
            move = move + step * (part - (change @ move) / (step @ change))
        size, slope = 1.0 if past else 1 / max(1.0, float(np.abs(gradient).sum())), gradient @ move
        for _ in range(20):
            new_loss, new_gradient = _loss(at + size * move, buckets, first, grades, ridge)
            if new_loss <= loss + 1e-4 * size * slope:
                break
            size /= 2
        else:
            break
        step, change = size * move, new_gradient - gradient
        if step @ change > 1e-12:
            past = [*past[-7:], (step, change)]
        settled = loss - new_loss < 1e-6
        at, loss, gradient = at + step, new_loss, new_gradient
        if settled:
            break
    cuts = at[-(GRADES - 1) :]
    return GradeModel(at[: 1 - GRADES], cuts[0] + np.concatenate([[0.0], np.cumsum(np.exp(cuts[1:]))]))


def fit_on_ratings(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> GradeModel:
    """Fit on at most ``sample`` rated documents.

    ``ratings`` has ``doc_id, quality, toxic`` (0 or 1); rows with a null are left out.
    """
    grade = F.when(F.col("toxic") == 1, 0).otherwise(1 + F.least(F.col("quality"), F.lit(1))).cast("int")
    rated = ratings.select("doc_id", grade.alias("grade")).where("doc_id is not null and grade is not null")
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch):
                buckets, first = features(texts)
                packed = [buckets[a:b].tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())], names=["grade", "buckets"])

    # The chosen ids are few by the sample's bound.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")
    rows = texts.mapInArrow(extract, "grade int, buckets binary").toArrow().combine_chunks().sort_by("grade")
    packed = rows.column("buckets").to_pylist()
    first = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int64)
    return fit(np.frombuffer(b"".join(packed), np.int32), first, rows.column("grade").to_numpy().astype(np.int64))


def grade_documents(docs: DataFrame, model: GradeModel, least: float = 0.5) -> DataFrame:
    """All columns of ``docs`` in ``doc``, with ``expected_grade`` (0 to 2), ``p_good``
    (probability of the best grade) and ``kept`` (``p_good`` is at least ``least``).

    A null text is graded like an empty one.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)
    text = [c.lower() for c in docs.columns].index("text")

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Read out of the document, so that no text is sent to the worker twice.
            rows = batch.column(0)
            for part, texts in chunks(pa.RecordBatch.from_arrays([rows, rows.field(text)], names=["doc", "text"])):
                tails = model.value.tails(*features(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(tails.sum(axis=1)), pa.array(tails[:, -1]), pa.array(tails[:, -1] >= least)],
                    names=["doc", "expected_grade", "p_good", "kept"],
                )

    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return packed.mapInArrow(
        grade, f"doc {packed.schema['doc'].dataType.simpleString()}, expected_grade double, p_good double, kept boolean"
    )
