"""Rejecting documents whose text statistics are outliers for their language and source.

Each document gets a vector of transformed statistics. Per language and source, the
minimum covariance determinant estimate finds the three quarters of documents that lie
closest together, by repeated concentration: measure every document's Mahalanobis
distance, keep the nearest, estimate mean and covariance again from those. This is done
from three starts at once, and the result with the smallest determinant counts. Distances
and sums are taken over all documents in Spark; only the sums per distance bin of a group
meet in one task.

The estimate of a source is drawn towards that of its language, and this one towards that
of all documents, the more so the fewer documents it rests on.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.texts import IS_SPACE, Texts, chunks, mixed, ngram_hashes
from fareline.operators.sizing import materialize

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Share of the documents of a group that the estimate must cover.
COVERED = 0.75
# Number of documents for which a group's own estimate counts as much as the wider one.
WIDER_ROWS = 200
STEPS = 8
# Largest Mahalanobis distance of a kept document, in standard deviations. Statistics of
# ordinary texts have far heavier tails than a normal distribution, so this is wide.
MAX_DISTANCE = 15.0

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MARKS = np.isin(np.arange(256), list(b".,;:!?"))
CAPITALS = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
CONTINUES = (np.arange(256) & 0xC0) == 0x80

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_echoes"]
# Smallest standard deviation of each coordinate of ``vector``.
FLOORS = np.array([0.04, 0.02, 0.01, 0.04, 0.01])
DIMS = len(FLOORS)
# Spread towards which the estimate of all documents is drawn.
USUAL = np.diag((5 * FLOORS) ** 2)


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text."""
    n, data = len(texts), texts.data
    starts, ends = texts.words()
    owner = texts.owner(starts)
    words = texts.hashes(starts, ends)
    of = mixed(np.arange(n, dtype=np.uint64))

    lines, line_ends = texts.runs(data != ord("\n"))
    blank = np.concatenate([[0], np.cumsum(~IS_SPACE[data])])
    used = blank[line_ends] > blank[lines]
    lines, line_ends = lines[used], line_ends[used]
    line_owner = texts.owner(lines)
    _, first = np.unique(texts.hashes(lines, line_ends) + of[line_owner], return_index=True)
    n_lines = np.bincount(line_owner, minlength=n)

    repeated = np.zeros(len(words) + 1, np.int64)
    if len(words) >= WINDOW_WORDS:
        whole = owner[: len(words) - WINDOW_WORDS + 1] == owner[WINDOW_WORDS - 1 :]
        at = np.flatnonzero(whole)
        windows = ngram_hashes(words, WINDOW_WORDS)[at] + of[owner[at]]
        order = np.argsort(windows)
        equal = windows[order][1:] == windows[order][:-1]
        twice = np.zeros(len(at), bool)
        twice[order[1:][equal]] = True
        twice[order[:-1][equal]] = True
        np.add.at(repeated, at[twice], 1)
        np.add.at(repeated, at[twice] + WINDOW_WORDS, -1)
    covered = np.cumsum(repeated[:-1]) > 0
    echo = np.zeros(len(words), bool)
    echo[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    return {
        "n_words": np.bincount(owner, minlength=n),
        "word_chars": texts.sums(~IS_SPACE[data] & ~CONTINUES[data]),
        "n_symbols": texts.sums(SYMBOLS[data]),
        "n_dup_lines": n_lines - np.bincount(line_owner[first], minlength=n),
        "n_repeat_words": np.bincount(owner[covered], minlength=n),
        "n_marks": texts.sums(MARKS[data]),
        "n_capitals": texts.sums(CAPITALS[data]),
        "n_echoes": np.bincount(owner[echo], minlength=n),
    }


def document_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts of each whole text (null: empty)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch):
                found = text_counts(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), *[pa.array(found[c], pa.int64()) for c in COUNTS]],
                    names=["doc_id", "lang", "source", *COUNTS],
                )

    columns = ", ".join(f"{c} long" for c in COUNTS)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), "text").mapInArrow(
        count, f"doc_id {kind}, lang string, source string, {columns}"
    )


def vector() -> list[Column]:
    """Transformed statistics, drawn towards usual values in short texts: log of the mean
    word length, then symbols, capitals, punctuation marks and echoed words as shares."""
    words, chars = F.col("n_words") + 20, F.col("word_chars") + 120
    return [
        F.log(chars / words),
        F.col("n_symbols") / words,
        F.sqrt((F.col("n_capitals") + 4) / chars),
        F.sqrt((F.col("n_marks") + 4) / words),
        F.col("n_echoes") / words,
    ]


def chi_square(probability: float, dims: int) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty's approximation)."""
    z, v = NormalDist().inv_cdf(probability), 2 / (9 * dims)
    return dims * (1 - v + z * v**0.5) ** 3


def _distance(x: list[Column]) -> Column:
    """Squared Mahalanobis distance to the columns ``mean`` and ``inverse``."""
    off = [x[i] - F.col("mean")[i] for i in range(DIMS)]
    terms = [off[i] * off[j] * F.col("inverse")[i * DIMS + j] for i in range(DIMS) for j in range(DIMS)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def _estimate(bins: pd.DataFrame) -> pd.DataFrame:
    """Mean and covariance of the nearest documents that make up the covered share, from
    sums per distance bin; of the last bin only the part needed counts."""
    bins = bins.sort_values("bin")
    n = bins["n"].to_numpy(float)
    covered = COVERED * n.sum()
    part = np.clip((covered - np.cumsum(n) + n) / n, 0, 1)
    mean = part @ np.stack(bins["sums"]) / covered
    square = (part @ np.stack(bins["squares"]) / covered).reshape(DIMS, DIMS)
    covariance = square - np.outer(mean, mean) + np.diag(FLOORS**2)
    last = np.flatnonzero(part)[-1]
    return pd.DataFrame(
        {
            "group": [bins["group"].iloc[0]], "start": [bins["start"].iloc[0]], "rows": [int(n.sum())], "mean": [mean],
            "inverse": [np.linalg.inv(covariance).ravel()], "covariance": [covariance.ravel()],
            "size": [np.linalg.slogdet(covariance)[1]], "edge": [2.0 ** ((bins["bin"].iloc[last] + part[last]) / 8)],
        }
    )


def fit_groups(vectors: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimate of every group.

    ``vectors`` has ``group`` and ``x`` (array of doubles). Returns ``group, rows, mean,
    covariance``, scaled so that the covered share of documents has the distances that it
    would have under a normal distribution. The starts are the lower quartiles, medians and
    upper quartiles of all coordinates.
    """
    x = [F.col("x")[i] for i in range(DIMS)]
    sums = F.array(*[F.sum(c) for c in x]).alias("sums")
    squares = F.array(*[F.sum(a * b) for a in x for b in x]).alias("squares")
    schema = (
        "group string, start int, rows long, mean array<double>, inverse array<double>, covariance array<double>, "
        "size double, edge double"
    )
    middle = vectors.groupBy("group").agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, c in enumerate(x)])
    spread = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, F.lit(float(FLOORS[i]))) for i in range(DIMS)]
    zero = F.lit(0.0)
    state = middle.select(
        "group",
        F.posexplode(F.array(*[F.array(*[F.col(f"q{i}")[k] for i in range(DIMS)]) for k in range(3)])).alias("start", "mean"),
        F.array(*[1 / (spread[i] * spread[i]) if i == j else zero for i in range(DIMS) for j in range(DIMS)]).alias("inverse"),
    )
    for _ in range(STEPS):
        near = vectors.join(materialize(state.select("group", "start", "mean", "inverse"), "estimates"), "group")
        nearness = F.floor(8 * F.log2(_distance(x) + 1e-6)).alias("bin")
        bins = near.groupBy("group", "start", nearness).agg(F.count("*").alias("n"), sums, squares)
        state = bins.groupBy("group", "start").applyInPandas(_estimate, schema)
    # The last edge belongs to the estimate before; both agree once the steps settle.
    scaled = F.transform("covariance", lambda v: v * F.col("edge") / chi_square(COVERED, DIMS))
    fit = F.struct("rows", "mean", scaled.alias("covariance"))
    smallest = state.groupBy("group").agg(F.min_by(fit, F.struct("size", "start")).alias("fit"))
    return materialize(smallest.select("group", "fit.*"), "estimates")


def _drawn_together(fits: pd.DataFrame) -> pd.DataFrame:
    """One estimate from those of a source, its language and all documents."""
    fits = fits.sort_values("group", ascending=False)
    mean, covariance = np.array(fits["mean"].iloc[0]), USUAL
    for rows, own, spread in zip(fits["rows"], fits["mean"], fits["covariance"]):
        share = rows / (rows + WIDER_ROWS)
        mean = share * own + (1 - share) * mean
        covariance = share * spread.reshape(DIMS, DIMS) + (1 - share) * covariance
    return fits[["lang", "source"]].head(1).assign(mean=[mean], inverse=[np.linalg.inv(covariance).ravel()])


def check_documents(docs: DataFrame) -> DataFrame:
    """Verdict of the quality rules on every document.

    Columns: ``doc_id``, the counts, ``base_failed`` (under 20 words, or over 30 % of
    them in eight-word windows that the text repeats), ``distance`` (squared Mahalanobis
    distance, null if no document at all passes these rules) and ``kept``. Null texts
    are empty and fail; null languages and sources are groups of their own; repeated
    rows are judged alike.
    """
    counts = materialize(document_counts(docs), "counts")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = counts.withColumns({"base_failed": failed, "x": F.array(*vector())})
    levels = F.array(F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang")), F.lit("all"))
    named = F.transform(levels, lambda g, i: F.concat(i.cast("string"), g))
    estimates = fit_groups(rows.where(~F.col("base_failed")).select(F.explode(named).alias("group"), "x"))
    pairs = counts.select("lang", "source").distinct().select("lang", "source", F.explode(named).alias("group"))
    best = (
        pairs.join(estimates, "group")
        .groupBy("lang", "source")
        .applyInPandas(_drawn_together, "lang string, source string, mean array<double>, inverse array<double>")
    )
    same = F.col("a.lang").eqNullSafe(F.col("b.lang")) & F.col("a.source").eqNullSafe(F.col("b.source"))
    judged = rows.alias("a").join(best.alias("b"), same, "left").select("a.*", "mean", "inverse")
    distance = _distance([F.col("x")[i] for i in range(DIMS)])
    near = F.coalesce(distance <= MAX_DISTANCE**2, F.lit(True))
    return judged.select("doc_id", *COUNTS, "base_failed", distance.alias("distance"), (~F.col("base_failed") & near).alias("kept"))
