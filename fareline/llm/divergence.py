"""How the words of each source differ from those of its language's other sources.

Every task counts the terms of whole documents as arrays: for each language, source and term,
its occurrences and the documents that hold it. A task that holds many counts sends them on
and begins anew. Counts of one language and term are then added up to a stripe, which has the
term's count in each source. Terms found in enough documents are dealt to blocks, and each
block's stripes directly give its part of every divergence, so no count is ever expanded to a
row for each pair of sources and term.

All arithmetic is exact. The share of a term in a group is
``1 + floor(10^9 * (count + 2) / (all + 2 * terms))``, and two shares ``p`` and ``q`` are
``floor((p - q)^2 / (p + q))`` apart.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.texts import Texts, chunks
from fareline.operators.sizing import broadcast_if_small, materialize

MIN_DOCS = 10
TOP_TERMS = 10
# Entries (a term in a source) that a task holds before it adds them up or sends them on.
HELD = 1_000_000
# Rows that a task sends at once.
SENT_ROWS = 50_000
# Text whose terms are counted at once, and pieces of a single text longer than that.
CHUNK_BYTES = 4_000_000
PIECE_BYTES = 1_000_000
# Terms of one block; more if there are many sources, so that the sums of all pairs of
# sources stay fewer than the counts they are made of.
BLOCK_TERMS = 1000

# Letters and everything beyond ASCII belong to terms, A-Z as a-z; the rest separates them.
_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_PLAIN = np.frombuffer(_LETTERS, np.uint8)

_COUNTED = ["lang", "source", "term", "n", "n_docs"]
_COUNTS = "lang string, source string, term string, n long, n_docs long"


def term_counts(text: bytes, piece_bytes: int = PIECE_BYTES) -> Counter:
    """How often each term occurs in a UTF-8 text."""
    found, start = Counter(), 0
    plain = text.translate(_LETTERS)
    while start < len(plain):
        end = plain.find(b" ", start + piece_bytes)
        end = len(plain) if end < 0 else end
        found.update(plain[start:end].split())
        start = end
    return found


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal ones begins in sorted ``keys``, and its length."""
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return first, np.diff(first, append=len(keys))


def document_terms(
    texts: Texts, most_bytes: int = CHUNK_BYTES
) -> tuple[pa.StringArray, np.ndarray, np.ndarray, np.ndarray]:
    """The terms of some texts, and for each text and term in it their places and how often
    it occurs there. Every text also holds the empty term once. A single text of more than
    ``most_bytes`` is split piece by piece."""
    if len(texts) == 1 and len(texts.data) > most_bytes:
        found = term_counts(texts.data.tobytes())
        found[b""] = 1
        n = np.fromiter(found.values(), np.int64, len(found))
        return pa.array(list(found), pa.binary()).cast(pa.string()), np.zeros_like(n), np.arange(len(n)), n
    plain = _PLAIN[texts.data]
    inside = plain != 32
    starts, ends = texts.runs(inside)
    doc = np.concatenate([texts.owner(starts), np.arange(len(texts))])
    bounds = np.concatenate([[0], np.cumsum(ends - starts), np.full(len(texts), inside.sum())])
    words = pa.LargeStringArray.from_buffers(len(doc), pa.py_buffer(bounds), pa.py_buffer(plain[inside]))
    words = words.dictionary_encode()
    keys = np.sort(doc * len(words.dictionary) + words.indices.to_numpy())
    first, n = _repeats(keys)
    return words.dictionary.cast(pa.string()), *np.divmod(keys[first], len(words.dictionary)), n


def _source_counts(batch: pa.RecordBatch, texts: Texts) -> pa.Table:
    """``lang, source, term, n, n_docs``: how often each term occurs in each source of some
    documents, and how many of them hold it."""
    terms, doc, term, n = document_terms(texts)
    langs, sources = (batch.column(c).cast(pa.string()).dictionary_encode() for c in ("lang", "source"))
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    keys = group[doc] * len(terms) + term
    order = np.argsort(keys)
    keys = keys[order]
    first, n_docs = _repeats(keys)
    group, term = np.divmod(keys[first], len(terms))
    lang, source = np.divmod(group, len(sources.dictionary))
    columns = [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), terms.take(pa.array(term))]
    return pa.table([*columns, np.add.reduceat(n[order], first), n_docs], names=_COUNTED)


def counted_terms(most_entries: int):
    """Counts of a task's documents, added up as long as they stay few enough to be held."""

    def added(held: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(held).group_by(_COUNTED[:3], use_threads=False).aggregate([("n", "sum"), ("n_docs", "sum")])
        return sums.select([*_COUNTED[:3], "n_sum", "n_docs_sum"]).rename_columns(_COUNTED)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for part, texts in chunks(batch, size=CHUNK_BYTES):
                held.append(_source_counts(part, texts))
                if sum(map(len, held)) > most_entries:
                    held = [added(held)]
                    if len(held[0]) > most_entries // 2:
                        yield from held.pop().to_batches(SENT_ROWS)
        if held:
            yield from added(held).to_batches(SENT_ROWS)

    return fold


def merged_stripes(docs: DataFrame, held: int = HELD) -> DataFrame:
    """``lang, term, n_docs, counts``: one stripe for every language and term."""
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")]
    parts = docs.select(*text).mapInArrow(counted_terms(held), _COUNTS)
    # Terms come first in the keys: they differ sooner than languages where Spark sorts by them.
    single = parts.repartition("term", "lang").groupBy("term", "lang", "source").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")
    )
    stripes = single.groupBy("term", "lang").agg(
        F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    return stripes.select("lang", "term", "n_docs", "counts")


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(10^9 * (counts + 2) / (total + 2 * terms))``, three digits at a time so
    that nothing overflows."""
    rest, whole = counts + 2, total + 2 * terms
    share = np.zeros_like(rest)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // whole
        rest = rest % whole
    return share + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _block_divergences(top: int):
    """Divergences of one block of terms: sums for every two sources, and the terms by which
    each source exceeds its language most."""

    def compute(stripes: pa.Table, groups: pa.Table) -> pa.Table:
        lang, terms = groups["lang"][0].as_py(), groups["terms"][0].as_py()
        sources = groups["source"].to_pylist()
        total = groups["total"].to_numpy()
        place = {s: k for k, s in enumerate(sources)}
        names = stripes["term"].to_pylist()
        counts = np.zeros((len(names), len(sources)), np.int64)
        lists = stripes["counts"].combine_chunks() if len(names) else None
        if names:
            entries = lists.flatten()
            row = np.repeat(np.arange(len(names)), lists.value_lengths().to_numpy())
            column = np.fromiter((place[s] for s in entries.field("source").to_pylist()), np.int64, len(entries))
            counts[row, column] = entries.field("n").to_numpy()
        p = shares(counts, total[None, :], terms) if names else counts
        q = shares(counts.sum(axis=1), total.sum(), terms) if names else counts.sum(axis=1)
        out: list[tuple] = []
        for k, source in enumerate(sources):
            apart = distance(p, p[:, k : k + 1]).sum(axis=0).tolist()
            out += [(lang, source, "pair", other, v) for j, (other, v) in enumerate(zip(sources, apart)) if j != k]
            above = np.flatnonzero((counts[:, k] > 0) & (p[:, k] > q))
            gain = distance(p[above, k], q[above]).tolist()
            best = sorted((-v, names[i].encode(), names[i]) for v, i in zip(gain, above.tolist()))[:top]
            out += [(lang, source, "term", term, -v) for v, _, term in best]
        columns = list(zip(*out)) or [[]] * 5
        kinds = [pa.string()] * 4 + [pa.int64()]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["lang", "source", "part", "item", "value"])

    return compute


def source_divergences(
    docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS, held: int = HELD
) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source of ``docs``.

    Part ``pair``: every other source of the language and how far the two are apart, over all
    terms that at least ``min_docs`` of the language's documents hold. Part ``term``: the
    ``top`` terms that are more frequent in the source than in its language. Ranks run from
    the greatest value, equal ones in the order of their UTF-8 bytes.

    A null text, language or source counts as an empty one. Repeated rows count as often as
    they occur. Sources without any term take part; a language with a single source has no
    pairs. An empty table gives no rows. The sources of one language must fit a task: the
    result has a row for every two of them. ``held`` bounds the entries in a task's memory.
    """
    stripes = materialize(
        merged_stripes(docs, held).where((F.col("n_docs") >= min_docs) | (F.col("term") == "")), "stripes"
    )
    kept = stripes.where("term <> ''")
    totals = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = stripes.where("term = ''").select("lang", F.inline("counts")).select("lang", "source")
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "terms"])
    groups = materialize(groups, "groups")
    sizes = groups.groupBy("lang").agg(
        F.ceil(F.max("terms") / (BLOCK_TERMS + 8 * F.count("*"))).alias("blocks")
    ).withColumn("blocks", F.greatest("blocks", F.lit(1)))
    sizes = materialize(sizes, "sizes")
    placed = kept.join(broadcast_if_small(sizes, 100_000), "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
    copied = groups.join(sizes, "lang").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    found = (
        placed.select("lang", "block", "term", "counts")
        .groupBy("lang", "block")
        .cogroup(copied.select("lang", "block", "source", "total", "terms").groupBy("lang", "block"))
        .applyInArrow(_block_divergences(top), "lang string, source string, part string, item string, value long")
    )
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
