"""Deleting runs of lines that an earlier document, or the same one, already has.

From every line on, the shortest run of lines with at least ``MIN_WORDS`` words is a
window, and the smallest line hash in it is its fingerprint. Equal runs have equal
windows and so equal fingerprints: a run of that many words cannot be repeated without a
fingerprint that is. Where a fingerprint is found at two positions, the match is
extended to both sides by comparing the windows that start and those that end at each
line around it. A line is deleted exactly if it lies in a run of at least ``MIN_WORDS``
words in consecutive lines that also occurs earlier. Lines without words are skipped.

So a repeated line goes by itself if it has ``MIN_WORDS`` words, and a shorter one only
together with its neighbours. Of a repeated passage that begins and ends inside lines,
the whole lines go.

Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.texts import word_count
from fareline.operators.sizing import materialize

# Shorter lines, such as "Yes." or "Chapter 2", also recur where nothing was copied.
MIN_WORDS = 3

KEY = ["_id", "_text"]


def _keyed(docs: DataFrame) -> list[Column]:
    return [F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text")]


def _windows(docs: DataFrame, min_words: int) -> DataFrame:
    """The windows of every document: ``place`` (document, first line), ``first`` and
    ``last`` line, ``content`` (hash of its lines) and ``mark`` (its fingerprint)."""
    line = lambda text, at: F.struct(at.alias("line"), F.xxhash64(text).alias("hash"), word_count(text).alias("words"))
    lines = F.filter(F.transform(F.split("text", "\n"), line), lambda x: x["words"] > 0)
    # Rows repeated with the same id and text are one document here.
    once = docs.select(*_keyed(docs), lines.alias("lines")).groupBy(*KEY).agg(F.first("lines").alias("lines"))
    rows = once.select(*KEY, F.inline("lines"))
    upto = F.sum("words").over(Window.partitionBy(*KEY).orderBy("line").rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("end", upto).withColumn("begin", F.col("end") - F.col("words"))
    reach = min_words - 1
    onward = Window.partitionBy(*KEY).orderBy("begin").rangeBetween(0, reach)
    back = Window.partitionBy(*KEY).orderBy("end").rangeBetween(-reach, 0)

    def window(frame) -> Column:
        return F.struct(
            F.min("line").over(frame).alias("first"),
            F.max("line").over(frame).alias("last"),
            F.sum("words").over(frame).alias("words"),
            F.min("hash").over(frame).alias("mark"),
            F.xxhash64(F.collect_list("hash").over(frame)).alias("content"),
        )

    found = rows.select(*KEY, window(onward).alias("onward"), window(back).alias("back"))
    # A line with enough words is both of its windows.
    windows = found.select(*KEY, F.inline(F.array_distinct(F.array("onward", "back")))).where(F.col("words") >= min_words)
    place = F.struct(F.col("_id").isNull().alias("no_id"), *KEY, "first")
    return windows.select(place.alias("place"), "last", "mark", "content")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs to delete: ``_id, _text`` (the document) and ``runs``, its line ranges as an
    ordered array of ``first, last`` (from 0, both included)."""
    windows = materialize(_windows(docs, min_words), "windows")
    ends = lambda by: windows.groupBy(by).agg(F.min("place").alias("earliest"), F.max("place").alias("latest"))
    # Both are written before they are joined: a join with a table that is grouped in the same
    # stage keeps all windows of a very common line in one task.
    marks = materialize(ends("mark").where("earliest <> latest").select("mark"), "marks")
    matched = windows.join(marks, "mark", "left_semi")
    contents = matched.groupBy("content").agg(F.min("place").alias("earliest"), F.max("place").alias("latest"))
    contents = materialize(contents.where("earliest <> latest").select("content", "earliest"), "contents")
    later = matched.join(contents, "content").where("place > earliest")
    spans = later.select("place._id", "place._text", "place.first", "last").distinct()
    before = Window.partitionBy(*KEY).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    fresh = (F.col("first") > F.coalesce(F.max("last").over(before), F.lit(-2)) + 1).cast("int")
    runs = spans.withColumn("fresh", fresh).withColumn("run", F.sum("fresh").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    whole = runs.groupBy(*KEY, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return whole.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def delete_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document without its repeated runs.

    Columns: ``doc`` (all columns of ``docs`` as they were), ``text`` (what is left),
    ``n_lines``, ``n_removed`` and ``n_runs``. Earlier means a smaller ``doc_id`` (null
    last), or the same document and an earlier line. A null text stays null and has no
    lines; a text whose lines all go is empty.
    """
    runs = repeated_runs(docs, min_words)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *_keyed(docs))
    same = F.col("a._id").eqNullSafe(F.col("b._id")) & (F.col("a._text") == F.col("b._text"))
    joined = packed.alias("a").join(runs.hint("shuffle_hash").alias("b"), same, "left").select("doc", "runs")
    lines = F.split("doc.text", "\n")
    starts = F.concat(F.array(F.lit(0)), F.transform("runs", lambda r: r["last"] + 1))
    ends = F.concat(F.transform("runs", lambda r: r["first"]), F.array(F.size(lines)))
    kept = F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a)))
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return joined.select(
        "doc",
        F.when(F.col("runs").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.when(F.col("doc.text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("runs").isNull(), 0).otherwise(F.size("runs")).cast("long").alias("n_runs"),
    )
