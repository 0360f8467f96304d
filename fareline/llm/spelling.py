"""Groups of spelling variants: words one edit apart, each led to its most frequent form.

If two words differ by one inserted, deleted or replaced character, the edit leaves one half
of the shorter word whole, and the other word has that half in the same place or one further
on (asymmetric q-chunks). A half alone is shared by very many words, so the other half, which
then holds the edit, is halved in turn and one of its quarters must match as well. A word
thus gives four keys as the shorter or equal side, its two disjoint chunks each with a
quarter, and as the longer side those of its own grams that lie where an edit would have
moved them. Words that meet under a key are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.texts import ascii_lower
from fareline.operators.sizing import materialize

# Longest runs of these are words; only A-Z are lower-cased.
LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
# A word's form occurs at least so many times as often as the word.
TIMES = 2


def runs(text: Column) -> Column:
    """All words of a text, repeated ones too, as an array; null for a null text."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(LETTERS), F.lit(0))


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for the words of all texts with enough characters and occurrences."""
    words = docs.select(F.explode(runs(F.col("text"))).alias("word")).where(F.length("word") >= min_length)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _chunk_keys(word: Column, length: Column, added: int) -> Column:
    """The keys under which ``word`` meets words of ``length`` characters, ``added`` fewer than
    its own: for each quarter of those that may hold the edit, the rest of the word."""
    edges = [F.lit(0), F.floor(length / 4), F.floor(length / 2), F.floor(length * 3 / 4), length]
    edges = [e.cast("int") for e in edges]
    keys = [
        F.struct(
            length.alias("length"),
            F.lit(k).alias("edited"),
            F.substring(word, F.lit(1), a).alias("before"),
            F.substring(word, b + added + 1, length).alias("after"),
        )
        for k, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    return F.array(*keys)


def _spread(df: DataFrame) -> DataFrame:
    """``df``, to be joined by shuffling. Tables of words grow with the corpus but look small:
    their files are packed, and the several keys of a word aren't reckoned. Spark would send
    them whole through the driver to all tasks."""
    return df.hint("merge")


def near_words(words: DataFrame) -> DataFrame:
    """``word, other``: every two different words of the column ``word`` that are one inserted,
    deleted or replaced character apart, in both directions and once each."""
    length = F.length("word")
    chunks = words.select("word", F.inline(_chunk_keys(F.col("word"), length, 0)))
    grams = words.select(F.col("word").alias("other"), F.inline(_chunk_keys(F.col("word"), length - 1, 1)))
    same = chunks.withColumnRenamed("word", "other")
    key = ["length", "edited", "before", "after"]
    # Under one key, words of equal length differ in one quarter only; those that are further
    # apart than one character are left out.
    apart = F.levenshtein("word", "other", 1) == 1
    longer = chunks.join(_spread(grams), key).where(apart).select("word", "other")
    equal = chunks.join(_spread(same), key).where((F.col("word") < F.col("other")) & apart).select("word", "other")
    found = longer.union(equal).distinct()
    return found.union(found.select("other", "word"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from each word ends. Every round doubles the
    way covered, and a form occurs twice as often as its word, so few rounds are needed."""
    at = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = at.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(at.join(_spread(ahead), "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
        at = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return at


def variant_groups(counts: DataFrame, times: float = TIMES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``counts`` (``word, n``).

    ``n_near`` counts the words one edit away. Of these the most frequent, on a tie the first
    in code-point order, is the word's ``form`` if it occurs at least ``times`` as often, with
    ``form_n`` occurrences; else both are null. ``root`` is where following the forms ends, the
    word itself if it has none. Words are unique; ``times`` is over 1. No words give no rows.
    """
    counts = materialize(counts.select("word", "n"), "words")
    near = near_words(counts.select("word"))
    others = counts.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = near.join(_spread(others), "other").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), F.col("other"))).alias("best")
    )
    form_n = -F.col("best.col1")
    chosen = F.col("best").isNotNull() & (form_n >= times * F.col("n"))
    placed = counts.join(_spread(best), "word", "left").select(
        "word",
        F.when(chosen, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, form_n).alias("form_n"),
    )
    placed = materialize(placed, "placed")
    roots = _last_forms(placed.where("form is not null"))
    found = placed.join(_spread(roots), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``variant_groups`` of the words of all texts. Null texts have none; repeated rows count
    as often as they occur."""
    return variant_groups(word_counts(docs))
