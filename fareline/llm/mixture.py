"""Mixing sources to target weights by apportioning equal blocks of words.

The blocks of the mix are dealt to the sources by highest quotients (Sainte-Laguë), then
each source's blocks to its shards in the same way, which gives every shard a whole
number of blocks to take. A shard takes all its documents as often as its quota allows
and fills the remaining blocks with whole documents in a seeded order. Only the document
at which they are full may be cut: if it is longer than a block, its beginning is taken.

Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.texts import WORD, word_count
from fareline.operators.sizing import broadcast_if_small, materialize

BLOCK_WORDS = 64
# Documents of a source that are ordered by one task; a large source has many shards.
DOCS_PER_SHARD = 4000
# A source is repeated this often at most.
MAX_REPEATS = 3
WEIGHTS = (5, 2, 1)


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Words each source gives to a mix as large as all sources together.

    ``sizes`` has ``source`` and ``source_size``. Sources in code point order, null last,
    weigh ``weights`` in turn. No source gives over ``max_repeats`` times its size; what
    it cannot give goes to the others by weight. With sources ordered by how soon they
    reach their limit, the limited ones come first, so one running sum finds them.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank - 1) % len(weights) + 1)
    limit = (F.lit(float(max_repeats)) * F.col("source_size")).alias("limit")
    ranked = sizes.select("source", "source_size", weight.alias("weight"), limit).withColumn(
        "fills", F.col("limit") / F.col("weight")
    )
    order = Window.orderBy("fills", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    shares = ranked.select("*", (left / open_weight).alias("share"))
    is_open = F.col("share") <= F.col("fills")
    # The first source that its share does not fill sets the share of all after it.
    shared = F.min(F.when(is_open, F.struct("fills", "share"))).over(everything)["share"]
    target = F.least(F.col("limit"), F.coalesce(shared, F.col("fills")) * F.col("weight"))
    return shares.select("source", "source_size", target.alias("target"))


def apportion(parties: DataFrame, share: str, seats: str, within: list[str], key: list[str]) -> DataFrame:
    """Deal ``seats`` whole seats to the parties of each group by highest quotients.

    Party i with k seats bids ``share / (2k + 1)`` for its next. Most seats are certain
    beforehand: rounding with a divisor slightly too large never gives a party too many.
    Only the few seats between that and a divisor slightly too small are ranked by
    quotient, at most two for each party on average. Adds the column ``quota``.
    """
    group = Window.partitionBy(*within)
    bounds = parties.select(
        "*",
        F.sum(share).over(group).alias("_all"),
        (F.count("*").over(group) / 2).alias("_half"),
    )
    total = F.col("_all")
    rounded = lambda n: F.when(total > 0, F.floor(F.col(share) * n / total + 0.5)).otherwise(0)
    sure = rounded(F.greatest(F.col(seats) - F.col("_half"), F.lit(0.0)))
    sure = F.when(F.col(seats) > F.col("_half"), sure).otherwise(0)
    bounds = bounds.select("*", sure.alias("_sure"), (rounded(F.col(seats) + F.col("_half")) + 1).alias("_most"))
    bounds = bounds.withColumn("_open", F.col(seats) - F.sum("_sure").over(group))
    bids = bounds.where((F.col(share) > 0) & (F.col("_most") > F.col("_sure"))).select(
        *within, *key, share, "_open", F.explode(F.sequence(F.col("_sure") + 1, F.col("_most"))).alias("_seat")
    )
    place = F.row_number().over(
        group.orderBy((F.col(share) / (2 * F.col("_seat") - 1)).desc(), *[F.col(c).asc_nulls_last() for c in key])
    )
    won = (
        bids.withColumn("_place", place)
        .where(F.col("_place") <= F.col("_open"))
        .groupBy(*within, *key)
        .agg(F.count("*").alias("_won"))
    )
    names = [*within, *key]
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in names]
    joined = bounds.alias("a").join(won.alias("b"), same, "left")
    quota = F.col("_sure") + F.coalesce(F.col("_won"), F.lit(0))
    return joined.select(*[F.col(f"a.{c}") for c in parties.columns], quota.cast("long").alias("quota"))


def plan_mix(
    docs: DataFrame,
    seed: int = 7,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Which words of each document the mix takes.

    ``docs`` has ``doc_id, source, text`` and may have more columns, which are kept in
    ``doc``. Adds ``size`` (words), ``source_size``, ``target``, ``taken`` (words taken,
    repeats counted), ``passes`` (times the whole text is taken) and ``more`` (words
    from its beginning taken once more, all or none for nearly every document).

    A null text has no words; a null source is a source of its own. Rows repeated with
    the same id lie side by side and are taken like two documents.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col("doc_id").alias("_id"),
        F.col("source").alias("source"),
        word_count(F.col("text")).alias("size"),
    )
    return _planned(rows, seed, weights, max_repeats)


def _planned(rows: DataFrame, seed: int, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    order = F.xxhash64(F.lit(seed), F.col("_id"))
    sizes = materialize(rows.select("_id", "source", "size"), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    targets = source_targets(totals, weights, max_repeats).withColumn("one", F.lit(1))
    seats = F.round(F.sum("source_size").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")
    dealt = apportion(targets.withColumn("seats", seats), "target", "seats", ["one"], ["source"])
    same_source = F.col("a.source").eqNullSafe(F.col("b.source"))
    sources = materialize(
        dealt.alias("a")
        .join(totals.alias("b"), same_source)
        .select(
            "a.source", "a.source_size", "target", F.col("quota").alias("seats"),
            F.ceil(F.col("docs") / DOCS_PER_SHARD).alias("shards"),
        ),
        "sources",
    )

    def placed(df: DataFrame) -> DataFrame:
        shard = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("_id")), F.col("shards")).alias("shard")
        return df.alias("a").join(F.broadcast(sources).alias("b") if small else sources.alias("b"), same_source).select("a.*", "b.source_size", "b.target", "b.seats", shard)

    small = sources.count() <= 100_000
    in_shards = placed(sizes).groupBy("source", "seats", "shard").agg(F.sum("size").alias("words"))
    shards = apportion(in_shards, "words", "seats", ["source"], ["shard"])
    blocks = F.ceil(F.col("words") / BLOCK_WORDS)
    quota = F.least(F.col("quota"), blocks * max_repeats)
    rest = F.when(blocks > 0, quota % blocks).otherwise(0)
    quotas = shards.select(
        "source", "shard",
        F.when(blocks > 0, F.floor(quota / blocks)).otherwise(0).alias("passes"),
        (rest * BLOCK_WORDS).alias("room"),
    )
    start = F.sum("size").over(
        Window.partitionBy("source", "shard").orderBy(order, "_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    laid = placed(rows).withColumn("start", start)
    same_shard = same_source & (F.col("a.shard") == F.col("b.shard"))
    # Rows hold whole texts here; a broadcast spares them a second shuffle.
    quotas = broadcast_if_small(materialize(quotas, "quotas"), 100_000)
    laid = laid.alias("a").join(quotas.alias("b"), same_shard).select("a.*", "passes", "room")
    size, left = F.col("size"), F.col("room") - F.col("start")
    cut = F.when(size > BLOCK_WORDS, left).when(2 * left >= size, size).otherwise(0)
    more = F.when(left >= size, size).when(left <= 0, 0).otherwise(cut).cast("long")
    planned = laid.withColumn("more", more)
    taken = F.col("passes") * F.col("size") + F.col("more")
    kept = [c for c in rows.columns if c != "source"]
    return planned.select(*kept, "source", "source_size", "target", taken.cast("long").alias("taken"), "passes", "more")


def mix_report(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target, taken``; see ``plan_mix``."""
    rows = docs.select(F.col("doc_id").alias("_id"), F.col("source").alias("source"), word_count(F.col("text")).alias("size"))
    planned = _planned(rows, seed, WEIGHTS, MAX_REPEATS)
    return planned.select(F.col("_id").alias("doc_id"), "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself, with the columns of ``docs``.

    A document taken more than once is repeated. Where only its beginning is taken, that
    is a row of its own, which ends with the last word taken.
    """
    planned = plan_mix(docs, seed)
    text, size, more = F.col("doc.text"), F.col("size"), F.col("more")
    words = F.regexp_extract_all(text, F.lit(f"[\\x20\\x09-\\x0D]*{WORD}"), F.lit(0))
    beginning = F.array_join(F.slice(words, 1, more.cast("int")), "")
    times = F.col("passes") + F.when(more == size, 1).otherwise(0)
    none = F.array().cast("array<string>")
    whole = F.when(size > 0, F.array_repeat(text, times.cast("int"))).otherwise(none)
    part = F.when((more > 0) & (more < size), F.array(beginning)).otherwise(none)
    rows = planned.select("doc", F.explode(F.concat(whole, part)).alias("_mixed"))
    return rows.select(*[F.col("_mixed").alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
