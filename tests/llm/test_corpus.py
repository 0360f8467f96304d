"""Corpus operators against brute-force versions on small, odd corpora. All texts, ratings
and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import resource
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from fareline.llm import (
    components,
    grades,
    hash_tree,
    language_model,
    line_runs,
    mixture,
    neighbours,
    outliers,
    pieces,
    repeats,
    simhash,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Extra columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, doc string, _id long"


def words(text):
    return WORD.findall(text or "")


def made_up_texts() -> list:
    """Prose with copies, near copies, shared passages, and odd texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = prose(60)
    texts = ["\n".join(prose(rng.randint(1, 40)) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    texts += [f"{prose(20)}\n{passage}\n{prose(9)}" for _ in range(6)]
    texts += [texts[0], texts[0], texts[1] + " end", texts[2].replace("a", "A", 1), texts[3]]
    texts += [None, "", None, " \n\t ", "one", "two words", "same " * 400, "x" * 30_000, prose(6000)]
    texts += ["\n".join([passage] * 3), "\n\n" + texts[5] + "\n\n", "ab" * 200]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", None][i % 7 == 0], f"s{i % 4}" if i % 9 else None, len(t or ""), -1, "x", -2) for i, t in texts.items()]
    # The frame is read several times; a written table keeps its rows in place.
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame) -> dict:
    return {r.doc_id: r for r in frame.collect()}


@pytest.mark.parametrize("order", [None, 2, 4])
def test_language_model_equals_a_plain_one(docs, texts, order):
    got = by_id(language_model.held_out_scores(docs, order) if order else language_model.held_out_scores(docs))
    order = order or 3
    tokens = {i: [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(t)] + [None] for i, t in texts.items()}
    training = [i for i in texts if zlib.crc32(str(i).encode()) % 10]
    counts = Counter(w for i in training for w in tokens[i])

    def grams(found):
        padded = [0] * (order - 1) + found
        return [tuple(padded[k : k + order]) for k in range(len(found))]

    # Weights of the grams of each length: counts of the longest, different words before the others.
    weights = {order: Counter(g for i in training for g in grams(tokens[i]))}
    for n in range(order - 1, 0, -1):
        weights[n] = Counter(g[1:] for g in weights[n + 1])
    taken = {n: language_model.discounts(*[sum(v == k for v in found.values()) for k in (1, 2, 3, 4)]) for n, found in weights.items()}
    starts, spared, distinct = Counter(), Counter(), len(counts)
    for n, found in weights.items():
        for g, v in found.items():
            starts[n, g[:-1]] += v
            spared[n, g[:-1]] += taken[n][min(v, 3)]

    def chance(gram):
        n = len(gram)
        if not n:
            return 1 / (distinct + 1)
        total, v = starts[n, gram[:-1]], weights[n][gram]
        rest = chance(gram[1:])
        return (v - taken[n][min(v, 3)] + spared[n, gram[:-1]] * rest) / total if total else rest

    opening = (0,) * (order - 1)
    assert math.isclose(sum(chance((*opening, w)) for w in [*counts, "unseen"]), 1)
    size = sum(counts.values())
    for i, found in tokens.items():
        row = got[i]
        base = sum(math.log10((counts[w] + 0.1) / (size + 0.1 * (distinct + 1))) for w in found)
        assert (row.held_out, row.n_tokens, row.n_known) == (i not in training, len(found), sum(counts[w] > 0 for w in found))
        assert row.train_tokens == size and math.isclose(row.base_score, base, rel_tol=1e-9)
        assert math.isclose(row.score, sum(math.log10(chance(g)) for g in grams(found)), rel_tol=1e-9)


def test_a_model_of_many_ranges_keeps_few_files_open(docs, monkeypatch):
    monkeypatch.setattr(language_model, "RANGE_GRAMS", 200)
    model = language_model.train(docs)
    assert sum(len(level.offsets) - 1 for level in model.levels) > 100
    allowed = resource.getrlimit(resource.RLIMIT_NOFILE)
    resource.setrlimit(resource.RLIMIT_NOFILE, (len(os.listdir("/dev/fd")) + 50, allowed[1]))
    try:
        model.scorer()
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, allowed)


def test_mix_meets_its_targets(docs, texts):
    report = by_id(mixture.mix_report(docs))
    sizes, source = {i: len(words(t)) for i, t in texts.items()}, {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    assert {i: r["size"] for i, r in report.items()} == sizes
    names = sorted({s for s in source.values() if s}) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    total = {s: sum(n for i, n in sizes.items() if source[i] == s) for s in names}
    target, free = {}, set(names)
    while True:
        share = (sum(total.values()) - sum(target.values())) / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > 3 * total[s]}
        if not full:
            break
        target |= {s: 3 * total[s] for s in full}
        free -= full
    target |= {s: share * weight[s] for s in free}
    for s in names:
        rows = [r for i, r in report.items() if source[i] == s]
        assert all(math.isclose(r.target, target[s]) and r.source_size == total[s] for r in rows)
        assert abs(sum(r.taken for r in rows) - target[s]) <= 2 * mixture.BLOCK_WORDS
        assert all(r.taken <= 3 * r["size"] for r in rows)
    assert by_id(mixture.mix_report(docs)) == report
    mixed = mixture.mixed_documents(docs)
    assert mixed.columns == docs.columns
    taken = Counter()
    for r in mixed.collect():
        taken[r.doc_id] += len(words(r.text))
    assert taken == Counter({i: r.taken for i, r in report.items() if r.taken})


def test_mix_takes_whole_documents(spark):
    text = lambda i: "\n ".join(f"w{i}-{k}" for k in range(50 + i % 200))
    # "a" is taken more than once, "b" and "c" only in part.
    rows = [(i, text(i), "abbbccccc"[i % 9]) for i in range(900)]
    mixed = mixture.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    cut = [r for r in mixed if r.text != text(r.doc_id)]
    assert all(text(r.doc_id).startswith(r.text) and len(words(text(r.doc_id))) > mixture.BLOCK_WORDS for r in cut)
    assert max(Counter(r.source for r in cut).values(), default=0) <= 1
    found = {s: {r.doc_id for r in mixed if r.source == s} for s in "abc"}
    assert len(found["a"]) == 100 and 0 < len(found["c"]) < 500


def test_texts_of_a_mix_are_shuffled_once(spark, docs, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mixture.plan_mix(docs.select("doc_id", "source", "text")).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert len(re.findall("Exchange hashpartitioning", plan)) == 1 and "SortMergeJoin" not in plan


def test_seats_follow_the_highest_quotients(spark):
    shares = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.0, "e": 1.0}
    for seats in (0, 1, 2, 7, 50):
        parties = spark.createDataFrame([(1, k, v, seats) for k, v in shares.items()], "g int, k string, share double, seats long")
        got = {r.k: r.quota for r in mixture.apportion(parties, "share", "seats", ["g"], ["k"]).collect()}
        plain = Counter()
        for _ in range(seats):
            plain[max(shares, key=lambda k: (shares[k] / (2 * plain[k] + 1), -ord(k)))] += 1
        assert got == {k: plain[k] for k in shares}


def test_grades_on_held_out_texts(spark):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    rows = []
    for i in range(1500):
        found = rng.choices(vocabulary, k=60)
        if i % 3 == 0:
            found[rng.randrange(60)] = "nastyword"
        elif i % 3 == 1:
            found = [w + "!!" for w in found]
        rows.append((i, " ".join(found), int(i % 3 != 1), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    model = grades.fit_on_ratings(table, table.where("doc_id < 1200"))
    got = grades.grade_documents(table, model).where("doc.doc_id >= 1200").select("doc.doc_id", "kept").collect()
    assert np.mean([r.kept == (r.doc_id % 3 == 2) for r in got]) > 0.97
    unrated = grades.fit_on_ratings(table, table.limit(0))
    assert grades.grade_documents(table, unrated).where("not kept").count() == 0


def test_repeated_passages_equal_a_plain_search(docs, texts):
    got, seen = by_id(repeats.passage_report(docs)), set()
    for i, text in texts.items():
        raw = (text or "").encode()
        removed = np.zeros(len(raw) + 1, bool)
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                removed[k : k + 100] = True
            seen.add(raw[k : k + 100])
        spans = int(np.sum(removed[:-1] & ~np.roll(removed, 1)[:-1]))
        kept = bytes(b for b, r in zip(raw, removed) if not r)
        row = got[i]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(raw), int(removed.sum()), spans), i
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_many_surroundings_are_compared_in_little_memory():
    rng = np.random.default_rng(5)
    n, gram = 9_000, b"g" * repeats.GRAM
    sides = rng.integers(97, 123, (n // 3, 2 * repeats.SIDE), dtype=np.uint8)
    around = []
    for k in range(n):
        side = sides[k % len(sides)].copy()
        # The second and third of three equal surroundings differ in their first or last byte.
        side[[0, -1][k % 2]] = k // len(sides)
        around.append(side[: repeats.SIDE].tobytes() + gram + side[repeats.SIDE :].tobytes())
    table = {"gram": np.full(n, 7, np.uint64), "doc": np.arange(n), "offset": np.zeros(n, np.int64), "lead": np.full(n, repeats.SIDE)}
    tracemalloc.start()
    left, right = repeats._compare(table, around)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6
    for k in range(0, n, 97):
        lefts, rights = [0], [0]
        for other in range(k % len(sides), k, len(sides)):
            same = np.frombuffer(around[k], np.uint8) == np.frombuffer(around[other], np.uint8)
            start, end = int(not same[0]), len(same) - int(not same[-1])
            lefts.append(repeats.SIDE - start)
            rights.append(end - repeats.SIDE)
        assert (left[k], right[k]) == (max(lefts), max(rights))


def test_maximal_repeats_have_all_occurrences():
    text = b"xabcabcyabcabz"
    found = {(text[o[0] : o[0] + n], tuple(sorted(o))) for n, o in repeats.maximal_repeats([text[k:] for k in range(len(text))], [-1, *text[:-1]], 2)}
    assert found == {(b"abc", (1, 4, 8)), (b"abcab", (1, 8)), (b"ab", (1, 4, 8, 11))}


def test_shards_are_stable_and_gapless(docs, texts):
    got = by_id(hash_tree.shard_documents(docs))
    slots = defaultdict(list)
    for i, r in got.items():
        raw = (texts[i] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        assert 0 <= r.shard < 40 and r.grown_shard in (r.shard, 40)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_changed_weight_moves_rows_only_through_its_subtree(spark):
    tree = hash_tree.even_tree(40)
    heavy = [hash_tree.Shard(s.shard, s.region, s.rack, 3.0 if s.shard == 7 else 1.0) for s in tree]
    keys = spark.range(4000)
    moved = keys.select(hash_tree.place(F.col("id"), tree).alias("a"), hash_tree.place(F.col("id"), heavy).alias("b")).where("a <> b").collect()
    region = {s.shard: s.region for s in tree}
    assert moved and all(region[r.b] == region[7] for r in moved)


def test_tokens_equal_the_library(docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for i, row in by_id(pieces.token_digests(docs)).items():
        ids = library.encode(texts[i] or "", add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    encoder, rng = pieces.encoder(pieces.default_model()), random.Random(2)
    parts = [" ", "  ", "\n", "a", "th", "ing", "é", "Ａ", "▁", "\t", "1", "<s>", "\x00", "🙂", "Hello"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 20)))
        assert encoder.encode(text) == " ".join(map(str, library.encode(text, add_eos=True)))


def test_rare_words_leave_the_memory_of_the_encoder(monkeypatch):
    monkeypatch.setattr(pieces, "PARTS", 50, raising=False)
    monkeypatch.setattr(pieces, "PAIRS", 40, raising=False)
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    encoder, rng = pieces.Encoder(pieces.default_model()), random.Random(3)
    for _ in range(2000):
        # A common word beside one made up for the test.
        text = "people " + "".join(rng.choices("abcdefghijklmnop", k=9))
        assert encoder.encode(text) == " ".join(map(str, library.encode(text, add_eos=True)))
        assert len(encoder) <= 50 and len(encoder.pairs) <= 40
    assert len(encoder.older) <= 50 and len(encoder.older_pairs) <= 40
    common = "▁people"
    assert common in encoder or common in encoder.older
    encoder.forget()
    assert not any(map(len, (encoder, encoder.older, encoder.pairs, encoder.older_pairs)))
    assert encoder.encode(text) == " ".join(map(str, library.encode(text, add_eos=True)))


@pytest.mark.parametrize("min_words", [line_runs.MIN_WORDS, 50])
def test_line_runs_equal_a_plain_search(docs, texts, min_words):
    got, seen = {r.doc.doc_id: r for r in line_runs.delete_repeated_runs(docs, min_words).collect()}, set()
    for i, text in texts.items():
        lines = (text or "").split("\n")
        used, removed = [k for k, line in enumerate(lines) if words(line)], set()
        for a in range(len(used)):
            size = 0
            for b in range(a, len(used)):
                size += len(words(lines[used[b]]))
                if size >= min_words:
                    run = tuple(lines[k] for k in used[a : b + 1])
                    removed |= set(used[a : b + 1]) if run in seen else set()
                    seen.add(run)
        left = [line for line in (got[i].text or "").split("\n") if words(line)]
        assert left == [lines[k] for k in used if k not in removed], i
        assert removed or got[i].text == text


def test_short_repeated_lines_are_deleted(spark):
    common, passage = "Share this page with friends", ["the end of it", "a whole line here", "and another whole one", "the start of"]
    own = lambda i: f"only text {i} says this {i}"
    rows = [(i, f"{own(i)}\n{common}\n{own(-i - 1)}\nYes.") for i in range(40)]
    # The passage begins and ends inside lines of both texts.
    rows += [(i, "\n".join([f"{i} before {passage[0]}", *passage[1:3], f"{passage[3]} {i} after"])) for i in (50, 51)]
    got = {r.doc.doc_id: r.text for r in line_runs.delete_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == rows[0][1] and got[50] == rows[40][1]
    assert all(got[i] == f"{own(i)}\n{own(-i - 1)}\nYes." for i in range(1, 40))
    assert got[51] == "51 before the end of it\nthe start of 51 after"


def plain_fingerprint(text, size=3):
    found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
    shingles = [" ".join(found[k : k + size]) for k in range(max(1, len(found) - size + 1))] if found else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("part", [1, 50, 1 << 20])
def test_fingerprints_of_texts_read_in_parts(texts, part, monkeypatch):
    monkeypatch.setattr(simhash, "PART_BYTES", part)
    for text in [*list(texts.values())[-20:], "A b", " a B c ", "a b c d", "É a\x0bb\u00a0c d"]:
        for size in (1, 3, 5):
            assert simhash.fingerprint(text, size) == plain_fingerprint(text, size)


def test_near_duplicates_equal_all_pairs(docs, texts):
    got = by_id(simhash.near_duplicates(docs))
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    root = {i: i for i in texts}
    for _ in texts:
        for i, a in prints.items():
            root[i] = min(root[j] for j, b in prints.items() if (a ^ b).bit_count() <= 3)
    assert {i: r.component_id for i, r in got.items()} == root


def test_one_row_of_each_group_is_kept(spark):
    one, other, third = ("some words of a text " * 5, "quite different content here " * 5, "a third thing to read " * 5)
    rows = [(1, one), (1, one), (2, one), (None, one), (None, other), (None, other), (None, third), (3, third), (3, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, one), (None, other), (3, third)])


def test_crowded_fingerprints_are_linked_whole(spark, monkeypatch):
    rng = random.Random(4)
    centre, far = rng.getrandbits(63), rng.getrandbits(63)
    bits = {centre ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(300)} | {far}
    monkeypatch.setattr(simhash, "SLICE", 40)
    links = simhash.near_links(spark.createDataFrame([(b,) for b in bits], "bits long"))
    assert links.count() < 30 * len(bits)
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    assert far not in roots and set(roots.values()) == {min(bits - {far})} and len(roots) == len(bits) - 1


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in components.connected_components(links).collect()} == {1}


def test_nearest_vectors_found(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 16))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0])]
    got = defaultdict(list)
    for r in neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).orderBy("rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 20))
    hits = 0
    for q, found in got.items():
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(1500) if i != q), key=lambda i: (-round(scores[i], 9), i))[:20]
        hits += len(set(best) & {i for i, _ in found})
        assert len(found) == 20 and all(math.isclose(s, scores[i], abs_tol=1e-9) for i, s in found)
        assert [s for _, s in found] == sorted((s for _, s in found), reverse=True)
    assert hits / 20 / len(got) > 0.9
    assert [i for i, _ in got[120]] == list(range(100, 120))


def test_text_counts_and_outliers(docs, texts):
    for i, row in by_id(outliers.check_documents(docs)).items():
        text, found = texts[i] or "", words(texts[i])
        windows = Counter(tuple(found[k : k + 8]) for k in range(len(found) - 7))
        covered = {k + j for k in range(len(found) - 7) if windows[tuple(found[k : k + 8])] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if words(line)]
        expected = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(found) < 20 or 100 * len(covered) > 30 * len(found))
        assert not (row.base_failed and row.kept)


def test_outliers_of_a_group_are_rejected(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(500)]
    text = lambda i: " ".join(w + "###" * (i % 10 == 0) for w in rng.choices(vocabulary, k=80))
    table = spark.createDataFrame([(i, text(i), "en", "a") for i in range(600)], "doc_id long, text string, lang string, source string")
    assert {i for i, r in by_id(outliers.check_documents(table)).items() if not r.kept} == set(range(0, 600, 10))


def test_estimate_has_the_smallest_determinant(spark):
    """Compared with the best of many random starts, each concentrated until it settles."""
    rng = np.random.default_rng(7)
    x = rng.normal(size=(600, outliers.DIMS)) * [1, 2, 0.5, 1, 3]
    x[:, 1] += x[:, 0]
    x[:130] = rng.normal(size=(130, outliers.DIMS)) * 0.3 + 8
    size = int(outliers.COVERED * len(x))
    best = (np.inf, None, None)
    for _ in range(40):
        near = rng.choice(len(x), 20, replace=False)
        for _ in range(30):
            mean, covariance = x[near].mean(axis=0), np.cov(x[near].T, bias=True)
            off = x - mean
            near = np.argsort(np.einsum("ni,ij,nj->n", off, np.linalg.inv(covariance), off))[:size]
        best = min(best, (np.linalg.slogdet(covariance)[1], mean.tolist(), covariance.tolist()))
    fit = outliers.fit_groups(spark.createDataFrame([("g", r.tolist()) for r in x], "group string, x array<double>")).first()
    found, plain = np.reshape(fit.covariance, (outliers.DIMS, -1)), np.array(best[2])
    alike = lambda c: c / np.exp(np.linalg.slogdet(c)[1] / outliers.DIMS)
    assert fit.rows == 600 and np.allclose(fit["mean"], best[1], atol=0.15)
    assert np.allclose(alike(found), alike(plain), atol=0.4)


def test_small_sources_lean_on_wider_ones(spark):
    """One row more never changes a source's limits by much, and a source of one row has some."""
    rng = np.random.default_rng(8)
    spread = np.diag(outliers.FLOORS**2).ravel()
    limits = []
    for rows in (1, 199, 200, 201, 10**6):
        fits = [("en", "a", "0", rows, np.full(outliers.DIMS, 1.0), spread), ("en", "a", "2", 10**6, np.zeros(outliers.DIMS), 4 * spread)]
        limits.append(outliers._drawn_together(pd.DataFrame(fits, columns=["lang", "source", "group", "rows", "mean", "covariance"])).iloc[0])
    means = [r["mean"][0] for r in limits]
    assert means == sorted(means) and means[0] < 0.01 and means[3] - means[1] < 0.01 and means[4] > 0.99
    text = lambda: " ".join("".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(60))
    table = [(i, text(), "en", "large" if i else None) for i in range(300)] + [(300, "#### " * 2 + "$$$ %%% " * 3 + " ".join(f"|{k}|<>#" for k in range(60)), "en", "new")]
    got = by_id(outliers.check_documents(spark.createDataFrame(table, "doc_id long, text string, lang string, source string")))
    assert {i for i, r in got.items() if not r.kept} == {300} and got[0].distance is not None


@pytest.mark.parametrize(
    "operator",
    [
        language_model.held_out_scores, mixture.mix_report, mixture.mixed_documents, repeats.passage_report,
        hash_tree.shard_documents, pieces.token_digests, pieces.encode_documents, line_runs.delete_repeated_runs,
        simhash.near_duplicates, outliers.check_documents,
    ],
)
def test_an_empty_table_gives_an_empty_result(nothing, operator):
    assert operator(nothing).collect() == []


def test_no_vectors_give_no_neighbours(spark):
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).collect() == []


def test_pipeline_stages_hand_on_the_same_columns(spark, data_root, docs):
    tables = os.path.join(data_root, "sf0.001")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, tables)
        assert found.columns == docs.columns, name
        assert found.count() <= 3 * docs.count()
    ids = corpus_pipeline.run(spark, tables)
    assert ids.columns == ["doc_id", "ids"] and ids.count() > 0


@pytest.mark.parametrize("bits, size", [(0, 1), (0, 5000), (3, 70_000), (20, 40)])
def test_model_arrays_keep_every_key_and_number(tmp_path, bits, size):
    rng = np.random.default_rng(size)
    part = (1 << bits) - 1
    keys = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64) >> np.uint64(bits) | np.uint64(part << (64 - bits) if bits else 0))
    language_model.Keys.save(f"{tmp_path}/k", part, bits, keys)
    held = language_model.Keys(f"{tmp_path}/k", part, bits)
    assert (held.all() == keys).all()
    asked = np.sort(np.concatenate([keys[::3], keys[::5] ^ np.uint64(1)]))
    at, hit = held.find(asked)
    assert (hit == np.isin(asked, keys)).all() and (keys[at[hit]] == asked[hit]).all()
    numbers = rng.choice([0, 1, 14, 15, 255, 10**6], size)
    language_model.Numbers.save(f"{tmp_path}/n", numbers)
    places = rng.permutation(size)
    assert (language_model.Numbers(f"{tmp_path}/n")[places] == numbers[places]).all()
