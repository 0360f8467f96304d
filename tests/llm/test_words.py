"""Source divergences, fingerprints and spelling variants against plain versions. All texts are
made up for the tests."""

from __future__ import annotations

import random
import re
import sys
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fareline.llm import divergence, minhash, spelling
from fareline.llm.texts import chunks

# Extra columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, term string, counts long, word string, n long"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", -1, "x", -1) for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeéñZ", k=rng.randint(1, 8))) for _ in range(150)]
    text = lambda n: rng.choice([" ", "-", "7"]).join(rng.choices(vocabulary, k=n))
    found = [(i, text(rng.randint(1, 60)), rng.choice(["en", "de", None]), rng.choice(["a", "b", "", None, "é"])) for i in range(150)]
    found += [(None, text(30), "en", "a"), (3, text(9), "en", "b"), (3, text(9), "en", "b"), (900, text(40_000), "en", "c")]
    found += [(901, None, "en", "silent"), (902, "", "fr", "a"), (903, "12 34", "fr", "b"), (904, "single", "it", "a")]
    return found


def plain_divergences(rows, least, top):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    docs, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        sources[lang or ""].add(source or "")
        docs[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    out = set()
    for lang, own in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        whole = Counter()
        for s in own:
            whole.update(counts[lang, s])

        def share(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {s: share(counts[lang, s]) for s in own}, share(whole)
        apart = lambda a, b: (a - b) ** 2 // (a + b)
        for s in own:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in own - {s}]
            terms = [(-apart(p[s][t], q[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -v, k) for k, (v, _, item) in enumerate(found, 1)}
    return out


def test_terms_of_a_text_cut_into_pieces():
    text = "Ab ab é\n" * 50 + "x" * 300 + " end"
    for size in (1, 7, 10_000):
        assert divergence.term_counts(text.encode(), size) == {b"ab": 100, "é".encode(): 50, b"x" * 300: 1, b"end": 1}


def batch_of(texts):
    return pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * len(texts), "source": ["a"] * len(texts)})


def test_a_long_text_has_the_same_terms_if_split_piece_by_piece():
    (_, texts), = chunks(batch_of(["Ab ab é-AB\n" * 50 + "end"]))
    for most in (10, 10_000):
        terms, doc, term, n = divergence.document_terms(texts, most)
        found = {(d, terms[t].as_py()): k for d, t, k in zip(doc.tolist(), term.tolist(), n.tolist())}
        assert found == {(0, "ab"): 150, (0, "é"): 50, (0, "end"): 1, (0, ""): 1} and len(doc) == 4


def test_terms_are_counted_for_many_documents_at_once():
    """Calls made in Python stay as many when there are more documents and terms."""

    def calls(n):
        batch, seen = batch_of([f"common {chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(n)]), []
        sys.setprofile(lambda frame, event, arg: seen.append(event))
        try:
            sent = list(divergence.counted_terms(10_000)([batch]))
        finally:
            sys.setprofile(None)
        assert sum(map(len, sent)) == n + 2
        return len(seen)

    calls(10)
    assert calls(600) < 1.5 * calls(20)


@pytest.mark.parametrize("held, block", [(400_000, 1000), (40, 1)])
def test_divergences_are_exact(spark, rows, monkeypatch, held, block):
    """Also if stripes are sent on early and terms fill many blocks."""
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    got = [tuple(r) for r in divergence.source_divergences(table(spark, rows), 10, 4, held).collect()]
    assert set(got) == plain_divergences(rows, 10, 4) and len(got) == len(set(got))
    assert divergence.source_divergences(table(spark, rows).limit(0)).collect() == []


def test_shares_do_not_overflow():
    import numpy as np

    count, total = 7 * 10**14, 9 * 10**14
    assert divergence.shares(np.array([count]), np.array([total]), 5)[0] == 1 + 10**9 * (count + 2) // (total + 10)


def jaccard(a, b):
    grams = lambda t: {tuple(w[k : k + 5]) for w in [t.split()] for k in range(max(1, len(w) - 4))}
    return len(grams(a) & grams(b)) / len(grams(a) | grams(b))


def test_likeness_estimates_common_shingles(spark):
    rng = random.Random(4)
    words = lambda n: [str(rng.randrange(10**6)) for _ in range(n)]
    pairs = []
    for n in [1, 4, 5, 9, 40, 300, 3000] * 12:
        a, kept = words(n), int(n * rng.choice([0, 0.5, 0.9, 1]))
        pairs.append((" ".join(a), "\n".join(a[:kept] + words(n - kept))))
    likeness = minhash.likeness(minhash.fingerprint(F.col("a")), minhash.fingerprint(F.col("b")))
    errors = [r.l - jaccard(r.a, r.b) for r in spark.createDataFrame(pairs, "a string, b string").select("*", likeness.alias("l")).collect()]
    assert abs(sum(errors) / len(errors)) < 0.01 and max(map(abs, errors)) < 0.16
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.032


def test_a_bin_takes_its_smallest_hash_and_empty_ones_another(spark):
    rng = random.Random(8)
    lists = [[rng.randrange(-(2**63), 2**63) for _ in range(n)] for n in (1, 3, 30, 2000)]
    frame = spark.createDataFrame([(k, h) for k, h in enumerate(lists)], "k int, h array<long>")
    smallest = minhash.smallest_by_bin(F.col("h"))
    for row in frame.select("k", smallest.alias("bins"), minhash.densified(smallest).alias("all")).collect():
        expected = [None] * minhash.BINS
        for h in sorted(lists[row.k], reverse=True):
            expected[(h + 2**63) >> (64 - minhash.BIN_BITS)] = h
        assert row.bins == expected
        order = lambda i: ((minhash.START[i] + t * minhash.STEP[i]) % minhash.BINS for t in range(minhash.BINS))
        assert row["all"] == [h if h is not None else next(expected[j] for j in order(i) if expected[j] is not None) for i, h in enumerate(expected)]


def test_fingerprints_of_odd_texts(spark, rows):
    texts = [None, "", " \n\t", "one", "one  ", "a b c d e", "a b c d e", "a b c d f", "long " * 100_000]
    frame = table(spark, [(k, t, None, None) for k, t in enumerate(texts)])
    got = {r.doc_id: r.f for r in minhash.document_fingerprints(frame).select("doc_id", minhash.as_text(F.col("fingerprint")).alias("f")).collect()}
    assert {len(f) for f in got.values()} == {minhash.BINS * minhash.STORED_BITS // 4}
    assert got[0] == got[1] == got[2] != got[3] == got[4] and got[5] == got[6] != got[7]
    assert minhash.document_fingerprints(table(spark, rows)).count() == len(rows)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_variants_equal_all_pairs(spark):
    rng = random.Random(9)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(400)}
    words |= {w[:k] + c + w[k:] for w in ["hundred", "thousandfold"] for k in range(len(w)) for c in ("", "x", w[k])}
    counts = {w: rng.choice([3, 4, 6, 9, 30, 200]) for w in words}
    near = {w: [o for o in words if abs(len(o) - len(w)) < 2 and one_edit(o, w)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 2 * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    got = spelling.variant_groups(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    expected = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert {tuple(r) for r in got} == expected and len(got) == len(words)


def test_tables_of_words_are_not_broadcast(spark, capsys):
    counts = spark.createDataFrame([("hundred", 9), ("hundrd", 3), ("hundreds", 4)], "word string, n long")
    spelling.near_words(counts).explain()
    spelling.variant_groups(counts).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_words_are_counted_in_whole_texts(spark, rows):
    expected = Counter(w for _, t, *_ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    got = {r.word: r.n for r in spelling.word_counts(table(spark, rows)).collect()}
    assert got == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}
    assert spelling.spelling_variants(table(spark, rows).limit(0)).collect() == []
