"""Product search, source audit and periodic runs against plain versions, on rows made up for the tests."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from mercadata.llm.periodic_runs import collapse_runs, run_report
from mercadata.llm.product_search import largest_products
from mercadata.llm.source_audit import audit_sources

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(rows, k):
    rows = {i: v for i, v in rows if i is not None and v is not None and None not in v}
    out = []
    for q in rows:
        if q % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(rows[q], v)), i) for i, v in rows.items() if i != q]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def vectors(kind):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 300, (400, 12))
    if kind == "lengths":
        x *= rng.lognormal(0, 1, (400, 1))
    if kind == "ties":
        x = rng.integers(-1, 2, (400, 12))
        x[100:250] = 1
    if kind == "flat":
        x[:, 3:] /= 50
    rows = [(i, [int(v) for v in r]) for i, r in enumerate(x)]
    if kind == "odd":
        rows = rows[:60] + [(60, None), (61, [1, None]), (None, [9] * 12), (70, []), (71, [5]), (80, [2**33] * 12), (81, [2**26] * 12), (90, [0] * 12)]
    return rows[:5] if kind == "few" else rows


@pytest.mark.parametrize("kind", ["plain", "lengths", "ties", "flat", "odd", "few", "none"])
@pytest.mark.parametrize("block_bytes", [1 << 11, 1 << 26])
def test_largest_products(spark, kind, block_bytes):
    rows = vectors(kind) if kind != "none" else []
    table = spark.createDataFrame([(i, v, 1, 0) for i, v in rows], "vec_id long, vector array<long>, score int, id int")
    got = largest_products(table, "vec_id % 10 = 0", 7, block_bytes=block_bytes)
    assert sorted(map(tuple, got.collect())) == plain_search(rows, 7)


def test_repeated_vectors_count_once(spark):
    table = spark.createDataFrame([(0, [1, 2])] * 3 + [(1, [3, 4])] * 20 + [(2, [0, 1])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, largest_products(table, "vec_id = 0", 10).collect())) == [(0, 1, 1, 11), (0, 2, 2, 2)]


def plain_audit(docs, least, top):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    seen, counts = Counter(), defaultdict(Counter)
    for text, lang, source in docs:
        terms = TERM.findall((text or "").translate(lower))
        seen.update((lang or "", t) for t in set(terms))
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang in {g[0] for g in counts}:
        kept = [t for (l, t), n in seen.items() if l == lang and n >= least]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[x] for x in kept) + 2 * len(kept)) for t in kept}
        whole, p = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in groups:
            near = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            typical = [(-f(p[s][t], whole[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > whole[t]]
            for part, items in (("pair", sorted(near)), ("term", sorted(typical)[:top])):
                out += [(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(items, 1)]
    return sorted(out)


def test_source_audit(spark):
    rng = np.random.default_rng(4)
    stems = ["data", "Data", "DATEN", "écoles", "école", "日本語", "ß", "a", "antidis", "antidisestablish", "antidisestablishment", "x", "zz"]
    docs = []
    for i in range(300):
        words = [stems[k] for k in rng.zipf(1.3, 30) % len(stems)] + [f"rare{chr(97 + k)}" for k in rng.integers(0, 26, 3)]
        docs.append((" ,1".join(words), ["en", "fr", None][i % 3], [None, "a", "b", "ü", "b2"][i * i % 5]))
    docs += [(None, "en", "silent"), ("", "de", "one"), ("12 34", "de", "two"), ("few words", "es", "a"), ("antidisrare", "en", "a")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "text string, lang string, source string, n int, term string")
    for least in (10, 1):
        assert sorted(map(tuple, audit_sources(table, least, 4).collect())) == plain_audit(docs, least, 4)
    assert audit_sources(table.limit(0)).collect() == []


def plain_runs(words):
    out = set()
    n = len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            smaller = any(all(words[x] == words[x + p] for x in range(i, i + length - p)) for p in range(1, q))
            if j > i and length >= max(6, 4 * q) and not smaller:
                out.add((i, length, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def run_texts():
    rng = np.random.default_rng(6)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "a b " * 3, "a b " * 4 + "a", "x " + "a b " * 50 + "c " * 9, "é é é\t" * 7,
             "a a a a a a b " * 8]
    for i in range(150):
        parts = []
        for _ in range(3):
            unit = [f"w{k}" for k in rng.integers(0, 2 + i % 4, rng.integers(1, 30))]
            parts += (unit * 8)[:int(len(unit) * rng.uniform(0.5, 7))] + [f"w{k}" for k in rng.integers(0, 3, rng.integers(0, 6))]
        texts.append(" ".join(parts))
    return texts


def test_periodic_runs(spark):
    texts = dict(enumerate(run_texts()))
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()], "doc_id long, text string, runs string, length int")
    digests = {r.doc_id: r for r in run_report(docs).collect()}
    for r in collapse_runs(docs).collect():
        words = WORD.findall(texts[r.doc_id] or "")
        want = plain_runs(words)
        assert [tuple(x) for x in r.runs] == want
        gone = {i for s, n, q in want for i in range(s + q, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert r.collapsed_text == kept
        best = min(want, key=lambda x: (-x[1], x[0], x[2]), default=None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in want)
        assert tuple(digests[r.doc_id])[1:] == (
            len(want), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, kept)))
    assert collapse_runs(docs.limit(0)).collect() == []


def test_one_word_repeated_through_a_long_text(spark):
    docs = spark.createDataFrame([(None, "so " * 300_000)], "doc_id long, text string")
    row = collapse_runs(docs).first()
    assert ([tuple(r) for r in row.runs], row.collapsed_text) == ([(0, 300_000, 1)], "so")
