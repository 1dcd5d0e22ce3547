"""Text operators against plain brute-force versions, on small rows made up for the tests."""

import hashlib
import math
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercadata.llm.components import components
from mercadata.llm.decontaminate import leaked_items
from mercadata.llm.fingerprints import fingerprint_documents
from mercadata.llm.html_text import extract_text, visible_text
from mercadata.llm.jaccard_tree import jaccard_classes, tree_links
from mercadata.llm.lattice import log_shares, score_texts, vocabulary
from mercadata.llm.mixture import sample_mixture
from mercadata.llm.quality import score, train
from mercadata.llm.sharding import place, regions, shard_documents, with_shard
from mercadata.llm.suffix_dedup import LENGTH, WIDTH, in_smaller, remove_repeated_strings, suffix_array
from mercadata.llm.window_dedup import remove_repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, score string, block int"


def words(rng, n):
    return [f"w{k}" for k in rng.integers(0, 5000, n)]


@pytest.fixture(scope="module")
def texts():
    """Passages shared between texts, exact and near copies, and odd texts."""
    rng = np.random.default_rng(5)
    shared = [words(rng, 40) for _ in range(3)]
    out = {}
    for i in range(60):
        out[i] = " ".join(words(rng, 30) + shared[i % 3][i % 5:] * (i % 4 > 0) + words(rng, 20))
    for i in range(60, 80):
        near = out[i - 60].split(" ")
        near[i % len(near)] = "changed"
        out[i] = " ".join(near)
    out[80], out[81] = out[3], out[3].upper()
    return out | {90: None, 91: "", 92: " \n\t", 93: "one two", 94: "One TWO", 95: "é" * 70, 96: "x" + "é" * 70, 97: "a b " * 60, 98: "ß\u0000 z" * 30}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "old", 1) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def cut(units, size, texts):
    """Marks of the units that a run of ``size`` which starts in a smaller document covers."""
    first, out = {}, {}
    for i in sorted(texts):
        u = units(texts[i])
        marks = bytearray(len(u))
        for k in range(len(u) - size + 1):
            if first.setdefault(tuple(u[k:k + size]), i) < i:
                marks[k:k + size] = b"\1" * size
        out[i] = u, bytes(marks)
    return out


def test_window_removal(docs, texts):
    got = {r.doc_id: r for r in remove_repeated_windows(docs).collect()}
    for i, (u, marks) in cut(lambda t: WORD.findall(t or ""), 13, texts).items():
        kept = " ".join(w for w, gone in zip(u, marks, strict=True) if not gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(u), sum(marks), kept)


def test_string_removal(docs, texts):
    got = {r.doc_id: r for r in remove_repeated_strings(docs).collect()}
    for i, (u, marks) in cut(lambda t: (t or "").encode(), 50, texts).items():
        kept = bytes(b for b, gone in zip(u, marks, strict=True) if not gone)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(u), sum(marks), len(re.findall(b"\1+", marks)))
        assert bytes(got[i].kept_text) == kept


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(1)
    for n in range(60):
        text = rng.integers(0, 1 + n % 4, n)
        assert suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def test_repeats_among_many_texts_take_seconds():
    rng = np.random.default_rng(2)
    n, half = 200_000, 100_000
    text = rng.integers(97, 123, (n, WIDTH), np.uint8)
    text[half:, :60] = text[:half, :60]  # 11 equal strings in every pair
    text[half:, 60] = text[:half, 60] ^ 1
    anchor = np.full(n, 32)
    records = {"hash": np.arange(n, dtype=np.uint64) % half, "same": np.arange(n), "doc": np.arange(n), "size": np.full(n, WIDTH),
               "anchor": anchor, "text": text}
    begun = time.process_time()
    found = in_smaller(records)
    assert time.process_time() - begun < 4
    assert not found[:half].any() and (found[half:] == (1 << 60 - LENGTH + 1) - 1).all()


def family(rng, members, words, changes):
    """Shingles of copies of one text, each with some words changed."""
    base = rng.integers(0, 1 << 40, words)
    for _ in range(members):
        own = base.copy()
        own[rng.integers(0, words, changes)] = rng.integers(0, 1 << 40, changes)
        yield np.unique(own[:-1] * 3 + own[1:] * 5).astype(np.uint64)


@pytest.mark.parametrize("changes", [0, 1, 2, 3, 5])
def test_tree_links_join_what_all_pairs_would(changes):
    rng = np.random.default_rng(changes)
    sets = [s for n in (30, 45) for s in family(rng, 40, n, changes)] + list(family(rng, 1, 9, 0))
    sets = [sets[i] for i in rng.permutation(len(sets))]
    linked = lambda a, b: 185 * len(np.intersect1d(a, b)) >= 85 * (len(a) + len(b))
    want = components_of(len(sets), [(i, j) for i in range(len(sets)) for j in range(i) if linked(sets[i], sets[j])])
    assert components_of(len(sets), tree_links(np.arange(len(sets)), sets, 85)) == want


def components_of(n, links):
    low = list(range(n))
    for a, b in links:
        old, new = max(low[a], low[b]), min(low[a], low[b])
        low = [new if x == old else x for x in low]
    return low


def test_near_copies_below_the_limit_take_seconds():
    sets = list(family(np.random.default_rng(2), 3000, 100, 8))
    start = time.perf_counter()
    assert tree_links(np.arange(3000), sets, 85) == []
    assert time.perf_counter() - start < 60


def test_similarity_classes(docs, texts):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").translate(lower))
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    low = {i: i for i in sets}
    for _ in sets:  # enough passes for any chain of links
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
        if _ > 4:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_classes(docs).collect()}
    assert got == {i: (len(s), low[i]) for i, s in sets.items()}


def test_every_text_of_a_repeated_id_is_compared(spark):
    rng = np.random.default_rng(6)
    one, two = words(rng, 80), words(rng, 80)
    rows = [(5, one), (5, two), (7, [*one, "more"]), (9, [*two, "more"]), (3, two), (11, words(rng, 80))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in jaccard_classes(docs).collect()}
    assert got == {(3, 3), (5, 3), (7, 3), (9, 3), (11, 11)}


def test_components_of_a_long_path(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(40)}


def test_lattice_scores(docs, texts):
    held = F.col("doc_id") % 5 == 0
    got = {r.doc_id: r for r in score_texts(docs, [("▁w", -1.0), ("1", -2.0), ("23", -3.0)], held).collect()}
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    tokens = {i: [*WORD.findall((t or "").translate(lower)), None] for i, t in texts.items()}
    count = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    total, kinds = sum(count.values()), len(count)
    for i, ws in tokens.items():
        base = sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in ws)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in count for w in ws), total)
        assert all(math.isfinite(x) and x < 0 for x in (got[i].score, got[i].phrase_score))


def test_score_sums_over_every_cut_into_pieces(spark):
    scored = [("▁a", -1.0), ("b", -2.0), ("▁ab", -3.0), ("ab", -4.0), ("ba", -5.0)]
    pieces = vocabulary(scored)
    share = dict(zip(zip(pieces.first.tolist(), pieces.texts), np.exp(log_shares(pieces.first, pieces.weight)), strict=False))
    stop_word = np.exp(log_shares(pieces.first, pieces.weight))[-1]

    def cuts(word: bytes, first: bool = True) -> float:
        if not word:
            return stop_word
        return sum(share.get((first, word[:k]), 0.0) * cuts(word[k:], False) for k in range(1, len(word) + 1))

    texts = ["abab ba", "a", "b abba", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stop = (len(texts) + 1) / (sum(len(t.split()) + 1 for t in texts) + 2)
    for r in score_texts(docs, scored, F.lit(False), rounds=0).collect():
        words = texts[r.doc_id].encode().split()
        assert r.score == pytest.approx(math.log10(stop) + sum(math.log10((1 - stop) * cuts(w)) for w in words))


def test_probabilities_of_all_short_texts_sum_to_at_most_one(spark):
    """A made-up alphabet of two letters; every text of up to two words of up to two letters."""
    kinds = ["a", "b", "aa", "ab", "ba", "bb"]
    every = ["", *kinds, *(f"{x} {y}" for x in kinds for y in kinds)]
    train = ["a", "a", "a b", "a b", "ab", "", "b a", "a b"]
    docs = spark.createDataFrame([(i, t, i >= len(train)) for i, t in enumerate(train + every)], "doc_id long, text string, held boolean")
    got = score_texts(docs, [("▁a", -1.0), ("b", -2.0)], F.col("held")).where("held_out").collect()
    assert 0.5 < sum(10**r.phrase_score for r in got) <= 1
    assert 0 < sum(10**r.score for r in got) <= 1


def test_known_passages_are_likelier_than_their_words(spark):
    rng = np.random.default_rng(5)
    passage = words(rng, 200)
    shuffled = [passage[i] for i in rng.permutation(200)]
    docs = spark.createDataFrame([(1, " ".join(passage)), (2, " ".join(passage)), (3, " ".join(shuffled))], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, [("▁a", 0.0)], F.col("doc_id") > 1).collect()}
    assert got[2].base_score == pytest.approx(got[3].base_score)
    assert got[2].phrase_score > got[3].phrase_score + 100
    assert got[2].score == pytest.approx(got[3].score)


def test_leaks_are_found_whole_and_edited(spark):
    rng = np.random.default_rng(3)
    item, other, around = words(rng, 30), words(rng, 30), words(rng, 200)
    edited = item.copy()
    edited[7], edited[20] = "new", "words"
    del edited[13]
    docs = spark.createDataFrame([(1, " ".join(around + item)), (2, " ".join([*around[:50], *edited, *around])), (3, " ".join(around)),
                                  (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, "two words"), (10, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in leaked_items(docs, items).collect()}
    assert got.keys() == {(1, 7), (2, 7)}
    assert got[1, 7] == 1 and 0.7 < got[2, 7] < 1


@pytest.mark.parametrize("step", [4, 5])
def test_leaks_are_found_with_changes_all_over(spark, step):
    """Made-up items with every fourth or fifth word changed, next to texts that share one phrase with them."""
    rng = np.random.default_rng(4)
    item, around = words(rng, 50), words(rng, 100)
    edited = [f"new{k}" if k % step == step - 1 else w for k, w in enumerate(item)]
    rows = [(1, " ".join([*around, *edited, *around])), (2, " ".join(item))]
    rows += [(k, " ".join([*words(rng, 40), *item[:3], *words(rng, 40)])) for k in range(3, 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: r.similarity for r in leaked_items(docs, items).collect()}
    changed = 50 // step
    assert got == {1: pytest.approx((2 * (50 - changed) - changed + (50 % step == 0)) / 100), 2: 1}


def test_fingerprints_follow_the_text(docs, texts):
    got = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    order = sorted(texts, reverse=True)
    prints = {}
    for i, after in zip(order, [*order[1:], order[0]], strict=True):
        text, following = texts[i] or "", texts[after] or ""
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].common_start == next((k for k, (a, b) in enumerate(zip(text, edited, strict=False)) if a != b), min(len(text), len(edited)))
        assert prints.setdefault(text, got[i].fingerprint) == got[i].fingerprint
        assert 0 <= got[i].near_next <= 1 and (text != edited or got[i].near_edited == 1)
    assert len(set(prints.values())) == len(prints)


def test_quality_learns_from_good_texts_and_web_text(spark):
    rng = np.random.default_rng(9)
    rows = [(i, "; ".join(words(rng, 60)) if i % 4 == 0 else " ".join(words(rng, 60)), "s", "old", 1) for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None, "s", "old", 1)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 400, 3)], "doc_id long, quality int")
    out = {r.doc_id: r for r in score(docs, train(docs, labels, F.col("doc_id") % 5 != 0)).collect()}
    assert len(out) == 401 and 0 <= out[1000].score <= 1 and out[0].block == 1
    assert sum((out[i].score >= 0.5) == (i % 4 != 0) for i in range(0, 400, 5)) >= 78


def test_mixture_meets_its_targets(spark, docs):
    targets = {"source": spark.createDataFrame([("s0", 0.5), ("s1", 0.2), ("s2", 0.2), (None, 0.1)], "source string, share double")}
    out = sample_mixture(docs, {"source": F.col("source")}, F.length("text"), targets)
    shares = {r[0]: r[1] for r in out.groupBy("source").agg(F.sum(F.col("tokens") * F.col("weight"))).collect()}
    total = sum(shares.values())
    assert {k: round(v / total, 2) for k, v in shares.items()} == {"s0": 0.5, "s1": 0.2, "s2": 0.2, None: 0.1}
    assert out.count() == docs.count() and out.where("probability < 0 or probability > 1").count() == 0


def test_one_odd_row_does_not_thin_the_mixture(spark):
    rows = [(i, "x" * 1000, f"s{i % 3 % 2}") for i in range(3000)]
    for odd in ([], [(9999, "x" * 5, None)]):
        docs = spark.createDataFrame(rows + odd, "doc_id long, text string, source string")
        for keep in (0.4, 0.9):
            out = sample_mixture(docs, {"source": F.col("source")}, F.length("text"), power=0.5, keep=keep)
            share = F.sum(F.col("tokens") * F.col("probability")) / F.sum("tokens")
            assert out.agg(share).first()[0] == pytest.approx(keep)
            assert [r.probability for r in out.where("source is null").collect()] == [1.0] * len(odd)


def test_shards(spark, docs):
    rows = shard_documents(docs.union(docs.limit(5))).collect()
    by = Counter(r.shard for r in rows)
    assert {(r.shard, r.slot) for r in rows} == {(s, k) for s, n in by.items() for k in range(n)}
    assert all(r.grown_shard in (r.shard, 16) for r in rows)
    tree = regions(8)
    shares = spark.range(20_000).select(place(F.col("id"), with_shard(tree, "8", 8.0)).alias("s")).groupBy("s").count()
    assert 0.47 < {r[0]: r[1] for r in shares.collect()}["8"] / 20_000 < 0.53  # half of the weight


def test_page_layout(spark):
    page = """<title>no</title><h1>A &amp; b</h1><p>one <b>two</b><p>three<div hidden>no</div><ol><li>x<li>y</ol>
        <table><tr><th>Name<th>Age<tr><td>Bo<td>7</table><script>no</script>end"""
    assert visible_text(page) == "A & b\n\none two\n\nthree\n\n1. x\n2. y\n\nName  Age\nBo    7\n\nend"
    pages = spark.createDataFrame([(1, page, "u"), (2, None, "u"), (3, "", "u"), (4, "<div>" * 3000 + "deep", "u"), (5, "a < b", "u")],
                                  "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert (got[2], got[3], got[4], got[5]) == ("", "", "deep", "a < b")


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><p>Hello", "<head><meta charset=x>\n<style>a</style> Hello", "<head><head><title>T</title><b>Hello</b>",
    "<html><head><title>T</title></head><body>Hello", "<head><title>T</title><body><p>Hello"])
def test_a_page_may_leave_out_where_its_head_ends(page):
    assert visible_text(page) == "Hello"


def test_only_attributes_hide_an_element():
    shown = ['class="card hidden md:block"', 'title="A hidden gem"', "data-x='hidden'", "aria-hidden=true", 'title="style=\'display:none\'"']
    gone = ["hidden", 'class="a" HIDDEN', 'hidden=""', "class=a hidden=until-found", 'style="color:red; display : none"',
            "style=display:none", "style='visibility:hidden'"]
    assert [visible_text(f"<div {x}>text</div>") for x in shown + gone] == ["text"] * len(shown) + [""] * len(gone)


def test_text_outside_table_cells_comes_before_the_table():
    page = "<table>one <b>two</b><caption>Title</caption><tbody>three <tr>four <i>five</i> six<td>a<td>b</tr></table>"
    assert visible_text(page) == "one two\nTitle\nthree four five six\na  b"


def test_blocks_with_nothing_to_compare(spark):
    one = spark.createDataFrame([(1, " ".join(words(np.random.default_rng(8), 100)))], "doc_id long, text string")
    blank = spark.createDataFrame([(1, " ")], "doc_id long, text string")
    for docs in (one, blank):
        text = docs.first().text
        assert [(r.n_removed, bytes(r.kept_text)) for r in remove_repeated_strings(docs).collect()] == [(0, text.encode())]
        assert [(r.n_removed, r.kept_text) for r in remove_repeated_windows(docs).collect()] == [(0, text.strip())]
        assert [r.component_id for r in jaccard_classes(docs).collect()] == [1]


def test_empty_tables(spark, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert remove_repeated_windows(empty).count() == 0
    assert remove_repeated_strings(empty).count() == 0
    assert jaccard_classes(empty).count() == 0
    assert score_texts(empty, [("▁a", 0.0)], F.lit(False)).count() == 0
    assert leaked_items(empty, items).count() == 0
    assert fingerprint_documents(empty).count() == 0
    assert score(empty, train(empty, labels, F.lit(True))).count() == 0
    assert sample_mixture(empty, {"source": F.col("source")}, F.length("text")).count() == 0
    assert shard_documents(empty).count() == 0


def test_unclosed_tags_and_quotes_take_one_pass():
    start = time.perf_counter()
    assert visible_text("if a <b and c " * 100_000).startswith("if a <b and c if a")
    assert visible_text("<p>x</p>" + "<a " * 300_000 + '"').startswith("x")
    assert visible_text('<a title=">" ' * 100_000 + '"') is not None
    assert time.perf_counter() - start < 20


def test_spanning_cells_keep_columns_aligned():
    page = ("<table><tr><th colspan=2>Name<th>Age<th>Town</tr><tr><td>Bo<td>Li<td rowspan='2'>7<td>Ulm</tr>"
            "<tr><td>Al<td>Ray<td>Bonn</tr></table>")
    assert visible_text(page) == "Name     Age  Town\nBo  Li   7    Ulm\nAl  Ray       Bonn"


def test_style_rules_hide_elements():
    style = "<style>/* .c{display:none} */ .a, #b { color:red; display: none } @media print { .c {display:none} } b.d{display:none}</style>"
    page = style + "<p class='x a'>1</p><p id=b>2</p><p class=c>3</p><b class=d>4</b>"
    assert visible_text(page) == "3\n\n4"
    assert visible_text("<textarea>t</textarea><button>Go</button>now") == "t Go now"
