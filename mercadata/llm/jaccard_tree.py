"""Exact similarity join of documents on word n-grams, with a prefix tree.

All n-grams get one order, rare ones first. Two sets that share enough must share one of their
first n-grams in that order, and most of these occur in one document only, so few documents have
any candidate. Candidates that hang together form a group. Inside a group the sets, common
n-grams first, are stored in a prefix tree: hundreds of sets are compared with all members of a
subtree at once, the overlap found so far is shared by everything below, and a subtree is left as
soon as the n-grams still to come cannot reach the threshold, or when all its members are already
known to be in the set's own class.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadata.llm import spans
from mercadata.llm.components import components
from mercadata.llm.exchange import Corpus, Records, group_starts, stored
from mercadata.operators.skew import salted_join

PROFILE = "doc_id long, n_shingles long, signature array<long>, first array<long>, grams binary"
PART_BYTES = 8 << 20
MARKS = 16 << 20  # marks of n-grams by set that a task holds at once


def shingle_sets(texts: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, in that order; A-Z count as lower case."""
    buf, offsets = spans.buffer_of(texts["text"])
    buf = spans.lower_ascii(buf)
    words = spans.words_of(buf, offsets)
    h = spans.span_hashes(buf, words.start, words.end)
    at = np.arange(max(0, len(h) - size + 1))
    at = at[words.doc[at] == words.doc[at + size - 1]]
    docs, hashes = [words.doc[at]], [spans.shingle_hashes(h, size)[at]]
    n = np.diff(words.first)
    for k in range(1, size):  # short texts are one shingle
        short = np.flatnonzero(n == k)
        docs.append(short)
        hashes.append(spans.shingle_hashes(h, k)[words.first[short]] if len(short) else np.zeros(0, np.uint64))
    doc, hashed = np.concatenate(docs), np.concatenate(hashes)
    order = np.lexsort((hashed, doc))
    order = order[group_starts(doc[order], hashed[order])]
    return doc[order], hashed[order]


def rarity(records: Records) -> np.ndarray:
    """0 for a shingle of one document, more for more documents, on a log scale."""
    order = np.argsort(records["hash"], kind="stable")
    group = np.cumsum(group_starts(records["hash"][order])) - 1
    total = np.bincount(group, records["docs"][order])
    out = np.zeros(len(order))
    out[order] = np.minimum(255, np.ceil(8 * np.log2(total)))[group] if len(group) else 0
    return out


class Node(NamedTuple):
    """A shared stretch of the sets ``low`` to ``high``: the n-grams up to ``depth`` from the root."""

    grams: np.ndarray
    low: int
    high: int
    depth: int
    children: list


def tree(sets: list[np.ndarray]) -> Node:
    """The prefix tree of sorted sets, unary paths joined into one node and each set a leaf of its own."""
    common = np.zeros(len(sets), np.int64)  # n-grams that a set and the one before it begin with
    for i in range(1, len(sets)):
        n = min(len(sets[i - 1]), len(sets[i]))
        apart = sets[i - 1][:n] != sets[i][:n]
        common[i] = apart.argmax() if apart.any() else n

    def node(low: int, high: int, above: int) -> Node:
        depth = int(common[low + 1:high].min()) if high - low > 1 else len(sets[low])
        return Node(sets[low][above:depth], low, high, depth, [])

    top = node(0, len(sets), 0)
    todo = [top]
    while todo:
        at = todo.pop()
        if at.high - at.low > 1:
            cuts = [at.low, *(at.low + 1 + np.flatnonzero(common[at.low + 1:at.high] == at.depth)), at.high]
            at.children.extend(node(a, b, at.depth) for a, b in zip(cuts[:-1], cuts[1:], strict=True))
            todo.extend(at.children)
    return top


def tree_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs with a similarity of ``percent`` would.

    Many sets go down the tree together, each with its own overlap so far. Only n-grams that two sets
    share are in the tree; the others just count in the sizes, so that sets with many leave early.
    """
    size = np.array([len(s) for s in sets])
    _, local, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    shared = counts[local] > 1
    owner, grams = np.repeat(np.arange(len(sets)), size)[shared], rank[local[shared]]
    grams = grams[np.lexsort((grams, owner))]
    sets = np.split(grams, np.cumsum(np.bincount(owner, minlength=len(sets)))[:-1])
    order = np.array(sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes()))
    sets, ids, size = [sets[i] for i in order], ids[order], size[order]
    length, label, links = np.array([len(s) for s in sets]), np.arange(len(sets)), []
    root, kinds = tree(sets), int(np.count_nonzero(counts > 1))
    together = int(np.clip(MARKS // (kinds + 1), 1, 512))
    for first in range(0, len(sets), together):
        some = np.arange(first, min(first + together, len(sets)))
        has = np.zeros((kinds + 1, len(some)), np.uint8)
        has[np.concatenate([sets[i] for i in some]) + 1, np.repeat(np.arange(len(some)), length[some])] = 1
        passed = np.cumsum(has, 0, dtype=np.int32)  # of each set's own n-grams, those up to a place in the order
        todo = [(root, np.zeros(len(some), np.int64))]
        while todo:
            node, overlap = todo.pop()
            if node.high <= first + 1:
                continue  # an earlier round compared these
            inside = slice(node.low, node.high)
            if len(node.grams):
                overlap = overlap + has[node.grams + 1].sum(0, dtype=np.int64)
            last = sets[node.low][node.depth - 1] + 1 if node.depth else 0
            most = overlap + np.minimum(length[some] - passed[last], length[inside].max() - node.depth)
            near = (100 + percent) * most >= percent * (size[some] + size[inside].min())
            if near.any() and (label[inside] == label[node.low]).all():
                near &= label[some] != label[node.low]
            if not near.any():
                continue
            todo.extend((child, overlap) for child in node.children)
            if not node.children:
                for i in some[near]:
                    if label[i] != label[node.low]:
                        links.append((int(ids[i]), int(ids[node.low])))
                        label[label == label[node.low]] = label[i]
    return links


def jaccard_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4,
                    percent: int = 85) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least ``percent`` on ``size``-word shingles.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links,
    one row per input row. Texts under ``size`` words are one shingle. Missing and blank texts
    have none and are linked with nothing. Rows that repeat an id share its class.
    """
    corpus = Corpus(docs, id_col, text_col)

    def counted(texts: pa.Table, _: list[np.ndarray]) -> Records:
        hashes, n = np.unique(shingle_sets(texts, size)[1], return_counts=True)
        return {"hash": hashes, "docs": n}

    def profile(texts: pa.Table, found: list[np.ndarray]) -> pa.Table:
        doc, hashes = shingle_sets(texts, size)
        code = found[0][np.unique(hashes, return_inverse=True)[1]] if len(hashes) else np.zeros(0, np.uint8)
        order = np.lexsort((hashes, code, doc))
        hashes, code = hashes[order], code[order]
        cuts = np.searchsorted(doc, np.arange(texts.num_rows + 1))
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(spans.mix(hashes ^ np.uint64(k)))]) for k in (1, 2)]
        signature = np.stack([s[cuts[1:]] - s[cuts[:-1]] for s in sums], 1).view(np.int64).tolist()
        rows = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            n = int(b - a)
            head = slice(a, a + n - -(-percent * n // 100) + 1)
            first = hashes[head][code[head] > 0].view(np.int64) if n else []
            rows.append((n, first, hashes[a:b].tobytes() if len(first) else None))
        n, first, grams = zip(*rows, strict=True)
        return pa.table({"doc_id": texts["doc_id"], "n_shingles": pa.array(n, pa.int64()),
                         "signature": pa.array(signature, pa.list_(pa.int64())),
                         "first": pa.array(first, pa.list_(pa.int64())), "grams": pa.array(grams, pa.binary())})

    corpus.ask(counted, rarity, docs="u4")
    profiles = stored(corpus.each(profile, PROFILE), "profiles")
    # Equal sets go on as one, under their smallest id.
    alike = profiles.where("size(first) > 0 and doc_id is not null").groupBy("signature", "n_shingles")
    alike = stored(alike.agg(F.min("doc_id").alias("node")), "alike")
    single = profiles.join(alike.withColumnRenamed("node", "doc_id"), ["doc_id", "signature", "n_shingles"]).withColumnRenamed(
        "doc_id", "node").dropDuplicates(["node", "signature", "n_shingles"])
    groups = components(candidate_links(single, percent))
    # An id with several texts holds their classes together.
    twins = profiles.where("size(first) > 0 and doc_id is not null").select("doc_id", "signature")
    own = salted_join(twins, alike.select("signature", "node"), "signature").select("doc_id", "node").distinct()
    joined = own.groupBy("doc_id").agg(F.min("node").alias("a"), F.collect_list("node").alias("nodes")).where(
        "size(nodes) > 1").select("a", F.explode("nodes").alias("b"))
    found = components(group_links(single, groups, percent).union(joined))
    classes = own.join(found, "node", "left").select(
        "doc_id", F.coalesce("component", "node").alias("component_id"))
    classes = classes.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return profiles.select("doc_id", "n_shingles").join(classes, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id"))


def candidate_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that hold together all sets which share a first n-gram and may be similar by size."""
    band = F.floor(F.log("n_shingles") / -F.log(F.lit(percent / 100)) + 1e-9)
    posts = sets.select("node", band.alias("own"), F.explode("first").alias("gram")).select(
        "node", "gram", F.explode(F.array("own", F.col("own") + 1)).alias("band"))
    heads = posts.groupBy("gram", "band").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last")
    return posts.join(heads, ["gram", "band"]).select(F.col("node").alias("a"), F.col("head").alias("b"))


def group_links(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between similar sets of each group.

    A group with more n-grams than one task should hold is cut into parts by a hash of the id,
    and each pair of parts is compared in a task of its own, so every pair of sets meets.
    """
    members = sets.select("node", "grams").join(groups, "node")
    parts = members.groupBy("component").agg(F.ceil(F.sum(F.length("grams")) / PART_BYTES).alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    cells = members.join(parts, "component").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def linked(cell: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in cell["grams"].to_pylist()]
        links = tree_links(cell["node"].to_numpy(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return cells.select("component", "low", "high", "node", "grams").groupBy("component", "low", "high").applyInArrow(
        linked, "a long, b long")
