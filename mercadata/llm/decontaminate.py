"""Training texts that hold a test item, whole or edited.

Every n-gram of a test item is a seed, since edits may leave any of them. A seed found in a text
marks a stretch around it, and a Smith-Waterman alignment of that stretch with the item gives the
share of the item that the text repeats, allowing changed, missing and added words. Common phrases
mark many stretches of unrelated texts; these hold too few of the item's words to reach the wanted
share in any order, and are left out before the alignment.

The items are the query set. They pass in blocks of bounded size, each against all texts, so
what every task receives stays small however many items there are.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadata.llm import spans

BLOCK_BYTES = 2 << 20
SEED = 3
MOST_HITS = 1 << 20  # pairs of equal n-grams held at once
MATCH, MISS, GAP = 2, -1, -1
RESULT = "doc_id long, item_id long, similarity double, first_word int, last_word int"


def words_of(texts: pa.Array) -> tuple[spans.Words, np.ndarray]:
    """Words and their hashes, with A-Z in lower case."""
    buf, offsets = spans.buffer_of(texts)
    buf = spans.lower_ascii(buf)
    words = spans.words_of(buf, offsets)
    return words, spans.span_hashes(buf, words.start, words.end)


class Items:
    """A block of test items: their words, and their n-grams in order of hash."""

    def __init__(self, ids: np.ndarray, texts: pa.Array):
        self.ids = ids
        self.words, self.hash = words_of(texts)
        self.size = np.diff(self.words.first)
        at = np.arange(max(0, len(self.hash) - SEED + 1))
        at = at[self.words.doc[at] == self.words.doc[at + SEED - 1]]
        grams = spans.shingle_hashes(self.hash, SEED)[at]
        order = np.argsort(grams, kind="stable")
        self.gram, self.at = grams[order], at[order]
        self.maybe = np.zeros(1 << 20, bool)  # turns away nearly all n-grams of a text before the search
        self.maybe[self.gram >> np.uint64(44)] = True

    def stretches(self, words: spans.Words, hashed: np.ndarray) -> np.ndarray:
        """Text, item and number of each stretch of a text that has an n-gram of the item."""
        h = spans.shingle_hashes(hashed, SEED)
        place = np.flatnonzero(self.maybe[h >> np.uint64(44)])
        place = place[words.doc[place] == words.doc[place + SEED - 1]]
        low, high = (np.searchsorted(self.gram, h[place], side) for side in ("left", "right"))
        total = np.cumsum(high - low)
        found = [np.zeros((0, 3), np.int64)]
        for part in np.split(np.arange(len(place)), np.flatnonzero(np.diff(total // MOST_HITS)) + 1):
            n = (high - low)[part]
            at = self.at[np.repeat(low[part] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            here, item = np.repeat(place[part], n), self.words.doc[at]
            doc = words.doc[here]
            # Diagonals within one item length share a stretch that holds all of them.
            begin = (here - (at - self.words.first[item]) - words.first[doc]) // self.size[item]
            found.append(np.unique(np.stack([doc, item, begin], 1), axis=0))
        return np.unique(np.concatenate(found), axis=0)


def words_in_common(items: np.ndarray, stretches: np.ndarray) -> np.ndarray:
    """How many words of each row's item occur anywhere in its stretch."""
    row = spans.mix(np.arange(1, len(items) + 1, dtype=np.uint64))[:, None]
    return np.isin(items ^ row, stretches ^ row).sum(1)


def align(items: np.ndarray, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each row's item and stretch, and the column where it ends."""
    n, width = stretches.shape
    step = np.arange(1, width + 1) * -GAP
    above = np.zeros((n, width + 1), np.int32)
    best, end = np.zeros(n, np.int32), np.zeros(n, np.int64)
    for i in range(items.shape[1]):
        score = np.where(stretches == items[:, i, None], MATCH, MISS)
        here = np.maximum(np.maximum(above[:, :-1] + score, above[:, 1:] + GAP), 0)
        here = np.maximum.accumulate(here + step, 1) - step  # gaps in the item
        above[:, 1:] = here
        top = here.argmax(1)
        value = here[np.arange(n), top]
        better = value > best
        best[better], end[better] = value[better], top[better]
    return best, end


def matches(items: Items, texts: pa.Array, ids: pa.Array, least: float) -> pa.RecordBatch:
    words, hashed = words_of(texts)
    todo = items.stretches(words, hashed)
    found = []
    for a in range(0, len(todo), 512):
        doc, item, begin = todo[a:a + 512].T
        size = items.size[item]
        slack = size // 4 + 4
        low = words.first[doc] + np.maximum(begin * size - slack, 0)
        high = np.minimum(words.first[doc] + (begin + 2) * size + slack, words.first[doc + 1])
        k, j = np.arange(size.max()), np.arange((high - low).max())
        own = np.where(k < size[:, None], items.hash[np.minimum(items.words.first[item, None] + k, len(items.hash) - 1)], 0)
        part = np.where(j < (high - low)[:, None], hashed[np.minimum(low[:, None] + j, len(hashed) - 1)], 1)
        enough = words_in_common(own, part) / size >= least  # no alignment scores more than its equal words
        own, part, doc, item, size, low = (x[enough] for x in (own, part, doc, item, size, low))
        best, end = align(own, part)
        share = best / (MATCH * size)
        last = low + end - words.first[doc]
        found += [(d, i, s, e - n + 1, e) for d, i, s, e, n in zip(doc, item, share, last, size, strict=True) if s >= least]
    best = {}
    for d, i, s, a, b in found:
        best[d, i] = max(best.get((d, i), (0.0,)), (float(s), max(0, int(a)), int(b)))
    docs = np.array([d for d, _ in best], np.int64)
    return pa.RecordBatch.from_arrays([
        ids.take(pa.array(docs)), pa.array([int(items.ids[i]) for _, i in best], pa.int64()),
        *(pa.array([v[k] for v in best.values()], kind) for k, kind in enumerate((pa.float64(), pa.int32(), pa.int32())))],
        ["doc_id", "item_id", "similarity", "first_word", "last_word"])


def leaked_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """Pairs of a text and a test item of which the text repeats at least the share ``least``.

    Returns ``doc_id``, ``item_id``, ``similarity`` (alignment score over that of a whole copy) and
    about which words of the text match. An edited copy is found by any three words in a row that it
    kept. Items under three words match nothing, as do missing and blank texts. Repeated rows of
    either table are matched each.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    found = []
    for k in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).where("text is not null and item_id is not null")
        rows = part.select(F.col("item_id").cast("long"), "text").toArrow()
        items = Items(rows["item_id"].to_numpy(), rows["text"])

        def matched(batches, items=items):
            for batch in batches:
                for part in spans.slices(batch):
                    yield matches(items, part["text"], part["doc_id"], least)

        found.append(texts.mapInArrow(matched, RESULT))
    return reduce(DataFrame.unionAll, found)
