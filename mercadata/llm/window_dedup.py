"""Removal of word passages that an earlier document holds too.

A window is ``size`` consecutive words. Hashing every window of a corpus would be waste, since
few repeat. Only anchors are hashed first: short runs that start at word positions in a
difference cover {0, 1, 3} modulo 7. Whatever the positions of two equal windows, some shift
below 7 puts both on the cover, so equal windows of at least 7 + 6 words share an anchor. Anchors
that occur in several documents are then extended to every window that holds them, and those
windows are compared over the whole corpus.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mercadata.llm import spans
from mercadata.llm.exchange import Corpus, Records, group_starts, ids_of, seen_elsewhere

PERIOD, COVER = 7, (0, 1, 3)
RESULT = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def run_starts(words: spans.Words, size: int) -> np.ndarray:
    """First words of the runs of ``size`` words that lie within one text."""
    at = np.arange(max(0, len(words.start) - size + 1))
    return at[words.doc[at] == words.doc[at + size - 1]]


def earliest(hashes: np.ndarray, check: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (hash, check) pairs in order: first member, smallest and largest id, and each item's pair."""
    order = np.lexsort((ids, check, hashes))
    new = group_starts(hashes[order], check[order])
    member = np.zeros(len(order), np.int64)
    member[order] = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(order))[:len(first)] - 1
    return order[first], ids[order[first]], ids[order[last]], member


def in_smaller(records: Records) -> np.ndarray:
    """1 for each record whose window another block has in a document with a smaller id."""
    order = np.lexsort((records["doc"], records["check"], records["hash"]))
    new = group_starts(records["hash"][order], records["check"][order])
    doc = records["doc"][order]
    out = np.zeros(len(order), np.uint8)
    out[order] = doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]
    return out


class Block:
    """The words of one block of texts, with their anchors and candidate windows."""

    def __init__(self, texts: pa.Table, size: int):
        self.size, self.ids = size, ids_of(texts)
        self.buf, offsets = spans.buffer_of(texts["text"])
        self.words = spans.words_of(self.buf, offsets)
        self.hash = spans.span_hashes(self.buf, self.words.start, self.words.end)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct anchor hashes, whether two documents here share them, and each anchor's place and number."""
        length = self.size - PERIOD + 1
        at = run_starts(self.words, length)
        at = at[np.isin((at - self.words.first[self.words.doc[at]]) % PERIOD, COVER)]
        h = spans.shingle_hashes(self.hash, length)[at]
        some, low, high, member = earliest(h, h, self.ids[self.words.doc[at]])
        return h[some], low < high, at, member

    def windows(self, repeated: np.ndarray) -> tuple[Records, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct windows around repeated anchors as records, with each window's place, document and number."""
        _, shared, at, member = self.anchors()
        near = np.zeros(len(self.words.start) + 1, np.int64)
        near[at[((repeated > 0) | shared)[member]] + 1] = 1
        near = np.cumsum(near)
        start = run_starts(self.words, self.size)
        start = start[near[start + PERIOD] > near[start]]
        h = spans.shingle_hashes(self.hash, self.size)[start]
        check = spans.shingle_hashes(self.hash, self.size, 0xE7037ED1A0B428DB)[start] >> np.uint64(32)
        doc = self.ids[self.words.doc[start]]
        some, low, _, member = earliest(h, check, doc)
        return {"hash": h[some], "check": check[some].astype(np.int64), "doc": low}, start, doc, member

    def kept(self, found: list[np.ndarray]) -> pa.Table:
        records, start, doc, member = self.windows(found[0])
        gone = start[(found[1] > 0)[member] | (records["doc"][member] < doc)]
        n = len(self.words.start)
        cover = np.bincount(gone, minlength=n + 1) - np.bincount(gone + self.size, minlength=n + 1)
        keep = np.cumsum(cover)[:n] == 0
        # Each kept word goes out with the white space after it as one space.
        edge = np.zeros(len(self.buf) + 1, np.int8)
        edge[self.words.start[keep]] += 1
        edge[self.words.end[keep] + 1] -= 1
        out = self.buf.copy()
        out[self.words.end] = 32
        out = out[np.cumsum(edge, dtype=np.int8)[:-1] > 0].tobytes()
        total = np.concatenate([[0], np.cumsum(np.where(keep, self.words.end - self.words.start + 1, 0))])[self.words.first]
        count = np.concatenate([[0], np.cumsum(keep)])[self.words.first]
        texts = [out[a:max(a, b - 1)] for a, b in zip(total[:-1], total[1:], strict=True)]
        n_words = np.diff(self.words.first)
        return pa.table({"n_words": n_words, "n_removed": n_words - np.diff(count),
                         "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
                         "kept_sha256": [hashlib.sha256(t).hexdigest() for t in texts]})


def remove_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 13) -> DataFrame:
    """Cut every word covered by a ``size``-word window that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (kept words joined by a space)
    and ``kept_sha256``, one row per input row. Windows are judged on the input. A missing or
    blank text has no words; texts under ``size`` words stay whole; a missing id counts as the
    largest; rows with the same id never cut each other.
    """
    if size < 2 * PERIOD - 1:
        raise ValueError(f"windows need at least {2 * PERIOD - 1} words")
    corpus = Corpus(docs, id_col, text_col)

    def anchors(texts: pa.Table, _: list[np.ndarray]) -> Records:
        return {"hash": Block(texts, size).anchors()[0]}

    def windows(texts: pa.Table, found: list[np.ndarray]) -> Records:
        return Block(texts, size).windows(found[0])[0]

    def kept(texts: pa.Table, found: list[np.ndarray]) -> pa.Table:
        out = Block(texts, size).kept(found)
        return out.add_column(0, "doc_id", texts["doc_id"].combine_chunks())

    corpus.ask(anchors, seen_elsewhere)
    corpus.ask(windows, in_smaller, check="u4", doc="i8")
    return corpus.each(kept, RESULT)
