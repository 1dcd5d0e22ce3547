"""Removal of byte strings that an earlier document holds too, with suffix arrays.

Sorting every suffix of a corpus would move many times its size, and nearly all suffixes have no
equal. Three steps keep the sort to the rest:

1. In every string of ``LENGTH`` bytes the smallest hash of ``GRAM`` bytes is its anchor. Equal
   strings have equal anchors, so strings whose anchor occurs in one document only are unique.
2. The strings around a repeated anchor go, as one short text, to the task for that anchor.
   Equal texts of a block go once. Anchors in very many blocks are dealt by the bytes beside
   them as well, so a passage that much of the corpus shares spreads over tasks.
3. Equal strings have their anchor at the same place. Each task therefore sorts two suffixes of
   every text: the one from its anchor on and, in the reversed texts, the one before it. Suffixes
   with an equal beginning are neighbours in that order, so two strings are equal if both of
   their parts are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mercadata.llm import spans
from mercadata.llm.exchange import Corpus, Records, group_starts, ids_of

LENGTH, GRAM = 50, 18
REACH = LENGTH - GRAM + 1  # anchors that one string chooses from, and strings around one anchor
SIDE = 16  # bytes beside a frequent anchor that every string around it has, on one side or the other
WIDTH = REACH + LENGTH - 1
FREQUENT = 64
SLICE = 1 << 17  # bytes of text whose positions are hashed at once, so that the arrays stay in the processor's cache
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_text binary, kept_sha256 string"


def suffix_array(text: np.ndarray, starts: np.ndarray | None = None, length: int | None = None) -> np.ndarray:
    """Positions of the suffixes of a text of bytes in order; of those at ``starts`` only, if given.

    Eight bytes are compared at a time, and only suffixes that are still equal go on. With
    ``length``, suffixes that are equal in so many bytes may stay in any order.
    """
    n = len(text)
    data = np.zeros(n + 8, np.uint8)
    data[:n] = text
    words = np.ndarray(n + 1, ">u8", data, strides=(1,))
    # Zeros follow the text, so of two suffixes that look equal to the end the later one is a part of the other.
    order = np.sort(np.arange(n) if starts is None else starts)[::-1].copy()
    group, tied = np.zeros(len(order), np.int64), np.arange(len(order))
    for depth in range(0, length or n, 8):
        word = words[np.minimum(order[tied] + depth, n)].astype(np.uint64)
        by = np.lexsort((word, group[tied]))
        order[tied] = order[tied][by]
        new = group_starts(group[tied], word[by])
        group[tied] = tied[new][np.cumsum(new) - 1]
        tied = tied[~(new & np.append(new[1:], True)[:len(new)])]
        if not len(tied):
            break
    return order


class Beginnings:
    """Numbers for the first bytes, up to ``length``, of the suffixes at ``starts``; equal ones share a number."""

    def __init__(self, text: np.ndarray, starts: np.ndarray, length: int):
        order = suffix_array(text, starts, length)
        self.place = np.empty(len(order), np.int64)
        self.place[np.argsort(starts)[np.searchsorted(np.sort(starts), order)]] = np.arange(len(order))
        rows = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(length, np.uint8)), length)[order]
        differ = np.ones((len(order), length + 1), bool)
        differ[1:, :-1] = rows[1:] != rows[:-1]
        self.common = differ.argmax(1)  # bytes that a suffix shares with the one before it

    def of(self, length: int) -> np.ndarray:
        return np.cumsum(self.common < length)[self.place]


def smallest_documents(texts: np.ndarray, sizes: np.ndarray, anchor: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each string of ``LENGTH`` bytes around the texts' anchors, the smallest document that has it."""
    line, at = texts.ravel(), np.arange(len(texts)) * texts.shape[1] + anchor
    after, before = Beginnings(line, at, LENGTH), Beginnings(line[::-1], len(line) - at, REACH - 1)
    out = np.repeat(doc[:, None], REACH, 1)
    for size in range(REACH):  # bytes of the string before the anchor
        string = anchor - size
        have = np.flatnonzero((string >= 0) & (string + LENGTH <= sizes))
        if len(have):
            key = before.of(size)[have] << 32 | after.of(LENGTH - size)[have]
            order = np.argsort(key)
            new = group_starts(key[order])
            have = have[order]
            out[have, string[have]] = np.minimum.reduceat(doc[have], np.flatnonzero(new))[np.cumsum(new) - 1]
    return out


def in_smaller(records: Records) -> np.ndarray:
    """A bit for each string of a record's text, set if a document with a smaller id holds it elsewhere."""
    texts, sizes, doc = records["text"], records["size"], records["doc"]
    whole = np.ascontiguousarray(texts).view(f"V{texts.shape[1]}").ravel()
    # Equal texts are one from here on, under the smallest document.
    code = spans.mix(records["same"].astype(np.uint64))
    order = np.lexsort((doc, code, records["hash"]))
    new = group_starts(records["hash"][order], code[order], whole[order])
    member = np.empty(len(order), np.int64)
    member[order] = np.cumsum(new) - 1
    some = order[new]
    low = doc[some]
    least = np.repeat(low[:, None], REACH, 1)
    # An anchor with one text has no other string to meet.
    anchor = np.cumsum(group_starts(records["hash"][some])) - 1
    several = np.flatnonzero(np.bincount(anchor)[anchor] > 1) if len(some) else some
    if len(several):
        among = some[several]
        least[several] = smallest_documents(texts[among], sizes[among], records["anchor"][among], low[several])
    bits = np.uint64(1) << np.arange(REACH, dtype=np.uint64)
    return ((least[member] < doc[:, None]) * bits).sum(1, dtype=np.uint64)


def text_hashes(rows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of bytes."""
    words = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    words[:, :rows.shape[1]] = rows
    h = np.zeros(len(rows), np.uint64)
    for word in words.view(np.uint64).T:
        h = spans.mix(h * np.uint64(spans.BASE) + word + np.uint64(1))
    return h


def inside(offsets: np.ndarray, length: int) -> np.ndarray:
    """Where a string of ``length`` bytes lies within one text."""
    ok = np.ones(offsets[-1], bool)
    for end, begin in zip(offsets[1:] - 1, offsets[:-1], strict=True):
        ok[max(begin, end - length + 1):end + 1] = False
    return ok


def anchored(buf: np.ndarray, offsets: np.ndarray, up: np.ndarray, down: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of strings with one anchor: first string, number of strings, place and hash of the anchor.

    ``up`` and ``down`` are powers of the hashes' base and its inverse.
    """
    start = np.flatnonzero(inside(offsets, LENGTH))
    if not len(start):
        return start, start, start, np.zeros(0, np.uint64)
    n = len(buf) - GRAM + 1
    prefix = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum(spans.BYTE_VALUES[buf] * up[:len(buf)], out=prefix[1:])
    gram = (prefix[GRAM:] - prefix[:n]) * down[:n]
    h = gram ^ (gram >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    # The leftmost of the smallest hashes among each REACH positions. As many bits hold the position
    # in every slice but that of a very long text, so ties end alike.
    low = np.uint64(max(20, len(buf).bit_length()))
    h = (h >> low << low) | np.arange(n, dtype=np.uint64)
    step = 1
    while 2 * step < REACH:
        h = np.minimum(h[:-step], h[step:])
        step *= 2
    h = np.minimum(h[:len(h) - (REACH - step)], h[REACH - step:])
    anchor = (h & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)[start]
    at = np.flatnonzero(group_starts(anchor))
    return start[at], np.diff(np.append(at, len(start))), anchor[at], spans.mix(gram[anchor[at]])


class Block:
    """The bytes of one block of texts and the anchors of their strings of ``LENGTH`` bytes."""

    def __init__(self, texts: pa.Table):
        self.ids = ids_of(texts)
        self.buf, self.offsets = spans.buffer_of(texts["text"])
        cuts = np.append(np.flatnonzero(group_starts(self.offsets[:-1] // SLICE)), len(self.ids))
        longest = int(np.diff(self.offsets[cuts]).max(initial=0))
        up, down = spans.powers(spans.BASE, longest), spans.powers(spans.INVERSE, longest)
        runs = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            begin = self.offsets[a]
            first, count, anchor, code = anchored(self.buf[begin:self.offsets[b]], self.offsets[a:b + 1] - begin, up, down)
            runs.append((first + begin, count, anchor + begin, code))
        self.first, self.count, self.anchor, self.hash = map(np.concatenate, zip(*runs, strict=True))

    def documents(self, at: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.offsets, at, "right") - 1]

    def rows(self, at: np.ndarray, length: int) -> np.ndarray:
        """The ``length`` bytes from each place on; zeros follow the last text."""
        padded = np.append(self.buf, np.zeros(length, np.uint8))
        return np.lib.stride_tricks.sliding_window_view(padded, length)[at]

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct anchor hashes, whether two documents here share them, and each anchor's number."""
        some, member = np.unique(self.hash, return_inverse=True)
        doc = self.documents(self.first)
        low, high = np.full(len(some), np.iinfo(np.int64).max), np.full(len(some), np.iinfo(np.int64).min)
        np.minimum.at(low, member, doc)
        np.maximum.at(high, member, doc)
        return some, low < high, member

    def texts(self, found: np.ndarray) -> tuple[Records, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct texts around repeated anchors as records; for each text its first string, its
        number of strings, its document and its record."""
        _, shared, member = self.anchors()
        state = np.maximum(found, shared)[member]
        once, often = state == 1, state == 2
        # Around a frequent anchor, strings with SIDE bytes before it part from those with SIDE after it.
        cut = np.clip(self.anchor - SIDE + 1 - self.first, 0, self.count)
        left, right = often & (cut > 0), often & (cut < self.count)
        before = text_hashes(self.rows(self.anchor[left] - SIDE, GRAM + SIDE))
        after = text_hashes(self.rows(self.anchor[right], GRAM + SIDE)) + np.uint64(1)
        key = np.concatenate([self.hash[once], before, after])
        at = np.concatenate([self.first[once], self.first[left], (self.first + cut)[right]])
        strings = np.concatenate([self.count[once], cut[left], (self.count - cut)[right]])
        anchor = np.concatenate([self.anchor[once], self.anchor[left], self.anchor[right]]) - at
        doc, size = self.documents(at), strings + LENGTH - 1
        text = self.rows(at, WIDTH)
        text *= np.arange(WIDTH) < size[:, None]
        same = text_hashes(text) + size.astype(np.uint64)
        order = np.lexsort((doc, same, key))
        new = group_starts(key[order], same[order])
        of = np.empty(len(order), np.int64)
        of[order] = np.cumsum(new) - 1
        one = order[new]
        records = {"hash": key[one], "same": same[one] >> np.uint64(32), "doc": doc[one], "size": size[one],
                   "anchor": anchor[one], "text": text[one]}
        return records, at, strings, doc, of

    def kept(self, found: list[np.ndarray]) -> pa.Table:
        records, at, strings, doc, of = self.texts(found[0])
        cover, k = np.zeros(len(self.buf) + REACH, bool), np.arange(REACH)
        for a in range(0, len(at), SLICE // REACH):
            part = slice(a, a + SLICE // REACH)
            bits = (found[1][of[part], None] >> k.astype(np.uint64)) & np.uint64(1) > 0
            gone = (bits | (records["doc"][of[part]] < doc[part])[:, None]) & (k < strings[part, None])
            cover[(at[part, None] + k)[gone]] = True
        cover, size = cover[:len(self.buf)], 1
        while size < LENGTH:  # from the first byte of each string over all of its bytes
            step = min(size, LENGTH - size)
            cover[step:] |= cover[:-step].copy()
            size += step
        keep = ~cover
        keep[self.offsets[1:] - 1] = False
        begins = cover.copy()
        begins[1:] &= ~cover[:-1]
        left, runs = (np.array([np.count_nonzero(x[a:b]) for a, b in zip(self.offsets[:-1], self.offsets[1:], strict=True)], np.int64)
                      for x in (keep, begins))
        ends = np.cumsum(left)
        out = self.buf[keep].tobytes()
        texts = [out[a:b] for a, b in zip(ends - left, ends, strict=True)]
        n_bytes = np.diff(self.offsets) - 1
        return pa.table({"n_bytes": n_bytes, "n_removed": n_bytes - left, "n_spans": runs,
                         "kept_text": pa.array(texts, pa.binary()),
                         "kept_sha256": [hashlib.sha256(t).hexdigest() for t in texts]})


def frequency(records: Records) -> np.ndarray:
    """0 for an anchor of one block, 1 for one of several, 2 for one of very many."""
    order = np.argsort(records["hash"], kind="stable")
    group = np.cumsum(group_starts(records["hash"][order])) - 1
    out = np.zeros(len(order))
    count = np.bincount(group)[group] if len(group) else out
    out[order] = (count > 1).astype(int) + (count >= FREQUENT)
    return out


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a string of 50 bytes that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept_text`` (the
    bytes that stay, which may cut a character) and ``kept_sha256``, one row per input row.
    Strings are judged on the input and never cross texts. A missing text is empty; texts under
    50 bytes stay whole; a missing id counts as the largest; rows with one id never cut each other.
    """
    corpus = Corpus(docs, id_col, text_col)

    def kept(texts: pa.Table, found: list[np.ndarray]) -> pa.Table:
        return Block(texts).kept(found).add_column(0, "doc_id", texts["doc_id"].combine_chunks())

    corpus.ask(lambda texts, _: {"hash": Block(texts).anchors()[0]}, frequency)
    corpus.ask(lambda texts, found: Block(texts).texts(found[0])[0], in_smaller, np.uint64,
               same="u4", doc="i8", size="u1", anchor="u1", text=f"({WIDTH},)u1")
    return corpus.each(kept, RESULT)
