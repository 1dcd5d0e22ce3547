"""Language-model scores of documents, summed over all ways to cut words into vocabulary pieces.

The vocabulary is given, with a score for each piece. A word is a first piece (marked as a word
start in the vocabulary), further pieces and a stop; its probability is the sum
over every such cut. The scores only set the starting weights: expectation maximisation over the
distinct words of the training documents, each with its count in the whole corpus, fits them.

A second score also knows the training texts by heart. There a word seen in training is one more cut, in
one piece: each seen word gives up ``DISCOUNT`` of its count, and the lattice deals out what was given up to all
words, seen or not. Phrases are longer pieces of the same kind. A text is cut after the words whose hash ends in some
zero bits, so equal passages are cut alike wherever they stand: into phrases of about 4 words, and
these into phrases of about 16. A phrase is either taken whole, if training had it, or made of its parts,
and its probability is the sum of both.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercadata.llm import spans
from mercadata.llm.exchange import Corpus, Records, group_starts, stored

MARK = "▁"
LONGEST = 256  # longer words are cut into stretches of so many bytes
DISCOUNT = 0.75
PHRASE_BITS = (2, 4)  # zero bits that end a phrase, for short and for long phrases
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text among the hashes of its words
RESULT = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double, phrase_score double")


class Trie(NamedTuple):
    """First pieces from node 0 and further pieces from node 1, by their bytes."""

    step: np.ndarray  # next node by node * 256 + byte, or -1
    piece: np.ndarray  # piece that ends at the node, or -1


class Pieces(NamedTuple):
    """A vocabulary: each piece's bytes, whether it starts a word, and a starting weight; then the stop."""

    texts: tuple[bytes, ...]
    first: np.ndarray
    weight: np.ndarray


def vocabulary(scored: list[tuple[str, float]]) -> Pieces:
    """A vocabulary with starting weights that fall with a piece's place by score.

    Every single byte is added as both kinds of piece, so any text has a cut.
    """
    ranked = [p for p, _ in sorted(scored, key=lambda x: -x[1])]
    known = {(p.startswith(MARK), p.removeprefix(MARK).encode()): 1 / (100 + k) for k, p in enumerate(ranked)}
    known.pop((True, b""), None)
    for b in range(256):
        for start in (True, False):
            known.setdefault((start, bytes([b])), 1 / (100 + len(ranked)))
    return Pieces(tuple(t for _, t in known), np.array([s for s, _ in known] + [False]), np.array([*known.values(), 0.1]))


@lru_cache(maxsize=1)
def trie_of(texts: tuple[bytes, ...], first: bytes) -> Trie:
    """The vocabulary's trie. It is far larger than the vocabulary, so each Python worker builds its own once."""
    rows, ends = [{}, {}], [-1, -1]
    for k, text in enumerate(texts):
        node = 0 if first[k] else 1
        for b in text:
            if b not in rows[node]:
                rows[node][b] = len(rows)
                rows.append({})
                ends.append(-1)
            node = rows[node][b]
        ends[node] = k
    step = np.full((len(rows), 256), -1, np.int32)
    for node, row in enumerate(rows):
        if row:
            step[node, list(row)] = list(row.values())
    return Trie(step.ravel(), np.array(ends, np.int32))


def log_shares(first: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Log probabilities of first pieces among first pieces, and of the others among the others."""
    return np.log(weight / np.where(first, weight[first].sum(), weight[~first].sum()))


class Words:
    """Distinct words as rows of bytes, longest first, and their sums over all cuts."""

    def __init__(self, pieces: Pieces, log: np.ndarray, buf: np.ndarray, start: np.ndarray, size: np.ndarray):
        self.trie, self.log, self.buf, self.n_words = trie_of(pieces.texts, pieces.first.tobytes()), log, buf, len(size)
        parts = -(-size // LONGEST)
        word = np.repeat(np.arange(len(size)), parts)
        part = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
        length = np.minimum(LONGEST, size[word] - part * LONGEST)
        order = np.argsort(-length, kind="stable")
        self.word, self.length, self.root = word[order], length[order], np.minimum(part[order], 1)
        self.start = start[self.word] + part[order] * LONGEST
        # Stretches of like length share a table, so a few long words cost little.
        cuts = [*np.searchsorted(-self.length, [-LONGEST, -128, -64, -32, -16, -8]), len(order)]
        self.tables = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if a < b]

    def arcs(self, table: slice, i: int):
        """Every piece that starts at byte ``i``, by its length: rows, byte after it, pieces."""
        length = self.length[table]
        row = np.arange(int(np.searchsorted(-length, -i, "left")))
        node = self.root[table][row] if i == 0 else np.ones(len(row), np.int64)
        at, j = self.start[table], i
        while len(row):
            node = self.trie.step[node * 256 + self.buf[at[row] + j]]
            live = node >= 0
            row, node, j = row[live], node[live].astype(np.int64), j + 1
            piece = self.trie.piece[node]
            hit = piece >= 0
            yield row[hit], j, piece[hit]
            live = length[row] > j
            row, node = row[live], node[live]

    def forward(self, table: slice) -> np.ndarray:
        """Log probability of all cuts of each row's first j bytes, by j."""
        alpha = np.full((int(self.length[table][0]) + 1, table.stop - table.start), -np.inf)
        alpha[0] = 0
        for i in range(len(alpha) - 1):
            for row, j, piece in self.arcs(table, i):
                alpha[j, row] = np.logaddexp(alpha[j, row], alpha[i, row] + self.log[piece])
        return alpha

    def totals(self) -> np.ndarray:
        """Natural log probability of each word."""
        out = np.full(self.n_words, self.log[-1])
        for table in self.tables:
            alpha = self.forward(table)
            np.add.at(out, self.word[table], alpha[self.length[table], np.arange(alpha.shape[1])])
        return out

    def expected(self, count: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all cuts by their probability, with words ``count`` times."""
        out = np.zeros(len(self.log))
        out[-1] = count.sum()
        for table in self.tables:
            alpha, rows = self.forward(table), np.arange(table.stop - table.start)
            total, times = alpha[self.length[table], rows], count[self.word[table]]
            beta = np.full(alpha.shape, -np.inf)
            beta[self.length[table], rows] = 0
            for i in range(len(alpha) - 2, -1, -1):
                for row, j, piece in self.arcs(table, i):
                    after = self.log[piece] + beta[j, row]
                    beta[i, row] = np.logaddexp(beta[i, row], after)
                    out += np.bincount(piece, np.exp(alpha[i, row] + after - total[row]) * times[row], len(out))
        return out


class Units:
    """A block's words with A-Z in lower case, its phrases, and the distinct ones of both by hash."""

    def __init__(self, texts: pa.Table):
        buf, offsets = spans.buffer_of(texts["text"])
        self.buf = spans.lower_ascii(buf)
        self.words = words = spans.words_of(self.buf, offsets)
        own = spans.span_hashes(self.buf, words.start, words.end)
        n, n_docs = len(own), texts.num_rows
        # Tokens: every text's words, then its end.
        self.word_at = np.arange(n) + words.doc
        self.end_at = words.first[1:] + np.arange(n_docs)
        tokens = np.full(n + n_docs, END)
        tokens[self.word_at] = own
        kinds, docs, self.starts = [own], [words.doc], []
        for level, bits in enumerate(PHRASE_BITS, 1):
            last = tokens & np.uint64(2**bits - 1) == 0
            last[self.end_at] = True
            end = np.flatnonzero(last) + 1
            start = np.append(0, end[:-1])[:len(end)]
            self.starts.append(start)
            kinds.append(spans.mix(spans.run_hashes(tokens, start, end) + np.uint64(level)))
            docs.append(np.searchsorted(self.end_at, start))
        self.doc = np.concatenate(docs)
        self.level = np.repeat(np.arange(len(kinds)), [len(k) for k in kinds])
        self.hash, self.place, self.member = np.unique(np.concatenate(kinds), return_index=True, return_inverse=True)

    def spelled(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and the byte after the last of distinct words."""
        return self.words.start[self.place[units]], self.words.end[self.place[units]]


def total_counts(records: Records) -> np.ndarray:
    """Twice a unit's count in all blocks, plus 1 for one of the blocks that have counted it."""
    order = np.lexsort((-records["n"], records["hash"]))
    new = group_starts(records["hash"][order])
    total = np.add.reduceat(records["n"][order], np.flatnonzero(new)) if len(order) else records["n"]
    out = np.zeros(len(order), np.int64)
    out[order] = 2 * total[np.cumsum(new) - 1] + (new & (records["n"][order] > 0))
    return out


def fit(words: DataFrame, pieces: Pieces, rounds: int) -> np.ndarray:
    """Log probabilities of the pieces after some rounds of expectation maximisation over ``word``, ``n``.

    Only one number per piece returns to the driver, so the size of the vocabulary bounds it.
    """
    weight = pieces.weight
    for _ in range(rounds):
        log = log_shares(pieces.first, weight)

        def expect(batches, log=log):
            total = np.zeros(len(log))
            for batch in batches:
                col = batch["word"].cast("large_binary")
                _, offsets, data = col.buffers()
                at = np.frombuffer(offsets, np.int64)[col.offset:col.offset + len(col) + 1]
                buf = np.frombuffer(data, np.uint8) if len(col) else np.zeros(0, np.uint8)
                total += Words(pieces, log, buf, at[:-1], np.diff(at)).expected(batch["n"].to_numpy())
            yield pa.RecordBatch.from_pydict({"piece": np.arange(len(total)), "uses": total})

        uses = words.mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
        weight = np.full(len(weight), 0.01)
        for piece, n in uses.collect():
            weight[piece] += n
    return log_shares(pieces.first, weight)


def score_texts(docs: DataFrame, scored: list[tuple[str, float]], held_out: Column, rounds: int = 2,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probability of every text, learned from the rows where ``held_out`` is false.

    ``score`` sums over all cuts of each word into vocabulary pieces; ``phrase_score`` also takes words and
    phrases that training had as wholes, so it sets repeated passages apart.
    ``scored`` is a vocabulary of pieces with scores, word starts marked by U+2581. Tokens are the
    words with A-Z in lower case and one end per text. ``base_score`` is that of single words with
    one added to each count, for comparison; ``n_known`` counts tokens seen in training, and
    ``train_tokens`` all training tokens. A missing or blank text is just its end. Without any
    training rows the starting weights score, and an end is as likely as a word.
    """
    pieces = vocabulary(scored)
    corpus = Corpus(docs, id_col, text_col, held=F.coalesce(held_out, F.lit(False)))

    def counted(texts: pa.Table, _: list[np.ndarray]) -> Records:
        units = Units(texts)
        learned = ~texts["held"].to_numpy()[units.doc]
        return {"hash": units.hash, "n": np.bincount(units.member[learned], minlength=len(units.hash))}

    def own_units(texts: pa.Table, found: list[np.ndarray]) -> pa.Table:
        """The words that this block reports with their counts, and one sum per kind of phrase."""
        units, count = Units(texts), found[0] >> 1
        mine, level, data = found[0] & 1 > 0, units.level[units.place], units.buf.tobytes()
        words = np.flatnonzero(mine & (level == 0))
        phrases = np.arange(1, len(PHRASE_BITS) + 1)
        sums = [count[mine & (level == k)] for k in phrases]
        return pa.table({
            "level": np.concatenate([np.zeros(len(words), np.int64), phrases]),
            "word": pa.array([data[a:b] for a, b in zip(*units.spelled(words), strict=True)] + [None] * len(phrases), pa.binary()),
            "n": np.concatenate([count[words], [x.sum() for x in sums]]).astype(np.int64),
            "seen": np.concatenate([np.ones(len(words), np.int64), [len(x) for x in sums]]).astype(np.int64)})

    corpus.ask(counted, total_counts, np.int64, n="i8")
    learned = stored(corpus.each(own_units, "level long, word binary, n long, seen long"), "words")
    log = fit(learned.where("level = 0").select("word", "n"), pieces, rounds)
    sums = {r["level"]: (r["n"], r["seen"]) for r in learned.groupBy("level").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")).collect()}
    (in_words, seen), *in_phrases = [sums.get(k, (0, 0)) for k in range(len(PHRASE_BITS) + 1)]
    ends = corpus.blocks.where("not held").count()
    train, kinds = in_words + ends, seen + (ends > 0)
    stop = (ends + 1) / (train + 2)

    def whole_or_parts(count: np.ndarray, parts: np.ndarray, total: int, distinct: int) -> np.ndarray:
        """Log probability of units seen ``count`` times of ``total``, or else made of their parts."""
        if not total:
            return parts
        with np.errstate(divide="ignore"):
            whole = np.log(np.maximum(count - DISCOUNT, 0) / total)
        return np.logaddexp(whole, np.log(DISCOUNT * distinct / total) + parts)

    def scores(texts: pa.Table, found: list[np.ndarray]) -> pa.Table:
        units = Units(texts)
        count = found[0] >> 1 if found else np.zeros(0, np.int64)
        n, docs, n_words = texts.num_rows, units.words.doc, len(units.words.doc)
        kind = np.flatnonzero(units.level[units.place] == 0)
        start, end = units.spelled(kind)
        pieced, model, base = np.zeros(len(units.hash)), np.zeros(len(units.hash)), np.log10((count + 1) / (train + kinds + 1))
        pieced[kind] = Words(pieces, log, units.buf, start, end - start).totals()
        model[kind] = whole_or_parts(count[kind], pieced[kind], in_words, seen)
        member = units.member[:n_words]
        value = np.full(n_words + n, np.log(stop))
        value[units.word_at] = model[member] + np.log(1 - stop)
        begins = np.arange(len(value))
        for level, (first, (total, distinct)) in enumerate(zip(units.starts, in_phrases, strict=True), 1):
            parts = np.add.reduceat(value, np.searchsorted(begins, first))
            value, begins = whole_or_parts(count[units.member[units.level == level]], parts, total, distinct), first
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held"], "n_tokens": np.diff(units.words.first) + 1,
            "n_known": np.bincount(docs[count[member] > 0], minlength=n) + int(ends > 0), "train_tokens": np.full(n, train),
            "base_score": np.bincount(docs, base[member], n) + np.log10((ends + 1) / (train + kinds + 1)),
            "score": (np.bincount(docs, pieced[member] + np.log(1 - stop), n) + np.log(stop)) / np.log(10),
            "phrase_score": np.bincount(np.searchsorted(units.end_at, begins), value, n) / np.log(10)})

    return corpus.each(scores, RESULT)
