"""How far the word use of each source is from that of other sources and of its language.

Only terms in enough documents of a language count, and most distinct terms of a corpus occur in one
or two. They are found without counting them all: documents are counted by the first bytes of their
terms, and terms are looked at further only if enough documents share their beginning. The
beginnings grow level by level until whole terms are left. Each document lies in one batch, so the
counts of the batches add up to exact numbers of documents.

The beginnings that stay go to the tasks as a bit map of fixed size. Two may share a bit, so a few rare terms
may pass a level; the count of whole terms decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercadata.llm import spans
from mercadata.llm.exchange import group_starts, stored

LEVELS = (4, 8)  # bytes of a term's beginning; each level reads the texts once more
ROWS_AT_ONCE = 1 << 20  # counts that a task adds up before it sends them
MAP_BITS = 27  # the map has 2 ** MAP_BITS bits, 16 MB
SCALE = 1_000_000_000


class Terms:
    """The terms of a batch: runs of letters and of other characters beyond ASCII, A-Z in lower case."""

    def __init__(self, batch: pa.RecordBatch):
        buf, offsets = spans.buffer_of(batch["text"])
        self.buf = spans.lower_ascii(buf)
        inside = ((self.buf - np.uint8(97)) < 26) | (self.buf > 127)
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        self.start, self.end = edges[0::2], edges[1::2]
        self.doc = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(self.start, offsets)))
        self.langs = batch["lang"].dictionary_encode()
        self.lang = self.langs.indices.to_numpy()[self.doc]
        # The first eight bytes as a number; terms have no byte 0, so short ones stay apart.
        padded = np.append(self.buf, np.zeros(8, np.uint8))
        self.beginning = np.zeros(len(self.start), np.uint64)
        for k in range(8):
            byte = np.where(self.start + k < self.end, padded[self.start + k], 0)
            self.beginning |= byte.astype(np.uint64) << np.uint64(56 - 8 * k)

    def keep(self, which: np.ndarray) -> None:
        self.start, self.end, self.doc, self.lang, self.beginning = (
            a[which] for a in (self.start, self.end, self.doc, self.lang, self.beginning))

    def prefix(self, level: int) -> np.ndarray:
        return self.beginning & np.uint64((2**64 - 1) << (64 - 8 * level) & (2**64 - 1))

    def bits(self, level: int) -> np.ndarray:
        """Each term's place in the map of a level."""
        salt = [int.from_bytes(str(x).encode(), "little") % (2**64 - 59) for x in self.langs.dictionary.to_pylist()]
        return spans.mix(self.prefix(level) ^ spans.mix(np.array(salt, np.uint64))[self.lang]) >> np.uint64(64 - MAP_BITS)

    def strings(self) -> pa.DictionaryArray:
        """The terms themselves, each distinct one stored once."""
        edge = np.zeros(len(self.buf) + 1, np.int8)
        edge[self.start] += 1
        edge[self.end] -= 1
        data = self.buf[np.cumsum(edge, dtype=np.int8)[:-1] > 0]
        ends = np.concatenate([[0], np.cumsum(self.end - self.start)]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(self.start), pa.py_buffer(ends), pa.py_buffer(data)).dictionary_encode()


def frequent_beginnings(docs: DataFrame, level: int, before: tuple | None, least: int) -> tuple:
    """The level and the map of beginnings that at least ``least`` documents of a language share."""

    def count(terms: Terms, _: pa.RecordBatch) -> dict:
        prefix, place = terms.prefix(level), terms.bits(level).astype(np.int64)
        order = np.lexsort((terms.doc, prefix, terms.lang))
        lang, prefix, doc = terms.lang[order], prefix[order], terms.doc[order]
        one = np.flatnonzero(group_starts(lang, prefix, doc))  # a document counts once
        new = np.flatnonzero(group_starts(lang[one], prefix[one]))
        at = one[new]
        return {"lang": terms.langs.dictionary.take(pa.array(lang[at])), "prefix": prefix[at].view(np.int64),
                "place": place[order][at], "docs": np.diff([*new, len(one)])}

    counts = each_batch(docs, before, count, "lang string, prefix long, place long, docs long")
    often = counts.groupBy("lang", "prefix", "place").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least)
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    rows = often.groupBy(F.expr("shiftright(place, 6)").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    found = np.zeros(1 << (MAP_BITS - 6), np.int64)  # the most that reaches the driver
    found[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return level, docs.sparkSession.sparkContext.broadcast(found)


def each_batch(docs: DataFrame, before: tuple | None, step: Callable[[Terms, pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Counts by ``step`` over the terms of every batch whose beginning stayed at the level ``before``.

    The columns ``n`` and ``docs`` are counts, the others name what is counted.
    """
    names = [column.split()[0] for column in schema.split(", ")]
    keys, sums = [c for c in names if c not in ("n", "docs")], [(c, "sum") for c in names if c in ("n", "docs")]

    def added(parts: list[pa.Table]) -> list[pa.RecordBatch]:
        total = pa.concat_tables(parts).group_by(keys).aggregate(sums)
        return total.rename_columns([*keys, *(c for c, _ in sums)]).select(names).to_batches(max_chunksize=1 << 16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            for part in spans.slices(batch):
                terms = Terms(part)
                if before:
                    place = terms.bits(before[0])
                    word = before[1].value[place >> np.uint64(6)].view(np.uint64)
                    terms.keep((word >> (place & np.uint64(63)) & np.uint64(1)).astype(bool))
                parts.append(pa.table(step(terms, part)))
                if sum(p.num_rows for p in parts) > ROWS_AT_ONCE:
                    yield from added(parts)
                    parts = []
        if parts:
            yield from added(parts)

    return docs.mapInArrow(run, schema)


def term_counts(docs: DataFrame, least: int = 10, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``n`` occurrences, for terms in at least ``least`` documents of a language."""
    before = None
    for level in levels:
        before = frequent_beginnings(docs, level, before, least)

    def count(terms: Terms, batch: pa.RecordBatch) -> dict:
        strings, sources = terms.strings(), batch["source"].dictionary_encode()
        source, term = sources.indices.to_numpy()[terms.doc], strings.indices.to_numpy()
        order = np.lexsort((terms.doc, term, source, terms.lang))
        lang, source, term, doc = terms.lang[order], source[order], term[order], terms.doc[order]
        new = group_starts(lang, source, term)
        at = np.flatnonzero(new)
        docs_of = np.bincount(np.cumsum(new) - 1, group_starts(lang, source, term, doc), len(at)).astype(np.int64)
        return {"lang": terms.langs.dictionary.take(pa.array(lang[at])), "source": sources.dictionary.take(pa.array(source[at])),
                "term": pc.cast(strings.dictionary.take(pa.array(term[at])), pa.string()),
                "n": np.diff([*at, len(order)]), "docs": docs_of}

    counts = each_batch(docs, before, count, "lang string, source string, term string, n long, docs long")
    counts = stored(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "terms")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= least)
    return counts.drop("docs").join(kept.drop("docs"), ["lang", "term"])


def share(n: str | int, total: str, kinds: str) -> Column:
    """A term's smoothed share of the total in billionths, at least 1; decimals hold counts of any size."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(20, 0)) * {SCALE}) div nullif({total} + 2 * {kinds}, 0)")


def distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def audit_sources(docs: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """Each source's distance to the other sources of its language, and the terms that it uses more than the language does.

    ``docs`` has ``text``, ``lang`` and ``source``; missing values count as empty. A term's share in a source
    is smoothed, so a term that it lacks has a small one. With shares p and q, in billionths, a term adds
    (p - q)² / (p + q), rounded down. Part ``pair`` has one row per ``source`` and other source (``item``) with the sum over all
    terms as ``value``; part ``term`` has the ``top`` terms with a larger share than in the language. ``rank`` goes
    by value, then by item. An empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms = stored(term_counts(docs, least), "kept-terms")
    kinds = terms.groupBy("lang").agg(F.count_distinct("term").alias("kinds"), F.sum("n").alias("lang_total"))
    own = terms.groupBy("lang", "source").agg(F.count("*").alias("used"), F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(kinds, "lang", "left").join(own, ["lang", "source"], "left").fillna(0)
    groups = stored(groups.withColumn("zero", share(0, "total", "kinds")), "sources")
    terms = stored(terms.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "zero", share("n", "total", "kinds").alias("p"),
        share("lang_n", "lang_total", "kinds").alias("q")), "shares")

    other = groups.select("lang", F.col("source").alias("item"), F.col("zero").alias("item_zero"), F.col("used").alias("item_used"))
    pairs = groups.join(other, "lang").where("source != item")
    pair = ["lang", "source", "item"]
    # Most terms are missing on one side at least. Those that one side lacks are summed by share, not by term.
    alone = terms.groupBy("lang", "source", "p").agg(F.count("*").alias("terms")).join(
        pairs.select(*pair, "item_zero"), ["lang", "source"]).groupBy(*pair).agg(
        F.sum(distance("p", "item_zero") * F.col("terms")).alias("alone"))
    back = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("alone").alias("item_alone"))
    theirs = terms.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("item_p"), F.col("zero").alias("item_zero"))
    both = terms.join(theirs, ["lang", "term"]).where("source != item").groupBy(*pair).agg(F.sum(
        distance("p", "item_p") - distance("p", "item_zero") - distance("zero", "item_p") + distance("zero", "item_zero")).alias("both"))
    sums = pairs.join(alone, pair, "left").join(back, pair, "left").join(both, pair, "left").fillna(0, ["alone", "item_alone", "both"])
    neither = (F.col("kinds") - F.col("used") - F.col("item_used")) * distance("zero", "item_zero")
    value = F.when(F.col("kinds") > 0, F.col("alone") + F.col("item_alone") + F.col("both") + neither).otherwise(F.lit(0))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    near = sums.select("lang", "source", F.lit("pair").alias("part"), "item", value.cast("long").alias("value"))
    typical = terms.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                          distance("p", "q").alias("value"))
    return near.select("*", rank).union(typical.select("*", rank).where(F.col("rank") <= top))
