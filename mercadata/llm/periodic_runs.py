"""Stretches of a text that repeat the same words over and over, and texts without the repeats.

A run is a longest stretch of consecutive words that repeats with a period: words one period apart
are the same, at least ``LEAST_TIMES`` periods long. Within a run, words match those one period on
for several periods. So every run whose period lies between p and 3p has two equal n-grams of 3p words,
one period apart, and no such n-gram recurs sooner, since the period is the smallest. One index of
n-grams per such band of periods, with each occurrence paired only with the next one in the same document,
therefore seeds all runs; their number stays in proportion to the words, even for one word said a million times.
Seeds with the same distance that follow each other belong to one run: the first extends to the end
of the last, and those between are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadata.llm import spans
from mercadata.llm.exchange import group_starts

LEAST_WORDS, LEAST_TIMES = 6, 4
RUNS = "array<struct<start: long, length: long, period: long>>"


def sure_overlap(period: int) -> int:
    """Words that match those one period on in every run with this period or a longer one."""
    return min(max(LEAST_WORDS - p, (LEAST_TIMES - 1) * p) for p in range(period, max(period, LEAST_WORDS) + 1))


def find_runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run, by first word and period.

    ``hashes`` has the words of all texts, ``first`` the first word of each text and the end.
    """
    found, low = [], 1
    sizes = np.diff(first)
    while True:
        size = sure_overlap(low)
        texts = np.flatnonzero(sizes >= max(LEAST_WORDS, LEAST_TIMES * low))
        if not len(texts):
            break
        count = sizes[texts] - size + 1
        at = np.arange(count.sum()) + np.repeat(first[texts] - np.cumsum(count) + count, count)
        gram = spans.run_hashes(hashes, at, at + size) ^ spans.mix(np.repeat(texts, count).astype(np.uint64))
        order = np.argsort(gram, kind="stable")
        gram, at = gram[order], at[order]
        lag = at[1:] - at[:-1]
        seed = np.flatnonzero((gram[1:] == gram[:-1]) & (lag >= low) & (lag <= size))
        start, lag = at[seed], lag[seed]
        order = np.lexsort((start, lag))
        start, lag = start[order], lag[order]
        head = np.flatnonzero(group_starts(lag, start - np.arange(len(start))))
        last = np.append(head[1:], len(start))[:len(head)] - 1
        start, lag, length = start[head], lag[head], start[last] - start[head] + size + lag[head]
        whole = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * lag)
        found.append((start[whole], length[whole], lag[whole]))
        low = size + 1
    start, length, period = (np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in range(3))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapsed(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without those that a run repeats, joined by a space."""
    buf, offsets = spans.buffer_of(texts)
    words = spans.words_of(buf, offsets)
    start, length, period = find_runs(spans.span_hashes(buf, words.start, words.end), words.first)
    n = len(words.start)
    repeats = np.bincount(start + period, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
    kept = spans.joined_words(buf, words, np.cumsum(repeats)[:n] == 0)
    ends = np.searchsorted(start, words.first)
    fields = {"start": start - words.first[words.doc[start]], "length": length, "period": period}
    runs = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in fields.values()], list(fields))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(kept, pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``doc_id``, its ``runs`` and its ``collapsed_text``, in which each run stands once.

    Words are runs of characters other than white space, numbered from 0. Runs come by start, then
    period. A missing or blank text has no runs and an empty ``collapsed_text``. Rows with a missing or
    repeated id are treated like any others.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in spans.slices(batch):
                runs, text = collapsed(part["text"])
                yield pa.RecordBatch.from_arrays([part["doc_id"], runs, text], ["doc_id", "runs", "collapsed_text"])

    return rows.mapInArrow(each, f"doc_id long, runs {RUNS}, collapsed_text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its longest run, and digests of all runs and of the text without repeats.

    Of runs with equal length the first counts, then the one with the smallest period; a document without runs has none.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    found = collapse_runs(docs).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
