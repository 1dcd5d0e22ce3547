"""Document fingerprints and span comparison from prefix polynomial hashes.

A text's prefix array holds the polynomial hash of each of its beginnings modulo a prime, so the
hash of any span takes two look-ups. Equal spans have equal hashes, and the longest common
extension of two places follows by binary search. A fingerprint keeps, for each of ``BINS`` bins,
16 bits of the smallest hash among the spans of ``SPAN`` characters that fall into the bin; the
share of equal bins estimates how alike two texts are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadata.llm import spans

PRIMES = (4_294_967_291, 4_294_967_279)
BASES = (1_000_003, 2_000_029)
SPAN, BINS, EMPTY = 12, 128, 0xFFFF
RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, common_start long")


def powers(base: int, prime: int, n: int) -> np.ndarray:
    """``base ** k`` modulo the prime for k below n, by doubling."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done:done + more] = out[:more] * np.uint64(pow(base, done, prime)) % np.uint64(prime)
        done += more
    return out[:n]


class Prefixes:
    """Prefix arrays of code points under two primes, for exact span questions about their text."""

    def __init__(self, chars: np.ndarray):
        n, self.prefix, self.shift = len(chars), [], []
        for base, prime in zip(BASES, PRIMES, strict=True):
            power = powers(base, prime, n)
            prefix = np.zeros(n + 1, np.uint64)
            # Terms stay below 2**32, so their sum fits for texts of up to 2**32 characters.
            np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * power % np.uint64(prime), out=prefix[1:])
            self.prefix.append(prefix % np.uint64(prime))
            self.shift.append(powers(pow(base, -1, prime), prime, n + 1))

    def spans(self, at, length) -> np.ndarray:
        """A 64-bit number for each span, the same for equal spans wherever they stand."""
        first, second = ((prefix[at + length] + prime - prefix[at]) % prime * shift[at] % prime
                         for prefix, shift, prime in zip(self.prefix, self.shift, map(np.uint64, PRIMES), strict=True))
        return first << np.uint64(32) | second

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the spans of ``length`` that start at ``a`` and ``b`` are the same text."""
        return self.spans(a, length) == self.spans(b, length)

    def common_extension(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How far the texts from ``a`` and ``b`` agree, up to ``most`` characters."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(a, b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def described(texts: list[str]) -> tuple[np.ndarray, Prefixes, np.ndarray]:
    """A row of ``BINS`` 16-bit numbers for each text, with the texts' prefixes and where each begins.

    ``EMPTY`` marks a bin without any span. Texts under ``SPAN`` characters count as one span.
    """
    size = np.array([len(t) for t in texts], np.int64)
    at = np.cumsum(size) - size
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    prefixes = Prefixes(chars)
    spans_of = np.where(size > 0, np.maximum(size - SPAN + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), spans_of)
    start = np.arange(len(text)) + np.repeat(at - (np.cumsum(spans_of) - spans_of), spans_of)
    h = spans.mix(prefixes.spans(start, np.minimum(size, SPAN)[text]))
    least = np.full(len(texts) * BINS, 2**64 - 1, np.uint64)
    np.minimum.at(least, text * BINS + (h % np.uint64(BINS)).astype(np.int64), h)
    marks = np.where(least == 2**64 - 1, EMPTY, np.minimum((least >> np.uint64(7)) % np.uint64(EMPTY), EMPTY - 1))
    return marks.astype(np.uint16).reshape(-1, BINS), prefixes, at


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bins among those that either fingerprint fills; two empty texts are alike."""
    filled = ((a != EMPTY) | (b != EMPTY)).sum(1)
    same = ((a == b) & (a != EMPTY)).sum(1)
    return np.where(filled > 0, same / np.maximum(filled, 1), 1.0)


def compared(rows: pa.Table) -> pa.Table:
    """Results for all rows but the last, each with the row after it as the next document."""
    texts = [t or "" for t in rows["text"].to_pylist()]
    edited = [t[:len(t) - len(t) // 2] + after[:len(t) // 2] for t, after in zip(texts[:-1], texts[1:], strict=True)]
    marks, prefixes, at = described(texts + edited)
    n = len(edited)
    own, other = marks[:n], marks[n + 1:]
    size = np.array([[len(t), len(e)] for t, e in zip(texts[:-1], edited, strict=True)], np.int64).reshape(-1, 2)
    return pa.table({
        "doc_id": rows["doc_id"].slice(0, n), "n_chars": size[:, 0],
        "edited_sha256": pa.array([hashlib.sha256(e.encode("utf-8", "surrogatepass")).hexdigest() for e in edited], pa.string()),
        "fingerprint": pa.array([x.tobytes().hex() for x in own], pa.string()),
        "edited_fingerprint": pa.array([x.tobytes().hex() for x in other], pa.string()),
        "near_edited": likeness(own, other), "near_next": likeness(own, marks[1:n + 1]),
        "common_start": prefixes.common_extension(at[:n], at[n + 1:], size.min(1))})


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy that ends like the next document.

    Documents follow each other by descending id; after the last comes the first. In the copy the
    last half of the characters (rounded down) gives way to as many first ones of the next text, or
    all it has. ``near_edited`` and ``near_next`` say how alike the text is to its copy and to the next
    text, and ``common_start`` how many characters text and copy share from the start. A missing text
    is empty, a missing id comes last, and rows that repeat an id follow each other by their text.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "key", F.coalesce("doc_id", F.lit(-(2**63))))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ranges of ids, one per task; each also gets a copy of the document that follows its last one.
    cuts = rows.select(F.percentile_approx("key", [k / parts for k in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    ranges = F.array(*[F.lit(c) for c in sorted(set(cuts))]) if cuts else F.array(F.lit(0))
    rows = rows.withColumn("part", F.size(F.filter(ranges, lambda c: c < F.col("key"))))
    firsts = [(r.part, r.key) for r in rows.groupBy("part").agg(F.max("key").alias("key")).orderBy("part").collect()]
    wanted = {key: firsts[(k + 1) % len(firsts)][0] for k, (_, key) in enumerate(firsts)}
    if not wanted:
        wanted = {0: 0}
    also = F.create_map(*[F.lit(x) for pair in wanted.items() for x in pair])[F.col("key")]
    own = F.struct(F.col("part"), F.lit(False).alias("lent"))
    both = F.when(also.isNotNull(), F.array(own, F.struct(also.alias("part"), F.lit(True).alias("lent")))).otherwise(F.array(own))
    dealt = rows.select("doc_id", "key", "text", F.inline(both)).repartition(parts, "part").sortWithinPartitions(
        "part", "lent", F.desc("key"), F.xxhash64("text"))

    def walk(batches):
        before = None
        for batch in batches:
            for some in spans.slices(batch, size=1 << 20):
                rows = pa.Table.from_batches([some])
                rows = rows if before is None else pa.concat_tables([before, rows])
                before = rows.slice(rows.num_rows - 1)
                out = compared(rows)
                yield from out.filter(pa.array(~rows["lent"].to_numpy()[:-1])).to_batches()

    return dealt.select("doc_id", "text", "lent").mapInArrow(walk, RESULT)
