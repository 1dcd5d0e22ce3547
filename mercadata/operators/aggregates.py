"""Grouped reductions used by the cleaning jobs."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEW_VALUES = 100_000  # sorted in one task at the end of an exact median
GUESS_WIDTH = 0.0005  # how far from the middle, as a share of the values, the guesses lie


def positive(c: str) -> Column:
    """The column as a double where it is greater than 0, else NULL."""
    return F.when(F.col(c) > 0, F.col(c).cast("double"))


def modal_value(c: str) -> Column:
    """Most frequent non-NULL value; ties go to the smallest in code-point order; NULL if none.

    ``mode`` keeps a count per distinct value in its buffer and combines partial buffers before
    the shuffle, so a key holding a large share of the rows is reduced map-side.
    """
    return F.mode(F.col(c), deterministic=True)


def impute_positive_median(df: DataFrame, columns: list[str], medians: dict[str, float | None] | None = None) -> DataFrame:
    """Replace NULL and 0 by the exact median of the column's values greater than 0.

    Medians are over all rows, repeats included, the mean of the two middle values for an even
    count. Negative values stay. If a column has no positive value, NULL and 0 become NULL. The
    columns become double. One aggregate computes all medians; its single row joins back as a
    broadcast. That aggregate keeps each distinct value in memory: for measures with very many,
    pass ``medians`` from ``exact_positive_medians``.
    """
    if medians is None:
        medians = df.agg(*[F.median(positive(c)).alias(f"__median_{c}") for c in columns])
    else:
        medians = df.sparkSession.range(1).select(*[F.lit(medians[c]).cast("double").alias(f"__median_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(medians))
    replaced = {
        c: F.when(F.col(c).isNull() | (F.col(c) == 0), F.col(f"__median_{c}")).otherwise(F.col(c).cast("double"))
        for c in columns
    }
    return joined.withColumns(replaced).drop(*[f"__median_{c}" for c in columns])


@dataclass
class Middle:
    """The values between ``low`` and ``high`` of a column, both left out, among which its lower middle value is.

    Once that value is known, both are equal to it and its repeats are ``inside``.
    """

    total: int  # positive values of the column
    inside: int
    before: int = 0  # positive values below those inside
    low: float = 0.0
    high: float = math.inf

    @property
    def place(self) -> int:
        """Rank of the lower middle value, from 0."""
        return (self.total - 1) // 2

    @property
    def known(self) -> bool:
        return self.low == self.high

    def narrow(self, cuts: list[float], below: list[int], up_to: list[int]) -> None:
        """Go on with one of the ``cuts``, or the values between two of them, by how many of those inside lie below and up to each."""
        k = next(i for i, n in enumerate(up_to) if self.before + n > self.place)
        if self.before + below[k] <= self.place:
            self.low = self.high = cuts[k]
            self.before, self.inside = self.before + below[k], up_to[k] - below[k]
        else:  # above the smallest value, so there is a cut before
            self.low, self.high = cuts[k - 1], cuts[k]
            self.before, self.inside = self.before + up_to[k - 1], below[k] - up_to[k - 1]


def exact_positive_medians(df: DataFrame, columns: list[str], few: int = FEW_VALUES) -> dict[str, float | None]:
    """The exact median of each column's values greater than 0, in memory that does not grow with the data.

    Equal to ``F.median``: repeats count, an even count gives the mean of the two middle values, and no positive
    value gives None. Values must be finite. ``df`` should be a stored table, since it is read several times.

    A sketch of fixed size guesses values just below and above the middle. Counting how many values lie below
    each guess tells for certain where the middle is, however good the guess. This repeats on the values between
    until ``few`` are left, which are sorted. Each round leaves about one value in a thousand.
    """
    counts = df.agg(*[F.count(positive(c)).alias(c) for c in columns]).first()
    middles = {c: Middle(counts[c], counts[c]) for c in columns if counts[c]}
    inside = lambda c: F.when((positive(c) > middles[c].low) & (positive(c) < middles[c].high), positive(c))
    while wide := [c for c, m in middles.items() if m.inside > few and not m.known]:
        guesses = []
        for c in wide:
            share = (middles[c].place - middles[c].before + 0.5) / middles[c].inside
            near = F.percentile_approx(inside(c), [max(0.0, share - GUESS_WIDTH), min(1.0, share + GUESS_WIDTH)], int(4 / GUESS_WIDTH))
            guesses.append(F.concat(F.array(F.min(inside(c)), F.max(inside(c))), near).alias(c))
        guessed = df.agg(*guesses).first()
        cuts = {c: sorted(set(guessed[c])) for c in wide}
        counted = df.agg(*[F.array(*[F.struct(F.count_if(inside(c) < cut), F.count_if(inside(c) <= cut)) for cut in cuts[c]]).alias(c)
                           for c in wide]).first()
        for c in wide:
            middles[c].narrow(cuts[c], *zip(*counted[c], strict=True))
    if not middles:
        return dict.fromkeys(columns)
    left = df.agg(*[F.array_sort(F.collect_list(inside(c))).alias(c) for c in middles],
                  *[F.min(F.when(positive(c) > m.low, positive(c))).alias(f"next_{c}") for c, m in middles.items()]).first()

    def median(c: str, m: Middle) -> float:
        first, second = m.place - m.before, m.total // 2 - m.before
        if m.known:
            return m.low if second < m.inside else (m.low + left[f"next_{c}"]) / 2
        return (left[c][first] + (left[c][second] if second < m.inside else m.high)) / 2

    return {c: median(c, middles[c]) if c in middles else None for c in columns}


def approx_positive_medians(df: DataFrame, columns: list[str], relative_error: float = 0.001) -> DataFrame:
    """Approximate medians of each column's positive values, for catalogues too large for exact.

    One row per column: ``measure``, ``positives`` (count of values > 0) and ``median``, a value
    whose rank is within ``relative_error * positives`` of the middle. The sketch has fixed
    memory, whatever the number of distinct values.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    aggs = []
    for c in columns:
        positive = F.when(F.col(c) > 0, F.col(c).cast("double"))
        aggs += [F.count(positive).alias(f"n_{c}"), F.percentile_approx(positive, 0.5, accuracy).alias(f"m_{c}")]
    row = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(f"n_{c}").alias("positives"), F.col(f"m_{c}").alias("median"))
        for c in columns
    ]))
    return row.select(stacked.alias("m")).select("m.*")


def dedupe_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are exact copies.

    A hash aggregate with a map-side combine, so repeated copies are dropped before the shuffle.
    """
    return df.dropDuplicates(keys)
