"""Joins that stay balanced when one key holds a large share of the rows.

A key with more rows than one task should take (``rows_per_task``) is *hot*. Its rows on the big
side get a salt in ``[0, buckets)`` from a hash of the row, and the other side's rows for that
key are repeated once per salt, so the key's work is spread over ``buckets`` tasks. Every other
key keeps salt 0 and joins as usual. Each big-side row meets each matching row of the other
side exactly once, so the result equals the plain join.

The hot-key table has at most ``rows / rows_per_task`` rows, a bound fixed by the threshold, so
it is broadcast. The salt is a hash of the row's values, not a random number, so a task that is
re-run after a lost executor puts every row in the same place again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK_KEY = "mercadata.skew.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000
NULL_SALTS = 10_007


def rows_per_task(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def hot_keys(df: DataFrame, key: str, per_task: int | None = None) -> DataFrame:
    """Keys of ``df`` with more than ``per_task`` rows, and how many salt buckets each needs."""
    n = per_task or rows_per_task(df)
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__hot_key")).agg(F.count(F.lit(1)).alias("__rows"))
    return counts.where(F.col("__rows") > n).select("__hot_key", F.ceil(F.col("__rows") / n).cast("int").alias("__buckets"))


def salted_join(big: DataFrame, other: DataFrame, key: str, how: str = "inner",
                hot: DataFrame | None = None, per_task: int | None = None) -> DataFrame:
    """``big.join(other, key, how)`` with hot keys of ``big`` spread over several tasks.

    ``how`` is 'inner' or 'left'. ``hot`` may be given (from ``hot_keys``) when a cheaper table
    than ``big`` shows the same hot keys, such as the raw items behind a joined fact.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = F.broadcast(hot if hot is not None else hot_keys(big, key, per_task))
    salted_big = big.join(hot, F.col(key) == F.col("__hot_key"), "left").withColumn(
        "__salt", F.when(F.col("__buckets").isNotNull(),
                         F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.col("__buckets").cast("long")))
        # A NULL key matches nothing, so its rows may go anywhere.
        .when(F.col(key).isNull(), F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(NULL_SALTS)))
        .otherwise(F.lit(0).cast("long")))
    buckets = F.sequence(F.lit(0).cast("long"), (F.col("__buckets") - 1).cast("long"))
    repeated = other.join(hot, F.col(key) == F.col("__hot_key"), "left").withColumn(
        "__salt", F.explode(F.when(F.col("__buckets").isNotNull(), buckets).otherwise(F.array(F.lit(0).cast("long")))))
    drop = ["__hot_key", "__buckets"]
    out = salted_big.drop(*drop).join(repeated.drop(*drop), [key, "__salt"], how)
    return out.drop("__salt")
