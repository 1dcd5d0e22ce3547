"""Counts and sums over what had happened before a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def history_before(asked: DataFrame, events: DataFrame, key: str, at: str, happened: str, value: str,
                   period: str = "day") -> DataFrame:
    """Add ``before_n`` and ``before_sum`` to ``asked``: events of the same ``key`` with ``happened`` < ``at``.

    An event at the very same time is not before. Rows with a missing key or time get zeros, and such events never count.

    All earlier events of a row are never joined to it. Whole periods are summed first, one row per key
    and period, and get running totals. Only within a period are rows and events put in order, so a key that
    holds a third of all rows is spread over as many tasks as there are periods.
    """
    known = asked.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    others = asked.where(F.col(key).isNull() | F.col(at).isNull())
    rows = known.select(F.struct(*asked.columns).alias("__row"), F.col(key).alias("__key"), F.col(at).alias("__time"),
                        F.lit(0).cast("long").alias("__n"), F.lit(0).cast("double").alias("__sum"))
    past = events.where(F.col(key).isNotNull() & F.col(happened).isNotNull()).groupBy(
        F.col(key).alias("__key"), F.col(happened).alias("__time")).agg(
        F.count(F.lit(1)).alias("__n"), F.coalesce(F.sum(F.col(value).cast("double")), F.lit(0.0)).alias("__sum"))
    line = rows.unionByName(past, allowMissingColumns=True).withColumn("__period", F.date_trunc(period, "__time"))
    earlier = Window.partitionBy("__key").orderBy("__period").rowsBetween(Window.unboundedPreceding, -1)
    totals = line.groupBy("__key", "__period").agg(F.sum("__n").alias("__n"), F.sum("__sum").alias("__sum")).select(
        "__key", "__period", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in ("__n", "__sum")])
    # Rows that ask come before events of the same time, whose counts they must not see.
    within = Window.partitionBy("__key", "__period").orderBy("__time", "__n").rowsBetween(Window.unboundedPreceding, 0)
    counted = line.withColumns({"__n": F.sum("__n").over(within), "__sum": F.sum("__sum").over(within)}).where("__row is not null")
    both = counted.join(totals, ["__key", "__period"])
    found = both.select("__row.*", (F.col("__n") + F.col("__n_earlier")).alias("before_n"),
                        (F.col("__sum") + F.col("__sum_earlier")).alias("before_sum"))
    return found.unionByName(others.withColumns({"before_n": F.lit(0).cast("long"), "before_sum": F.lit(0.0)}))
