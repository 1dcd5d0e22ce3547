"""Key-to-rate lookups joined onto fact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_RISK = 0.07


def attach_rate(df: DataFrame, key: Column, lookup: DataFrame, out: str,
                default: float = DEFAULT_RISK) -> DataFrame:
    """Add ``out``, the lookup's ``risk`` for ``key``, or ``default`` for a NULL or unknown key.

    The lookup has columns ``key`` and ``risk``; a stored 0.0 stays 0.0 and the empty string is a
    key like any other. A left join, so every row of ``df`` stays; the planner broadcasts the
    lookup when its measured size allows.
    """
    tmp = f"__key_{out}"
    right = lookup.select(F.col("key").alias(tmp), F.col("risk").alias(f"__risk_{out}"))
    joined = df.withColumn(tmp, key).join(right, tmp, "left")
    return joined.withColumn(out, F.coalesce(F.col(f"__risk_{out}"), F.lit(default))).drop(tmp, f"__risk_{out}")
