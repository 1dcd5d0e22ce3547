"""Running totals and ranks over a global order without funnelling rows into one task."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercadata.session import run_dir


def running_totals(df: DataFrame, order: list[Column], values: list[str], num_slices: int | None = None,
                   position: str | None = None) -> DataFrame:
    """Add ``<value>_cum``: the sum of ``value`` over all rows up to this one in ``order``.

    The order must be total (break ties in it). Rows are range-partitioned on the order into
    slices; each slice sums its own rows, a window over the per-slice totals (one row per slice)
    gives each slice its offset, and a window inside each slice adds the rows before. Optionally
    adds ``position``, the 1-based row number in the order, the same way.

    The cut into slices rests on a sample, so cutting twice could cut differently. The slices are
    therefore numbered once, written to the shared work folder and read back by both branches.
    """
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{run_dir(spark)}/slices-{uuid.uuid4().hex[:12]}"
    df.repartitionByRange(n, *order).withColumn("__slice", F.spark_partition_id()).write.parquet(path)
    sliced = spark.read.parquet(path)
    sums = [F.sum(v).alias(f"__tot_{v}") for v in values] + [F.count(F.lit(1)).alias("__tot_rows")]
    per_slice = sliced.groupBy("__slice").agg(*sums)
    before = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        "__slice",
        *[F.coalesce(F.sum(f"__tot_{v}").over(before), F.lit(0)).alias(f"__off_{v}") for v in values],
        F.coalesce(F.sum("__tot_rows").over(before), F.lit(0)).alias("__off_rows"),
    )
    inside = Window.partitionBy("__slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = sliced.join(F.broadcast(offsets), "__slice").withColumns({
        f"{v}_cum": F.col(f"__off_{v}") + F.coalesce(F.sum(v).over(inside), F.lit(0)) for v in values
    })
    if position:
        out = out.withColumn(position, (F.col("__off_rows") + F.count(F.lit(1)).over(inside)).cast("int"))
    return out.drop("__slice", *[f"__off_{v}" for v in values], "__off_rows")
