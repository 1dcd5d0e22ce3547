"""A stored sales fact brought up to date with a newer export by rewriting only what changed.

The fact lies in folders by purchase month and range of order ids. A checksum that does not depend on
the order of rows tells for each range whether anything in it changed. Only ranges that did are
compared row by row and written again, so a day with few changes costs one scan and little more.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadata.plans.gold import FATO_VENDAS_COLUMNS
from mercadata.sources.tables import replace_partitions

KEY = ["order_id", "order_item_id"]
PLACE = ["month", "range"]
CHANGES = ["inserted", "deleted", "updated", "unchanged"]
RANGES = 8


def by_place(fact: DataFrame, ranges: int = RANGES) -> DataFrame:
    """The fact with its folder: the purchase month as YYYYMM, 0 without a purchase time, and a range of order hashes."""
    month = F.coalesce(F.floor(F.col("fk_data_venda") / 100).cast("int"), F.lit(0))
    return fact.select(*FATO_VENDAS_COLUMNS, month.alias("month"), F.pmod(F.hash("order_id"), F.lit(ranges)).alias("range"))


def read_sales(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The stored fact with its folder; empty if none has been stored yet. ``like`` gives the columns."""
    schema = by_place(like).schema
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def checksums(fact: DataFrame, name: str) -> DataFrame:
    """``name`` per folder: its rows and two sums of row hashes; equal rows in any order give equal sums."""
    # A hash skips missing values, so which ones are missing is hashed as well.
    row = [*FATO_VENDAS_COLUMNS, *[F.isnull(c) for c in FATO_VENDAS_COLUMNS]]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(20,0)"))
    sums = F.struct(F.count(F.lit(1)).alias("rows"), total(1).alias("first"), total(2).alias("second"))
    return fact.groupBy(*PLACE).agg(sums.alias(name))


def compare_sales(old: DataFrame, new: DataFrame) -> DataFrame:
    """Number of rows per ``change``. NULL equals NULL."""
    values = [c for c in FATO_VENDAS_COLUMNS if c not in KEY]
    side = lambda df, name: df.select(*KEY, F.struct(*values).alias(name))
    both = side(old, "old").join(side(new, "new"), KEY, "full")
    change = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted")
              .when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("updated"))
    return both.groupBy(change.alias("change")).agg(F.count(F.lit(1)).alias("rows"))


def update_sales(spark: SparkSession, path: str, current: DataFrame, ranges: int = RANGES) -> DataFrame:
    """Make the fact stored under ``path`` equal ``current``; one row per change with its number of rows.

    Each changed folder is replaced as a whole. A run that stops halfway leaves some folders old; the
    next one finds just those. Another number of ``ranges`` than before rewrites the whole fact once.
    Only a few numbers per folder reach the driver.
    """
    old, new = read_sales(spark, path, current), by_place(current, ranges)
    sums = checksums(old, "old").join(checksums(new, "new"), PLACE, "full").collect()
    changed = {(r["month"], r["range"]): r["new"] is not None for r in sums if r["old"] != r["new"]}
    totals = dict.fromkeys(CHANGES, 0) | {"unchanged": sum(r["new"]["rows"] for r in sums if r["old"] == r["new"])}
    if changed:
        touched = F.broadcast(spark.createDataFrame(list(changed), "month int, range int"))
        part = lambda df: df.join(touched, PLACE, "left_semi")
        for r in compare_sales(part(old), part(new)).collect():
            totals[r["change"]] += r["rows"]
        if any(changed.values()):
            # One file per folder and task would be many small files: rows of a folder go together.
            # The hint also splits a folder that is too large for one task.
            replace_partitions(part(new).hint("rebalance", *PLACE), path, *PLACE)
        for (month, number), filled in changed.items():
            if not filled:
                new.drop(*PLACE).limit(0).write.mode("overwrite").parquet(f"{path}/month={month}/range={number}")
    return spark.createDataFrame(list(totals.items()), "change string, rows long")
