"""Gold rows that the warehouse would refuse, set aside so that the others can load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadata.operators.quality import key_text
from mercadata.operators.skew import hot_keys, salted_join
from mercadata.plans.common import layer_root
from mercadata.plans.gold import GOLD_CTES, GOLD_TABLES, Gold
from mercadata.plans.quality import _GOLD_COLUMNS, GOLD_KEYS, GOLD_REFERENCES, GOLD_REQUIRED, WAREHOUSE_MONEY, WAREHOUSE_WIDTHS
from mercadata.sources.tables import table_path, write_all, write_counted

FACT = "fato_vendas"
MONEY_LIMIT = 100_000_000


def own_fault(table: str, df: DataFrame) -> Column:
    """The first rule that a row breaks by its own values: 'null', 'too_long', 'overflow', or NULL for none."""
    any_of = lambda checks: reduce(lambda a, b: a | b, checks, F.lit(False))
    wide = any_of(F.coalesce(F.length(c) > n, F.lit(False)) for c, n in WAREHOUSE_WIDTHS.items() if c in df.columns)
    large = any_of(F.coalesce(F.abs(c) >= MONEY_LIMIT, F.lit(False)) for c in WAREHOUSE_MONEY if c in df.columns)
    return F.when(any_of(F.col(c).isNull() for c in GOLD_REQUIRED[table]), "null").when(wide, "too_long").when(large, "overflow")


class Quarantine:
    """Checked copies of the gold tables under ``root``, each in one folder for accepted and one for refused rows.

    A table is written in one pass, so every row is in exactly one of the two.
    """

    def __init__(self, gold: Gold, root: str):
        self.gold, self.root = gold, root.rstrip("/")

    def _read(self, table: str, accepted: int) -> DataFrame:
        # With the schema stated, a table without any rows can be read too.
        schema = getattr(self.gold, table).withColumns({"reason": F.lit("").cast("string"), "accepted": F.lit(1)}).schema
        return self.gold.spark.read.schema(schema).parquet(table_path(self.root, table)).where(F.col("accepted") == accepted).drop("accepted")

    def accepted(self, table: str) -> DataFrame:
        """The rows to load, with the columns of the gold table."""
        return self._read(table, 1).drop("reason")

    def refused(self, table: str) -> DataFrame:
        """The other rows, with the ``reason``."""
        return self._read(table, 0)

    def _with_parents(self, sales: DataFrame) -> DataFrame:
        """Adds ``__parents``: how many of a sale's references are among the accepted rows of their dimension."""
        found = F.lit(0)
        for column, dimension, key in GOLD_REFERENCES:
            parents = self.accepted(dimension).select(F.col(key).alias(column)).distinct().withColumn(f"__{dimension}", F.lit(1))
            if column in ("product_id", "seller_id"):  # a few of them have a large share of the sales
                sales = salted_join(sales, parents, column, "left", hot=hot_keys(self.gold.silver.order_items, column))
            else:
                sales = sales.join(parents, column, "left")
            found = found + F.coalesce(f"__{dimension}", F.lit(0))
        return sales.withColumn("__parents", found)

    def _check(self, table: str) -> int:
        rows = getattr(self.gold, table)
        fault, columns = own_fault(table, rows), rows.columns
        if table == FACT:
            rows = self._with_parents(rows)
            fault = F.coalesce(fault, F.when(F.col("__parents") < len(GOLD_REFERENCES), "no_parent"))
        checked = rows.select(*columns, fault.alias("reason")).withColumn("accepted", F.col("reason").isNull().cast("int"))
        return write_counted(checked, self.root, table, partition_by=["accepted"])

    def refill(self) -> None:
        """Check all gold tables anew. Sales come last, since a refused parent takes its sales with it."""
        write_all({t: (lambda t=t: self._check(t)) for t in GOLD_TABLES if t != FACT})
        self._check(FACT)

    def report(self) -> DataFrame:
        """One row per refused row: its table, key and reason."""
        return reduce(DataFrame.unionByName, [
            self.refused(t).select(F.lit(t).alias("table_name"), key_text(GOLD_KEYS[t]).alias("key_value"), "reason") for t in GOLD_TABLES])


def warehouse_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    quarantine = Quarantine(Gold(spark, source_dir), layer_root(spark, "quarantine", source_dir))
    quarantine.refill()
    return quarantine.report()


# Reference SQL (DuckDB, over the source tables as views).

def _checked_sql(table: str) -> str:
    columns = _GOLD_COLUMNS[table]
    nulls = " OR ".join(f"{c} IS NULL" for c in GOLD_REQUIRED[table])
    wide = " OR ".join(f"length({c}) > {WAREHOUSE_WIDTHS[c]}" for c in columns if c in WAREHOUSE_WIDTHS)
    large = " OR ".join(f"abs({c}) >= {MONEY_LIMIT}" for c in columns if c in WAREHOUSE_MONEY) or "false"
    key = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in GOLD_KEYS[table])
    orphan = " OR ".join(f"{c} NOT IN (SELECT {k} FROM {d}_checked WHERE reason IS NULL)" for c, d, k in GOLD_REFERENCES) if table == FACT else "false"
    return (f"{table}_checked AS (SELECT *, {key} AS key_value, CASE WHEN {nulls} THEN 'null' WHEN {wide} THEN 'too_long' "
            f"WHEN {large} THEN 'overflow' WHEN {orphan} THEN 'no_parent' END AS reason FROM {table})")


WAREHOUSE_QUARANTINE_SQL = f"WITH {GOLD_CTES},\n" + ",\n".join(_checked_sql(t) for t in GOLD_TABLES) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, key_value, reason FROM {t}_checked WHERE reason IS NOT NULL" for t in GOLD_TABLES)
