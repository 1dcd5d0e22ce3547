"""Data-quality checks that return the offending values instead of enforcing constraints.

Parquet layers enforce no keys, so each declared rule becomes a query: duplicate or NULL keys,
orphan references, NULLs in required columns, and values too wide for the warehouse's types.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def key_text(keys: list[str]) -> F.Column:
    """Key parts as text joined with '|'; a NULL part is written as the empty string."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def key_violations(table: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values with a NULL part ('null') or on more than one row ('duplicate').

    Rows are grouped on the key columns themselves, so values compare exactly; the count per key
    is combined map-side before the shuffle.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    bad = grouped.where(any_null | (F.col("rows") > 1))
    return bad.select(F.lit(table).alias("table_name"), key_text(keys).alias("key_value"), "rows",
                      F.when(any_null, "null").otherwise("duplicate").alias("reason"))


def all_key_violations(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    return _union([key_violations(name, df, keys) for name, (df, keys) in tables.items()])


def orphans(relation: str, child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL child values that equal no parent value, with their row counts.

    Child values are counted first, so the anti-join sees one row per value.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__v")).agg(
        F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(parent_column).alias("__v")).where(F.col("__v").isNotNull()).distinct()
    missing = values.join(parents, "__v", "left_anti")
    return missing.select(F.lit(relation).alias("relation"), F.col("__v").cast("string").alias("child_key"), "rows")


def null_counts(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column with the number of rows where it is NULL, zeros included, in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                                  for c in columns]))
    return agg.select(stacked.alias("s")).select(F.lit(table).alias("table_name"), "s.column_name", "s.null_rows")


def width_violations(table: str, df: DataFrame, widths: dict[str, int], decimals: list[str],
                     decimal_limit: float = 1e8) -> DataFrame | None:
    """Counts of values longer than their declared width ('too_long') or whose absolute value
    reaches ``decimal_limit`` ('overflow'), per column; only columns with a violation appear."""
    present_w = {c: w for c, w in widths.items() if c in df.columns}
    present_d = [c for c in decimals if c in df.columns]
    checks = [(c, "too_long", F.length(F.col(c)) > w) for c, w in present_w.items()]
    checks += [(c, "overflow", F.abs(F.col(c)) >= F.lit(decimal_limit)) for c in present_d]
    if not checks:
        return None
    agg = df.agg(*[F.count_if(cond).alias(f"{c}__{reason}") for c, reason, cond in checks])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(reason).alias("reason"), F.col(f"{c}__{reason}").alias("rows"))
        for c, reason, _ in checks]))
    out = agg.select(stacked.alias("s")).select(F.lit(table).alias("table_name"), "s.column_name", "s.reason", "s.rows")
    return out.where(F.col("rows") > 0)


def conform(df: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Select and cast columns to a warehouse schema, in its order; unknown columns are dropped."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in schema])
