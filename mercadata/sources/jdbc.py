"""Relational databases at the two ends: reading operational tables, loading the warehouse.

Reads are split into partitions by predicates so that executors fetch in parallel; the string
keys of the source tables have no numeric range, so the caller passes predicates such as hash
buckets in the database's own dialect. Loads go through a staging table and are swapped in by
one transaction per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    predicates: list[str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table; with ``predicates``, one partition per predicate."""
    props = {"fetchsize": str(fetch_size), "preferTimestampNTZ": "true", **properties}
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return df


def hash_bucket_predicates(column: str, buckets: int, hash_sql: str = "CRC32({c})") -> list[str]:
    """Predicates splitting a table into ``buckets`` by a database-side hash of ``column``.

    Together they select every row exactly once: rows whose ``column`` is NULL have no hash and
    go to the first bucket.
    """
    h = hash_sql.format(c=column)
    preds = [f"MOD({h}, {buckets}) = {i}" for i in range(buckets)]
    preds[0] = f"({preds[0]} OR {column} IS NULL)"
    return preds


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Drop and recreate ``table`` with the rows of ``df`` (keys and indexes are not kept)."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties)


def reload_table(df: DataFrame, url: str, table: str, properties: dict[str, str], cascade: bool = True) -> None:
    """Empty ``table`` (cascading to tables that refer to it) and insert every row of ``df``,
    keeping the declared keys, types and indexes; creates the table when it does not exist."""
    props = {**properties, "truncate": "true", "cascadeTruncate": str(cascade).lower()}
    df.write.jdbc(url, table, mode="overwrite", properties=props)


def reload_atomically(spark: SparkSession, df: DataFrame, url: str, table: str, properties: dict[str, str],
                      cascade: bool = True) -> int:
    """Replace the rows of an existing warehouse table in one database transaction.

    The executors write ``df`` to a staging table in parallel; then one transaction empties
    ``table`` (cascading to tables that refer to it) and copies the staged rows in, so readers see
    either the old rows or the new ones, and a failure leaves the old rows in place. Keys, types
    and indexes of ``table`` are kept. Returns the rows now in ``table``.
    """
    staging = f"{table}__staging"
    df.write.jdbc(url, staging, mode="overwrite", properties=properties)
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, properties.get("user", ""), properties.get("password", ""))
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(f"TRUNCATE TABLE {table}{' CASCADE' if cascade else ''}")
        stmt.executeUpdate(f"INSERT INTO {table} SELECT * FROM {staging}")
        rs = stmt.executeQuery(f"SELECT COUNT(*) FROM {table}")
        rs.next()
        rows = int(rs.getLong(1))
        conn.commit()
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
        return rows
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
