"""Bronze layer: unchanged snapshots of the eight operational tables, stamped with a load time.

Rows are neither dropped, deduplicated, padded nor cast. Each table gets one load time, the same
on all its rows. An input that reads as empty is not written, so its previous copy stays.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadata.plans.common import layer_root
from mercadata.schemas import SOURCE_KEYS, SOURCE_SCHEMAS
from mercadata.sources.jdbc import hash_bucket_predicates, read_jdbc_table
from mercadata.sources.tables import read_exact, write_all, write_counted
from mercadata.sources.versions import new_folder, switch_to


def stamp(df: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Add ``ingestion_date``: ``load_time``, or the wall clock when the table is written."""
    # As text, since a Python time would be moved by the time zone of the machine that plans the job.
    value = F.lit(load_time.isoformat(" ")).cast("timestamp_ntz") if load_time else F.localtimestamp()
    return df.withColumn("ingestion_date", value)


def snapshot(spark: SparkSession, read: Callable[[str], DataFrame], bronze_root: str,
             tables: list[str] | None = None, load_time: dt.datetime | None = None) -> DataFrame:
    """Copy each source table, as ``read(name)`` returns it, to the bronze layer.

    Readers of the layer get the new copies together, once all are written; until then, and if one fails, the old ones. Returns one row per table with the rows written (0 when an empty input was skipped). Each
    table is read and written by the executors in one pass; a failure raises.
    """
    folder = new_folder(bronze_root)
    jobs = {name: (lambda n=name: write_counted(stamp(read(n), load_time), folder, n, skip_empty=True))
            for name in tables or list(SOURCE_SCHEMAS)}
    counts = write_all(jobs)
    switch_to(spark, bronze_root, folder, [name for name, rows in counts if rows])
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def snapshot_parquet(spark: SparkSession, source_dir: str, bronze_root: str,
                     load_time: dt.datetime | None = None) -> DataFrame:
    """Bronze snapshot of source tables exported as Parquet under ``source_dir``."""
    return snapshot(spark, lambda name: read_exact(spark, source_dir, name), bronze_root, load_time=load_time)


def bronze_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot the source tables under ``source_dir`` into this session's bronze layer."""
    return snapshot_parquet(spark, source_dir, layer_root(spark, "bronze", source_dir))


# Reference SQL (DuckDB, over the source tables as views): rows copied per table.
BRONZE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in SOURCE_SCHEMAS)


def snapshot_jdbc(spark: SparkSession, url: str, properties: dict[str, str], bronze_root: str,
                  table_names: dict[str, str] | None = None, partitions: int = 16,
                  hash_sql: str = "CRC32({c})", load_time: dt.datetime | None = None) -> DataFrame:
    """Bronze snapshot read from the operational database over JDBC.

    ``table_names`` maps each source table to its name in the database (default: the same).
    Each table is read in ``partitions`` parallel slices by a database-side hash of its first
    key column (``hash_sql`` in the database's dialect); geolocation, which has no key, by a
    hash of its postal prefix.
    """
    names = table_names or {}

    def read(name: str) -> DataFrame:
        column = SOURCE_KEYS.get(name, ["geolocation_zip_code_prefix"])[0]
        predicates = hash_bucket_predicates(column, partitions, hash_sql)
        df = read_jdbc_table(spark, url, names.get(name, name), properties, predicates)
        schema = SOURCE_SCHEMAS[name]
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

    return snapshot(spark, read, bronze_root, load_time=load_time)
