"""Parquet tables and layers.

A layer (bronze, silver, gold, ...) is a folder holding one Parquet dataset per table, named
``<table>.parquet``; the source export uses the same layout. Any Hadoop file system URI works
(``hdfs://``, ``s3a://``, ``file:``), since Spark does the reading and writing in the executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercadata.schemas import SOURCE_SCHEMAS
from mercadata.sources.versions import current_folders


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Spark compares NaN as a value (NaN >= 0 is true); the jobs treat it as missing."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not doubles:
        return df
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in doubles})


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table of a layer, with a declared schema when one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def read_exact(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a source table with its declared schema and unchanged values.

    A declared column that the files lack is an error: with a given schema alone, Spark would
    read it as NULL and a changed export would go unnoticed.
    """
    schema = SOURCE_SCHEMAS[name]
    missing = set(schema.fieldNames()) - set(read_table(spark, root, name).columns)
    if missing:
        raise ValueError(f"{table_path(root, name)} has no column {', '.join(sorted(missing))}")
    return read_table(spark, root, name, schema).select(*schema.fieldNames())


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a source table (or its bronze copy) with its declared schema; NaN becomes NULL."""
    return nan_to_null(read_exact(spark, root, name))


def read_bronze(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current bronze copy of a table, like ``read_source``; one never written, for want of rows, is empty."""
    folder = current_folders(spark, root).get(name)
    return read_source(spark, folder, name) if folder else spark.createDataFrame([], SOURCE_SCHEMAS[name])


class Sources:
    """Lazy access to the eight source tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, read: Callable[..., DataFrame] = read_source):
        self.spark, self.root, self.read = spark, root, read

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self.read(self.spark, self.root, name)

    @property
    def orders(self) -> DataFrame:
        return self.read(self.spark, self.root, "shop_orders")


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> str:
    """Replace a layer table with ``df``; keeps no history. Returns the table's path.

    Optionally partitions the files by columns so later reads can prune whole folders, and sorts
    each file by ``sort_by`` (within its task, no shuffle) so Parquet row-group statistics let
    lookups by those columns skip most of the data.
    """
    path = table_path(root, name)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, *by: str) -> None:
    """Write ``df`` in folders by its columns ``by``, replacing those folders that it has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def write_counted(df: DataFrame, root: str, name: str, skip_empty: bool = False,
                  partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> int:
    """Write a table and return its row count, counted in the same pass as the write.

    With ``skip_empty``, an input that reads as empty is not written and the previous copy stays;
    the count is then 0.
    """
    if skip_empty and df.isEmpty():
        return 0
    obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")  # unique, so concurrent writes never clash
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), root, name, partition_by, sort_by)
    return int(obs.get["rows"])


def write_all(jobs: dict[str, Callable[[], int]], max_parallel: int = 4) -> list[tuple[str, int]]:
    """Run independent table writes as concurrent Spark jobs; (name, rows) in the given order.

    Each write is already spread over the executors; running several at once keeps the cluster
    busy while small tables finish. The first failure is raised once all writes have ended.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(jobs)))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
    return [(name, futures[name].result()) for name in jobs]
