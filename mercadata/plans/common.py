"""Helpers shared by the jobs: where a session's layers live, and publishing a table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from mercadata.session import run_dir
from mercadata.sources.tables import read_table, write_table


def source_tag(source_dir: str) -> str:
    """A short stable name for a folder of source tables."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]


def layer_root(spark: SparkSession, layer: str, source_dir: str) -> str:
    """Folder of a layer built from ``source_dir`` in this session, inside the shared work folder.

    Outputs of different source folders never share a folder, so neither overwrites the other
    and a stored model or stream checkpoint is only reused for the tables it was built from.
    """
    return f"{run_dir(spark)}/{source_tag(source_dir)}/{layer}"


def publish(spark: SparkSession, df: DataFrame, layer: str, name: str, source_dir: str) -> DataFrame:
    """Replace table ``name`` of ``layer`` with ``df`` and return the written table.

    Reading the written files back cuts the lineage, so later steps start from the stored table
    instead of recomputing its plan.
    """
    root = layer_root(spark, layer, source_dir)
    write_table(df, root, name)
    return read_table(spark, root, name)
