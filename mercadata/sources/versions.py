"""Snapshots of several tables that readers see all at once or not at all.

Each snapshot goes to a folder of its own, and only when all its tables are written does a record name the
folder of each table's current copy. A write that fails halfway therefore leaves readers the tables
they had. Records are only ever added. Older folders stay for those who still read them, until the
storage's own retention removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "number long, folders map<string, string>"


def records(spark: SparkSession, root: str) -> DataFrame:
    """All records of a layer, one per snapshot; none if it never had one."""
    try:
        return spark.read.schema(RECORD).json(f"{root.rstrip('/')}/snapshots")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RECORD)


def new_folder(root: str) -> str:
    """A folder that no other snapshot of the layer uses."""
    return f"{root.rstrip('/')}/snapshot-{uuid.uuid4().hex[:12]}"


def current_folders(spark: SparkSession, root: str, number: int | None = None) -> dict[str, str]:
    """The folder of each table's current copy, or of its copy as of snapshot ``number``."""
    found = records(spark, root)
    if number is not None:
        found = found.where(F.col("number") <= number)
    return found.agg(F.max_by("folders", "number")).first()[0] or {}


def switch_to(spark: SparkSession, root: str, folder: str, tables: list[str]) -> None:
    """Make ``folder`` the current copy of ``tables``; the others keep theirs."""
    last = records(spark, root).agg(F.max_by(F.struct("number", "folders"), "number")).first()[0]
    number, folders = (last["number"], last["folders"]) if last else (0, {})
    spark.createDataFrame([(number + 1, folders | dict.fromkeys(tables, folder))], RECORD).coalesce(1).write.mode("append").json(
        f"{root.rstrip('/')}/snapshots")
