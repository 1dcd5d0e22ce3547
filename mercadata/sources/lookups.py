"""Key-to-rate lookups stored as files in a shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOOKUP_SCHEMA = "key string, risk double"


def save_lookup(lookup: DataFrame, path: str) -> None:
    """Replace a lookup (columns ``key``, ``risk``) as JSON lines, written by the executors."""
    lookup.select("key", "risk").write.mode("overwrite").json(path)


def load_lookup(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOOKUP_SCHEMA).json(path)


def read_rate_map(spark: SparkSession, path: str) -> DataFrame:
    """Read lookups kept as one flat JSON object of key to rate, such as {"SP_RJ": 0.1, "": 0.05}.

    Each file is parsed as a whole into a map and exploded into (key, risk) rows; the empty string
    is a key like any other.
    """
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.explode(F.from_json("value", "map<string,double>")).alias("key", "risk"))
    return parsed
