"""Pieces shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mercadata.sources.tables import nan_to_null

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Keep large streaming state on disk, unless the session names a state store of its own."""
    if spark.conf.get(STATE_STORE, None) in (None, ""):
        spark.conf.set(STATE_STORE, ROCKSDB)


def exact_path_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a single exported file can feed a file stream (the
    file source needs a pattern or a folder; a folder of arriving files works as it is)."""
    path = path.rstrip("/")
    return path[:-1] + f"[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files appearing under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return nan_to_null(reader.parquet(exact_path_glob(path)).select(*schema.fieldNames()))


def append_to_table(df: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                    name: str | None = None) -> StreamingQuery:
    """Append each micro-batch to a Parquet table, exactly once across restarts.

    The file sink commits each batch in its own log next to the data and the checkpoint records
    which input files were consumed, so a restarted query neither loses nor repeats rows.
    """
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
