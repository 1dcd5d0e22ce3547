"""The reviews fact maintained from reviews arriving as a stream, without repeats.

Streaming deduplication keeps every (review_id, order_id) seen so far in the state store, so a
copy that arrives months later, or after a restart, is still recognised. The state grows with
the number of distinct reviews; the RocksDB state store keeps it on local disk with changelog
checkpoints rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mercadata.plans.common import layer_root
from mercadata.plans.silver import build_reviews
from mercadata.schemas import ORDER_REVIEWS
from mercadata.sources.tables import table_path
from mercadata.streaming.common import append_to_table, read_stream, use_rocksdb

REVIEW_KEY = ["review_id", "order_id"]


def start_reviews_stream(spark: SparkSession, reviews_path: str, fact_table: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending first arrivals of each (review, order) from ``reviews_path``."""
    use_rocksdb(spark)
    stream = build_reviews(read_stream(spark, reviews_path, ORDER_REVIEWS, max_files_per_trigger))
    return append_to_table(stream.dropDuplicates(REVIEW_KEY), fact_table, checkpoint, available_now)


def reviews_stream_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the stream over the exported reviews until caught up; returns the reviews fact."""
    root = layer_root(spark, "streaming", source_dir)
    out, ck = f"{root}/gold/fato_reviews", f"{root}/checkpoints/reviews"
    start_reviews_stream(spark, table_path(source_dir, "order_reviews"), out, ck).awaitTermination()
    return spark.read.parquet(out)
