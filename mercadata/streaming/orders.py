"""Silver orders maintained from orders arriving as a stream.

No measure depends on other rows or on arrival order, so each batch is measured on its own and
appended; rows that arrive late or out of time order need no special handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mercadata.plans.common import layer_root
from mercadata.plans.silver import build_orders
from mercadata.schemas import ORDERS
from mercadata.sources.tables import table_path
from mercadata.streaming.common import append_to_table, read_stream


def start_orders_stream(spark: SparkSession, orders_path: str, silver_table: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending measured orders from ``orders_path`` to ``silver_table``."""
    stream = build_orders(read_stream(spark, orders_path, ORDERS, max_files_per_trigger))
    return append_to_table(stream, silver_table, checkpoint, available_now)


def orders_stream_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the stream over the exported orders until caught up; returns the silver orders table."""
    root = layer_root(spark, "streaming", source_dir)
    out, ck = f"{root}/silver/orders", f"{root}/checkpoints/orders"
    start_orders_stream(spark, table_path(source_dir, "shop_orders"), out, ck).awaitTermination()
    return spark.read.parquet(out)
