"""Alerts for items that their seller has not handed to the carrier in time, while orders arrive.

Orders and items arrive as two streams, in any order and however late. An item is due for an alert once its
order has arrived without a hand-off by the item's limit; whether the limit has passed is told by a clock,
the latest purchase seen plus a day. Due items whose limit lies ahead of the clock wait in a small table. Each batch
writes its own alerts and its own copy of that table, so a batch that is repeated after a stop replaces
what it wrote and reports nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercadata.plans.common import layer_root
from mercadata.schemas import ORDER_ITEMS, ORDERS
from mercadata.sources.tables import table_path
from mercadata.streaming.common import read_stream, use_rocksdb

ALERT = "order_id string, order_item_id int, seller_id string, shipping_limit_date timestamp_ntz"
WAITING = f"{ALERT}, seen timestamp_ntz"
NEEDS_NO_HANDOFF = ("canceled", "unavailable")


def due_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Items of approved orders that were handed over after the item's limit or not at all."""
    needed = orders.where(F.col("order_approved_at").isNotNull() & ~F.coalesce(
        F.col("order_status").isin(*NEEDS_NO_HANDOFF), F.lit(False)))
    needed = needed.select(F.col("order_id").alias("__order"), F.col("order_delivered_carrier_date").alias("__handed"))
    limited = items.where(F.col("shipping_limit_date").isNotNull()).select(
        "order_id", "order_item_id", "seller_id", "shipping_limit_date")
    late = F.col("__handed").isNull() | (F.col("__handed") > F.col("shipping_limit_date"))
    return limited.join(needed, F.col("order_id") == F.col("__order")).where(late).drop("__order", "__handed")


def start_handoff_alerts(spark: SparkSession, orders_path: str, items_path: str, alerts: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start adding to the table ``alerts``; the items that wait lie beside it."""
    use_rocksdb(spark)
    waiting = f"{alerts.rstrip('/')}-waiting"

    def update(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        # Two tables in turn: the one read here stays as it is until the batch after this one.
        before = session.read.schema(WAITING).parquet(f"{waiting}/{(number - 1) % 2}") if number else session.createDataFrame([], WAITING)
        rows = batch.unionByName(before).persist()
        latest = rows.agg(F.max("seen").alias("seen"))
        clock = latest.select((F.col("seen") + F.expr("INTERVAL 1 DAY")).alias("clock"))
        items = rows.where("order_id is not null").drop("seen").crossJoin(F.broadcast(clock))
        passed = F.coalesce(F.col("shipping_limit_date") < F.col("clock"), F.lit(False))
        items.where(passed).drop("clock").write.mode("overwrite").parquet(f"{alerts.rstrip('/')}/batch={number}")
        left = items.where(~passed).drop("clock").unionByName(latest, allowMissingColumns=True)
        left.write.mode("overwrite").parquet(f"{waiting}/{number % 2}")
        rows.unpersist()

    orders = read_stream(spark, orders_path, ORDERS, max_files_per_trigger)
    due = due_items(orders, read_stream(spark, items_path, ORDER_ITEMS, max_files_per_trigger))
    times = orders.where("order_purchase_timestamp is not null").select(F.col("order_purchase_timestamp").alias("seen"))
    writer = due.unionByName(times, allowMissingColumns=True).writeStream.outputMode("append").option(
        "checkpointLocation", checkpoint).foreachBatch(update)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    return spark.read.schema(f"{ALERT}, batch long").parquet(alerts).drop("batch")


def late_handoff_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the alerts over the exported orders and items until caught up; returns all alerts so far."""
    root = layer_root(spark, "streaming", source_dir)
    alerts = f"{root}/gold/late_handoffs"
    start_handoff_alerts(spark, table_path(source_dir, "shop_orders"), table_path(source_dir, "order_items"), alerts,
                         f"{root}/checkpoints/late_handoffs").awaitTermination()
    return read_alerts(spark, alerts)


# Reference SQL (DuckDB, over the source tables as views).
LATE_HANDOFF_ALERTS_SQL = """
SELECT i.order_id, i.order_item_id, i.seller_id, i.shipping_limit_date
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id,
     (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS clock FROM shop_orders)
WHERE order_approved_at IS NOT NULL AND shipping_limit_date < clock
  AND (order_delivered_carrier_date IS NULL OR order_delivered_carrier_date > shipping_limit_date)
  AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')"""
