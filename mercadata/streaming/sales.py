"""A sales board by purchase hour, kept up to date while orders and items arrive as streams.

An item counts once its order has arrived, however late either is, so the join keeps both sides
in its state for good; RocksDB holds that on disk. Each batch of matches is stored under its
number, and the days that it touches are counted again from the stored matches. A batch that is
repeated after a stop replaces its own files, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercadata.functions.timefn import date_key
from mercadata.plans.analytics import REVENUE
from mercadata.plans.common import layer_root
from mercadata.schemas import ORDER_ITEMS, ORDERS
from mercadata.sources.tables import replace_partitions, table_path
from mercadata.streaming.common import read_stream, use_rocksdb

MATCHES = "hour timestamp_ntz, order_id string, revenue decimal(11,2), day int, batch long"
BOARD = "hour timestamp_ntz, orders long, items long, revenue decimal(21,2), day int"


def matched_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each item with the purchase hour of its order; an item without a price or freight brings 0."""
    placed = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        F.col("order_id").alias("placed_id"), F.col("order_purchase_timestamp").alias("placed"))
    sold = items.select("order_id", F.coalesce(F.col("price") + F.col("freight_value"), F.lit(0)).cast("decimal(11,2)").alias("revenue"))
    hour = F.date_trunc("hour", "placed").cast("timestamp_ntz")
    return sold.join(placed, F.col("order_id") == F.col("placed_id")).select(
        hour.alias("hour"), "order_id", "revenue", date_key("placed").alias("day"))


def count_hours(matches: DataFrame) -> DataFrame:
    """Orders, items and revenue per hour; first per order, so one busy hour spreads over tasks."""
    per_order = matches.groupBy("day", "hour", "order_id").agg(F.count(F.lit(1)).alias("items"), F.sum("revenue").alias("revenue"))
    return per_order.groupBy("day", "hour").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("items").alias("items"), F.sum("revenue").cast(REVENUE).alias("revenue"))


def start_sales_board(spark: SparkSession, orders_path: str, items_path: str, board: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping the table ``board``; the matches lie beside it."""
    use_rocksdb(spark)
    def update(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        rows = batch.withColumn("batch", F.lit(number)).persist()
        days = [r[0] for r in rows.select("day").distinct().collect()]  # calendar days, so few
        if days:
            parts = rows.repartition("day", F.pmod(F.xxhash64("order_id"), F.lit(8)))
            replace_partitions(parts, f"{board.rstrip('/')}-matches", "day", "batch")
            # Only the folders of these days are listed and read, however long the history.
            paths = [f"{board.rstrip('/')}-matches/day={day}" for day in days]
            stored = session.read.schema(MATCHES).option("basePath", f"{board.rstrip('/')}-matches").parquet(*paths)
            replace_partitions(count_hours(stored).repartition("day"), board, "day")
        rows.unpersist()

    stream = matched_items(read_stream(spark, orders_path, ORDERS, max_files_per_trigger),
                           read_stream(spark, items_path, ORDER_ITEMS, max_files_per_trigger))
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(update)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_board(spark: SparkSession, board: str) -> DataFrame:
    return spark.read.schema(BOARD).parquet(board).drop("day")


def live_sales_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the board over the exported orders and items until caught up; returns its hours."""
    root = layer_root(spark, "streaming", source_dir)
    board = f"{root}/gold/sales_by_hour"
    start_sales_board(spark, table_path(source_dir, "shop_orders"), table_path(source_dir, "order_items"), board,
                      f"{root}/checkpoints/sales_by_hour").awaitTermination()
    return read_board(spark, board)


# Reference SQL (DuckDB, over the source tables as views).
LIVE_SALES_BY_HOUR_SQL = """
SELECT date_trunc('hour', order_purchase_timestamp) AS hour, count(DISTINCT order_id) AS orders, count(*) AS items,
       CAST(sum(coalesce(price + freight_value, 0)) AS DECIMAL(21,2)) AS revenue
FROM shop_orders JOIN order_items USING (order_id) WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1"""
