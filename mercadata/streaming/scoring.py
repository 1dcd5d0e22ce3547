"""Delay predictions kept up to date while orders arrive.

How long an order has waited for its carrier is told by a clock, the latest purchase seen plus a day. Orders
already handed over are scored once. The others wait, joined to their items, and are scored again in every batch,
since the clock has moved. Each batch writes under its own number, so one that is repeated after
a stop replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercadata.plans.analytics import IN_FLIGHT_STATUSES
from mercadata.plans.common import layer_root
from mercadata.plans.delay_model import ModelStore, joined_items, score_orders, trained_store
from mercadata.plans.gold import StoredGold, dim_clientes, dim_produtos, dim_vendedores
from mercadata.plans.silver import build_orders, silver_items
from mercadata.schemas import ORDERS
from mercadata.sources.tables import table_path
from mercadata.streaming.common import read_stream

PREDICTION = "order_id string, probabilidade_atraso double, alerta_atraso int"


def start_delay_scoring(gold: StoredGold, store: ModelStore, orders_path: str, predictions: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start replacing the table ``predictions`` after every batch; what it is made of lies beside it.

    ``gold`` gives the items and dimensions, which must be complete; ``store`` the saved model with its threshold
    and lookups.
    """
    path = predictions.rstrip("/")

    def update(batch: DataFrame, number: int) -> None:
        spark = gold.spark
        orders = build_orders(batch)
        rows = joined_items(orders.where(F.col("order_status").isin(*IN_FLIGHT_STATUSES)), gold).withColumn("seen", F.lit(None).cast("timestamp_ntz"))
        latest = batch.agg(F.max("order_purchase_timestamp").alias("seen"))
        handed = F.col("order_delivered_carrier_date").isNotNull()
        waiting = rows.where(~handed).unionByName(latest, allowMissingColumns=True)
        if number:  # two tables in turn: the one read here stays until the batch after this one
            waiting = waiting.unionByName(spark.read.schema(waiting.schema).parquet(f"{path}-waiting/{(number - 1) % 2}"))
        waiting.write.mode("overwrite").parquet(f"{path}-waiting/{number % 2}")
        waiting = spark.read.schema(waiting.schema).parquet(f"{path}-waiting/{number % 2}")
        clock = waiting.agg((F.max("seen") + F.expr("INTERVAL 1 DAY")).alias("__clock"))
        score = lambda part: score_orders(gold, store, part.drop("seen"), clock)
        score(rows.where(handed)).write.mode("overwrite").parquet(f"{path}-handed/batch={number}")
        done = spark.read.schema(f"{PREDICTION}, batch long").parquet(f"{path}-handed").drop("batch")
        both = done.unionByName(score(waiting.where("order_id is not null")))
        # An order that was sent twice is still one prediction.
        both.groupBy("order_id").agg(*[F.max(c).alias(c) for c in ("probabilidade_atraso", "alerta_atraso")]).write.mode("overwrite").parquet(path)

    writer = read_stream(gold.spark, orders_path, ORDERS, max_files_per_trigger).writeStream.option(
        "checkpointLocation", checkpoint).foreachBatch(update)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stored_items(spark: SparkSession, source_dir: str) -> StoredGold:
    """The items and dimensions of an export, stored once and then joined by every batch."""
    for build in (dim_clientes, dim_produtos, dim_vendedores, silver_items):
        build(spark, source_dir)
    return StoredGold(spark, layer_root(spark, "gold", source_dir), layer_root(spark, "silver", source_dir))


def live_delay_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the exported orders as a stream until caught up; returns the predictions table."""
    _, store = trained_store(spark, source_dir)
    root = layer_root(spark, "streaming", source_dir)
    predictions = f"{root}/gold/live_predictions"
    start_delay_scoring(stored_items(spark, source_dir), store, table_path(source_dir, "shop_orders"), predictions,
                        f"{root}/checkpoints/live_predictions").awaitTermination()
    return spark.read.schema(PREDICTION).parquet(predictions)
