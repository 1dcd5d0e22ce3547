"""The full reload: bronze snapshot, silver, gold, then delay predictions, in that order.

Each step replaces its outputs and appends nothing, so a run stopped part-way and started
again, from the failed step or from the start, ends with the same tables as an uninterrupted
run (only load times differ). A failing step is retried; when its retries are used up, the run
fails. Scheduling (daily at 08:00) belongs to the scheduler that calls ``daily_refresh``.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadata.plans.bronze import snapshot_parquet
from mercadata.plans.common import layer_root
from mercadata.plans.delay_model import ModelVersions, in_flight_rows, score_orders
from mercadata.plans.gold import GOLD_CTES, StoredGold, refresh_gold
from mercadata.plans.silver import refresh_silver
from mercadata.sources.tables import write_counted

STEPS = ["bronze", "silver", "gold", "predictions"]


def with_retries(step: Callable[[], DataFrame], retries: int = 2, delay_seconds: float = 60.0,
                 sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Run ``step``; on failure wait and retry up to ``retries`` times, then re-raise."""
    for attempt in range(retries + 1):
        try:
            return step()
        except Exception:
            if attempt == retries:
                raise
            sleep(delay_seconds)
    raise AssertionError("unreachable")


def refresh_all(spark: SparkSession, source_dir: str, lake_root: str, start_at: str = "bronze",
                retries: int = 2, delay_seconds: float = 60.0, load=None) -> DataFrame:
    """Run the four steps from ``start_at`` on; one row per written table and its layer.

    Layers live under ``lake_root``: ``bronze``, ``silver``, ``gold`` and ``models``. The
    predictions step scores with the model in use under ``models``, training one first if there is none.
    """
    bronze, silver, gold_root = f"{lake_root}/bronze", f"{lake_root}/silver", f"{lake_root}/gold"
    versions = ModelVersions(f"{lake_root}/models")

    def predict() -> DataFrame:
        gold = StoredGold(spark, gold_root, silver)  # the tables the previous steps wrote
        store = versions.to_score_with(spark)
        if not store.is_complete(spark):
            store = versions.train(gold, f"{gold_root}/dim_ml_feature_importance.parquet")
        n = write_counted(score_orders(gold, store, in_flight_rows(gold)), gold_root, "fato_previsoes_logistica")
        return spark.createDataFrame([("fato_previsoes_logistica", n)], "table_name string, row_count bigint")

    steps = {
        "bronze": lambda: snapshot_parquet(spark, source_dir, bronze),
        "silver": lambda: refresh_silver(spark, bronze, silver),
        "gold": lambda: refresh_gold(spark, silver, gold_root, load=load),
        "predictions": predict,
    }
    results = []
    for name in STEPS[STEPS.index(start_at):]:
        counts = with_retries(steps[name], retries, delay_seconds)
        results.append(counts.withColumn("layer", F.lit(name)).select("layer", "table_name", "row_count").collect())
    rows = [tuple(r) for batch in results for r in batch]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full reload into this session's lake folder."""
    return refresh_all(spark, source_dir, layer_root(spark, "lake", source_dir))


def silver_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot to bronze, then rebuild every silver table from the bronze copies."""
    lake = layer_root(spark, "lake", source_dir)
    snapshot_parquet(spark, source_dir, f"{lake}/bronze")
    return refresh_silver(spark, f"{lake}/bronze", f"{lake}/silver")


def gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot to bronze, rebuild silver, then rebuild the seven gold tables from silver."""
    lake = layer_root(spark, "lake", source_dir)
    snapshot_parquet(spark, source_dir, f"{lake}/bronze")
    refresh_silver(spark, f"{lake}/bronze", f"{lake}/silver")
    return refresh_gold(spark, f"{lake}/silver", f"{lake}/gold")


# Reference SQL (DuckDB, over the source tables as views): rows written per table.

_SILVER_COUNTS = [("geolocation_ref", "geo_ref"), ("orders", "s_orders"), ("products", "s_products"),
                  ("customers", "s_customers"), ("sellers", "s_sellers"), ("order_items", "s_items"),
                  ("order_payments", "s_payments"), ("order_reviews", "s_reviews")]
SILVER_REFRESH_SQL = f"WITH {GOLD_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {cte}" for name, cte in _SILVER_COUNTS)
GOLD_REFRESH_SQL = f"WITH {GOLD_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in ["dim_calendario", "dim_clientes", "dim_produtos", "dim_vendedores", "fato_vendas",
                 "fato_pagamentos", "fato_reviews"])

_PREDICTED_ORDERS = """SELECT 'predictions' AS layer, 'fato_previsoes_logistica' AS table_name, count(DISTINCT o.order_id) AS row_count
FROM s_orders o JOIN s_items i ON o.order_id = i.order_id JOIN dim_produtos p ON i.product_id = p.product_id
JOIN dim_clientes c ON o.customer_id = c.customer_id JOIN dim_vendedores v ON i.seller_id = v.seller_id
WHERE o.order_status IN ('shipped', 'processing', 'invoiced')"""
DAILY_REFRESH_SQL = f"WITH {GOLD_CTES}\n" + "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, '{name}' AS table_name, count(*) AS row_count FROM {name}"
     for name in ["customers", "geolocation", "order_items", "order_payments", "order_reviews", "products", "sellers",
                  "shop_orders"]]
    + [f"SELECT 'silver' AS layer, '{name}' AS table_name, count(*) AS row_count FROM {cte}" for name, cte in _SILVER_COUNTS]
    + [f"SELECT 'gold' AS layer, '{name}' AS table_name, count(*) AS row_count FROM {name}"
       for name in ["dim_calendario", "dim_clientes", "dim_produtos", "dim_vendedores", "fato_vendas",
                    "fato_pagamentos", "fato_reviews"]]
    + [_PREDICTED_ORDERS])
