"""Route and category delay rates as they were known when an order was placed.

Rates over all deliveries hold the outcome of the very order that they describe, and of later
ones. Training on them promises more than a prediction at purchase time can keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadata.operators.asof import history_before
from mercadata.operators.lookups import DEFAULT_RISK
from mercadata.plans.common import publish
from mercadata.plans.delay_model import _JOINED, LABEL, delivered_rows
from mercadata.plans.gold import Gold

BOUGHT, DELIVERED = "order_purchase_timestamp", "order_delivered_customer_date"


def rate_at_purchase(rows: DataFrame, key: str, items: str, risk: str, default_risk: float = DEFAULT_RISK) -> DataFrame:
    """Add ``items`` and ``risk``: number and delay rate of other orders' items with the same ``key`` delivered before the purchase."""
    counted = history_before(rows, rows, key, BOUGHT, DELIVERED, LABEL)
    # An order recorded as delivered before its purchase would see its own items.
    own = rows.where((F.col(DELIVERED) < F.col(BOUGHT)) & F.col(key).isNotNull()).groupBy("order_id", key).agg(
        F.count(F.lit(1)).alias("__own_n"), F.sum(F.col(LABEL).cast("double")).alias("__own_sum"))
    n = F.col("before_n") - F.coalesce("__own_n", F.lit(0))
    late = F.col("before_sum") - F.coalesce("__own_sum", F.lit(0.0))
    return counted.join(own, ["order_id", key], "left").withColumns(
        {items: n, risk: F.when(n > 0, late / n).otherwise(F.lit(default_risk))}).drop("before_n", "before_sum", "__own_n", "__own_sum")


def delay_risk_at_purchase(delivered: DataFrame) -> DataFrame:
    """Both rates for every delivered item; ``delivered`` should be a stored table, since it is read several times."""
    rows = delivered.select("order_id", "order_item_id", "route_key", "product_category_name", BOUGHT, DELIVERED, LABEL)
    rows = rate_at_purchase(rows, "route_key", "route_items", "risk_route")
    rows = rate_at_purchase(rows, "product_category_name", "category_items", "risk_category")
    return rows.select("order_id", "order_item_id", "route_items", "risk_route", "category_items", "risk_category")


def delay_risk_at_purchase_query(spark: SparkSession, source_dir: str) -> DataFrame:
    delivered = publish(spark, delivered_rows(Gold(spark, source_dir)), "history", "delivered_items", source_dir)
    return delay_risk_at_purchase(delivered)


def _history_sql(key: str, items: str, risk: str) -> str:
    return f"""
  SELECT r.order_id, r.order_item_id, count(h.order_id) AS {items}, coalesce(avg(h.is_delayed), 0.07) AS {risk}
  FROM delivered_rows r LEFT JOIN delivered_rows h ON r.{key} = h.{key} AND r.order_id <> h.order_id
    AND h.order_delivered_customer_date < r.order_purchase_timestamp
  GROUP BY r.order_id, r.order_item_id"""


DELAY_RISK_AT_PURCHASE_SQL = f"""WITH {_JOINED},
routes AS ({_history_sql('route_key', 'route_items', 'risk_route')}),
categories AS ({_history_sql('product_category_name', 'category_items', 'risk_category')})
SELECT * FROM routes JOIN categories USING (order_id, order_item_id)"""
