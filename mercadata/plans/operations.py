"""Reports for running the shop: unmatched payments, what each route can promise, and seller scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercadata.functions.timefn import MICROS_PER_DAY, micros_between
from mercadata.operators.aggregates import dedupe_by_key
from mercadata.operators.skew import hot_keys, salted_join
from mercadata.plans.analytics import REVENUE, Marts, ratio
from mercadata.plans.gold import GOLD_CTES, Gold
from mercadata.sources.tables import read_source


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose positive payments do not match their items, with the first reason that applies.

    Both sides are stacked and summed per order in one shuffle, so no join can multiply amounts.
    """
    zero, no = F.lit(0).cast(REVENUE), F.lit(0)
    sides = items.select("order_id", F.col("total_value").cast(REVENUE).alias("due"), zero.alias("paid"), F.lit(1).alias("items"),
                         F.col("total_value").isNull().cast("int").alias("unpriced"), no.alias("payments")).unionByName(
        payments.select("order_id", zero.alias("due"), F.col("payment_value").cast(REVENUE).alias("paid"), no.alias("items"),
                        no.alias("unpriced"), F.lit(1).alias("payments")))
    sums = sides.groupBy("order_id").agg(
        F.coalesce(F.sum("due"), zero).cast(REVENUE).alias("due"), F.coalesce(F.sum("paid"), zero).cast(REVENUE).alias("paid"),
        *[F.max(c).alias(c) for c in ("items", "unpriced", "payments")])
    reason = (F.when(F.col("items") == 0, "no_items").when(F.col("payments") == 0, "no_payment")
              .when(F.col("unpriced") == 1, "no_price").when(F.col("paid") < F.col("due"), "underpaid")
              .when(F.col("paid") > F.col("due"), "overpaid"))
    return sums.select("order_id", "due", "paid", reason.alias("reason")).where(F.col("reason").isNotNull())


def route_delivery_promise(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per route, the days within which nine delivered orders in ten arrive, and the mean days promised.

    ``orders`` are silver orders; customers and sellers have one row per id. An order counts once
    on each of its routes. Orders are counted per route and number of days first, so the window
    that finds the ninth tenth sees a few rows even for the busiest route.
    """
    delivered = orders.where(F.col("delivery_days").isNotNull()).select(
        "order_id", "customer_id", "delivery_days",
        micros_between("order_purchase_timestamp", "order_estimated_delivery_date").alias("promised"))
    placed = delivered.join(customers.select("customer_id", "customer_state"), "customer_id")
    rows = placed.join(items.select("order_id", "seller_id").distinct(), "order_id")
    rows = salted_join(rows, sellers.select("seller_id", "seller_state"), "seller_id", hot=hot_keys(items, "seller_id"))
    route = F.concat("seller_state", F.lit("_"), "customer_state")
    rows = rows.select("order_id", route.alias("route_key"), "delivery_days", "promised").where(
        F.col("route_key").isNotNull()).distinct()
    by_days = rows.groupBy("route_key", "delivery_days").agg(
        F.count(F.lit(1)).alias("n"), F.count("promised").alias("promises"),
        F.sum(F.col("promised") / F.lit(float(MICROS_PER_DAY))).alias("promised"))
    on_route = Window.partitionBy("route_key")
    up_to = on_route.orderBy("delivery_days").rowsBetween(Window.unboundedPreceding, 0)
    kept = F.sum("n").over(up_to) * 10 >= F.sum("n").over(on_route) * 9
    return by_days.withColumn("kept", kept).groupBy("route_key").agg(
        F.sum("n").alias("orders"), F.min(F.when(F.col("kept"), F.col("delivery_days"))).alias("days_90"),
        ratio(F.sum("promised"), F.sum("promises")).alias("promised_days"))


def seller_scorecard(sellers: DataFrame, items: DataFrame, orders: DataFrame, order_scores: DataFrame) -> DataFrame:
    """Every seller's orders, revenue, late deliveries, late hand-offs to the carrier and mean order score.

    Items are reduced to one row per order and seller, on the partitioning of the join by order;
    the reduction to sellers combines these before its shuffle, so a seller with very many orders
    does not burden one task.
    """
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    joined = items.join(orders.select("order_id", "order_delivered_carrier_date", "delivery_days", "is_delayed"), "order_id", "left")
    sales = joined.groupBy("order_id", "seller_id").agg(
        F.sum("total_value").alias("revenue"), F.max("delivery_days").isNotNull().alias("delivered"),
        F.max("is_delayed").alias("is_delayed"), F.count(late).alias("handoffs"), F.count_if(late).alias("late_handoffs"))
    scored = sales.join(order_scores, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"), F.count_if("delivered").alias("delivered_orders"),
        F.count_if(F.col("delivered") & (F.col("is_delayed") == 1)).alias("delayed"),
        F.sum("handoffs").alias("handoffs"), F.sum("late_handoffs").alias("late_handoffs"), F.avg("order_score").alias("avg_score"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return sellers.select("seller_id").join(scored, "seller_id", "left").select(
        "seller_id", count("orders"), F.coalesce(F.col("revenue"), F.lit(0)).cast(REVENUE).alias("revenue"), count("delivered_orders"),
        ratio(F.col("delayed"), F.col("delivered_orders")).alias("delay_rate"),
        ratio(F.col("late_handoffs"), F.col("handoffs")).alias("late_handoff_rate"), "avg_score")


def payment_reconciliation_query(spark: SparkSession, source_dir: str) -> DataFrame:
    gold = Gold(spark, source_dir)
    return payment_reconciliation(gold.silver.order_items, gold.fato_pagamentos)


def _unique(spark: SparkSession, source_dir: str, table: str, key: str) -> DataFrame:
    return dedupe_by_key(read_source(spark, source_dir, table), [key])


def route_delivery_promise_query(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = Gold(spark, source_dir).silver
    return route_delivery_promise(silver.orders, silver.order_items, _unique(spark, source_dir, "customers", "customer_id"),
                                  _unique(spark, source_dir, "sellers", "seller_id"))


def seller_scorecard_query(spark: SparkSession, source_dir: str) -> DataFrame:
    marts = Marts(Gold(spark, source_dir))
    silver = marts.gold.silver
    return seller_scorecard(_unique(spark, source_dir, "sellers", "seller_id"), silver.order_items, silver.orders, marts.order_scores)


# Reference SQL (DuckDB, over the source tables as views).

PAYMENT_RECONCILIATION_SQL = f"""WITH {GOLD_CTES},
i AS (SELECT order_id, coalesce(sum(total_value), 0) AS due, bool_or(total_value IS NULL) AS unpriced FROM fato_vendas GROUP BY order_id),
p AS (SELECT order_id, sum(payment_value) AS paid FROM fato_pagamentos GROUP BY order_id)
SELECT * FROM (
  SELECT order_id, CAST(coalesce(due, 0) AS DECIMAL(21,2)) AS due, CAST(coalesce(paid, 0) AS DECIMAL(21,2)) AS paid,
         CASE WHEN i.due IS NULL THEN 'no_items' WHEN p.paid IS NULL THEN 'no_payment' WHEN unpriced THEN 'no_price'
              WHEN paid < due THEN 'underpaid' WHEN paid > due THEN 'overpaid' END AS reason
  FROM i FULL JOIN p USING (order_id))
WHERE reason IS NOT NULL"""

ROUTE_DELIVERY_PROMISE_SQL = f"""WITH {GOLD_CTES},
rows AS (
  SELECT DISTINCT f.order_id, v.seller_state || '_' || c.customer_state AS route_key, f.delivery_days,
         epoch(o.order_estimated_delivery_date - o.order_purchase_timestamp) / 86400.0 AS promised
  FROM fato_vendas f JOIN shop_orders o ON f.order_id = o.order_id JOIN dim_clientes c ON f.customer_id = c.customer_id
  JOIN dim_vendedores v ON f.seller_id = v.seller_id
  WHERE f.delivery_days IS NOT NULL AND v.seller_state || '_' || c.customer_state IS NOT NULL
)
SELECT route_key, count(*) AS orders, CAST(quantile_disc(delivery_days, 0.9) AS INTEGER) AS days_90, avg(promised) AS promised_days
FROM rows GROUP BY route_key"""

SELLER_SCORECARD_SQL = f"""WITH {GOLD_CTES},
scores AS (SELECT order_id, avg(review_score) AS score FROM fato_reviews WHERE review_score IS NOT NULL GROUP BY order_id),
sales AS (
  SELECT f.seller_id, count(DISTINCT f.order_id) AS orders, sum(f.total_value) AS revenue,
         count(DISTINCT f.order_id) FILTER (WHERE delivery_days IS NOT NULL) AS delivered_orders,
         count(DISTINCT f.order_id) FILTER (WHERE delivery_days IS NOT NULL AND is_delayed = 1) AS delayed
  FROM fato_vendas f GROUP BY f.seller_id
),
handoffs AS (
  SELECT i.seller_id, avg(CASE WHEN o.order_delivered_carrier_date > i.shipping_limit_date THEN 1.0 ELSE 0.0 END) AS rate
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE o.order_delivered_carrier_date IS NOT NULL AND i.shipping_limit_date IS NOT NULL GROUP BY i.seller_id
),
ratings AS (
  SELECT seller_id, avg(score) AS avg_score FROM (SELECT DISTINCT seller_id, order_id FROM order_items) JOIN scores USING (order_id)
  GROUP BY seller_id
)
SELECT v.seller_id, coalesce(orders, 0) AS orders, CAST(coalesce(revenue, 0) AS DECIMAL(21,2)) AS revenue,
       coalesce(delivered_orders, 0) AS delivered_orders, delayed / nullif(CAST(delivered_orders AS DOUBLE), 0) AS delay_rate,
       rate AS late_handoff_rate, avg_score
FROM dim_vendedores v LEFT JOIN sales s ON v.seller_id = s.seller_id LEFT JOIN handoffs h ON v.seller_id = h.seller_id
LEFT JOIN ratings r ON v.seller_id = r.seller_id"""
