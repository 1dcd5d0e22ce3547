"""Open orders at the end of every day, by what they wait for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercadata.sources.tables import read_source

NEVER_DELIVERED = ("canceled", "unavailable")
MEASURES = ["awaiting_approval", "awaiting_handoff", "in_transit", "overdue"]


def order_backlog_by_day(orders: DataFrame) -> DataFrame:
    """One row per day from the first to the last purchase, with the open orders of each stage.

    An order is open from its purchase to its delivery. A day counts what had happened by midnight. ``overdue`` orders,
    of any stage, are at least a day past their estimated date. Orders that are canceled,
    unavailable, or delivered at an unknown time are left out.

    Orders are never joined to their days: each adds one on the first day of a stage and takes it away
    on the day that ends it. A running sum over one row per day does the rest.
    """
    status = F.coalesce("order_status", F.lit(""))
    lost = (status == "delivered") & F.col("order_delivered_customer_date").isNull()
    known = orders.where(F.col("order_purchase_timestamp").isNotNull() & ~status.isin(*NEVER_DELIVERED) & ~lost).select(
        F.to_date("order_purchase_timestamp").alias("bought"), F.to_date("order_approved_at").alias("approved"),
        F.to_date("order_delivered_carrier_date").alias("handed"), F.to_date("order_delivered_customer_date").alias("done"),
        # The first day that begins at or after the estimated time.
        F.date_add(F.to_date(F.col("order_estimated_delivery_date") - F.expr("INTERVAL '0.000001' SECOND")), 1).alias("due"))
    bought, approved, handed, done, due = (F.col(c) for c in known.columns)
    spans = {"awaiting_approval": (bought, F.least(approved, handed, done)), "awaiting_handoff": (approved, F.least(handed, done)),
             "in_transit": (handed, done), "overdue": (due, done)}
    changes = []
    for measure, (begin, end) in spans.items():
        first = F.greatest(bought, begin)
        counts = begin.isNotNull() & (end.isNull() | (first < end))
        changes += [F.when(counts, F.struct(F.lit(measure).alias("measure"), day.alias("day"), F.lit(n).alias("n")))
                    for day, n in ((first, 1), (end, -1))]
    moved = known.select(F.explode(F.array(*changes)).alias("c")).where("c.day is not null").select("c.*")
    per_day = moved.groupBy("day").agg(*[F.sum(F.when(F.col("measure") == m, F.col("n"))).alias(m) for m in MEASURES])
    days = known.agg(F.min("bought").alias("a"), F.max("bought").alias("b")).select(F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    return days.join(per_day, "day", "left").select("day", *[F.coalesce(F.sum(m).over(so_far), F.lit(0)).alias(m) for m in MEASURES])


def order_backlog_by_day_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_backlog_by_day(read_source(spark, source_dir, "shop_orders"))


# Reference SQL (DuckDB, over the source tables as views).
ORDER_BACKLOG_BY_DAY_SQL = """
WITH known AS (
  SELECT order_purchase_timestamp AS bought, order_approved_at AS approved, order_delivered_carrier_date AS handed,
         order_delivered_customer_date AS done, order_estimated_delivery_date AS due
  FROM shop_orders
  WHERE order_purchase_timestamp IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
    AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL)
),
days AS (SELECT unnest(generate_series(CAST(min(bought) AS DATE), CAST(max(bought) AS DATE), INTERVAL 1 DAY)) AS day FROM known),
ends AS (SELECT day, day + INTERVAL 1 DAY AS m FROM days)
SELECT CAST(day AS DATE) AS day,
       count(*) FILTER (WHERE bought IS NOT NULL AND NOT coalesce(handed < m, false) AND NOT coalesce(approved < m, false)) AS awaiting_approval,
       count(*) FILTER (WHERE NOT coalesce(handed < m, false) AND approved < m) AS awaiting_handoff,
       count(*) FILTER (WHERE handed < m) AS in_transit,
       count(*) FILTER (WHERE due <= m - INTERVAL 1 DAY) AS overdue
FROM ends LEFT JOIN known ON bought < m AND (done IS NULL OR done >= m)
GROUP BY day"""
