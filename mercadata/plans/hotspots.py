"""Where late deliveries cluster on the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadata.plans.analytics import DELIVERED_CTES, Marts
from mercadata.plans.gold import Gold


def delay_hotspot_map(delivered: DataFrame, degrees: float = 1.0) -> DataFrame:
    """Delay rates on a grid of cells, each tested together with the cells around it.

    ``delivered`` has one row per order with ``is_delayed`` and the customer's ``geolocation_lat`` and
    ``geolocation_lng``; orders without a place on the globe are left out. ``z`` is how many standard
    deviations the delayed orders of an area lie above what the overall rate would give it.
    Cells are numbered by their lower edge in steps of ``degrees``. The map has an edge at longitude 180.

    Orders are first summed by cell, and each cell's two numbers then go to its neighbours: the work after the
    first aggregate depends on the size of the globe, not of the data.
    """
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    cells = delivered.where(lat.between(-90, 90) & lng.between(-180, 180)).groupBy(
        F.floor(lat / degrees).cast("int").alias("cell_lat"), F.floor(lng / degrees).cast("int").alias("cell_lng")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("is_delayed") == 1).alias("delayed"))
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    sent = cells.withColumn("i", F.explode(steps)).withColumn("j", F.explode(steps)).select(
        (F.col("cell_lat") + F.col("i")).alias("cell_lat"), (F.col("cell_lng") + F.col("j")).alias("cell_lng"), "orders", "delayed",
        ((F.col("i") == 0) & (F.col("j") == 0)).alias("own"))
    own = lambda c: F.sum(F.when(F.col("own"), F.col(c))).alias(c)
    areas = sent.groupBy("cell_lat", "cell_lng").agg(
        own("orders"), own("delayed"), F.sum("orders").alias("area_orders"), F.sum("delayed").alias("area_delayed")).where("orders > 0")
    rate = cells.agg(F.try_divide(F.sum("delayed"), F.sum("orders")).alias("p"))
    spread = F.sqrt(F.col("area_orders") * F.col("p") * (1 - F.col("p")))
    z = F.when((F.col("p") > 0) & (F.col("p") < 1), (F.col("area_delayed") - F.col("area_orders") * F.col("p")) / spread)
    return areas.crossJoin(F.broadcast(rate)).withColumn("z", z).drop("p")


def delay_hotspot_map_query(spark: SparkSession, source_dir: str) -> DataFrame:
    marts = Marts(Gold(spark, source_dir))
    places = marts.gold.dim_clientes.select("customer_id", "geolocation_lat", "geolocation_lng")
    return delay_hotspot_map(marts.delivered_orders.join(places, "customer_id"))


DELAY_HOTSPOT_MAP_SQL = f"""{DELIVERED_CTES},
cells AS (
  SELECT CAST(floor(geolocation_lat) AS INTEGER) AS cell_lat, CAST(floor(geolocation_lng) AS INTEGER) AS cell_lng,
         count(*) AS orders, count(*) FILTER (WHERE is_delayed = 1) AS delayed
  FROM delivered d JOIN dim_clientes c ON d.customer_id = c.customer_id
  WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180 GROUP BY ALL
),
areas AS (
  SELECT a.cell_lat, a.cell_lng, a.orders, a.delayed, CAST(sum(b.orders) AS BIGINT) AS area_orders,
         CAST(sum(b.delayed) AS BIGINT) AS area_delayed
  FROM cells a JOIN cells b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lng - b.cell_lng) <= 1 GROUP BY ALL
)
SELECT a.*, CASE WHEN p > 0 AND p < 1 THEN (area_delayed - area_orders * p) / sqrt(area_orders * p * (1 - p)) END AS z
FROM areas a, (SELECT sum(delayed) / sum(orders) AS p FROM cells)"""
