"""How customers come back, and what the same customers buy.

A person is a ``customer_unique_id``; the shop gives them a new customer id with each order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercadata.operators.aggregates import dedupe_by_key
from mercadata.plans.analytics import Marts, ratio
from mercadata.plans.common import publish
from mercadata.plans.gold import GOLD_CTES, Gold
from mercadata.sources.tables import read_source


def people_of(customers: DataFrame) -> DataFrame:
    """The person behind each customer id, from a table with one row per id; unknown persons are left out."""
    return customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")


def customer_retention(orders: DataFrame, people: DataFrame) -> DataFrame:
    """Per month of first purchase, the share of its persons who buy in each later month.

    A person's months are gathered as a set, which is small however often they buy and is
    reduced before the shuffle.
    """
    bought = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "customer_id", F.trunc("order_purchase_timestamp", "month").alias("month"))
    months = bought.join(people, "customer_id").groupBy("customer_unique_id").agg(F.collect_set("month").alias("months"))
    rows = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = rows.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("persons"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("persons"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("share", ratio(F.col("persons"), everyone))


def category_baskets(marts: Marts) -> DataFrame:
    """Every set of ``categories`` that someone has bought over time, and how many ``persons`` have bought just it."""
    items = marts.items_with_category.where(F.col("product_category_name").isNotNull())
    bought = items.select("customer_id", "product_category_name").join(people_of(marts.gold.dim_clientes), "customer_id")
    sets = bought.groupBy("customer_unique_id").agg(F.sort_array(F.collect_set("product_category_name")).alias("categories"))
    return sets.groupBy("categories").agg(F.count(F.lit(1)).alias("persons"))


def category_affinity(baskets: DataFrame) -> DataFrame:
    """Pairs of categories with common buyers, and their lift: above 1, more common buyers than by chance.

    Pairs are formed within the distinct sets of categories, each weighted by its persons, so the
    number of persons does not multiply them.
    """
    bought = baskets.select("persons", F.explode("categories").alias("category"))
    buyers = bought.groupBy("category").agg(F.sum("persons").alias("buyers"))
    everyone = baskets.agg(F.sum("persons").alias("everyone"))
    first = baskets.select("persons", "categories", F.posexplode("categories").alias("place", "category_a"))
    pairs = first.select("persons", "category_a", F.explode(F.expr("slice(categories, place + 2, size(categories))")).alias("category_b"))
    both = pairs.groupBy("category_a", "category_b").agg(F.sum("persons").alias("persons"))
    out = both.join(buyers.toDF("category_a", "a"), "category_a").join(buyers.toDF("category_b", "b"), "category_b")
    lift = ratio(F.col("persons").cast("double") * F.col("everyone"), F.col("a").cast("double") * F.col("b"))
    return out.crossJoin(F.broadcast(everyone)).select("category_a", "category_b", "persons", lift.alias("lift"))


def customer_retention_query(spark: SparkSession, source_dir: str) -> DataFrame:
    people = people_of(dedupe_by_key(read_source(spark, source_dir, "customers"), ["customer_id"]))
    return customer_retention(read_source(spark, source_dir, "shop_orders"), people)


def category_affinity_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category pairs with their lift; the sets of categories are stored once and read for every count."""
    baskets = category_baskets(Marts(Gold(spark, source_dir)))
    return category_affinity(publish(spark, baskets, "gold", "category_baskets", source_dir))


# Reference SQL (DuckDB, over the source tables as views).

CUSTOMER_RETENTION_SQL = f"""WITH {GOLD_CTES},
months AS (
  SELECT DISTINCT c.customer_unique_id AS person, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m
  FROM shop_orders o JOIN dim_clientes c ON o.customer_id = c.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
),
cohorts AS (SELECT person, min(m) AS cohort_month FROM months GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS n FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, m) AS INTEGER) AS months_since, count(*) AS persons,
       CAST(count(*) AS DOUBLE) / any_value(n) AS share
FROM months JOIN cohorts USING (person) JOIN sizes USING (cohort_month) GROUP BY cohort_month, m"""

CATEGORY_AFFINITY_SQL = f"""WITH {GOLD_CTES},
bought AS (
  SELECT DISTINCT c.customer_unique_id AS person, p.product_category_name AS category
  FROM fato_vendas f JOIN dim_clientes c ON f.customer_id = c.customer_id JOIN dim_produtos p ON f.product_id = p.product_id
  WHERE c.customer_unique_id IS NOT NULL AND p.product_category_name IS NOT NULL
),
buyers AS (SELECT category, count(*) AS n FROM bought GROUP BY category)
SELECT x.category AS category_a, y.category AS category_b, count(*) AS persons,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT person) FROM bought) / (any_value(a.n) * any_value(b.n)) AS lift
FROM bought x JOIN bought y ON x.person = y.person AND x.category < y.category
JOIN buyers a ON a.category = x.category JOIN buyers b ON b.category = y.category
GROUP BY x.category, y.category"""
