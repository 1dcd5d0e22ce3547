"""Business questions over the star schema: revenue, delivery service level and satisfaction.

Conventions shared by the measures:

- Revenue is the sum of ``total_value`` (price plus freight), all order statuses, NULLs skipped.
- Order measures use the sales fact reduced to one row per order; "delivered" means the order has
  a delivery time (``delivery_days`` not NULL).
- An order's review score is the mean of its non-NULL scores; unreviewed orders have none.
- Rankings break ties by key. Global orderings run through the distributed running-total operator
  or a top-k, never through a window over all fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercadata.functions.text import ascii_fold
from mercadata.operators.ranking import running_totals
from mercadata.operators.skew import hot_keys, salted_join
from mercadata.plans.gold import GOLD_CTES, Gold
from mercadata.plans.silver import build_items
from mercadata.plans.sqlfrag import sql_ascii_fold
from mercadata.sources.tables import read_source

IN_FLIGHT_STATUSES = ["shipped", "processing", "invoiced"]

# Portuguese function words left out of the comment term counts.
STOP_WORDS = ["que", "com", "uma", "para", "por", "mas", "nao", "dos", "das", "mais", "muito", "foi",
              "sem", "tem", "ate", "ainda", "pelo", "pela", "esta", "isso"]

REVENUE = "decimal(21,2)"


def ratio(num, den) -> F.Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


class Marts:
    """Reusable order-grain and item-grain views of the gold tables."""

    def __init__(self, gold: Gold):
        self.gold = gold

    @property
    def delivered_orders(self) -> DataFrame:
        """One row per delivered order of the sales fact, with its order measures.

        Every selected column comes from the order's single row, so its items repeat them
        exactly and a plain distinct (a hash aggregate on the columns) gives one row per order.
        """
        fv = self.gold.fato_vendas.where(F.col("delivery_days").isNotNull())
        return fv.select("order_id", "customer_id", "horario_venda", "delivery_days", "delay_diff_days",
                         "is_delayed").distinct()

    @property
    def order_scores(self) -> DataFrame:
        """Mean non-NULL review score per reviewed order."""
        reviews = self.gold.fato_reviews.where(F.col("review_score").isNotNull())
        return reviews.groupBy("order_id").agg(F.avg("review_score").alias("order_score"))

    @property
    def items_with_category(self) -> DataFrame:
        """Sales fact items with their product's category; NULL when the product is missing."""
        return self._with_category(self.gold.fato_vendas)

    @property
    def sold_items_with_category(self) -> DataFrame:
        """The same items with their own columns only, for measures that need nothing of the order."""
        return self._with_category(self.gold.sold_items.select("order_id", "product_id", "total_value"))

    def _with_category(self, items: DataFrame) -> DataFrame:
        cats = self.gold.dim_produtos.select("product_id", "product_category_name")
        hot = hot_keys(self.gold.silver.order_items, "product_id")  # hot products, counted on the raw items
        return salted_join(items, cats, "product_id", "left", hot=hot)

    def with_region(self, df: DataFrame, how: str = "left") -> DataFrame:
        return df.join(self.gold.dim_clientes.select("customer_id", "regiao"), "customer_id", how)


def gmv_by_month(gold: Gold) -> DataFrame:
    """Revenue per purchase year and month, plus year totals (mes NULL) and a grand total."""
    cal = gold.dim_calendario.select("id_data", "ano", "mes")
    fv = gold.fato_vendas.join(cal, F.col("fk_data_venda") == F.col("id_data"))
    return fv.rollup("ano", "mes").agg(F.sum("total_value").cast(REVENUE).alias("revenue"))


def average_ticket(gold: Gold) -> DataFrame:
    """Revenue per distinct order of the sales fact."""
    agg = gold.sold_items.agg(F.sum("total_value").cast(REVENUE).alias("revenue"),
                              F.count_distinct("order_id").alias("orders"))
    return agg.withColumn("average_ticket", ratio(F.col("revenue"), F.col("orders")))


def delay_rate(marts: Marts) -> DataFrame:
    """Share of delivered orders that arrived at least a day after the estimate."""
    agg = marts.delivered_orders.agg(F.count(F.lit(1)).alias("delivered_orders"),
                                     F.count_if(F.col("is_delayed") == 1).alias("delayed_orders"))
    return agg.withColumn("delay_rate", ratio(F.col("delayed_orders"), F.col("delivered_orders")))


def total_orders(items: DataFrame) -> DataFrame:
    """Distinct orders in the sales fact, which has one row per item."""
    return items.agg(F.count_distinct("order_id").alias("total_orders"))


def sla_by_region(marts: Marts) -> DataFrame:
    """Delivered orders, on-time share and mean delivery days per customer region."""
    return marts.with_region(marts.delivered_orders).groupBy("regiao").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        (F.lit(1.0) - F.avg("is_delayed")).alias("on_time_share"),
        F.avg("delivery_days").alias("avg_delivery_days"))


def delay_rate_by_month(marts: Marts) -> DataFrame:
    """Delay rate of delivered orders per purchase year and month."""
    d = marts.delivered_orders
    agg = d.groupBy(F.year("horario_venda").alias("ano"), F.month("horario_venda").alias("mes")).agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if(F.col("is_delayed") == 1).alias("delayed_orders"))
    return agg.withColumn("delay_rate", ratio(F.col("delayed_orders"), F.col("delivered_orders")))


def delay_hotspots(marts: Marts) -> DataFrame:
    """Customer regions ranked by the delay rate of their delivered orders; ties share a rank."""
    agg = marts.with_region(marts.delivered_orders).groupBy("regiao").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.avg("is_delayed").alias("delay_rate"))
    # At most one row per region (six names and NULL), so one ordered window is enough.
    return agg.withColumn("rank", F.rank().over(Window.orderBy(F.desc_nulls_last("delay_rate"))).cast("int"))


def freight_by_state(gold: Gold) -> DataFrame:
    """Mean freight per item by the customer's raw state; NULL state for a missing customer."""
    states = gold.dim_clientes.select("customer_id", "customer_state")
    # Summed by customer before the join, so the items of missing customers meet it as one row.
    per_customer = gold.fato_vendas.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("items"), F.count("freight_value").alias("priced"), F.sum("freight_value").alias("freight"))
    return per_customer.join(states, "customer_id", "left").groupBy("customer_state").agg(
        F.sum("items").alias("items"), (F.sum("freight").cast("double") / F.sum("priced")).alias("avg_freight"))


def delivery_time_by_city(marts: Marts) -> DataFrame:
    """Mean delivery days of delivered orders by the customer's state and cleaned city."""
    places = marts.gold.dim_clientes.select("customer_id", "customer_state", "city_final")
    return marts.delivered_orders.join(places, "customer_id").groupBy("customer_state", "city_final").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.avg("delivery_days").alias("avg_delivery_days"))


def _category_revenue(marts: Marts) -> DataFrame:
    return marts.sold_items_with_category.groupBy("product_category_name").agg(
        F.sum("total_value").cast(REVENUE).alias("revenue"))


def _pareto(revenue: DataFrame) -> DataFrame:
    total = revenue.agg(F.sum("revenue").alias("__total"))
    order = [F.desc_nulls_last("revenue"), F.asc_nulls_last("product_category_name")]
    ranked = running_totals(revenue, order, ["revenue"], position="position")
    return ranked.crossJoin(F.broadcast(total)).withColumns({
        "share": ratio(F.col("revenue"), F.col("__total")),
        "cumulative_share": ratio(F.col("revenue_cum"), F.col("__total")),
    }).drop("__total", "revenue_cum")


def category_pareto(marts: Marts) -> DataFrame:
    """Revenue per product category with its share and cumulative share, largest first."""
    out = _pareto(_category_revenue(marts))
    return out.select("product_category_name", "revenue", "share", "cumulative_share", "position")


def strategic_categories(marts: Marts) -> DataFrame:
    """A/B/C class by the cumulative share before each category (below 80% is A, below 95% B),
    with the category's revenue growth from the previous to the latest purchase year."""
    fv = marts.items_with_category.withColumn("__year", F.year("horario_venda"))
    latest = marts.gold.fato_vendas.where(F.col("fk_data_venda").isNotNull()).agg(
        F.max(F.year("horario_venda")).alias("__latest"))
    fv = fv.crossJoin(F.broadcast(latest))
    zero = F.lit(0).cast(REVENUE)
    revenue = fv.groupBy("product_category_name").agg(
        F.sum("total_value").cast(REVENUE).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("__year") == F.col("__latest"), F.col("total_value"))).cast(REVENUE), zero)
        .alias("revenue_latest_year"),
        F.coalesce(F.sum(F.when(F.col("__year") == F.col("__latest") - 1, F.col("total_value"))).cast(REVENUE), zero)
        .alias("revenue_previous_year"))
    out = _pareto(revenue)
    before = F.col("cumulative_share") - F.col("share")
    abc = F.when(before < 0.80, "A").when(before < 0.95, "B").otherwise("C")
    growth = ratio(F.col("revenue_latest_year") - F.col("revenue_previous_year"), F.col("revenue_previous_year"))
    return out.select("product_category_name", "revenue", "cumulative_share", abc.alias("abc_class"),
                      "revenue_latest_year", "revenue_previous_year", growth.alias("growth"))


def customer_ltv(marts: Marts, k: int = 100) -> DataFrame:
    """Lifetime revenue and distinct orders per person (``customer_unique_id``), the top ``k``.

    The rank is computed inside the top k, which holds every person with a higher revenue than
    any of its members, so it equals the rank among all persons.
    """
    people = marts.gold.dim_clientes.select("customer_id", "customer_unique_id")
    per_person = marts.gold.fato_vendas.join(people, "customer_id").groupBy("customer_unique_id").agg(
        F.sum("total_value").cast(REVENUE).alias("revenue"), F.count_distinct("order_id").alias("orders"))
    top = per_person.orderBy(F.desc_nulls_last("revenue"), F.asc("customer_unique_id")).limit(k)
    return top.withColumn("rank", F.rank().over(Window.orderBy(F.desc_nulls_last("revenue"))).cast("int"))


def average_rating(gold: Gold) -> DataFrame:
    """Reviews with a score, and their mean score."""
    return gold.fato_reviews.agg(F.count("review_score").alias("reviews"),
                                 F.avg("review_score").alias("average_score"))


def rating_distribution(gold: Gold) -> DataFrame:
    """Number and share of reviews for each score 1 to 5, zeros included."""
    spark = gold.spark
    counts = gold.fato_reviews.where(F.col("review_score").between(1, 5)).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"))
    scores = spark.range(1, 6).select(F.col("id").cast("int").alias("review_score"))
    five = scores.join(F.broadcast(counts), "review_score", "left").withColumn(
        "reviews", F.coalesce(F.col("reviews"), F.lit(0)).cast("long"))
    return five.withColumn("share", ratio(F.col("reviews"), F.sum("reviews").over(Window.partitionBy())))


def rating_by_delay(marts: Marts) -> DataFrame:
    """Mean order score of late versus on-time delivered orders."""
    scored = marts.delivered_orders.join(marts.order_scores, "order_id")
    return scored.groupBy("is_delayed").agg(F.count(F.lit(1)).alias("orders"), F.avg("order_score").alias("avg_score"))


def delay_rating_correlation(marts: Marts) -> DataFrame:
    """Population correlation across categories of mean delay days and mean order score.

    Items of delivered, reviewed orders weigh equally inside a category. NULL with fewer than two
    categories or when either mean does not vary.
    """
    items = marts.items_with_category.where(F.col("delivery_days").isNotNull()).join(marts.order_scores, "order_id")
    per_cat = items.groupBy("product_category_name").agg(
        F.avg("delay_diff_days").alias("a"), F.avg("order_score").alias("b"))
    return per_cat.agg(
        F.count(F.lit(1)).alias("categories"),
        F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("correlation"))


def worst_categories(marts: Marts, min_orders: int = 30, k: int = 10) -> DataFrame:
    """The ``k`` categories with the lowest mean order score among those with enough orders."""
    pairs = (marts.items_with_category.select("order_id", "product_category_name")
             .dropDuplicates(["order_id", "product_category_name"]).join(marts.order_scores, "order_id"))
    per_cat = pairs.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("order_score").alias("avg_score")).where(F.col("orders") >= min_orders)
    order = [F.asc("avg_score"), F.asc_nulls_last("product_category_name")]
    top = per_cat.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def review_terms(gold: Gold, k: int = 20, min_length: int = 3) -> DataFrame:
    """The ``k`` most frequent comment terms of low (1-2) and high (4-5) score reviews.

    Terms are maximal runs of a-z of at least ``min_length`` letters after lower-casing and
    accent folding, minus the stop words. The top-k filter on a row number lets Spark keep only
    each partition's best ``k`` per sentiment before the shuffle.
    """
    r = gold.fato_reviews.where(F.col("review_comment_message").isNotNull() & F.col("review_score").isNotNull())
    sentiment = F.when(F.col("review_score").isin(1, 2), "low").when(F.col("review_score").isin(4, 5), "high")
    words = r.select(sentiment.alias("sentiment"),
                     F.explode(F.regexp_extract_all(ascii_fold("review_comment_message"), F.lit(f"[a-z]{{{min_length},}}"), 0))
                     .alias("term")).where(F.col("sentiment").isNotNull() & ~F.col("term").isin(*STOP_WORDS))
    counts = words.groupBy("sentiment", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("sentiment").orderBy(F.desc("occurrences"), F.asc("term"))
    return counts.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)


def in_flight_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_status").isin(*IN_FLIGHT_STATUSES)).agg(F.count(F.lit(1)).alias("in_flight_orders"))


def executive_kpis(marts: Marts) -> DataFrame:
    """One row: revenue, orders, average ticket, delay rate, mean rating and orders in flight."""
    g = marts.gold
    parts = [average_ticket(g), delay_rate(marts).select("delay_rate"),
             average_rating(g).select("average_score"), in_flight_orders(g.src.orders)]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out


def approx_total_orders(gold: Gold, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per purchase month, from a fixed-size sketch per month."""
    fv = gold.fato_vendas.where(F.col("fk_data_venda").isNotNull())
    return fv.groupBy(F.year("horario_venda").alias("ano"), F.month("horario_venda").alias("mes")).agg(
        F.approx_count_distinct("order_id", rsd).alias("orders_approx"))


# Query entry points over the source tables under ``source_dir``.

def _marts(spark: SparkSession, source_dir: str) -> Marts:
    return Marts(Gold(spark, source_dir))


def gmv_by_month_query(spark, source_dir):
    return gmv_by_month(Gold(spark, source_dir))


def average_ticket_query(spark, source_dir):
    return average_ticket(Gold(spark, source_dir))


def delay_rate_query(spark, source_dir):
    return delay_rate(_marts(spark, source_dir))


def total_orders_query(spark, source_dir):
    return total_orders(build_items(read_source(spark, source_dir, "order_items")))


def sla_by_region_query(spark, source_dir):
    return sla_by_region(_marts(spark, source_dir))


def delay_rate_by_month_query(spark, source_dir):
    return delay_rate_by_month(_marts(spark, source_dir))


def delay_hotspots_query(spark, source_dir):
    return delay_hotspots(_marts(spark, source_dir))


def freight_by_state_query(spark, source_dir):
    return freight_by_state(Gold(spark, source_dir))


def delivery_time_by_city_query(spark, source_dir):
    return delivery_time_by_city(_marts(spark, source_dir))


def category_pareto_query(spark, source_dir):
    return category_pareto(_marts(spark, source_dir))


def strategic_categories_query(spark, source_dir):
    return strategic_categories(_marts(spark, source_dir))


def customer_ltv_query(spark, source_dir):
    return customer_ltv(_marts(spark, source_dir))


def average_rating_query(spark, source_dir):
    return average_rating(Gold(spark, source_dir))


def rating_distribution_query(spark, source_dir):
    return rating_distribution(Gold(spark, source_dir))


def rating_by_delay_query(spark, source_dir):
    return rating_by_delay(_marts(spark, source_dir))


def delay_rating_correlation_query(spark, source_dir):
    return delay_rating_correlation(_marts(spark, source_dir))


def worst_categories_query(spark, source_dir):
    return worst_categories(_marts(spark, source_dir))


def review_terms_query(spark, source_dir):
    return review_terms(Gold(spark, source_dir))


def executive_kpis_query(spark, source_dir):
    return executive_kpis(_marts(spark, source_dir))


def approx_total_orders_query(spark, source_dir):
    return approx_total_orders(Gold(spark, source_dir))


# Reference SQL (DuckDB, over the source tables as views).

_DELIVERED = """
delivered AS (
  SELECT DISTINCT order_id, customer_id, horario_venda, delivery_days, delay_diff_days, is_delayed
  FROM fato_vendas WHERE delivery_days IS NOT NULL
),
order_scores AS (
  SELECT order_id, avg(review_score) AS order_score FROM fato_reviews WHERE review_score IS NOT NULL GROUP BY order_id
),
items_cat AS (
  SELECT f.*, p.product_category_name FROM fato_vendas f LEFT JOIN dim_produtos p ON f.product_id = p.product_id
)"""
DELIVERED_CTES = _W = f"WITH {GOLD_CTES},{_DELIVERED}"

GMV_BY_MONTH_SQL = f"""{_W}
SELECT c.ano, c.mes, CAST(sum(f.total_value) AS DECIMAL(21,2)) AS revenue
FROM fato_vendas f JOIN dim_calendario c ON f.fk_data_venda = c.id_data GROUP BY ROLLUP (c.ano, c.mes)"""

AVERAGE_TICKET_SQL = f"""{_W}
SELECT CAST(sum(total_value) AS DECIMAL(21,2)) AS revenue, count(DISTINCT order_id) AS orders,
       CAST(sum(total_value) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS average_ticket FROM fato_vendas"""

DELAY_RATE_SQL = f"""{_W}
SELECT count(*) AS delivered_orders, count(*) FILTER (WHERE is_delayed = 1) AS delayed_orders,
       CAST(count(*) FILTER (WHERE is_delayed = 1) AS DOUBLE) / nullif(count(*), 0) AS delay_rate FROM delivered"""

TOTAL_ORDERS_SQL = "SELECT count(DISTINCT order_id) AS total_orders FROM order_items"

SLA_BY_REGION_SQL = f"""{_W}
SELECT c.regiao, count(*) AS delivered_orders, 1.0 - avg(d.is_delayed) AS on_time_share,
       avg(d.delivery_days) AS avg_delivery_days
FROM delivered d LEFT JOIN dim_clientes c ON d.customer_id = c.customer_id GROUP BY c.regiao"""

DELAY_RATE_BY_MONTH_SQL = f"""{_W}
SELECT CAST(year(horario_venda) AS INTEGER) AS ano, CAST(month(horario_venda) AS INTEGER) AS mes,
       count(*) AS delivered_orders, count(*) FILTER (WHERE is_delayed = 1) AS delayed_orders,
       CAST(count(*) FILTER (WHERE is_delayed = 1) AS DOUBLE) / count(*) AS delay_rate
FROM delivered GROUP BY 1, 2"""

DELAY_HOTSPOTS_SQL = f"""{_W}
SELECT regiao, delivered_orders, delay_rate, CAST(rank() OVER (ORDER BY delay_rate DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT c.regiao, count(*) AS delivered_orders, avg(d.is_delayed) AS delay_rate
      FROM delivered d LEFT JOIN dim_clientes c ON d.customer_id = c.customer_id GROUP BY c.regiao)"""

FREIGHT_BY_STATE_SQL = f"""{_W}
SELECT c.customer_state, count(*) AS items, avg(CAST(f.freight_value AS DOUBLE)) AS avg_freight
FROM fato_vendas f LEFT JOIN dim_clientes c ON f.customer_id = c.customer_id GROUP BY c.customer_state"""

DELIVERY_TIME_BY_CITY_SQL = f"""{_W}
SELECT c.customer_state, c.city_final, count(*) AS delivered_orders, avg(d.delivery_days) AS avg_delivery_days
FROM delivered d JOIN dim_clientes c ON d.customer_id = c.customer_id GROUP BY c.customer_state, c.city_final"""

_PARETO = """
cat_rev AS (
  SELECT product_category_name, CAST(sum(total_value) AS DECIMAL(21,2)) AS revenue,
         coalesce(CAST(sum(total_value) FILTER (WHERE yr = latest) AS DECIMAL(21,2)), 0) AS revenue_latest_year,
         coalesce(CAST(sum(total_value) FILTER (WHERE yr = latest - 1) AS DECIMAL(21,2)), 0) AS revenue_previous_year
  FROM (SELECT *, year(horario_venda) AS yr FROM items_cat),
       (SELECT max(year(horario_venda)) AS latest FROM fato_vendas WHERE fk_data_venda IS NOT NULL)
  GROUP BY product_category_name
),
pareto AS (
  SELECT *, CAST(revenue AS DOUBLE) / sum(revenue) OVER () AS share,
         CAST(sum(revenue) OVER (ORDER BY revenue DESC NULLS LAST, product_category_name ASC NULLS LAST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / sum(revenue) OVER () AS cumulative_share,
         CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_category_name ASC NULLS LAST) AS INTEGER) AS position
  FROM cat_rev
)"""

CATEGORY_PARETO_SQL = f"""{_W},{_PARETO}
SELECT product_category_name, revenue, share, cumulative_share, position FROM pareto"""

STRATEGIC_CATEGORIES_SQL = f"""{_W},{_PARETO}
SELECT product_category_name, revenue, cumulative_share,
       CASE WHEN cumulative_share - share < 0.80 THEN 'A' WHEN cumulative_share - share < 0.95 THEN 'B' ELSE 'C' END AS abc_class,
       revenue_latest_year, revenue_previous_year,
       CAST(revenue_latest_year - revenue_previous_year AS DOUBLE) / nullif(CAST(revenue_previous_year AS DOUBLE), 0) AS growth
FROM pareto"""

CUSTOMER_LTV_SQL = f"""{_W}
SELECT * FROM (
  SELECT customer_unique_id, revenue, orders, CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT c.customer_unique_id, CAST(sum(f.total_value) AS DECIMAL(21,2)) AS revenue, count(DISTINCT f.order_id) AS orders
        FROM fato_vendas f JOIN dim_clientes c ON f.customer_id = c.customer_id GROUP BY c.customer_unique_id)
  ORDER BY revenue DESC NULLS LAST, customer_unique_id LIMIT 100)"""

AVERAGE_RATING_SQL = f"""{_W}
SELECT count(review_score) AS reviews, avg(review_score) AS average_score FROM fato_reviews"""

RATING_DISTRIBUTION_SQL = f"""{_W}
SELECT s.review_score, coalesce(c.n, 0) AS reviews,
       CAST(coalesce(c.n, 0) AS DOUBLE) / nullif(sum(coalesce(c.n, 0)) OVER (), 0) AS share
FROM (SELECT CAST(range AS INTEGER) AS review_score FROM range(1, 6)) s
LEFT JOIN (SELECT review_score, count(*) AS n FROM fato_reviews WHERE review_score BETWEEN 1 AND 5 GROUP BY 1) c
  ON s.review_score = c.review_score"""

RATING_BY_DELAY_SQL = f"""{_W}
SELECT d.is_delayed, count(*) AS orders, avg(s.order_score) AS avg_score
FROM delivered d JOIN order_scores s ON d.order_id = s.order_id GROUP BY d.is_delayed"""

DELAY_RATING_CORRELATION_SQL = f"""{_W}
SELECT count(*) AS categories,
       CASE WHEN stddev_pop(a) * stddev_pop(b) = 0 THEN NULL ELSE covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b)) END AS correlation
FROM (SELECT i.product_category_name, avg(i.delay_diff_days) AS a, avg(s.order_score) AS b
      FROM items_cat i JOIN order_scores s ON i.order_id = s.order_id
      WHERE i.delivery_days IS NOT NULL GROUP BY i.product_category_name)"""

WORST_CATEGORIES_SQL = f"""{_W}
SELECT product_category_name, orders, avg_score,
       CAST(row_number() OVER (ORDER BY avg_score, product_category_name NULLS LAST) AS INTEGER) AS position
FROM (SELECT p.product_category_name, count(*) AS orders, avg(s.order_score) AS avg_score
      FROM (SELECT DISTINCT order_id, product_category_name FROM items_cat) p JOIN order_scores s ON p.order_id = s.order_id
      GROUP BY p.product_category_name HAVING count(*) >= 30)
ORDER BY avg_score, product_category_name NULLS LAST LIMIT 10"""

EXECUTIVE_KPIS_SQL = f"""{_W}
SELECT t.revenue, t.orders, t.average_ticket, r.delay_rate, a.average_score, i.in_flight_orders FROM
  (SELECT CAST(sum(total_value) AS DECIMAL(21,2)) AS revenue, count(DISTINCT order_id) AS orders,
          CAST(sum(total_value) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS average_ticket FROM fato_vendas) t,
  (SELECT CAST(count(*) FILTER (WHERE is_delayed = 1) AS DOUBLE) / nullif(count(*), 0) AS delay_rate FROM delivered) r,
  (SELECT avg(review_score) AS average_score FROM fato_reviews) a,
  (SELECT count(*) AS in_flight_orders FROM shop_orders WHERE order_status IN ('shipped', 'processing', 'invoiced')) i"""

_STOP_LIST = ", ".join(f"'{w}'" for w in STOP_WORDS)
REVIEW_TERMS_SQL = f"""{_W},
terms AS (
  SELECT CASE WHEN review_score IN (1, 2) THEN 'low' WHEN review_score IN (4, 5) THEN 'high' END AS sentiment,
         unnest(regexp_extract_all({sql_ascii_fold('review_comment_message')}, '[a-z]{{3,}}')) AS term
  FROM fato_reviews WHERE review_comment_message IS NOT NULL AND review_score IS NOT NULL
)
SELECT sentiment, term, occurrences, position FROM (
  SELECT sentiment, term, count(*) AS occurrences,
         CAST(row_number() OVER (PARTITION BY sentiment ORDER BY count(*) DESC, term) AS INTEGER) AS position
  FROM terms WHERE sentiment IS NOT NULL AND term NOT IN ({_STOP_LIST}) GROUP BY sentiment, term)
WHERE position <= 20"""


def payment_mix(gold: Gold) -> DataFrame:
    """Positive payments by payment type: payments, orders, value, share of value and mean
    installments. Repeated installments plans of one order count once per payment row."""
    pays = gold.fato_pagamentos
    total = pays.agg(F.sum("payment_value").alias("__total"))
    agg = pays.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").cast(REVENUE).alias("value"),
        F.avg(F.col("payment_installments").cast("double")).alias("avg_installments"))
    out = agg.crossJoin(F.broadcast(total)).withColumn("share", ratio(F.col("value"), F.col("__total")))
    return out.select("payment_type", "payments", "orders", "value", "share", "avg_installments")


def seller_delay_ranking(marts: Marts, min_orders: int = 30, k: int = 20) -> DataFrame:
    """Sellers with the highest delay rate over their delivered orders, among sellers with at
    least ``min_orders`` such orders; ties by seller id. An order counts once per seller."""
    fv = marts.gold.fato_vendas.where(F.col("delivery_days").isNotNull())
    pairs = fv.select("seller_id", "order_id", "is_delayed", "delivery_days").dropDuplicates(["seller_id", "order_id"])
    per_seller = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if(F.col("is_delayed") == 1).alias("delayed_orders"),
        F.avg("delivery_days").alias("avg_delivery_days")).where(F.col("delivered_orders") >= min_orders)
    rated = per_seller.withColumn("delay_rate", ratio(F.col("delayed_orders"), F.col("delivered_orders")))
    order = [F.desc("delay_rate"), F.asc("seller_id")]
    top = rated.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", "seller_id", "delivered_orders", "delayed_orders", "delay_rate", "avg_delivery_days")


def payment_mix_query(spark, source_dir):
    return payment_mix(Gold(spark, source_dir))


def seller_delay_ranking_query(spark, source_dir):
    return seller_delay_ranking(_marts(spark, source_dir))


PAYMENT_MIX_SQL = f"""{_W}
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       CAST(sum(payment_value) AS DECIMAL(21,2)) AS value,
       CAST(sum(payment_value) AS DOUBLE) / (SELECT CAST(sum(payment_value) AS DOUBLE) FROM fato_pagamentos) AS share,
       avg(CAST(payment_installments AS DOUBLE)) AS avg_installments
FROM fato_pagamentos GROUP BY payment_type"""

SELLER_DELAY_RANKING_SQL = f"""{_W},
pairs AS (SELECT DISTINCT seller_id, order_id, is_delayed, delivery_days FROM fato_vendas WHERE delivery_days IS NOT NULL),
per_seller AS (
  SELECT seller_id, count(*) AS delivered_orders, count(*) FILTER (WHERE is_delayed = 1) AS delayed_orders,
         avg(delivery_days) AS avg_delivery_days,
         CAST(count(*) FILTER (WHERE is_delayed = 1) AS DOUBLE) / count(*) AS delay_rate
  FROM pairs GROUP BY seller_id HAVING count(*) >= 30
)
SELECT CAST(row_number() OVER (ORDER BY delay_rate DESC, seller_id) AS INTEGER) AS position, seller_id, delivered_orders,
       delayed_orders, delay_rate, avg_delivery_days
FROM per_seller ORDER BY delay_rate DESC, seller_id LIMIT 20"""
