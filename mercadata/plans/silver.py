"""Silver layer: cleaned and enriched copies of the eight source tables.

Each ``build_*`` function is a pure ``DataFrame -> DataFrame`` step. ``silver_refresh`` reads the
bronze copies and replaces every silver table, building the geolocation reference first because
customers and sellers are enriched from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadata.functions.text import (
    clean_comment, default_category, has_comment, location_label, normalize_text, pad_zip,
)
from mercadata.functions.timefn import floor_days, late_flag
from mercadata.operators.skew import salted_join
from mercadata.operators.aggregates import approx_positive_medians, exact_positive_medians, impute_positive_median, modal_value
from mercadata.plans.common import publish
from mercadata.plans.sqlfrag import sql_floor_days, sql_normalize, sql_pad_zip, sql_title
from mercadata.sources.tables import Sources, read_bronze, read_source, write_all, write_counted

GEO_ZIP = "geolocation_zip_code_prefix"
GEO_COLUMNS = [GEO_ZIP, "geolocation_city", "geolocation_state", "geolocation_lat", "geolocation_lng",
               "geolocation_city_normalized"]
PRODUCT_MEASURES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]


def build_geolocation_reference(geolocation: DataFrame) -> DataFrame:
    """One row per padded postal prefix: modal city and state, mean coordinates, cleaned city.

    City and state are chosen independently on their raw spelling. Means count repeated points
    and keep outliers. NULL prefixes are dropped. Map-side partial aggregation keeps a prefix
    that holds a large share of all points from landing whole in one task.
    """
    padded = geolocation.withColumn(GEO_ZIP, pad_zip(GEO_ZIP)).where(F.col(GEO_ZIP).isNotNull())
    ref = padded.groupBy(GEO_ZIP).agg(
        modal_value("geolocation_city").alias("geolocation_city"),
        modal_value("geolocation_state").alias("geolocation_state"),
        F.avg("geolocation_lat").alias("geolocation_lat"),
        F.avg("geolocation_lng").alias("geolocation_lng"),
    )
    return ref.withColumn("geolocation_city_normalized", normalize_text("geolocation_city"))


def build_orders(orders: DataFrame) -> DataFrame:
    """Orders plus delivery days, delay against the estimate in days, and the late flag."""
    delivered = "order_delivered_customer_date"
    return orders.withColumns({
        "delivery_days": floor_days("order_purchase_timestamp", delivered),
        "delay_diff_days": floor_days("order_estimated_delivery_date", delivered),
    }).withColumn("is_delayed", late_flag("delay_diff_days"))


def build_products(products: DataFrame, medians: dict[str, float | None] | None = None) -> DataFrame:
    """Products with a cleaned category, median-imputed measures and the volume in cm3.

    ``medians`` of the measures may be given where they are known.
    """
    cleaned = products.withColumn("product_category_name", default_category("product_category_name"))
    imputed = impute_positive_median(cleaned, PRODUCT_MEASURES, medians)
    volume = F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
    return imputed.withColumn("volume_cm3", volume).select(*products.columns, "volume_cm3")


def build_located(entity: DataFrame, geo_ref: DataFrame, prefix: str) -> DataFrame:
    """Customers or sellers (``prefix``) with reference coordinates, cleaned city and label.

    A left join on the padded prefix keeps every row; a NULL or unknown prefix leaves the six
    reference columns NULL, and the entity's own city is cleaned instead.
    """
    zip_col, city, state = f"{prefix}_zip_code_prefix", f"{prefix}_city", f"{prefix}_state"
    padded = entity.withColumn(zip_col, pad_zip(zip_col))
    ref = geo_ref.select(*GEO_COLUMNS).withColumn(zip_col, F.col(GEO_ZIP))
    # One prefix may hold a large share of all customers: its rows are salted over several tasks.
    joined = salted_join(padded, ref, zip_col, "left")
    city_final = F.coalesce(F.col("geolocation_city_normalized"), normalize_text(city))
    return (joined.withColumn("city_final", city_final)
            .withColumn("location_full", location_label("city_final", state))
            .select(*entity.columns, *GEO_COLUMNS, "city_final", "location_full"))


def build_items(items: DataFrame) -> DataFrame:
    """Items plus ``total_value``, price plus freight added as decimals; NULL if either is."""
    return items.withColumn("total_value", F.col("price") + F.col("freight_value"))


def build_payments(payments: DataFrame) -> DataFrame:
    """Only payments with a value greater than 0; zero, negative and NULL values are dropped."""
    return payments.where(F.col("payment_value") > 0)


def build_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with line breaks and placeholder texts removed from the comment, and a flag."""
    cleaned = reviews.withColumn("review_comment_message", clean_comment("review_comment_message"))
    return cleaned.withColumn("has_comment", has_comment("review_comment_message"))


class Silver:
    """The silver tables derived lazily from a folder of source (or bronze) tables."""

    def __init__(self, spark: SparkSession, root: str, read: Callable[..., DataFrame] = read_source):
        self.src = Sources(spark, root, read)

    @property
    def geolocation_ref(self) -> DataFrame:
        return build_geolocation_reference(self.src.geolocation)

    @property
    def orders(self) -> DataFrame:
        return build_orders(self.src.orders)

    @property
    def products(self) -> DataFrame:
        return build_products(self.src.products)

    @property
    def customers(self) -> DataFrame:
        return build_located(self.src.customers, self.geolocation_ref, "customer")

    @property
    def sellers(self) -> DataFrame:
        return build_located(self.src.sellers, self.geolocation_ref, "seller")

    @property
    def order_items(self) -> DataFrame:
        return build_items(self.src.order_items)

    @property
    def order_payments(self) -> DataFrame:
        return build_payments(self.src.order_payments)

    @property
    def order_reviews(self) -> DataFrame:
        return build_reviews(self.src.order_reviews)


SILVER_TABLES = ["geolocation_ref", "orders", "products", "customers", "sellers", "order_items",
                 "order_payments", "order_reviews"]


def refresh_silver(spark: SparkSession, bronze_root: str, silver_root: str) -> DataFrame:
    """Replace every silver table from the bronze copies; one row per table with its row count.

    The geolocation reference is written first and read back, so customers and sellers join
    the stored reference instead of recomputing it. A failed write raises and fails the run.
    """
    silver = Silver(spark, bronze_root, read_bronze)
    counts = [("geolocation_ref", write_counted(silver.geolocation_ref, silver_root, "geolocation_ref"))]
    geo_ref = spark.read.parquet(f"{silver_root}/geolocation_ref.parquet")
    builders = {
        "orders": lambda: silver.orders,
        "products": lambda: build_products(silver.src.products, exact_positive_medians(silver.src.products, PRODUCT_MEASURES)),
        "customers": lambda: build_located(read_bronze(spark, bronze_root, "customers"), geo_ref, "customer"),
        "sellers": lambda: build_located(read_bronze(spark, bronze_root, "sellers"), geo_ref, "seller"),
        "order_items": lambda: silver.order_items,
        "order_payments": lambda: silver.order_payments,
        "order_reviews": lambda: silver.order_reviews,
    }
    counts += write_all({name: (lambda n=name, b=build: write_counted(b(), silver_root, n)) for name, build in builders.items()})
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Query entry points: each reads the source tables under ``source_dir``, writes its silver table
# to this session's silver layer and returns the written table.

def silver_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, Silver(spark, source_dir).geolocation_ref, "silver", "geolocation_ref", source_dir)


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, Silver(spark, source_dir).orders, "silver", "orders", source_dir)


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, Silver(spark, source_dir).products, "silver", "products", source_dir)


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, Silver(spark, source_dir).customers, "silver", "customers", source_dir)


def silver_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, Silver(spark, source_dir).sellers, "silver", "sellers", source_dir)


def silver_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, Silver(spark, source_dir).order_items, "silver", "order_items", source_dir)


def silver_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, Silver(spark, source_dir).order_payments, "silver", "order_payments", source_dir)


def silver_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, Silver(spark, source_dir).order_reviews, "silver", "order_reviews", source_dir)


# Reference SQL (DuckDB, over the source tables as views) for each silver table. The CTEs are
# reused by the gold and analytics SQL.

GEO_REF_CTE = f"""
geo_padded AS (
  SELECT {sql_pad_zip('geolocation_zip_code_prefix')} AS zip, * FROM geolocation
),
geo_city AS (
  SELECT zip, geolocation_city AS v, row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, geolocation_city) AS rn
  FROM geo_padded WHERE zip IS NOT NULL AND geolocation_city IS NOT NULL GROUP BY zip, geolocation_city
),
geo_state AS (
  SELECT zip, geolocation_state AS v, row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, geolocation_state) AS rn
  FROM geo_padded WHERE zip IS NOT NULL AND geolocation_state IS NOT NULL GROUP BY zip, geolocation_state
),
geo_ref AS (
  SELECT g.zip AS geolocation_zip_code_prefix, c.v AS geolocation_city, s.v AS geolocation_state,
         g.lat AS geolocation_lat, g.lng AS geolocation_lng, {sql_normalize('c.v')} AS geolocation_city_normalized
  FROM (SELECT zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM geo_padded
        WHERE zip IS NOT NULL GROUP BY zip) g
  LEFT JOIN geo_city c ON c.zip = g.zip AND c.rn = 1
  LEFT JOIN geo_state s ON s.zip = g.zip AND s.rn = 1
)"""

SILVER_ORDERS_CTE = f"""
s_orders AS (
  SELECT *, CASE WHEN delay_diff_days > 0 THEN 1 ELSE 0 END AS is_delayed FROM (
    SELECT *, {sql_floor_days('order_purchase_timestamp', 'order_delivered_customer_date')} AS delivery_days,
              {sql_floor_days('order_estimated_delivery_date', 'order_delivered_customer_date')} AS delay_diff_days
    FROM shop_orders)
)"""


def _located_cte(name: str, table: str, prefix: str, columns: list[str]) -> str:
    own = ", ".join(f"e.{c}" if c != f"{prefix}_zip_code_prefix" else f"{sql_pad_zip('e.' + c)} AS {c}" for c in columns)
    city_final = f"coalesce(r.geolocation_city_normalized, {sql_normalize('e.' + prefix + '_city')})"
    return f"""
{name}_pre AS (
  SELECT {own}, r.geolocation_zip_code_prefix, r.geolocation_city, r.geolocation_state, r.geolocation_lat,
         r.geolocation_lng, r.geolocation_city_normalized, {city_final} AS city_final
  FROM {table} e LEFT JOIN geo_ref r ON {sql_pad_zip('e.' + prefix + '_zip_code_prefix')} = r.geolocation_zip_code_prefix
),
{name} AS (
  SELECT *, {sql_title('city_final')} || ', ' || upper({prefix}_state) || ', Brazil' AS location_full FROM {name}_pre
)"""


SILVER_CUSTOMERS_CTE = _located_cte("s_customers", "customers", "customer",
                                    ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                                     "customer_city", "customer_state"])
SILVER_SELLERS_CTE = _located_cte("s_sellers", "sellers", "seller",
                                  ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"])

_MEDIANS = ", ".join(f"median({c}) FILTER (WHERE {c} > 0) AS m_{c}" for c in PRODUCT_MEASURES)
_IMPUTED = ", ".join(f"CASE WHEN {c} IS NULL OR {c} = 0 THEN m_{c} ELSE CAST({c} AS DOUBLE) END AS {c}"
                     for c in PRODUCT_MEASURES)
SILVER_PRODUCTS_CTE = f"""
s_products_pre AS (
  SELECT product_id, {sql_normalize("coalesce(product_category_name, 'outros')")} AS product_category_name,
         product_name_length, product_description_length, product_photos_qty, {_IMPUTED}
  FROM products, (SELECT {_MEDIANS} FROM products)
),
s_products AS (
  SELECT *, product_length_cm * product_height_cm * product_width_cm AS volume_cm3 FROM s_products_pre
)"""

SILVER_ITEMS_CTE = """
s_items AS (SELECT *, price + freight_value AS total_value FROM order_items)"""

SILVER_PAYMENTS_CTE = """
s_payments AS (SELECT * FROM order_payments WHERE payment_value > 0)"""

SILVER_REVIEWS_CTE = """
s_reviews_pre AS (
  SELECT review_id, order_id, review_score, review_comment_title,
         replace(replace(review_comment_message, chr(13), ' '), chr(10), ' ') AS msg,
         review_creation_date, review_answer_timestamp FROM order_reviews
),
s_reviews AS (
  SELECT review_id, order_id, review_score, review_comment_title,
         CASE WHEN msg IN ('None', 'nan') THEN NULL ELSE msg END AS review_comment_message,
         review_creation_date, review_answer_timestamp,
         CASE WHEN msg IS NULL OR msg IN ('None', 'nan') THEN 0 ELSE 1 END AS has_comment
  FROM s_reviews_pre
)"""

SILVER_CTES = ",".join([GEO_REF_CTE, SILVER_ORDERS_CTE, SILVER_CUSTOMERS_CTE, SILVER_SELLERS_CTE,
                        SILVER_PRODUCTS_CTE, SILVER_ITEMS_CTE, SILVER_PAYMENTS_CTE, SILVER_REVIEWS_CTE])

GEOLOCATION_REFERENCE_SQL = f"WITH {GEO_REF_CTE} SELECT * FROM geo_ref"
SILVER_ORDERS_SQL = f"WITH {SILVER_ORDERS_CTE} SELECT * FROM s_orders"
SILVER_CUSTOMERS_SQL = f"WITH {GEO_REF_CTE},{SILVER_CUSTOMERS_CTE} SELECT * FROM s_customers"
SILVER_SELLERS_SQL = f"WITH {GEO_REF_CTE},{SILVER_SELLERS_CTE} SELECT * FROM s_sellers"
SILVER_PRODUCTS_SQL = f"WITH {SILVER_PRODUCTS_CTE} SELECT * FROM s_products"
SILVER_ITEMS_SQL = f"WITH {SILVER_ITEMS_CTE} SELECT * FROM s_items"
SILVER_PAYMENTS_SQL = f"WITH {SILVER_PAYMENTS_CTE} SELECT * FROM s_payments"
SILVER_REVIEWS_SQL = f"WITH {SILVER_REVIEWS_CTE} SELECT * FROM s_reviews"


def products_median_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate medians of the positive product measures, for catalogues too large for exact."""
    return approx_positive_medians(read_source(spark, source_dir, "products"), PRODUCT_MEASURES)
