"""Gold layer: the star schema of calendar, customer, product and seller dimensions and the
sales, payments and reviews facts.

Dimensions hold one row per id. Source rows that share an id are exact copies, so the copies are
dropped before the enrichment join rather than after it. The sales fact keeps one row per item
and repeats its order's measures on each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadata.functions.regions import state_region
from mercadata.functions.timefn import date_key, weekday
from mercadata.operators.aggregates import dedupe_by_key
from mercadata.plans.common import publish
from mercadata.plans.silver import (
    SILVER_CTES, Silver, build_located, build_products,
)
from mercadata.sources.tables import Sources, write_all, write_counted

CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2020, 12, 31)

DIM_CLIENTES_COLUMNS = ["customer_id", "customer_unique_id", "city_final", "customer_state", "regiao",
                        "location_full", "geolocation_lat", "geolocation_lng"]
DIM_PRODUTOS_COLUMNS = ["product_id", "product_category_name", "product_weight_g", "volume_cm3"]
DIM_VENDEDORES_COLUMNS = ["seller_id", "city_final", "seller_state", "location_full", "geolocation_lat",
                          "geolocation_lng"]
FATO_VENDAS_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "customer_id", "horario_venda",
                       "fk_data_venda", "order_status", "price", "freight_value", "total_value", "delivery_days",
                       "delay_diff_days", "is_delayed"]


def build_calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with its date key and parts.

    Weekday counts Monday as 0; days 5 and 6 are the weekend. Its size is fixed by the bounds.
    """
    bounds = spark.range(1).select(F.lit(start).alias("__start"), F.lit(end).alias("__end"))
    return _calendar_days(bounds)


def build_calendar_for(orders: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The calendar covering every purchase: whole years from the first to the last purchase
    year, and never less than ``start`` to ``end``. One row per day, so its size is bounded by
    the years the orders span."""
    p = F.col("order_purchase_timestamp")
    bounds = orders.agg(
        F.least(F.lit(start), F.make_date(F.year(F.min(p)), F.lit(1), F.lit(1))).alias("__start"),
        F.greatest(F.lit(end), F.make_date(F.year(F.max(p)), F.lit(12), F.lit(31))).alias("__end"))
    return _calendar_days(bounds)


def _calendar_days(bounds: DataFrame) -> DataFrame:
    days = bounds.select(F.explode(F.sequence("__start", "__end", F.expr("INTERVAL 1 DAY"))).alias("data"))
    d = F.col("data")
    return days.select(
        date_key(d).alias("id_data"), d.alias("data"), F.year(d).alias("ano"), F.month(d).alias("mes"),
        F.dayofmonth(d).alias("dia"), F.quarter(d).alias("trimestre"), weekday(d).alias("dia_semana"),
        F.date_format(d, "EEEE").alias("nome_dia"), (weekday(d) >= 5).cast("int").alias("is_fim_de_semana"),
    )


def build_dim_clientes(silver_customers: DataFrame, unique: bool = False) -> DataFrame:
    """Customer dimension from silver customers: cleaned city, raw state, region, label and
    coordinates. ``unique`` says the rows are already one per id."""
    rows = silver_customers if unique else dedupe_by_key(silver_customers, ["customer_id"])
    return rows.withColumn("regiao", state_region("customer_state")).select(*DIM_CLIENTES_COLUMNS)


def build_dim_produtos(products: DataFrame) -> DataFrame:
    """Product dimension. The medians are taken over all product rows, repeats included, so the
    imputation runs before the copies are dropped."""
    return dedupe_by_key(build_products(products).select(*DIM_PRODUTOS_COLUMNS), ["product_id"])


def build_dim_vendedores(silver_sellers: DataFrame, unique: bool = False) -> DataFrame:
    """Seller dimension from silver sellers: cleaned city, raw state, label and coordinates;
    sellers get no region. ``unique`` says the rows are already one per id."""
    rows = silver_sellers if unique else dedupe_by_key(silver_sellers, ["seller_id"])
    return rows.select(*DIM_VENDEDORES_COLUMNS)


def build_fato_vendas(silver_items: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Sales fact at item grain: every item with its order's customer, time, date key and measures.

    A left join keeps items whose order is missing, with every order column NULL.
    """
    orders = silver_orders.select(
        "order_id", "customer_id", F.col("order_purchase_timestamp").alias("horario_venda"), "order_status",
        "delivery_days", "delay_diff_days", "is_delayed")
    joined = silver_items.join(orders, "order_id", "left")
    return joined.withColumn("fk_data_venda", date_key("horario_venda")).select(*FATO_VENDAS_COLUMNS)


def build_fato_reviews(silver_reviews: DataFrame) -> DataFrame:
    """Reviews fact: one row per (review, order); a review covering two orders gives two rows."""
    return dedupe_by_key(silver_reviews, ["review_id", "order_id"])


class Gold:
    """The gold tables derived lazily from a folder of source (or bronze) tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.silver = Silver(spark, root)
        self.src = Sources(spark, root)

    @property
    def dim_calendario(self) -> DataFrame:
        return build_calendar_for(self.src.orders)

    @property
    def dim_clientes(self) -> DataFrame:
        # Copies are dropped before the join with the reference, not after it.
        unique = dedupe_by_key(self.src.customers, ["customer_id"])
        return build_dim_clientes(build_located(unique, self.silver.geolocation_ref, "customer"), unique=True)

    @property
    def dim_produtos(self) -> DataFrame:
        return build_dim_produtos(self.src.products)

    @property
    def dim_vendedores(self) -> DataFrame:
        unique = dedupe_by_key(self.src.sellers, ["seller_id"])
        return build_dim_vendedores(build_located(unique, self.silver.geolocation_ref, "seller"), unique=True)

    @property
    def fato_vendas(self) -> DataFrame:
        return build_fato_vendas(self.silver.order_items, self.silver.orders)

    @property
    def sold_items(self) -> DataFrame:
        """The rows of the sales fact with their item columns only, which need no join to the orders."""
        return self.silver.order_items

    @property
    def fato_pagamentos(self) -> DataFrame:
        return self.silver.order_payments

    @property
    def fato_reviews(self) -> DataFrame:
        return build_fato_reviews(self.silver.order_reviews)


# Columns each gold file is sorted by, the warehouse's key and index columns.
GOLD_SORT_KEYS = {
    "dim_calendario": ["id_data"], "dim_clientes": ["customer_id"], "dim_produtos": ["product_id"],
    "dim_vendedores": ["seller_id"], "fato_vendas": ["order_id", "order_item_id"],
    "fato_pagamentos": ["order_id", "payment_sequential"], "fato_reviews": ["order_id", "review_id"],
}

GOLD_TABLES = ["dim_calendario", "dim_clientes", "dim_produtos", "dim_vendedores", "fato_vendas",
               "fato_pagamentos", "fato_reviews"]


def refresh_gold(spark: SparkSession, silver_root: str, gold_root: str,
                 calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
                 load=None) -> DataFrame:
    """Replace the seven gold tables from the silver tables; one row per table with its rows.

    The calendar spans at least ``calendar`` and every purchase year. Dimensions are written
    before facts. ``load``, when given, is called with each table's name and written DataFrame
    in that order (for instance a warehouse loader) and must raise on failure, which fails the
    run.
    """
    read = lambda name: spark.read.parquet(f"{silver_root}/{name}.parquet")
    builders = {
        "dim_calendario": lambda: build_calendar_for(read("orders"), *calendar),
        "dim_clientes": lambda: build_dim_clientes(read("customers")),
        "dim_produtos": lambda: dedupe_by_key(read("products").select(*DIM_PRODUTOS_COLUMNS), ["product_id"]),
        "dim_vendedores": lambda: build_dim_vendedores(read("sellers")),
        "fato_vendas": lambda: build_fato_vendas(read("order_items"), read("orders")),
        "fato_pagamentos": lambda: read("order_payments"),
        "fato_reviews": lambda: build_fato_reviews(read("order_reviews")),
    }
    write = lambda n, b: (lambda: write_counted(b(), gold_root, n, sort_by=GOLD_SORT_KEYS[n]))
    dims = [n for n in builders if n.startswith("dim_")]
    counts = write_all({n: write(n, builders[n]) for n in dims})
    counts += write_all({n: write(n, b) for n, b in builders.items() if n not in dims})
    if load is not None:  # one table at a time, dimensions before facts
        for name in builders:
            load(name, spark.read.parquet(f"{gold_root}/{name}.parquet"))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Query entry points: each builds its gold table from the source tables under ``source_dir``,
# writes it to this session's gold layer and returns the written table.

def dim_calendario(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, Gold(spark, source_dir).dim_calendario, "gold", "dim_calendario", source_dir)


def dim_clientes(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, Gold(spark, source_dir).dim_clientes, "gold", "dim_clientes", source_dir)


def dim_produtos(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, Gold(spark, source_dir).dim_produtos, "gold", "dim_produtos", source_dir)


def dim_vendedores(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, Gold(spark, source_dir).dim_vendedores, "gold", "dim_vendedores", source_dir)


def fato_vendas(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, Gold(spark, source_dir).fato_vendas, "gold", "fato_vendas", source_dir)


def fato_pagamentos(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, Gold(spark, source_dir).fato_pagamentos, "gold", "fato_pagamentos", source_dir)


def fato_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, Gold(spark, source_dir).fato_reviews, "gold", "fato_reviews", source_dir)


# Reference SQL (DuckDB, over the source tables as views).

_REGION_CASE = """CASE
  WHEN {s} IN ('AM','RR','AP','PA','TO','RO','AC') THEN 'Norte'
  WHEN {s} IN ('MA','PI','CE','RN','PE','PB','SE','AL','BA') THEN 'Nordeste'
  WHEN {s} IN ('MT','MS','GO','DF') THEN 'Centro-Oeste'
  WHEN {s} IN ('SP','RJ','ES','MG') THEN 'Sudeste'
  WHEN {s} IN ('PR','RS','SC') THEN 'Sul'
  ELSE 'Outros' END"""

GOLD_CTES = SILVER_CTES + f""",
dim_clientes AS (
  SELECT DISTINCT customer_id, customer_unique_id, city_final, customer_state,
         {_REGION_CASE.format(s='customer_state')} AS regiao, location_full, geolocation_lat, geolocation_lng
  FROM s_customers
),
dim_produtos AS (
  SELECT DISTINCT product_id, product_category_name, product_weight_g, volume_cm3 FROM s_products
),
dim_vendedores AS (
  SELECT DISTINCT seller_id, city_final, seller_state, location_full, geolocation_lat, geolocation_lng FROM s_sellers
),
dim_calendario AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS id_data, CAST(d AS DATE) AS data,
         CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes, CAST(day(d) AS INTEGER) AS dia,
         CAST(quarter(d) AS INTEGER) AS trimestre, CAST(isodow(d) - 1 AS INTEGER) AS dia_semana,
         dayname(d) AS nome_dia, CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_fim_de_semana
  FROM (SELECT unnest(generate_series(
          least(DATE '2016-01-01', make_date(CAST(year(min(order_purchase_timestamp)) AS BIGINT), 1, 1)),
          greatest(DATE '2020-12-31', make_date(CAST(year(max(order_purchase_timestamp)) AS BIGINT), 12, 31)),
          INTERVAL 1 DAY)) AS d FROM shop_orders)
),
fato_vendas AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id,
         o.order_purchase_timestamp AS horario_venda,
         CAST(year(o.order_purchase_timestamp) * 10000 + month(o.order_purchase_timestamp) * 100
              + day(o.order_purchase_timestamp) AS INTEGER) AS fk_data_venda,
         o.order_status, i.price, i.freight_value, i.total_value, o.delivery_days, o.delay_diff_days, o.is_delayed
  FROM s_items i LEFT JOIN s_orders o ON i.order_id = o.order_id
),
fato_pagamentos AS (SELECT * FROM s_payments),
fato_reviews AS (SELECT DISTINCT * FROM s_reviews)"""

DIM_CALENDARIO_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_calendario"
DIM_CLIENTES_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_clientes"
DIM_PRODUTOS_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_produtos"
DIM_VENDEDORES_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_vendedores"
FATO_VENDAS_SQL = f"WITH {GOLD_CTES} SELECT * FROM fato_vendas"
FATO_PAGAMENTOS_SQL = f"WITH {GOLD_CTES} SELECT * FROM fato_pagamentos"
FATO_REVIEWS_SQL = f"WITH {GOLD_CTES} SELECT * FROM fato_reviews"


class StoredSilver:
    """Silver tables as written by ``refresh_silver`` under ``silver_root``."""

    def __init__(self, spark: SparkSession, silver_root: str):
        self.spark, self.root = spark, silver_root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")


class StoredGold:
    """Gold tables as written by ``refresh_gold``, with the same interface as ``Gold``.

    Dashboards and the model read the stored star schema this way instead of rebuilding it, so
    a question scans only the gold columns it needs.
    """

    def __init__(self, spark: SparkSession, gold_root: str, silver_root: str):
        self.spark, self.root = spark, gold_root.rstrip("/")
        self.silver = StoredSilver(spark, silver_root)
        self.src = self.silver  # its ``orders`` carries the source order columns

    @property
    def sold_items(self) -> DataFrame:
        return self.fato_vendas

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in GOLD_TABLES:
            raise AttributeError(name)
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")
