"""Data-quality queries over the source tables and the gold star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercadata.operators.quality import (
    _union, all_key_violations, conform, key_violations, null_counts, orphans, width_violations,
)
from mercadata.plans.gold import GOLD_CTES, Gold
from mercadata.schemas import SOURCE_KEYS
from mercadata.sources.jdbc import reload_atomically
from mercadata.sources.tables import Sources

GOLD_KEYS = {
    "dim_calendario": ["id_data"],
    "dim_clientes": ["customer_id"],
    "dim_produtos": ["product_id"],
    "dim_vendedores": ["seller_id"],
    "fato_vendas": ["order_id", "order_item_id"],
    "fato_pagamentos": ["order_id", "payment_sequential"],
    "fato_reviews": ["review_id", "order_id"],
}

# References between source tables: (child table, column, parent table, column).
SOURCE_REFERENCES = [
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
]

# References of the sales fact to its dimensions: (column, dimension, dimension key).
GOLD_REFERENCES = [
    ("customer_id", "dim_clientes", "customer_id"),
    ("product_id", "dim_produtos", "product_id"),
    ("seller_id", "dim_vendedores", "seller_id"),
    ("fk_data_venda", "dim_calendario", "id_data"),
]

# Columns the warehouse declares NOT NULL.
GOLD_REQUIRED = {
    "dim_calendario": ["id_data", "data", "ano", "mes", "dia", "trimestre", "dia_semana", "nome_dia", "is_fim_de_semana"],
    "dim_clientes": ["customer_id"],
    "dim_produtos": ["product_id"],
    "dim_vendedores": ["seller_id"],
    "fato_vendas": ["order_id", "order_item_id", "product_id", "seller_id", "customer_id", "horario_venda", "fk_data_venda"],
    "fato_pagamentos": ["order_id", "payment_sequential"],
    "fato_reviews": ["review_id", "order_id"],
}

# Declared character widths of the warehouse columns, and its decimal(10,2) money columns.
WAREHOUSE_WIDTHS = {
    "customer_id": 50, "customer_unique_id": 50, "product_id": 50, "seller_id": 50, "order_id": 50, "review_id": 50,
    "customer_state": 2, "seller_state": 2,
    "regiao": 20, "order_status": 20, "payment_type": 20, "nome_dia": 20,
    "city_final": 100, "product_category_name": 100,
    "location_full": 255,
}
WAREHOUSE_MONEY = ["price", "freight_value", "total_value", "payment_value"]


def source_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values of the source tables that are NULL or occur on more than one row."""
    src = Sources(spark, source_dir)
    return all_key_violations({t: (getattr(src, t), keys) for t, keys in SOURCE_KEYS.items()})


def source_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reference values in the source tables that have no parent row."""
    src = Sources(spark, source_dir)
    return _union([orphans(f"{c}.{col}", getattr(src, c), col, getattr(src, p), pcol)
                   for c, col, p, pcol in SOURCE_REFERENCES])


def gold_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold tables checked for NULL or repeated declared keys; empty when built as intended."""
    gold = Gold(spark, source_dir)
    return all_key_violations({t: (getattr(gold, t), keys) for t, keys in GOLD_KEYS.items()})


def gold_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales-fact references with no row in their dimension."""
    gold = Gold(spark, source_dir)
    fv = gold.fato_vendas
    return _union([orphans(f"fato_vendas.{col}", fv, col, getattr(gold, dim), key) for col, dim, key in GOLD_REFERENCES])


def gold_required_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the gold columns the warehouse declares NOT NULL, zeros included."""
    gold = Gold(spark, source_dir)
    return _union([null_counts(t, getattr(gold, t), cols) for t, cols in GOLD_REQUIRED.items()])


def warehouse_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold values too long for their declared width or too large for decimal(10,2)."""
    gold = Gold(spark, source_dir)
    parts = [width_violations(t, getattr(gold, t), WAREHOUSE_WIDTHS, WAREHOUSE_MONEY) for t in GOLD_KEYS]
    return _union([p for p in parts if p is not None])


# Reference SQL (DuckDB, over the source tables as views).

def _key_sql(table: str, keys: list[str]) -> str:
    text = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    return (f"SELECT '{table}' AS table_name, {text} AS key_value, count(*) AS rows, "
            f"CASE WHEN {any_null} THEN 'null' ELSE 'duplicate' END AS reason FROM {table} "
            f"GROUP BY {', '.join(keys)} HAVING count(*) > 1 OR {any_null}")


def _orphan_sql(relation: str, child: str, col: str, parent: str, pcol: str) -> str:
    return (f"SELECT '{relation}' AS relation, CAST({col} AS VARCHAR) AS child_key, count(*) AS rows FROM {child} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) GROUP BY {col}")


SOURCE_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_key_sql(t, k) for t, k in SOURCE_KEYS.items())
SOURCE_ORPHANS_SQL = "\nUNION ALL\n".join(_orphan_sql(f"{c}.{col}", c, col, p, pcol) for c, col, p, pcol in SOURCE_REFERENCES)
GOLD_KEY_VIOLATIONS_SQL = f"WITH {GOLD_CTES}\n" + "\nUNION ALL\n".join(_key_sql(t, k) for t, k in GOLD_KEYS.items())
GOLD_ORPHANS_SQL = f"WITH {GOLD_CTES}\n" + "\nUNION ALL\n".join(
    _orphan_sql(f"fato_vendas.{col}", "fato_vendas", col, dim, key) for col, dim, key in GOLD_REFERENCES)
GOLD_REQUIRED_NULLS_SQL = f"WITH {GOLD_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, cols in GOLD_REQUIRED.items() for c in cols)

_GOLD_COLUMNS = {
    "dim_calendario": ["nome_dia"],
    "dim_clientes": ["customer_id", "customer_unique_id", "city_final", "customer_state", "regiao", "location_full"],
    "dim_produtos": ["product_id", "product_category_name"],
    "dim_vendedores": ["seller_id", "city_final", "seller_state", "location_full"],
    "fato_vendas": ["order_id", "product_id", "seller_id", "customer_id", "order_status", "price", "freight_value", "total_value"],
    "fato_pagamentos": ["order_id", "payment_type", "payment_value"],
    "fato_reviews": ["review_id", "order_id"],
}


def _width_sql(table: str, col: str) -> str:
    if col in WAREHOUSE_MONEY:
        return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'overflow' AS reason, count(*) AS rows "
                f"FROM {table} WHERE abs({col}) >= 100000000 HAVING count(*) > 0")
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'too_long' AS reason, count(*) AS rows "
            f"FROM {table} WHERE length({col}) > {WAREHOUSE_WIDTHS[col]} HAVING count(*) > 0")


WAREHOUSE_CONFORMANCE_SQL = f"WITH {GOLD_CTES}\n" + "\nUNION ALL\n".join(
    _width_sql(t, c) for t, cols in _GOLD_COLUMNS.items() for c in cols)


# Column types the warehouse declares for each gold table, in its column order. Columns that only
# the Parquet layer carries (ingestion_date, has_comment) are not part of the warehouse tables.
WAREHOUSE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "dim_calendario": [("id_data", "int"), ("data", "date"), ("ano", "int"), ("mes", "int"), ("dia", "int"),
                       ("trimestre", "int"), ("dia_semana", "int"), ("nome_dia", "string"), ("is_fim_de_semana", "int")],
    "dim_clientes": [("customer_id", "string"), ("customer_unique_id", "string"), ("city_final", "string"),
                     ("customer_state", "string"), ("regiao", "string"), ("location_full", "string"),
                     ("geolocation_lat", "double"), ("geolocation_lng", "double")],
    "dim_produtos": [("product_id", "string"), ("product_category_name", "string"), ("product_weight_g", "double"),
                     ("volume_cm3", "double")],
    "dim_vendedores": [("seller_id", "string"), ("city_final", "string"), ("seller_state", "string"),
                       ("location_full", "string"), ("geolocation_lat", "double"), ("geolocation_lng", "double")],
    "fato_vendas": [("order_id", "string"), ("order_item_id", "int"), ("product_id", "string"), ("seller_id", "string"),
                    ("customer_id", "string"), ("horario_venda", "timestamp_ntz"), ("fk_data_venda", "int"),
                    ("order_status", "string"), ("price", "decimal(10,2)"), ("freight_value", "decimal(10,2)"),
                    ("total_value", "decimal(10,2)"), ("delivery_days", "int"), ("delay_diff_days", "int"),
                    ("is_delayed", "int")],
    "fato_pagamentos": [("order_id", "string"), ("payment_sequential", "int"), ("payment_type", "string"),
                        ("payment_installments", "int"), ("payment_value", "decimal(10,2)")],
    "fato_reviews": [("review_id", "string"), ("order_id", "string"), ("review_score", "int"),
                     ("review_comment_title", "string"), ("review_comment_message", "string"),
                     ("review_creation_date", "timestamp_ntz"), ("review_answer_timestamp", "timestamp_ntz")],
}


def warehouse_rows(table: str, df: DataFrame) -> DataFrame:
    """A gold table projected and cast to its warehouse columns, ready for a JDBC load."""
    return conform(df, WAREHOUSE_SCHEMAS[table])


def warehouse_loader(url: str, properties: dict[str, str]):
    """A ``load`` hook for ``refresh_gold``: refuses a table with rule violations, else reloads it
    in one transaction (the warehouse tables must exist with their declared keys and types).

    A table whose rows break a key, not-null or width rule is not loaded and fails the job, so
    its previous warehouse content stays.
    """
    def load(table: str, df: DataFrame) -> None:
        keys = GOLD_KEYS[table]
        problems = key_violations(table, df, keys).limit(1).count()
        problems += null_counts(table, df, GOLD_REQUIRED[table]).where("null_rows > 0").limit(1).count()
        widths = width_violations(table, df, WAREHOUSE_WIDTHS, WAREHOUSE_MONEY)
        problems += 0 if widths is None else widths.limit(1).count()
        if problems:
            raise ValueError(f"{table} breaks a warehouse rule; see the quality queries")
        reload_atomically(df.sparkSession, warehouse_rows(table, df), url, table, properties)

    return load
