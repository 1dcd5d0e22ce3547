"""Each query against its reference SQL, run by DuckDB over the same Parquet files."""

import pytest

from mercadata.plans import analytics as A
from mercadata.plans import backlog, drift, quarantine
from mercadata.plans import bronze as B
from mercadata.plans import customers as C
from mercadata.plans import delay_model as M
from mercadata.plans import gold as G
from mercadata.plans import operations as O
from mercadata.plans import quality as Q
from mercadata.plans import refresh as R
from mercadata.plans import silver as S
from tests.oracle import assert_matches

TABLE_JOBS = [
    (S.silver_geolocation, S.GEOLOCATION_REFERENCE_SQL), (S.silver_orders, S.SILVER_ORDERS_SQL),
    (S.silver_products, S.SILVER_PRODUCTS_SQL), (S.silver_customers, S.SILVER_CUSTOMERS_SQL),
    (S.silver_sellers, S.SILVER_SELLERS_SQL), (S.silver_items, S.SILVER_ITEMS_SQL),
    (S.silver_payments, S.SILVER_PAYMENTS_SQL), (S.silver_reviews, S.SILVER_REVIEWS_SQL),
    (G.dim_calendario, G.DIM_CALENDARIO_SQL), (G.dim_clientes, G.DIM_CLIENTES_SQL),
    (G.dim_produtos, G.DIM_PRODUTOS_SQL), (G.dim_vendedores, G.DIM_VENDEDORES_SQL),
    (G.fato_vendas, G.FATO_VENDAS_SQL), (G.fato_pagamentos, G.FATO_PAGAMENTOS_SQL),
    (G.fato_reviews, G.FATO_REVIEWS_SQL),
]

ANALYTICS = ["gmv_by_month", "average_ticket", "delay_rate", "total_orders", "sla_by_region", "delay_rate_by_month",
             "delay_hotspots", "freight_by_state", "delivery_time_by_city", "category_pareto", "strategic_categories",
             "customer_ltv", "average_rating", "rating_distribution", "rating_by_delay", "delay_rating_correlation",
             "worst_categories", "review_terms", "executive_kpis", "payment_mix", "seller_delay_ranking"]
REPORTS = [(C, "customer_retention"), (C, "category_affinity"), (O, "payment_reconciliation"), (O, "route_delivery_promise"),
           (O, "seller_scorecard"), (backlog, "order_backlog_by_day"), (drift, "feature_drift")]
QUALITY = ["source_key_violations", "source_orphans", "gold_key_violations", "gold_orphans", "gold_required_nulls",
           "warehouse_conformance"]
MODEL_INPUTS = ["in_flight_features", "delay_training_features", "fit_route_risk", "fit_category_risk",
                "tune_threshold", "classification_metrics"]


@pytest.mark.parametrize("fn, sql", TABLE_JOBS, ids=[f.__name__ for f, _ in TABLE_JOBS])
def test_tables_sf001(spark, sf001, fn, sql):
    assert_matches(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("fn, sql", TABLE_JOBS, ids=[f.__name__ for f, _ in TABLE_JOBS])
def test_tables_odd(spark, odd, fn, sql):
    assert_matches(fn(spark, odd), sql, odd)


@pytest.mark.parametrize("name", ANALYTICS)
def test_analytics(spark, sf001, name):
    assert_matches(getattr(A, name + "_query")(spark, sf001), getattr(A, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", ANALYTICS)
def test_analytics_odd(spark, odd, name):
    assert_matches(getattr(A, name + "_query")(spark, odd), getattr(A, name.upper() + "_SQL"), odd)


@pytest.mark.parametrize("module, name", REPORTS, ids=[n for _, n in REPORTS])
def test_reports(spark, sf001, odd, module, name):
    for folder in (sf001, odd):
        assert_matches(getattr(module, name + "_query")(spark, folder), getattr(module, name.upper() + "_SQL"), folder)


@pytest.mark.parametrize("name", QUALITY)
def test_quality(spark, odd, name):
    assert_matches(getattr(Q, name)(spark, odd), getattr(Q, name.upper() + "_SQL"), odd)


def test_quarantine(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches(quarantine.warehouse_quarantine(spark, folder), quarantine.WAREHOUSE_QUARANTINE_SQL, folder)


@pytest.mark.parametrize("name", MODEL_INPUTS)
def test_model_inputs(spark, sf001, name):
    assert_matches(getattr(M, name + "_query")(spark, sf001), getattr(M, name.upper() + "_SQL"), sf001)


def test_layer_counts(spark, sf0001):
    assert_matches(B.bronze_snapshot(spark, sf0001), B.BRONZE_COUNTS_SQL, sf0001)
    assert_matches(R.silver_refresh(spark, sf0001), R.SILVER_REFRESH_SQL, sf0001)
    assert_matches(R.gold_refresh(spark, sf0001), R.GOLD_REFRESH_SQL, sf0001)


@pytest.mark.parametrize("name", MODEL_INPUTS)
def test_model_inputs_odd(spark, odd, name):
    assert_matches(getattr(M, name + "_query")(spark, odd), getattr(M, name.upper() + "_SQL"), odd)
