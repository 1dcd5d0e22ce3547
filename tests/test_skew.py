"""Results stay exact when one seller carries a third of all items and joins are split for skew."""

import tempfile

import pytest
from pyspark.sql import functions as F

from mercadata.plans import analytics as A
from mercadata.plans import delay_model as M
from mercadata.plans import gold as G
from mercadata.schemas import SOURCE_SCHEMAS
from mercadata.sources.tables import read_source, write_table
from tests.oracle import assert_matches

FORCE_SKEW_SPLITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "mercadata.skew.rowsPerTask": "200",  # so the hot seller, products and prefixes get salted
}


@pytest.fixture(scope="module")
def skewed(spark, sf001):
    folder = tempfile.mkdtemp(prefix="skewed-")
    hot = read_source(spark, sf001, "sellers").agg(F.min("seller_id")).first()[0]
    for name in SOURCE_SCHEMAS:
        df = read_source(spark, sf001, name)
        if name == "order_items":  # built for the test: a third of the items move to one seller
            df = df.withColumn("seller_id", F.when(F.pmod(F.hash("order_id", "order_item_id"), 3) == 0, F.lit(hot))
                               .otherwise(F.col("seller_id")))
        write_table(df, folder, name)
    return folder


@pytest.fixture()
def skew_conf(spark):
    before = {k: spark.conf.get(k, None) for k in FORCE_SKEW_SPLITS}
    for k, v in FORCE_SKEW_SPLITS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("fn, sql", [
    (G.fato_vendas, G.FATO_VENDAS_SQL),
    (G.dim_clientes, G.DIM_CLIENTES_SQL),
    (A.worst_categories_query, A.WORST_CATEGORIES_SQL),
    (G.dim_vendedores, G.DIM_VENDEDORES_SQL),
    (A.seller_delay_ranking_query, A.SELLER_DELAY_RANKING_SQL),
    (A.category_pareto_query, A.CATEGORY_PARETO_SQL),
    (M.delay_training_features_query, M.DELAY_TRAINING_FEATURES_SQL),
    (M.fit_route_risk_query, M.FIT_ROUTE_RISK_SQL),
], ids=["fato_vendas", "dim_clientes", "worst_categories", "dim_vendedores", "seller_delay_ranking", "category_pareto", "delay_training_features",
        "fit_route_risk"])
def test_exact_under_skew(spark, skewed, skew_conf, fn, sql):
    assert_matches(fn(spark, skewed), sql, skewed)
