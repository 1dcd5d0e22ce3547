"""Approximate answers against exact brute force: rank error of medians, error of distinct counts."""

from pyspark.sql import functions as F

from mercadata.plans import analytics as A
from mercadata.plans.gold import Gold
from mercadata.plans.silver import PRODUCT_MEASURES, products_median_approx
from mercadata.sources.tables import read_source


def test_median_rank_within_one_percent(spark, data_dirs):
    for folder in data_dirs:
        products = read_source(spark, folder, "products")
        for row in products_median_approx(spark, folder).collect():
            values = sorted(r[0] for r in products.where(F.col(row["measure"]) > 0).select(row["measure"]).collect())
            assert row["positives"] == len(values)
            middle = (len(values) + 1) / 2
            ranks = [i + 1 for i, v in enumerate(values) if v == row["median"]]
            assert ranks and min(abs(r - middle) for r in ranks) <= 0.01 * len(values)
        assert {r["measure"] for r in products_median_approx(spark, folder).collect()} == set(PRODUCT_MEASURES)


def test_distinct_orders_within_five_percent(spark, data_dirs):
    for folder in data_dirs:
        fv = Gold(spark, folder).fato_vendas.where(F.col("fk_data_venda").isNotNull())
        exact = {(r[0], r[1]): r[2] for r in fv.groupBy(F.year("horario_venda"), F.month("horario_venda"))
                 .agg(F.count_distinct("order_id")).collect()}
        approx = {(r["ano"], r["mes"]): r["orders_approx"] for r in A.approx_total_orders_query(spark, folder).collect()}
        assert approx.keys() == exact.keys()
        assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
