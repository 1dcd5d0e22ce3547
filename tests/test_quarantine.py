"""Rows that the warehouse would refuse: nothing is lost, and refused products take their sales with them."""

from collections import Counter

from pyspark.sql import functions as F

from mercadata.plans.gold import GOLD_TABLES, Gold
from mercadata.plans.quarantine import Quarantine


def counted(df):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect())


def test_a_refused_product_takes_its_sales_with_it(spark, sf0001, tmp_path):
    sold = Gold(spark, sf0001).fato_vendas.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").first()

    class WithLongCategory(Gold):
        """The best-selling product gets a made-up category that is too long."""

        @property
        def dim_produtos(self):
            name = F.when(F.col("product_id") == sold["product_id"], F.repeat(F.lit("x"), 101)).otherwise(F.col("product_category_name"))
            return super().dim_produtos.withColumn("product_category_name", name)

    quarantine = Quarantine(WithLongCategory(spark, sf0001), str(tmp_path))
    quarantine.refill()
    assert [r["product_id"] for r in quarantine.refused("dim_produtos").where("reason = 'too_long'").collect()] == [sold["product_id"]]
    assert quarantine.refused("fato_vendas").where(F.col("product_id") == sold["product_id"]).count() == sold["count"]
    assert quarantine.accepted("fato_vendas").where(F.col("product_id") == sold["product_id"]).count() == 0
    for table in GOLD_TABLES:
        both = quarantine.accepted(table).unionByName(quarantine.refused(table).drop("reason"))
        assert counted(both) == counted(getattr(quarantine.gold, table))
