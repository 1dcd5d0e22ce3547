"""Exact medians in bounded memory, on made-up values with ties, gaps and signs."""

import pytest
from pyspark.sql import functions as F

from mercadata.operators.aggregates import exact_positive_medians, positive


@pytest.fixture(scope="module")
def values(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("values"))
    spark.range(5000).select(
        F.exp(F.randn(1) * 5).alias("spread"), F.when(F.rand(2) < 0.7, 5.0).otherwise(F.rand(3) * 10).alias("tied"),
        F.lit(0).alias("none"), (F.col("id") - 100).alias("whole"), F.when(F.col("id") < 2, F.col("id") + 1).alias("two"),
        F.when(F.col("id") < 2500, 1.0).otherwise(3.0).alias("halves")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("few", [20, 100_000])
def test_equals_the_median_of_all_values(values, few):
    want = values.agg(*[F.median(positive(c)).alias(c) for c in values.columns]).first().asDict()
    assert want["none"] is None and want["two"] == 1.5 and want["halves"] == 2.0
    assert exact_positive_medians(values, values.columns, few) == want


def test_no_rows(values):
    assert exact_positive_medians(values.where("false"), ["spread", "tied"]) == {"spread": None, "tied": None}
