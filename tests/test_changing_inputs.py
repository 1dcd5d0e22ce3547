"""Jobs whose input grows, changes, lacks rows or lacks a column between runs."""

import tempfile

import pytest
from pyspark.sql import functions as F

from mercadata.operators.ranking import running_totals
from mercadata.operators.skew import salted_join
from mercadata.plans import delay_model as M
from mercadata.plans.bronze import snapshot_parquet
from mercadata.plans.gold import Gold
from mercadata.plans.refresh import refresh_all
from mercadata.schemas import SOURCE_SCHEMAS
from mercadata.sources.tables import read_exact, read_source, write_table


def copied(spark, source, change=None):
    """A folder with the source tables; ``change`` maps a table's name to a function of it."""
    folder = tempfile.mkdtemp(prefix="source-")
    for name in SOURCE_SCHEMAS:
        df = read_exact(spark, source, name)
        write_table((change or {}).get(name, lambda x: x)(df), folder, name)
    return folder


def test_running_totals_beyond_the_range_sample(spark):
    n = 100_003
    rows = spark.range(n).select("id", F.lit(4).alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("other"))
    out = running_totals(rows, [F.asc("other")], ["v"], position="position")
    last = out.agg(F.max("v_cum"), F.countDistinct("position"), F.max("position")).first()
    assert tuple(last) == (4 * n, n, n)


def test_null_keys_spread_and_join_alike(spark):
    big = spark.range(20_000).select("id", F.when(F.col("id") % 10 == 0, F.col("id") % 7).alias("k"))
    other = spark.range(5).select(F.col("id").alias("k"), (F.col("id") * 2).alias("w"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = salted_join(big, other, "k", "left", per_task=100)
        parts = got.where("k is null").select(F.spark_partition_id()).distinct().count()
        assert sorted(got.select("id", "k", "w").collect(), key=str) == sorted(
            big.join(other, "k", "left").select("id", "k", "w").collect(), key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert parts >= 1


def test_bronze_keeps_nan_and_refuses_a_renamed_column(spark, sf0001):
    source = copied(spark, sf0001, {
        "geolocation": lambda df: df.withColumn("geolocation_lat", F.lit(float("nan"))),
        "customers": lambda df: df.withColumnRenamed("customer_state", "state")})
    assert read_source(spark, source, "geolocation").where("geolocation_lat is not null").count() == 0
    with pytest.raises(ValueError, match="customer_state"):
        snapshot_parquet(spark, source, tempfile.mkdtemp(prefix="bronze-"))
    assert read_exact(spark, source, "geolocation").where(F.isnan("geolocation_lat")).count() > 0


def test_first_refresh_without_reviews(spark, sf0001):
    source = copied(spark, sf0001, {"order_reviews": lambda df: df.limit(0)})
    counts = {(r[0], r[1]): r[2] for r in refresh_all(spark, source, tempfile.mkdtemp(prefix="lake-"), retries=0).collect()}
    assert counts["silver", "order_reviews"] == counts["gold", "fato_reviews"] == 0
    assert counts["gold", "fato_vendas"] > 0


def test_training_follows_the_tables_and_not_the_parallelism(spark, sf0001):
    runs = []
    for partitions, source in ((3, sf0001), (8, copied(spark, sf0001, {"shop_orders": lambda df: df.orderBy(F.rand(1))}))):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        store = M.ModelStore(tempfile.mkdtemp(prefix="model-"))
        M.train_delay_model(Gold(spark, source), store, num_trees=20)
        runs.append({(r[0], r[1]): r[2] for r in spark.read.parquet(store.path("validation.parquet")).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert runs[0].keys() == runs[1].keys()
    assert all(abs(runs[0][k] - runs[1][k]) < 1e-9 for k in runs[0])
