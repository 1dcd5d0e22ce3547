"""Layer writes, retries and reruns of the refresh chain."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from mercadata.plans.bronze import snapshot
from mercadata.plans.refresh import refresh_all, with_retries
from mercadata.sources.tables import read_bronze, read_source, read_table
from mercadata.sources.versions import current_folders


def test_retries_then_succeeds(spark):
    calls, waits = [], []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise RuntimeError("transient")
        return "done"

    assert with_retries(flaky, retries=2, delay_seconds=60, sleep=waits.append) == "done"
    assert waits == [60, 60]


def test_retries_exhausted_raises(spark):
    def broken():
        raise RuntimeError("down")

    with pytest.raises(RuntimeError):
        with_retries(broken, retries=2, delay_seconds=0, sleep=lambda s: None)


def test_empty_input_keeps_previous_copy(spark, sf0001):
    root = tempfile.mkdtemp(prefix="bronze-")
    full = lambda name: read_source(spark, sf0001, name)
    first = dict(snapshot(spark, full, root, ["sellers"], dt.datetime(2020, 1, 1)).collect())
    empty = lambda name: read_source(spark, sf0001, name).limit(0)
    second = dict(snapshot(spark, empty, root, ["sellers"], dt.datetime(2020, 1, 2)).collect())
    assert second["sellers"] == 0 and first["sellers"] > 0
    kept = read_table(spark, current_folders(spark, root)["sellers"], "sellers")
    assert kept.count() == first["sellers"]
    assert {r[0] for r in kept.select("ingestion_date").distinct().collect()} == {dt.datetime(2020, 1, 1)}


def test_readers_keep_the_old_tables_if_a_snapshot_fails(spark, sf0001):
    root = tempfile.mkdtemp(prefix="bronze-")
    tables = ["sellers", "products"]
    snapshot(spark, lambda name: read_source(spark, sf0001, name), root, tables)
    before = {name: _rows(read_bronze(spark, root, name)) for name in tables}

    def broken(name):  # made up for the test: products fail while they are written
        df = read_source(spark, sf0001, name).where("rand(1) < 0.5")
        return df.withColumn("product_id", F.expr("raise_error('disk full')")) if name == "products" else df

    with pytest.raises(Exception, match="disk full"):
        snapshot(spark, broken, root, tables)
    assert {name: _rows(read_bronze(spark, root, name)) for name in tables} == before
    snapshot(spark, lambda name: read_source(spark, sf0001, name).limit(3), root, ["sellers"])
    assert read_bronze(spark, root, "sellers").count() == 3
    assert _rows(read_bronze(spark, root, "products")) == before["products"]
    assert read_table(spark, current_folders(spark, root, number=1)["sellers"], "sellers").count() == len(before["sellers"])


def _rows(df):
    return sorted(map(str, df.collect()))


def test_rerun_from_a_step_gives_same_tables(spark, sf0001):
    lake = tempfile.mkdtemp(prefix="lake-")
    counts = {(r[0], r[1]): r[2] for r in refresh_all(spark, sf0001, lake, retries=0).collect()}
    gold_before = sorted(tuple(r) for r in spark.read.parquet(f"{lake}/gold/fato_vendas.parquet").collect())
    again = {(r[0], r[1]): r[2] for r in refresh_all(spark, sf0001, lake, start_at="silver", retries=0).collect()}
    gold_after = sorted(tuple(r) for r in spark.read.parquet(f"{lake}/gold/fato_vendas.parquet").collect())
    assert gold_before == gold_after
    assert {k: v for k, v in counts.items() if k[0] != "bronze"} == again
    assert counts[("bronze", "shop_orders")] == read_source(spark, sf0001, "shop_orders").count()


def test_stored_gold_answers_like_lazy_gold(spark, sf0001):
    from mercadata.plans import analytics as A
    from mercadata.plans.gold import Gold, StoredGold

    lake = tempfile.mkdtemp(prefix="lake-")
    refresh_all(spark, sf0001, lake, retries=0)
    stored = A.Marts(StoredGold(spark, f"{lake}/gold", f"{lake}/silver"))
    lazy = A.Marts(Gold(spark, sf0001))
    for question in [A.sla_by_region, A.executive_kpis, A.category_pareto, A.rating_by_delay]:
        assert sorted(map(str, question(stored).collect())) == sorted(map(str, question(lazy).collect()))


def test_model_queries_after_refresh_trained_the_model(spark, sf0001):
    from mercadata.plans import delay_model as M
    from mercadata.plans.refresh import daily_refresh

    counts = {(r[0], r[1]): r[2] for r in daily_refresh(spark, sf0001).collect()}
    importance = M.feature_importance_query(spark, sf0001).collect()
    assert len(importance) == 10 and abs(sum(r["importance"] for r in importance) - 1) < 1e-9
    preds = M.predictions(spark, sf0001)
    assert preds.count() == counts[("predictions", "fato_previsoes_logistica")]
