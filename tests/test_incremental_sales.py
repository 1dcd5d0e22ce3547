"""A stored sales fact follows its source month by month, and a sales board follows two streams."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from mercadata.plans.gold import Gold
from mercadata.plans.incremental import read_sales, update_sales
from mercadata.sources.tables import read_source
from mercadata.streaming.sales import LIVE_SALES_BY_HOUR_SQL, read_board, start_sales_board
from tests.oracle import assert_matches


def _changes(df):
    return {r["change"]: r["rows"] for r in df.collect()}


def test_fact_equals_each_export_in_turn(spark, odd):
    path = tempfile.mkdtemp(prefix="sales-") + "/fact"
    whole = Gold(spark, odd).fato_vendas
    last = whole.agg(F.max("horario_venda")).first()[0].replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    # Made up for the test: the last month is missing, and so are the prices of one day.
    early = whole.where(F.col("horario_venda").isNull() | (F.col("horario_venda") < F.lit(last).cast("timestamp_ntz")))
    early = early.withColumn("price", F.when(F.to_date("horario_venda") != F.lit(dt.date(2018, 3, 1)), F.col("price")))
    for export in (early, whole, early):
        update_sales(spark, path, export)
        stored = read_sales(spark, path, whole).drop("month", "range")
        assert stored.exceptAll(export).isEmpty() and export.exceptAll(stored).isEmpty()
    again = _changes(update_sales(spark, path, early))
    assert again == {"inserted": 0, "deleted": 0, "updated": 0, "unchanged": early.count()}


def test_one_changed_row_rewrites_one_range(spark, odd):
    path = tempfile.mkdtemp(prefix="sales-") + "/fact"
    fact = Gold(spark, odd).fato_vendas
    files = lambda: {r[0] for r in read_sales(spark, path, fact).select(F.input_file_name()).distinct().collect()}
    update_sales(spark, path, fact)
    before = files()
    one = fact.where("price is not null").select("order_id", "order_item_id").orderBy("order_id", "order_item_id").first()
    chosen = (F.col("order_id") == one.order_id) & (F.col("order_item_id") == one.order_item_id)
    # Made up for the test: one price becomes missing.
    changed = _changes(update_sales(spark, path, fact.withColumn("price", F.when(~chosen, F.col("price")))))
    assert changed == {"inserted": 0, "deleted": 0, "updated": 1, "unchanged": fact.count() - 1}
    folders = {f.rsplit("/", 1)[0] for f in before ^ files()}
    assert len(folders) == 1


def test_board_counts_late_orders_and_survives_a_stop(spark, odd):
    work = tempfile.mkdtemp(prefix="board-")
    orders, items = (read_source(spark, odd, t).withColumn("__early", F.col("order_id") < "8") for t in ("shop_orders", "order_items"))
    for early in (True, False):
        # Items of the late orders come first, and the other way round.
        orders.where(F.col("__early") == early).drop("__early").coalesce(1).write.mode("append").parquet(f"{work}/orders")
        items.where(F.col("__early") != early).drop("__early").coalesce(1).write.mode("append").parquet(f"{work}/items")
        start_sales_board(spark, f"{work}/orders", f"{work}/items", f"{work}/board", f"{work}/checkpoint").awaitTermination()
    assert_matches(read_board(spark, f"{work}/board"), LIVE_SALES_BY_HOUR_SQL, odd)
