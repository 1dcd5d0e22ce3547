"""Streaming jobs: batches arriving over time, with a restart in between, equal the batch jobs."""

import tempfile

from mercadata.plans.gold import Gold
from mercadata.plans.silver import Silver
from mercadata.sources.tables import read_source
from mercadata.streaming.handoff import LATE_HANDOFF_ALERTS_SQL, late_handoff_alerts, read_alerts, start_handoff_alerts
from mercadata.streaming.orders import start_orders_stream
from mercadata.streaming.reviews import start_reviews_stream
from tests.oracle import assert_matches


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_orders_stream_resumes(spark, odd):
    work = tempfile.mkdtemp(prefix="orders-stream-")
    orders = read_source(spark, odd, "shop_orders")
    first, second = orders.where("order_id < '8'"), orders.where("order_id >= '8'")
    first.write.mode("append").parquet(f"{work}/in")
    out, ck = f"{work}/silver", f"{work}/ck"
    start_orders_stream(spark, f"{work}/in", out, ck).awaitTermination()
    second.write.mode("append").parquet(f"{work}/in")
    start_orders_stream(spark, f"{work}/in", out, ck).awaitTermination()  # restart from the checkpoint
    start_orders_stream(spark, f"{work}/in", out, ck).awaitTermination()  # nothing new: nothing added
    assert _rows(spark.read.parquet(out)) == _rows(Silver(spark, odd).orders)


def test_reviews_stream_drops_repeats_across_batches(spark, odd):
    work = tempfile.mkdtemp(prefix="reviews-stream-")
    reviews = read_source(spark, odd, "order_reviews")
    reviews.write.mode("append").parquet(f"{work}/in")
    out, ck = f"{work}/fact", f"{work}/ck"
    start_reviews_stream(spark, f"{work}/in", out, ck).awaitTermination()
    reviews.limit(50).write.mode("append").parquet(f"{work}/in")  # copies arriving in a later batch
    start_reviews_stream(spark, f"{work}/in", out, ck).awaitTermination()
    assert _rows(spark.read.parquet(out)) == _rows(Gold(spark, odd).fato_reviews)


def test_handoff_alerts_come_once_in_any_order_and_after_stops(spark, odd):
    work = tempfile.mkdtemp(prefix="handoff-")
    orders, items = (read_source(spark, odd, t) for t in ("shop_orders", "order_items"))
    parts = [("order_id < '6'", "order_id >= '3'"), ("order_id >= '6' and order_id < 'c'", "false"), ("order_id >= 'c'", "order_id < '3'")]
    seen = set()
    for mine, theirs in parts:  # items of some orders come before them, of others after
        orders.where(mine).coalesce(1).write.mode("append").parquet(f"{work}/orders")
        items.where(theirs).coalesce(1).write.mode("append").parquet(f"{work}/items")
        start_handoff_alerts(spark, f"{work}/orders", f"{work}/items", f"{work}/alerts", f"{work}/ck").awaitTermination()
        now = _rows(read_alerts(spark, f"{work}/alerts"))
        assert seen <= set(now)  # no alert is withdrawn
        seen = set(now)
    assert_matches(read_alerts(spark, f"{work}/alerts"), LATE_HANDOFF_ALERTS_SQL, odd)


def test_handoff_alerts_over_an_export(spark, sf0001):
    assert_matches(late_handoff_alerts(spark, sf0001), LATE_HANDOFF_ALERTS_SQL, sf0001)
    assert_matches(late_handoff_alerts(spark, sf0001), LATE_HANDOFF_ALERTS_SQL, sf0001)
