"""Predictions from a stream of orders equal those of one run over the whole table."""

from mercadata.plans.delay_model import predictions, trained_store
from mercadata.sources.tables import read_source
from mercadata.streaming.scoring import start_delay_scoring, stored_items


def test_orders_in_parts_and_a_restart_give_the_same_predictions(spark, odd, tmp_path):
    _, store = trained_store(spark, odd)
    gold, orders = stored_items(spark, odd), read_source(spark, odd, "shop_orders")
    arrived, table = str(tmp_path / "orders"), str(tmp_path / "predictions")
    late = "coalesce(order_purchase_timestamp, timestamp_ntz'2018-01-01') >= timestamp_ntz'2018-01-01'"
    for part in (late, f"not ({late})"):  # the later orders arrive first
        orders.where(part).repartition(2).write.mode("append").parquet(arrived)
        start_delay_scoring(gold, store, arrived, table, str(tmp_path / "checkpoint"), max_files_per_trigger=1).awaitTermination()
    got = {r[0]: (round(r[1], 8), r[2]) for r in spark.read.parquet(table).collect()}
    assert got == {r[0]: (round(r[1], 8), r[2]) for r in predictions(spark, odd).collect()} and got
