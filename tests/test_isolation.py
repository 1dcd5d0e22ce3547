"""Jobs run on two source folders in one session keep their outputs apart."""

from mercadata.plans.silver import silver_orders
from mercadata.sources.tables import read_source
from mercadata.streaming.orders import orders_stream_to_silver


def test_tables_of_two_sources_stay_apart(spark, sf0001, sf001):
    small = silver_orders(spark, sf0001)
    large = silver_orders(spark, sf001)
    assert small.count() == read_source(spark, sf0001, "shop_orders").count()
    assert large.count() == read_source(spark, sf001, "shop_orders").count()


def test_streams_of_two_sources_stay_apart(spark, sf0001, sf001):
    assert orders_stream_to_silver(spark, sf0001).count() == read_source(spark, sf0001, "shop_orders").count()
    assert orders_stream_to_silver(spark, sf001).count() == read_source(spark, sf001, "shop_orders").count()
    # Running again resumes from the checkpoint and adds nothing.
    assert orders_stream_to_silver(spark, sf0001).count() == read_source(spark, sf0001, "shop_orders").count()
