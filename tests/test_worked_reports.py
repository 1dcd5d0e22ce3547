"""Reports over a few rows made up for the test, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

from mercadata.plans.customers import category_affinity, customer_retention
from mercadata.plans.operations import payment_reconciliation, route_delivery_promise, seller_scorecard


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_retention_counts_calendar_months(spark):
    day = lambda *a: dt.datetime(*a)
    orders = spark.createDataFrame(
        [("a1", day(2018, 1, 31)), ("a2", day(2018, 2, 1)), ("a2", day(2018, 2, 9)), ("b1", day(2018, 1, 2)), ("x", day(2018, 1, 3)),
         ("b1", None)], "customer_id string, order_purchase_timestamp timestamp_ntz")
    people = spark.createDataFrame([("a1", "A"), ("a2", "A"), ("b1", "B")], "customer_id string, customer_unique_id string")
    january = dt.date(2018, 1, 1)
    assert _rows(customer_retention(orders, people)) == [(january, 0, 2, 1.0), (january, 1, 1, 0.5)]


def test_affinity_weighs_each_set_by_its_persons(spark):
    baskets = spark.createDataFrame([(["", "toys"], 2), (["toys"], 1), (["", "books", "toys"], 1)], "categories array<string>, persons long")
    assert _rows(category_affinity(baskets)) == sorted(
        [("", "toys", 3, 1.0), ("", "books", 1, 4 / 3), ("books", "toys", 1, 1.0)], key=str)


def test_first_reason_of_unmatched_payments(spark):
    items = spark.createDataFrame(
        [("equal", Decimal(5)), ("equal", Decimal(5)), ("unpaid", Decimal(1)), ("unpriced", None), ("under", Decimal(3)), ("over", Decimal(3))],
        "order_id string, total_value decimal(11,2)")
    paid = spark.createDataFrame(
        [("equal", Decimal(4)), ("equal", Decimal(6)), ("unpriced", Decimal(2)), ("under", Decimal("2.99")), ("over", Decimal("3.01")),
         ("no row", Decimal(1))], "order_id string, payment_value decimal(10,2)")
    assert {r.order_id: r.reason for r in payment_reconciliation(items, paid).collect()} == {
        "unpaid": "no_payment", "unpriced": "no_price", "under": "underpaid", "over": "overpaid", "no row": "no_items"}


def test_promise_holds_for_nine_in_ten(spark):
    start = dt.datetime(2018, 1, 1)
    orders = spark.createDataFrame([(str(d), "c", d, start, start + dt.timedelta(days=2.5) if d < 3 else None) for d in range(1, 11)],
                                   "order_id string, customer_id string, delivery_days int, order_purchase_timestamp timestamp_ntz, "
                                   "order_estimated_delivery_date timestamp_ntz")
    items = spark.createDataFrame([(str(d), s) for d in range(1, 11) for s in ("s", "s", "stateless")], "order_id string, seller_id string")
    customers = spark.createDataFrame([("c", "RJ")], "customer_id string, customer_state string")
    sellers = spark.createDataFrame([("s", "SP"), ("stateless", None)], "seller_id string, seller_state string")
    assert _rows(route_delivery_promise(orders, items, customers, sellers)) == [("SP_RJ", 10, 9, 2.5)]


def test_scorecard_keeps_sellers_without_sales_and_items_without_order(spark):
    t = dt.datetime(2018, 1, 5)
    sellers = spark.createDataFrame([("s",), ("idle",)], "seller_id string")
    items = spark.createDataFrame([("o", "s", Decimal(2), t), ("o", "s", None, t + dt.timedelta(days=2)), ("lost", "s", Decimal(3), t)],
                                  "order_id string, seller_id string, total_value decimal(11,2), shipping_limit_date timestamp_ntz")
    orders = spark.createDataFrame([("o", t + dt.timedelta(days=1), 4, 1)], "order_id string, order_delivered_carrier_date timestamp_ntz, "
                                                                           "delivery_days int, is_delayed int")
    scores = spark.createDataFrame([("o", 2.0), ("lost", 5.0)], "order_id string, order_score double")
    assert _rows(seller_scorecard(sellers, items, orders, scores)) == [
        ("idle", 0, Decimal("0.00"), 0, None, None, None), ("s", 2, Decimal("5.00"), 1, 1.0, 0.5, 3.5)]
