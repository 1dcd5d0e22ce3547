"""What was known at a point in time, calibrated probabilities, and clusters of late deliveries."""

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from mercadata.operators.asof import history_before
from mercadata.plans.bronze import stamp
from mercadata.plans.calibration import calibrated, delay_probability_calibration_query, fit_calibration
from mercadata.plans.delay_history import DELAY_RISK_AT_PURCHASE_SQL, delay_risk_at_purchase, delay_risk_at_purchase_query
from mercadata.plans.delay_model import ModelStore
from mercadata.plans.hotspots import DELAY_HOTSPOT_MAP_SQL, delay_hotspot_map, delay_hotspot_map_query
from tests.oracle import assert_matches

START = dt.datetime(2018, 1, 1)


def test_history_before_equals_a_plain_loop(spark):
    draw = random.Random(1)
    at = lambda: draw.choice([None, START + dt.timedelta(hours=6 * draw.randrange(200))])
    asked = [(i, draw.choice(["a", "b", None]), at()) for i in range(200)]
    events = [(draw.choice(["a", "a", "b", "c", None]), at(), draw.choice([0, 1, None])) for _ in range(300)]
    got = history_before(spark.createDataFrame(asked, "id int, k string, t timestamp_ntz"),
                         spark.createDataFrame(events, "k string, d timestamp_ntz, v int"), "k", "t", "d", "v", "month")
    rows = {r.id: (r.before_n, r.before_sum) for r in got.collect()}
    for i, key, t in asked:
        past = [v for k, d, v in events if None not in (key, t, d) and k == key and d < t]
        assert rows[i] == (len(past), sum(v or 0 for v in past))


@pytest.mark.parametrize("query, sql", [(delay_risk_at_purchase_query, DELAY_RISK_AT_PURCHASE_SQL),
                                        (delay_hotspot_map_query, DELAY_HOTSPOT_MAP_SQL)], ids=["risk", "map"])
def test_reports_match_their_sql(spark, sf001, odd, query, sql):
    for folder in (odd, sf001):
        assert_matches(query(spark, folder), sql, folder)


def test_an_order_never_sees_its_own_outcome(spark):
    day = lambda n: START + dt.timedelta(days=n)
    # Made up for the test: 'odd' is recorded as delivered before it was bought.
    rows = [("old", 1, "r", "c", day(0), day(3), 1), ("odd", 1, "r", "c", day(9), day(5), 1), ("odd", 2, "r", "d", day(9), day(5), 1),
            ("new", 1, "r", "c", day(5), day(12), 0)]
    table = spark.createDataFrame(rows, "order_id string, order_item_id int, route_key string, product_category_name string, "
                                        "order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, is_delayed int")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in delay_risk_at_purchase(table).collect()}
    assert got == {("old", 1): (0, 0.07, 0, 0.07), ("odd", 1): (1, 1.0, 1, 1.0), ("odd", 2): (1, 1.0, 0, 0.07), ("new", 1): (1, 1.0, 1, 1.0)}


def test_a_planted_cluster_stands_out(spark):
    orders = [(float(lat), float(lng), int((lat, lng) in {(-20, -45), (-19, -45)} or i == 0))
              for lat in range(-30, -10) for lng in range(-55, -35) for i in range(10)]
    cells = delay_hotspot_map(spark.createDataFrame(
        [*orders, (None, 1.0, 1), (95.0, 1.0, 1)], "geolocation_lat double, geolocation_lng double, is_delayed int")).collect()
    assert len(cells) == 400 and sum(c.orders for c in cells) == 4000
    assert {(c.cell_lat, c.cell_lng) for c in cells if c.z > 2} == {
        (lat, lng) for lat in (-21, -20, -19, -18) for lng in (-46, -45, -44)}


def test_calibration_follows_the_share_of_late_orders(spark, tmp_path):
    draw = random.Random(2)
    rows = [(str(i), s := draw.random(), int(draw.random() < s * s / 2)) for i in range(20_000)]
    table = spark.createDataFrame(rows, "order_id string, score double, is_delayed int")
    store = ModelStore(str(tmp_path))
    fit_calibration(table, store)
    got = calibrated(table, store).orderBy("score").collect()
    assert all(a.probability <= b.probability for a, b in zip(got, got[1:]))
    assert max(abs(r.probability - r.score**2 / 2) for r in got if 0.05 < r.score < 0.95) < 0.1
    fit_calibration(table.limit(0), store)
    assert all(abs(r.probability - r.score) < 1e-9 for r in calibrated(table, store).collect())


def test_calibrated_delay_model(spark, sf001):
    rows = delay_probability_calibration_query(spark, sf001).orderBy("score").collect()
    assert len(rows) > 300 and all(0 <= r.probability <= 1 for r in rows)
    assert all(a.probability <= b.probability for a, b in zip(rows, rows[1:]))
    late = sum(r.is_delayed for r in rows) / len(rows)
    assert abs(sum(r.probability for r in rows) / len(rows) - late) < 3 / len(rows) ** 0.5


def test_load_time_ignores_the_time_zone_of_the_machine(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        row = stamp(spark.range(1), dt.datetime(2020, 1, 1)).select(F.col("ingestion_date").cast("string")).first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert row[0] == "2020-01-01 00:00:00"
