"""Purchase and sales forecasts on made-up customers with known rates, and on the whole tables."""

import datetime as dt
import os
import random
from decimal import Decimal

from mercadata.plans.forecast import customer_purchase_forecast_query, fit_rates
from mercadata.plans.sales_forecast import best_half_life, sales_forecast, sales_forecast_query


def test_fit_finds_the_rates_that_made_the_orders():
    draw = random.Random(3)
    groups = {}
    for _ in range(20_000):
        days, rate = draw.choice([100.0, 300.0, 500.0]), draw.gammavariate(0.5, 1 / 200)
        x, passed = 0, draw.expovariate(rate)
        while passed < days:
            x, passed = x + 1, passed + draw.expovariate(rate)
        groups[x, days] = groups.get((x, days), 0) + 1
    shape, scale = fit_rates([(x, t, n) for (x, t), n in sorted(groups.items())])
    assert abs(shape - 0.5) < 0.05 and abs(scale - 200) < 25


def test_forecast_beats_the_mean_of_what_was_bought(spark):
    rows = customer_purchase_forecast_query(spark, os.environ["TEST_DATA_DIR"] + "/sf0.1").collect()
    mean = sum(r.actual_orders for r in rows) / len(rows)
    assert len(rows) > 10_000 and all(r.expected_orders >= 0 and r.past_orders > 0 for r in rows)
    assert sum((r.expected_orders - r.actual_orders) ** 2 for r in rows) < sum((mean - r.actual_orders) ** 2 for r in rows)


def test_old_weeks_count_for_little_after_a_jump_in_sales():
    draw = random.Random(5)
    assert best_half_life([100.0] * 60 + [500.0] * 40) < best_half_life([draw.uniform(50, 150) for _ in range(100)])


def test_later_sales_do_not_change_the_sales_forecast(spark):
    monday = dt.date(2018, 8, 6)
    past = [(c, monday - dt.timedelta(weeks=k), Decimal(100 + k)) for k in range(1, 30) for c in ("toys", None)]
    coming = [("toys", monday, Decimal(7)), ("toys", monday + dt.timedelta(weeks=7), Decimal(9)), ("new", monday, Decimal(5))]
    schema = "product_category_name string, week date, revenue decimal(21,2)"
    answers = [{(r[0], r[1]): r for r in sales_forecast(spark.createDataFrame(rows, schema)).collect()} for rows in (past, past + coming)]
    assert answers[0].keys() == answers[1].keys() and len(answers[0]) == 16
    assert all(answers[0][k].expected_revenue == answers[1][k].expected_revenue > 0 for k in answers[0])
    assert answers[1]["toys", monday].actual_revenue == 7 and answers[0]["toys", monday].actual_revenue == 0


def test_sales_forecast_beats_mean_weekly_revenue(spark):
    rows = sales_forecast_query(spark, os.environ["TEST_DATA_DIR"] + "/sf0.1").collect()
    weeks = {r.week_start for r in rows}
    sums = {w: [sum(float(getattr(r, c)) for r in rows if r.week_start == w) for c in ("expected_revenue", "actual_revenue")] for w in weeks}
    weekly = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.1/order_items.parquet").join(
        spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.1/shop_orders.parquet"), "order_id").where(
        "order_purchase_timestamp < timestamp_ntz'2018-08-06'").selectExpr(
        "cast(sum(price + freight_value) as double) / (datediff(date'2018-08-06', min(order_purchase_timestamp)) / 7)").first()[0]
    assert len(weeks) == 8 and sum(abs(e - a) for e, a in sums.values()) < sum(abs(weekly - a) for _, a in sums.values())
