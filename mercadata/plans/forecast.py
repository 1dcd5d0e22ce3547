"""How many orders each customer is likely to place next.

Customers differ in how often they buy. Their rates are taken to follow a gamma distribution, and each
person's orders after the first a Poisson process with their own rate. The two numbers of the gamma
distribution are fitted by maximum likelihood. A person's forecast then lies between what they
did and what everyone does, nearer to the first the longer they have been known.
"""

from __future__ import annotations

import datetime as dt
from math import exp, lgamma, log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadata.operators.aggregates import dedupe_by_key
from mercadata.plans.customers import people_of
from mercadata.sources.tables import read_source

FORECAST_FROM, FORECAST_TO = dt.date(2018, 4, 1), dt.date(2018, 10, 1)
WEEK = 7.0


def fit_rates(groups: list[tuple[int, float, int]]) -> tuple[float, float]:
    """Shape and scale (in days) of the customers' rates.

    ``groups`` has, for customers with equal repeats and days known, both numbers and how many they are.
    """
    def loss(shape: float, scale: float) -> float:
        return -sum(n * (lgamma(shape + x) - lgamma(shape) + shape * log(scale / (scale + t)) + x * log(1 / (scale + t)))
                    for x, t, n in groups)

    # A search on a shrinking cross in logarithms: slow to end but sure, and the same on every run.
    shape, scale, step = 0.0, log(365.0), 2.0
    at = loss(1.0, 365.0)
    while step > 1e-3:
        near = [(shape + a * step, scale + b * step) for a, b in ((1, 0), (-1, 0), (0, 1), (0, -1), (1, 1), (-1, -1))]
        low, best = min((loss(exp(a), exp(b)), (a, b)) for a, b in near if abs(a) < 15 and abs(b) < 15)
        if low < at:
            at, (shape, scale) = low, best
        else:
            step /= 2
    return exp(shape), exp(scale)


def customer_purchase_forecast(orders: DataFrame, people: DataFrame, start: dt.date = FORECAST_FROM,
                               end: dt.date = FORECAST_TO) -> DataFrame:
    """Expected and actual orders from ``start`` until before ``end``, for everyone who bought before ``start``.

    Only orders before ``start`` teach the forecast. ``people`` names the person behind each customer id.
    """
    time = F.col("order_purchase_timestamp")
    first_day, last_day = (F.lit(d.isoformat()).cast("timestamp_ntz") for d in (start, end))
    per_person = orders.where(time < last_day).join(people, "customer_id").groupBy("customer_unique_id").agg(
        F.count_if(time < first_day).alias("past_orders"), F.min(time).alias("since"), F.count_if(time >= first_day).alias("actual_orders"))
    known = per_person.where("past_orders > 0").withColumn(
        "days", F.timestamp_diff("SECOND", F.col("since"), first_day) / 86400.0)
    # One row per number of repeats and week of first purchase: far fewer than customers.
    groups = known.groupBy((F.col("past_orders") - 1).alias("x"), F.floor(F.col("days") / WEEK).alias("week")).agg(
        F.count(F.lit(1)).alias("n")).orderBy("x", "week").collect()
    shape, scale = fit_rates([(g["x"], (g["week"] + 0.5) * WEEK, g["n"]) for g in groups]) if groups else (1.0, 1.0)
    expected = (shape + F.col("past_orders") - 1) / (scale + F.col("days")) * float((end - start).days)
    return known.select("customer_unique_id", "past_orders", expected.alias("expected_orders"), "actual_orders")


def customer_purchase_forecast_query(spark: SparkSession, source_dir: str) -> DataFrame:
    people = people_of(dedupe_by_key(read_source(spark, source_dir, "customers"), ["customer_id"]))
    return customer_purchase_forecast(read_source(spark, source_dir, "shop_orders"), people)
