"""Weekly revenue to expect from every product category.

Sales grow, so old weeks should count less than recent ones. How fast their weight falls is chosen by
the data: the half-life that would have forecast the latest known weeks best is used for the coming ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadata.plans.analytics import REVENUE, Marts
from mercadata.plans.common import publish
from mercadata.plans.gold import Gold

FORECAST_FROM, WEEKS = dt.date(2018, 8, 6), 8
HALF_LIVES = (2, 4, 8, 16, 32, 64)  # weeks
TRIALS = 4  # earlier stretches of ``WEEKS`` weeks that each half-life is tried on


def weekly_revenue(items: DataFrame) -> DataFrame:
    """Revenue per category and week, a week being named by its Monday."""
    return items.where(F.col("horario_venda").isNotNull()).groupBy(
        "product_category_name", F.to_date(F.date_trunc("week", "horario_venda")).alias("week")).agg(
        F.coalesce(F.sum("total_value"), F.lit(0)).cast(REVENUE).alias("revenue"))


def weighted_level(revenue: list[float], half_life: int) -> float:
    """Mean of weekly revenues, oldest first, each weighing half as much as the one ``half_life`` weeks later."""
    weights = [0.5 ** (age / half_life) for age in range(len(revenue))][::-1]
    return sum(w * r for w, r in zip(weights, revenue, strict=True)) / sum(weights)


def best_half_life(revenue: list[float], weeks: int = WEEKS) -> int:
    """The half-life with the smallest error over the latest stretches; the longest if too little is known."""
    cuts = [c for c in (len(revenue) - k * weeks for k in range(1, TRIALS + 1)) if c >= weeks]
    if not cuts:
        return HALF_LIVES[-1]
    error = lambda h: sum(abs(weighted_level(revenue[:c], h) - r) for c in cuts for r in revenue[c:c + weeks])
    return min(HALF_LIVES, key=error)


def sales_forecast(weekly: DataFrame, start: dt.date = FORECAST_FROM, weeks: int = WEEKS) -> DataFrame:
    """Expected and actual revenue of each category in ``weeks`` weeks from the Monday ``start`` on.

    ``weekly`` comes from ``weekly_revenue`` and should be a stored table. Only weeks before ``start`` teach the
    forecast, and only categories sold in them get one.
    """
    first = F.lit(start)
    # One number per week of business returns to the driver.
    known = {r["week"]: float(r["revenue"]) for r in
             weekly.where(F.col("week") < first).groupBy("week").agg(F.sum("revenue").alias("revenue")).collect()}
    n = (start - min(known)).days // 7 if known else 1
    half_life = best_half_life([known.get(start - dt.timedelta(weeks=k), 0.0) for k in range(n, 0, -1)])
    age = F.date_diff(first, F.col("week")) / 7 - 1
    weight = F.pow(F.lit(0.5), age / half_life) / sum(0.5 ** (k / half_life) for k in range(n))
    past = F.when(F.col("week") < first, F.col("revenue").cast("double") * weight)
    coming = []
    for k in range(weeks):
        monday = F.lit(start + dt.timedelta(weeks=k))
        actual = F.coalesce(F.sum(F.when(F.col("week") == monday, F.col("revenue"))), F.lit(0)).cast(REVENUE)
        coming.append(F.struct(monday.alias("week_start"), actual.alias("actual_revenue")))
    per_category = weekly.groupBy("product_category_name").agg(F.sum(past).alias("expected"), F.array(*coming).alias("coming"))
    return per_category.where("expected is not null").withColumn("c", F.explode("coming")).select(
        "product_category_name", "c.week_start", F.greatest("expected", F.lit(0.0)).alias("expected_revenue"), "c.actual_revenue")


def sales_forecast_query(spark: SparkSession, source_dir: str) -> DataFrame:
    items = Marts(Gold(spark, source_dir)).items_with_category
    return sales_forecast(publish(spark, weekly_revenue(items), "forecast", "weekly_revenue", source_dir))
