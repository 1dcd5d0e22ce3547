"""How far the orders that the delay model scores have moved from those that it learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadata.operators.ranking import running_totals
from mercadata.plans.analytics import ratio
from mercadata.plans.common import publish
from mercadata.plans.delay_model import (
    DELAY_TRAINING_FEATURES_SQL, FEATURES, IN_FLIGHT_FEATURES_SQL, delay_training_features, delivered_rows, in_flight_features,
)
from mercadata.plans.gold import Gold


def feature_drift(delivered: DataFrame, in_flight: DataFrame) -> DataFrame:
    """Means of each feature on both sides, and the largest gap between its two cumulative distributions.

    The gap (Kolmogorov-Smirnov distance) is 0 for equal distributions and 1 for ranges that do not
    overlap. Features must not be NULL, as ``build_features`` sees to; a side without rows has no mean and no gap.

    Items are first counted per feature and value. One running total over all features in turn then serves
    them all: before a feature's first value it stands at a whole number of tables.
    """
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).alias("value")) for i, c in enumerate(FEATURES)]))
    sides = [df.select(values.alias("v")).select("v.*", F.lit(a).alias("a"), F.lit(b).alias("b"))
             for df, a, b in ((delivered, 1, 0), (in_flight, 0, 1))]
    counts = sides[0].unionByName(sides[1]).groupBy("place", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    line = running_totals(counts, [F.asc("place"), F.asc("value")], ["a", "b"])
    totals = line.where("place = 0").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_all") for c in ("a", "b")])
    share = lambda c: ratio(F.col(f"{c}_cum") - F.col("place") * F.col(f"{c}_all"), F.col(f"{c}_all"))
    found = line.crossJoin(F.broadcast(totals)).groupBy("place").agg(
        F.sum(F.col("a") * F.col("value")).alias("a_sum"), F.sum(F.col("b") * F.col("value")).alias("b_sum"),
        F.max(F.abs(share("a") - share("b"))).alias("distance"))
    names = delivered.sparkSession.createDataFrame(list(enumerate(FEATURES)), "place int, feature string")
    return names.crossJoin(F.broadcast(totals)).join(found, "place", "left").select(
        "feature", F.col("a_all").alias("delivered_items"), F.col("b_all").alias("in_flight_items"),
        ratio(F.col("a_sum"), F.col("a_all")).alias("delivered_mean"), ratio(F.col("b_sum"), F.col("b_all")).alias("in_flight_mean"), "distance")


def feature_drift_query(spark: SparkSession, source_dir: str) -> DataFrame:
    gold = Gold(spark, source_dir)
    rows = publish(spark, delivered_rows(gold), "drift", "delivered_items", source_dir)
    return feature_drift(delay_training_features(gold, rows), in_flight_features(gold, rows))


# Reference SQL (DuckDB, over the source tables as views).
FEATURE_DRIFT_SQL = f"""
WITH delivered AS ({DELAY_TRAINING_FEATURES_SQL}),
in_flight AS ({IN_FLIGHT_FEATURES_SQL}),
v AS (
  SELECT feature, value, 1 AS a, 0 AS b FROM (UNPIVOT delivered ON {', '.join(FEATURES)} INTO NAME feature VALUE value)
  UNION ALL
  SELECT feature, value, 0 AS a, 1 AS b FROM (UNPIVOT in_flight ON {', '.join(FEATURES)} INTO NAME feature VALUE value)
),
c AS (
  SELECT feature, sum(sum(a)) OVER w AS a_cum, sum(sum(b)) OVER w AS b_cum FROM v GROUP BY feature, value
  WINDOW w AS (PARTITION BY feature ORDER BY value)
),
n AS (SELECT feature, sum(a) AS a, sum(b) AS b, avg(value) FILTER (WHERE a = 1) AS a_mean, avg(value) FILTER (WHERE b = 1) AS b_mean FROM v GROUP BY feature)
SELECT feature, CAST(any_value(a) AS BIGINT) AS delivered_items, CAST(any_value(b) AS BIGINT) AS in_flight_items, any_value(a_mean) AS delivered_mean,
       any_value(b_mean) AS in_flight_mean, max(abs(a_cum / nullif(a, 0) - b_cum / nullif(b, 0))) AS distance
FROM c JOIN n USING (feature) GROUP BY feature"""
