"""Delay scores as probabilities that match how often orders really arrive late.

The forest weighs both classes alike, so its scores rank orders well but say far too often that an
order will be late. Orders that the forest has not seen teach a rising step curve (isotonic
regression) from score to share of late orders. It is saved with the model.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadata.plans.common import layer_root
from mercadata.plans.delay_model import LABEL, ModelStore, joined_items, score_orders, split_side, train_delay_model
from mercadata.plans.gold import Gold

TRAINED, TAUGHT = 60, 80  # hash buckets below these train the forest, or else teach the curve
DIGITS = 4  # scores are pooled to this precision, so that the curve has a bounded number of points


def fit_calibration(scored: DataFrame, store: ModelStore) -> None:
    """Fit the curve on orders with ``score`` and their label, and save it with the model.

    Without any orders the scores stay as they are.
    """
    points = scored.groupBy(F.round("score", DIGITS).alias("score")).agg(
        F.avg(F.col(LABEL).cast("double")).alias("late"), F.count(F.lit(1)).cast("double").alias("orders"))
    if points.isEmpty():
        points = scored.sparkSession.createDataFrame([(0.0, 0.0, 1.0), (1.0, 1.0, 1.0)], "score double, late double, orders double")
    curve = IsotonicRegression(featuresCol="score", labelCol="late", weightCol="orders").fit(points)
    curve.write().overwrite().save(store.path("calibration"))


def calibrated(scored: DataFrame, store: ModelStore) -> DataFrame:
    """Add ``probability``: equal scores get equal ones, and a higher score never a lower one."""
    curve = IsotonicRegressionModel.load(store.path("calibration"))
    return curve.setFeaturesCol("score").setPredictionCol("probability").transform(scored)


def calibrate_delay_model(gold: Gold, store: ModelStore) -> DataFrame:
    """Train the delay model and its calibration, and show both on orders that neither has seen."""
    orders = gold.silver.orders.where(F.col("order_delivered_customer_date").isNotNull())
    known = split_side(F.col("order_id"), TAUGHT)
    train_delay_model(gold, store, orders.where(known), train_share=TRAINED)
    held_out = gold.spark.read.parquet(store.path("validation.parquet"))
    fit_calibration(held_out.groupBy("order_id").agg(F.max("probabilidade_atraso").alias("score"), F.max(LABEL).alias(LABEL)), store)
    test = orders.where(~known)
    scored = score_orders(gold, store, joined_items(test, gold)).select("order_id", F.col("probabilidade_atraso").alias("score"))
    labelled = scored.join(test.select("order_id", LABEL), "order_id")
    return calibrated(labelled, store).select("order_id", "score", "probability", LABEL)


def delay_probability_calibration_query(spark: SparkSession, source_dir: str) -> DataFrame:
    store = ModelStore(f"{layer_root(spark, 'lake', source_dir)}/models/calibrated")
    return calibrate_delay_model(Gold(spark, source_dir), store)
