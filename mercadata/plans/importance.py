"""What each feature is worth to the delay model on orders that it has not seen.

The forest's own importances count how much its splits gain on the training data, which favours
features with many values. Here each feature in turn gets the values of other rows, and its
importance is how much worse the model then ranks late orders before others.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercadata.operators.ranking import running_totals
from mercadata.plans.delay_model import (FEATURES, LABEL, build_features, delayed_probability, scoring_clock,
                                         trained_store)
from mercadata.sources.lookups import load_lookup

KEY = ["order_id", "order_item_id"]
DIGITS = 4  # scores are counted to this precision, so that each ranking has a bounded number of steps
AS_IS = "as is"


def with_values_of_another_row(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``other``, the ``columns`` of a row drawn for each; every row is drawn once.

    The rows are numbered in two orders, by two hashes of their key, and rows with the same number meet.
    """
    numbered = lambda df, draw: running_totals(df, [F.xxhash64(F.lit(draw), *KEY), *map(F.col, KEY)], [], position="__place")
    others = numbered(rows.select(*KEY, F.struct(*columns).alias("other")), "other").select("__place", "other")
    return numbered(rows, "own").join(others, "__place").drop("__place")


def ranking_quality(scored: DataFrame, by: str, score: str) -> DataFrame:
    """``auc`` per value of ``by``: the chance that a late row has a higher score than another one; ties count half."""
    late = F.col(LABEL) == 1
    steps = scored.groupBy(by, F.round(score, DIGITS).alias("step")).agg(F.count_if(late).alias("late"), F.count_if(~late).alias("rest"))
    below = F.coalesce(F.sum("rest").over(Window.partitionBy(by).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wins = F.sum(F.col("late") * (F.col("below") + F.col("rest") / 2))
    return steps.withColumn("below", below).groupBy(by).agg(
        F.try_divide(wins, (F.sum("late") * F.sum("rest")).cast("double")).alias("auc"))


def permutation_importance(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``feature``, its ``importance`` (loss of ``auc`` without its values) and the ``auc`` that is left.

    ``rows`` has the features and the label of items that the model has not seen. All variants of a row are
    scored in one pass. Without late rows, or without others, both numbers are NULL.
    """
    drawn = with_values_of_another_row(rows.select(*KEY, *FEATURES, LABEL), FEATURES)
    variants = F.array(F.struct(F.lit(AS_IS).alias("feature"), *FEATURES), *[
        F.struct(F.lit(changed).alias("feature"), *[F.col(f"other.{f}" if f == changed else f).alias(f) for f in FEATURES])
        for changed in FEATURES])
    scored = delayed_probability(model, drawn.select(LABEL, F.explode(variants).alias("v")).select(LABEL, "v.*"))
    quality = ranking_quality(scored, "feature", "probabilidade_atraso")
    whole = quality.where(F.col("feature") == AS_IS).select(F.col("auc").alias("whole"))  # one row
    return quality.where(F.col("feature") != AS_IS).crossJoin(F.broadcast(whole)).select(
        "feature", (F.col("whole") - F.col("auc")).alias("importance"), "auc")


def permutation_importance_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importances of the model in use over the items that were held out of its training."""
    gold, store = trained_store(spark, source_dir)
    held_out = spark.read.parquet(store.path("rows.parquet")).where(~F.col("__train"))
    features = build_features(held_out, scoring_clock(gold.silver.orders), load_lookup(spark, store.path("route_risk")),
                              load_lookup(spark, store.path("category_risk")))
    return permutation_importance(PipelineModel.load(store.path("model")), features)
