"""Permutation importance: what a model uses scores high, what it does not scores about 0."""

import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from mercadata.plans.delay_model import FEATURES, forest_pipeline
from mercadata.plans.importance import permutation_importance, permutation_importance_query, ranking_quality, with_values_of_another_row


def made_up(spark, n=4000):
    """Items that are late when the price is high; the other features are noise."""
    draw = random.Random(4)
    rows = [(str(i), 1, *(values := [draw.random() for _ in FEATURES]), int(values[0] + 0.2 * draw.random() > 0.8)) for i in range(n)]
    return spark.createDataFrame(rows, "order_id string, order_item_id int, " + ", ".join(f"{f} double" for f in FEATURES) + ", is_delayed int")


def test_useless_features_score_about_zero(spark, tmp_path):
    rows = made_up(spark)
    train = rows.withColumns({"label": F.col("is_delayed").cast("double"), "weight": F.lit(1.0)})
    forest_pipeline(num_trees=20).fit(train).write().save(str(tmp_path / "model"))
    got = {r.feature: r.importance for r in permutation_importance(PipelineModel.load(str(tmp_path / "model")), rows).collect()}
    assert set(got) == set(FEATURES) and got[FEATURES[0]] > 0.3
    assert all(abs(got[f]) < 0.03 for f in FEATURES[1:])


def test_values_are_exchanged_and_none_is_lost(spark):
    rows = made_up(spark, 500)
    got = with_values_of_another_row(rows, ["price"]).select("price", "other.price").collect()
    assert sorted(a for a, _ in got) == sorted(b for _, b in got) and len(got) == 500
    assert sum(a == b for a, b in got) < 10


def test_ranking_quality_equals_all_pairs(spark):
    draw = random.Random(5)
    rows = [("ab"[i % 2], draw.randrange(8) / 8, draw.randrange(2)) for i in range(200)]
    got = {r.g: r.auc for r in ranking_quality(spark.createDataFrame(rows, "g string, s double, is_delayed int"), "g", "s").collect()}
    for g in "ab":
        late, rest = ([s for x, s, y in rows if x == g and y == k] for k in (1, 0))
        assert abs(got[g] - sum((a > b) + (a == b) / 2 for a in late for b in rest) / len(late) / len(rest)) < 1e-9


def test_importance_of_the_delay_model(spark, sf0001):
    assert {r.feature for r in permutation_importance_query(spark, sf0001).collect()} == set(FEATURES)
