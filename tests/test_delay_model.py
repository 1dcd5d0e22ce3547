"""The delay model end to end: train, save, load, score and publish."""

import tempfile

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from mercadata.plans import delay_model as M
from mercadata.plans.gold import Gold


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return M.trained_store(spark, sf001)


def test_validation_quality(spark, trained):
    _, store = trained
    valid = spark.read.parquet(store.path("validation.parquet"))
    lo, hi = valid.agg(F.min("probabilidade_atraso"), F.max("probabilidade_atraso")).first()
    assert 0.0 <= lo <= hi <= 1.0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probabilidade_atraso", labelCol="is_delayed").evaluate(
        valid.withColumn("is_delayed", F.col("is_delayed").cast("double")))
    assert auc >= 0.60
    summary = spark.read.parquet(store.path("summary")).first()
    p = valid.agg(F.avg("is_delayed")).first()[0]
    assert summary["f1"] >= 2 * p / (1 + p)


def test_split_covers_training_rows(spark, sf001, trained):
    _, store = trained
    summary = spark.read.parquet(store.path("summary")).first()
    assert summary["n_train"] + summary["n_valid"] == M.delay_training_features(Gold(spark, sf001)).count()


def test_importance_sums_to_one(spark, trained):
    _, store = trained
    rows = spark.read.parquet(store.path("feature_importance")).collect()
    assert sorted(r["feature"] for r in rows) == sorted(M.FEATURES) and len(rows) == 10
    assert all(r["importance"] >= 0 for r in rows)
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-9


def test_predictions_one_row_per_in_flight_order(spark, sf001, trained):
    preds = M.predictions(spark, sf001)
    feats = M.in_flight_features(Gold(spark, sf001)).select("order_id").distinct()
    assert preds.count() == preds.select("order_id").distinct().count()
    assert sorted(r[0] for r in preds.select("order_id").collect()) == sorted(r[0] for r in feats.collect())
    threshold = M.ModelStore(trained[1].root).config(spark)["best_threshold"]
    wrong = preds.where((F.col("probabilidade_atraso") >= threshold) != (F.col("alerta_atraso") == 1)).count()
    assert wrong == 0


def test_order_takes_riskiest_item(spark):
    items = spark.createDataFrame([("o1", 0.2), ("o1", 0.6), ("o2", 0.5)], "order_id string, probabilidade_atraso double")
    got = {r["order_id"]: (r["probabilidade_atraso"], r["alerta_atraso"]) for r in M.alerts_from_scores(items, 0.5).collect()}
    assert got == {"o1": (0.6, 1), "o2": (0.5, 1)}


def test_critical_orders_ranked(spark, sf001, trained):
    out = M.critical_orders_query(spark, sf001).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(1, len(out) + 1))
    probs = [r["probabilidade_atraso"] for r in out]
    assert probs == sorted(probs, reverse=True)


def test_backtest_beats_base_rate(spark, sf001):
    rows = M.delay_model_backtest_query(spark, sf001).collect()
    alerts, true_alerts = sum(r["alerts"] for r in rows), sum(r["true_alerts"] for r in rows)
    orders, delayed = sum(r["orders"] for r in rows), sum(r["delayed"] for r in rows)
    assert alerts > 0 and true_alerts / alerts > delayed / orders


def test_nothing_in_flight_gives_empty_table(spark, sf0001):
    import tempfile

    from mercadata.schemas import SOURCE_SCHEMAS
    from mercadata.sources.tables import read_source, write_table

    folder = tempfile.mkdtemp(prefix="no-flight-")
    for name in SOURCE_SCHEMAS:
        df = read_source(spark, sf0001, name)
        if name == "shop_orders":  # every order closed: in-flight ones become canceled
            df = df.withColumn("order_status", F.when(F.col("order_status").isin(*M.IN_FLIGHT_STATUSES), "canceled")
                               .otherwise(F.col("order_status")))
        write_table(df, folder, name)
    preds = M.predictions(spark, folder)
    assert preds.count() == 0
    assert preds.columns == ["order_id", "probabilidade_atraso", "alerta_atraso"]


def test_class_weights_balance_classes(spark):
    rows = spark.createDataFrame([(1,), (0,), (0,), (0,)], "is_delayed int")
    got = sorted((r["is_delayed"], r["weight"]) for r in M.with_class_weights(rows).collect())
    assert got == [(0, 4 / 6), (0, 4 / 6), (0, 4 / 6), (1, 2.0)]
    only_on_time = spark.createDataFrame([(0,), (0,)], "is_delayed int")
    assert [r["weight"] for r in M.with_class_weights(only_on_time).collect()] == [0.5, 0.5]  # n / (2 * 2), no error


def test_same_data_and_seed_give_same_probabilities(spark, sf0001):
    import tempfile

    gold = Gold(spark, sf0001)
    runs = []
    for _ in range(2):
        store = M.ModelStore(tempfile.mkdtemp(prefix="model-"))
        M.train_delay_model(gold, store, num_trees=20)
        runs.append(sorted(map(tuple, spark.read.parquet(store.path("validation.parquet")).collect())))
    assert runs[0] == runs[1] and len(runs[0]) > 0


def test_saved_model_scores_like_the_fitted_one(spark):
    import tempfile

    from pyspark.ml import PipelineModel

    rows = [tuple(float((i * (j + 3)) % 7) for j in range(len(M.FEATURES))) + (i % 3 == 0,) for i in range(120)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in M.FEATURES) + ", late boolean")
    df = df.withColumn("label", F.col("late").cast("double")).withColumn("weight", F.lit(1.0))
    fitted = M.forest_pipeline(num_trees=5).fit(df)
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    fitted.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    # The fitted forest is evaluated on the driver, row by row, for these 120 test rows; Spark
    # cannot ship a freshly fitted forest to tasks once the session has used an Observation,
    # which is why the library always scores with the stored model.
    from pyspark.ml.linalg import Vectors

    forest = fitted.stages[-1]
    want = [float(forest.predictProbability(Vectors.dense(r[:len(M.FEATURES)]))[1]) for r in rows]
    keyed = df.withColumn("order_id", F.monotonically_increasing_id()).withColumn("order_item_id", F.lit(1))
    got = [r["probabilidade_atraso"] for r in M.delayed_probability(loaded, keyed).orderBy("order_id").collect()]
    assert got == want


def test_backtest_by_region_adds_up_to_backtest(spark, sf001):
    monthly = {(r["ano"], r["mes"]): (r["orders"], r["delayed"], r["alerts"], r["true_alerts"])
               for r in M.delay_model_backtest_query(spark, sf001).collect()}
    summed = {}
    for r in M.delay_model_backtest_by_region_query(spark, sf001).collect():
        acc = summed.setdefault((r["ano"], r["mes"]), [0, 0, 0, 0])
        for i, c in enumerate(["orders", "delayed", "alerts", "true_alerts"]):
            acc[i] += r[c]
    assert {k: tuple(v) for k, v in summed.items()} == monthly


def test_promotion_keeps_both_versions_and_uses_the_better(spark, sf001):
    versions = M.ModelVersions(tempfile.mkdtemp(prefix="versions-"))
    rows = {r["model"]: r for r in M.promote_better_model(Gold(spark, sf001), versions).collect()}
    better = (rows["new"]["f1"] or 0) > (rows["current"]["f1"] or 0)
    assert (rows["current"]["in_use"], rows["new"]["in_use"]) == ((0, 1) if better else (1, 0))
    assert versions.in_use(spark) == ("2018-05-01" if better else "2018-01-01")
    assert all(versions.store(v).is_complete(spark) for v in ("2018-01-01", "2018-05-01"))
    assert rows["new"]["train_items"] > rows["current"]["train_items"] and rows["new"]["orders"] == rows["current"]["orders"]


def test_predictions_use_the_promoted_model(spark, sf0001):
    gold, versions = Gold(spark, sf0001), M.ModelVersions(tempfile.mkdtemp(prefix="versions-"))
    latest, other = versions.store(versions.LATEST), versions.store("other")
    M.train_delay_model(gold, latest, num_trees=5)
    M.train_delay_model(gold, other, num_trees=3, max_depth=1)
    scores = lambda: sorted(map(tuple, M.score_orders(gold, versions.to_score_with(spark), M.in_flight_rows(gold)).collect()))
    before = scores()
    versions.use(spark, "other", versions.LATEST)
    assert versions.to_score_with(spark).root == other.root and scores() != before
    assert versions.train(gold).root == latest.root
    assert versions.to_score_with(spark).root == latest.root
