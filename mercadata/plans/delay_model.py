"""Late-delivery model: features, risk lookups, a class-weighted random forest, a tuned decision
threshold, validation metrics, scoring of in-flight orders, and a month-by-month backtest.

Training and scoring share one feature builder. Orders are split by a hash of ``order_id`` so an
order's items stay on one side; route and category risks are fitted on the training side only.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from mercadata.functions.geo import haversine_km
from mercadata.functions.timefn import handling_hours, hours_between, weekday
from mercadata.operators.lookups import DEFAULT_RISK, attach_rate
from mercadata.operators.ranking import running_totals
from mercadata.operators.skew import hot_keys, salted_join
from mercadata.plans.analytics import IN_FLIGHT_STATUSES, REVENUE, ratio
from mercadata.plans.common import layer_root
from mercadata.plans.gold import GOLD_CTES, Gold
from mercadata.sources.lookups import load_lookup, save_lookup
from mercadata.sources.tables import read_table, write_counted, write_table

# Model inputs, in the order the model expects them.
FEATURES = ["price", "freight_value", "product_weight_g", "volume_cm3", "distancia_km", "densidade_prod",
            "dia_semana_compra", "risk_route", "risk_category", "handling_time_h"]
LABEL = "is_delayed"
LOG = logging.getLogger("mercadata.delay_model")
SEED = 42
TRAIN_SHARE = 80  # percent of orders, by hash bucket
BACKTEST_CUTOFF = dt.date(2018, 5, 1)
PROMOTION_CURRENT = dt.date(2018, 1, 1)


# --- rows and features ---------------------------------------------------------------------

def joined_items(orders: DataFrame, gold: Gold) -> DataFrame:
    """Items of ``orders`` inner-joined to their product, customer and seller dimensions."""
    o = orders.select("order_id", "customer_id", "order_purchase_timestamp", "order_approved_at",
                      "order_delivered_carrier_date", "order_delivered_customer_date", LABEL)
    items = gold.silver.order_items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    prods = gold.dim_produtos.select("product_id", "product_category_name", "product_weight_g", "volume_cm3")
    custs = gold.dim_clientes.select("customer_id", "customer_state", F.col("geolocation_lat").alias("lat_cust"),
                                     F.col("geolocation_lng").alias("lng_cust"))
    sells = gold.dim_vendedores.select("seller_id", "seller_state", F.col("geolocation_lat").alias("lat_sell"),
                                       F.col("geolocation_lng").alias("lng_sell"))
    # A few products and sellers carry a large share of the items: their keys are salted.
    raw = gold.silver.order_items
    rows = o.join(items, "order_id")
    rows = salted_join(rows, prods, "product_id", hot=hot_keys(raw, "product_id"))
    rows = salted_join(rows.join(custs, "customer_id"), sells, "seller_id", hot=hot_keys(raw, "seller_id"))
    return rows.withColumn("route_key", F.concat(F.col("seller_state"), F.lit("_"), F.col("customer_state")))


def in_flight_rows(gold: Gold) -> DataFrame:
    orders = gold.silver.orders.where(F.col("order_status").isin(*IN_FLIGHT_STATUSES))
    return joined_items(orders, gold)


def delivered_rows(gold: Gold) -> DataFrame:
    orders = gold.silver.orders.where(F.col("order_delivered_customer_date").isNotNull())
    return joined_items(orders, gold)


def scoring_clock(orders: DataFrame) -> DataFrame:
    """One row: 'now' for orders not yet handed off, the latest purchase over all orders plus a day."""
    return orders.agg((F.max("order_purchase_timestamp") + F.expr("INTERVAL 1 DAY")).alias("__clock"))


def fit_rates(rows: DataFrame, key: str) -> DataFrame:
    """Historical delay rate per key: ``items`` and unsmoothed ``risk``; NULL keys are left out."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("items"), F.avg(F.col(LABEL).cast("double")).alias("risk"))


def as_lookup(rates: DataFrame, key: str) -> DataFrame:
    return rates.select(F.col(key).alias("key"), "risk")


def build_features(rows: DataFrame, clock: DataFrame, route_risk: DataFrame, category_risk: DataFrame,
                   default_risk: float = DEFAULT_RISK) -> DataFrame:
    """The ten model features per joined item, as doubles; any remaining NULL becomes 0."""
    r = attach_rate(rows, F.col("route_key"), route_risk, "risk_route", default_risk)
    r = attach_rate(r, F.col("product_category_name"), category_risk, "risk_category", default_risk)
    r = r.crossJoin(F.broadcast(clock))  # one row
    feats = r.select(
        "order_id", "order_item_id", *[c for c in [LABEL] if c in rows.columns],
        F.col("price").cast("double").alias("price"),
        F.col("freight_value").cast("double").alias("freight_value"),
        F.col("product_weight_g").cast("double").alias("product_weight_g"),
        F.col("volume_cm3").cast("double").alias("volume_cm3"),
        haversine_km("lat_cust", "lng_cust", "lat_sell", "lng_sell").alias("distancia_km"),
        F.try_divide(F.col("product_weight_g"), F.col("volume_cm3") + 1).alias("densidade_prod"),
        weekday("order_purchase_timestamp").cast("double").alias("dia_semana_compra"),
        F.col("risk_route").cast("double").alias("risk_route"),
        F.col("risk_category").cast("double").alias("risk_category"),
        handling_hours("order_approved_at", "order_delivered_carrier_date", "__clock").alias("handling_time_h"),
    )
    # NaN (for instance an average over no coordinates) counts as missing too.
    return feats.withColumns({c: F.when(F.isnan(c), None).otherwise(F.col(c)) for c in FEATURES}).fillna(0.0, subset=FEATURES)


def _ordered(df: DataFrame, label: bool) -> DataFrame:
    return df.select("order_id", "order_item_id", *FEATURES, *([LABEL] if label else []))


def in_flight_features(gold: Gold, delivered: DataFrame | None = None) -> DataFrame:
    """Features of every item of every in-flight order, with risks fitted on all delivered items.

    ``delivered`` may pass the joined delivered items when they are already stored.
    """
    delivered = delivered if delivered is not None else delivered_rows(gold)
    return _ordered(build_features(in_flight_rows(gold), scoring_clock(gold.silver.orders),
                                   as_lookup(fit_rates(delivered, "route_key"), "route_key"),
                                   as_lookup(fit_rates(delivered, "product_category_name"), "product_category_name")),
                    label=False)


def delay_training_features(gold: Gold, delivered: DataFrame | None = None) -> DataFrame:
    """Labelled features of every item of every delivered order."""
    delivered = delivered if delivered is not None else delivered_rows(gold)
    return _ordered(build_features(delivered, scoring_clock(gold.silver.orders),
                                   as_lookup(fit_rates(delivered, "route_key"), "route_key"),
                                   as_lookup(fit_rates(delivered, "product_category_name"), "product_category_name")),
                    label=True)


# --- thresholds and metrics ----------------------------------------------------------------

def tune_threshold(scored: DataFrame, score: str = "score", label: str = LABEL) -> DataFrame:
    """The distinct score that, used as 'alert when score >= t', maximises the positive-class F1.

    Scores are first reduced to one row per distinct value with its positive and negative counts;
    a descending running total over those rows gives true and false positives at every candidate.
    Ties in F1 go to the larger threshold.
    """
    per_score = scored.groupBy(F.col(score).alias("t")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    cum = running_totals(per_score, [F.desc("t")], ["pos", "neg"])
    positives = scored.agg(F.count_if(F.col(label) == 1).alias("__p"))
    tp, fp = F.col("pos_cum"), F.col("neg_cum")
    out = cum.crossJoin(F.broadcast(positives)).select(
        F.col("t").cast("double").alias("best_threshold"),
        ratio(tp, tp + fp).alias("precision"), ratio(tp, F.col("__p")).alias("recall"),
        ratio(2 * tp, tp + fp + F.col("__p")).alias("f1"), (tp + fp).cast("long").alias("alerts"))
    return out.orderBy(F.desc_nulls_last("f1"), F.desc("best_threshold")).limit(1)


def classification_metrics(scored: DataFrame, threshold, score: str = "score", label: str = LABEL) -> DataFrame:
    """Counts and accuracy, precision, recall and F1 of 'score >= threshold' against the label.

    ``threshold`` is a number or a column (for instance from a one-row join).
    """
    t = threshold if isinstance(threshold, F.Column) else F.lit(float(threshold))
    alert, pos = F.col(score) >= t, F.col(label) == 1
    agg = scored.agg(F.count_if(alert & pos).alias("tp"), F.count_if(alert & ~pos).alias("fp"),
                     F.count_if(~alert & pos).alias("fn"), F.count_if(~alert & ~pos).alias("tn"))
    tp, fp, fn, tn = (F.col(c) for c in ["tp", "fp", "fn", "tn"])
    return agg.select("tp", "fp", "fn", "tn", ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
                      ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"),
                      ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def handling_score(orders: DataFrame) -> DataFrame:
    """A model-free score for delivered orders that were approved and handed off: hours from
    approval to hand-off over 100, kept within [0, 1]. Useful to exercise threshold tuning and
    metrics with known arithmetic."""
    rows = orders.where(F.col("order_delivered_customer_date").isNotNull() & F.col("order_approved_at").isNotNull()
                        & F.col("order_delivered_carrier_date").isNotNull())
    s = hours_between("order_approved_at", "order_delivered_carrier_date") / 100
    return rows.select("order_id", F.when(s < 0, 0.0).when(s > 1, 1.0).otherwise(s).alias("score"), LABEL)


# --- training -------------------------------------------------------------------------------

def split_side(order_id: F.Column, train_share: int = TRAIN_SHARE, seed: int = SEED) -> F.Column:
    """True for the training side: a stable hash bucket of the order id below ``train_share``."""
    return F.pmod(F.xxhash64(F.lit(seed), order_id), F.lit(100)) < train_share


def with_class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Weight each row n / (2 * rows of its class), so both classes weigh the same in total."""
    counts = train.agg(F.count(F.lit(1)).alias("__n"), F.count_if(F.col(label) == 1).alias("__pos"))
    n, pos = F.col("__n").cast("double"), F.col("__pos").cast("double")
    # n / (2 * rows of the class); a class without rows has no rows to weigh, so no division by 0.
    w = F.when(F.col(label) == 1, F.try_divide(n, 2.0 * pos)).otherwise(F.try_divide(n, 2.0 * (n - pos)))
    return train.crossJoin(F.broadcast(counts)).withColumn("weight", F.coalesce(w, F.lit(1.0))).drop("__n", "__pos")


TRAIN_ROWS_PER_PART = 500_000
NUM_TREES, MAX_DEPTH, MIN_ROWS_PER_NODE = 200, 3, 20


def forest_pipeline(num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED,
                    min_rows_per_node: int = MIN_ROWS_PER_NODE) -> Pipeline:
    """Feature assembly and a class-weighted random forest; shallow trees, which generalise
    better than deep ones on the few late deliveries."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", numTrees=num_trees,
                                    maxDepth=max_depth, seed=seed, minInstancesPerNode=min_rows_per_node)
    return Pipeline(stages=[assembler, forest])


def delayed_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Adds ``probabilidade_atraso``, the forest's probability of the delayed class."""
    scored = model.transform(features)
    return scored.withColumn("probabilidade_atraso", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


class ModelStore:
    """Where one trained model and its artifacts live."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def is_complete(self, spark: SparkSession) -> bool:
        try:
            return spark.read.json(self.path("config")).count() == 1
        except AnalysisException:
            return False

    def config(self, spark: SparkSession) -> dict:
        row = spark.read.json(self.path("config")).first()
        return {"best_threshold": row["best_threshold"], "features": json.loads(row["features"])}


def train_delay_model(gold: Gold, store: ModelStore, orders: DataFrame | None = None,
                      num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED,
                      importance_table: str | None = None, train_share: int = TRAIN_SHARE) -> None:
    """Fit and save everything scoring needs: model, config, lookups, importance and validation.

    ``orders`` restricts the training population (default: all delivered orders). Saved under
    ``store``: ``model`` (Spark ML pipeline), ``config`` (ordered features and threshold),
    ``route_risk`` and ``category_risk`` lookups, ``feature_importance``, ``validation`` (the
    held-out items with their probabilities) and ``summary`` (one row of counts and metrics).
    ``importance_table``, when given, is replaced by the importances too (the gold table
    ``dim_ml_feature_importance``). Orders whose hash bucket is ``train_share`` or more are held out.
    """
    spark = gold.spark
    base_orders = orders if orders is not None else gold.silver.orders
    base_orders = base_orders.where(F.col("order_delivered_customer_date").isNotNull())
    rows = joined_items(base_orders, gold).withColumn("__train", split_side(F.col("order_id"), train_share, seed))
    rows_path = store.path("rows")
    write_table(rows, store.root, "rows")  # cut the lineage before the iterative fit
    rows = spark.read.parquet(rows_path + ".parquet")
    train_rows, valid_rows = rows.where("__train"), rows.where(~F.col("__train"))

    route = as_lookup(fit_rates(train_rows, "route_key"), "route_key")
    category = as_lookup(fit_rates(train_rows, "product_category_name"), "product_category_name")
    save_lookup(route, store.path("route_risk"))
    save_lookup(category, store.path("category_risk"))
    route, category = load_lookup(spark, store.path("route_risk")), load_lookup(spark, store.path("category_risk"))

    clock = scoring_clock(gold.silver.orders)
    train = with_class_weights(build_features(train_rows, clock, route, category)).withColumn(
        "label", F.col(LABEL).cast("double"))
    # The forest draws its samples by partition and row. Fixing both by the data alone makes the
    # model the same whatever the session's parallelism and the order of the input.
    n_train = train_rows.count()
    train = train.repartition(max(8, -(-n_train // TRAIN_ROWS_PER_PART)), "order_id").sortWithinPartitions(
        "order_id", "order_item_id", *FEATURES).persist()
    model = forest_pipeline(num_trees, max_depth, seed).fit(train)
    train.unpersist()
    model.write().overwrite().save(store.path("model"))
    # Score with the stored model: what later scoring runs will load, without the fit's summary.
    model = PipelineModel.load(store.path("model"))

    valid = delayed_probability(model, build_features(valid_rows, clock, route, category))
    write_table(valid.select("order_id", "order_item_id", "probabilidade_atraso", LABEL), store.root, "validation")
    valid = spark.read.parquet(store.path("validation.parquet"))

    best = tune_threshold(valid, "probabilidade_atraso").first()
    threshold = float(best["best_threshold"]) if best is not None else 0.5
    metrics = classification_metrics(valid, threshold, "probabilidade_atraso").first()
    importances = model.stages[-1].featureImportances.toArray().tolist()
    spark.createDataFrame([(f, float(v)) for f, v in zip(FEATURES, importances)],
                          "feature string, importance double").coalesce(1).write.mode("overwrite").parquet(
        store.path("feature_importance"))  # ten rows, kept in config order in one file
    if importance_table:
        publish_importance(spark, store, importance_table)
    summary = [(n_train, valid.count(), threshold, metrics["accuracy"], metrics["precision"], metrics["recall"], metrics["f1"])]
    spark.createDataFrame(summary, "n_train bigint, n_valid bigint, best_threshold double, accuracy double, "
                                   "precision double, recall double, f1 double").write.mode("overwrite").parquet(store.path("summary"))
    # Written last: its presence marks a complete set of artifacts.
    spark.createDataFrame([(threshold, json.dumps(FEATURES))], "best_threshold double, features string") \
        .coalesce(1).write.mode("overwrite").json(store.path("config"))


def score_orders(gold: Gold, store: ModelStore, rows: DataFrame, clock: DataFrame | None = None) -> DataFrame:
    """Order-level probability (the riskiest item) and alert for joined item ``rows``.

    ``clock`` is as ``scoring_clock`` gives it, which is also the default.
    """
    spark = gold.spark
    config = store.config(spark)
    model = PipelineModel.load(store.path("model"))
    clock = clock if clock is not None else scoring_clock(gold.silver.orders)
    feats = build_features(rows, clock, load_lookup(spark, store.path("route_risk")),
                           load_lookup(spark, store.path("category_risk")))
    per_item = delayed_probability(model, feats.select("order_id", "order_item_id", *config["features"]))
    return alerts_from_scores(per_item, config["best_threshold"])


def alerts_from_scores(per_item: DataFrame, threshold: float) -> DataFrame:
    """Reduce item scores to orders (maximum) and alert at ``threshold``, equal included."""
    per_order = per_item.groupBy("order_id").agg(F.max("probabilidade_atraso").alias("probabilidade_atraso"))
    return per_order.withColumn("alerta_atraso", (F.col("probabilidade_atraso") >= F.lit(threshold)).cast("int"))


def backtest_scores(gold: Gold, store: ModelStore, cutoff: dt.date = BACKTEST_CUTOFF) -> DataFrame:
    """Delivered orders bought from ``cutoff`` on, scored by a model trained on earlier ones:
    one row per order with its alert, label, purchase time and customer."""
    orders = gold.silver.orders
    purchase = F.col("order_purchase_timestamp")
    train_delay_model(gold, store, orders.where(purchase < F.lit(cutoff)))
    later = orders.where((purchase >= F.lit(cutoff)) & F.col("order_delivered_customer_date").isNotNull())
    scored = score_orders(gold, store, joined_items(later, gold))
    return scored.join(later.select("order_id", "customer_id", LABEL, "order_purchase_timestamp"), "order_id")


def _alert_quality(labelled: DataFrame, *groups) -> DataFrame:
    alert, late = F.col("alerta_atraso") == 1, F.col(LABEL) == 1
    agg = labelled.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(late).alias("delayed"), F.count_if(alert).alias("alerts"),
        F.count_if(alert & late).alias("true_alerts"))
    return agg.withColumns({"precision": ratio(F.col("true_alerts"), F.col("alerts")),
                            "recall": ratio(F.col("true_alerts"), F.col("delayed"))})


def backtest(gold: Gold, store: ModelStore, cutoff: dt.date = BACKTEST_CUTOFF) -> DataFrame:
    """Train on delivered orders bought before ``cutoff``; score later delivered orders by month."""
    p = F.col("order_purchase_timestamp")
    return _alert_quality(backtest_scores(gold, store, cutoff), F.year(p).alias("ano"), F.month(p).alias("mes"))


def backtest_by_region(gold: Gold, store: ModelStore, cutoff: dt.date = BACKTEST_CUTOFF) -> DataFrame:
    """The backtest per month and customer region (NULL for a missing customer), to see where
    the alerts help logistics most."""
    p = F.col("order_purchase_timestamp")
    regions = gold.dim_clientes.select("customer_id", "regiao")
    labelled = backtest_scores(gold, store, cutoff).join(regions, "customer_id", "left")
    return _alert_quality(labelled, F.year(p).alias("ano"), F.month(p).alias("mes"), "regiao")


class ModelVersions:
    """Versions of the delay model side by side under one folder, and a note of the one in use.

    Plain training replaces the version ``LATEST``; a promotion adds versions of its own.
    """

    LATEST = "delay"

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def store(self, version: str) -> ModelStore:
        return ModelStore(f"{self.root}/{version}")

    def in_use(self, spark: SparkSession) -> str | None:
        """The version to score with, or None before the first promotion."""
        try:
            return spark.read.json(f"{self.root}/in_use").first()["version"]
        except AnalysisException:
            return None

    def use(self, spark: SparkSession, version: str, replaced: str | None) -> None:
        """Score with ``version`` from now on; the replaced version stays and is named beside it."""
        spark.createDataFrame([(version, replaced)], "version string, replaced string").coalesce(1).write.mode(
            "overwrite").json(f"{self.root}/in_use")

    def to_score_with(self, spark: SparkSession) -> ModelStore:
        """The promoted version, or the plainly trained one if nothing was promoted since."""
        return self.store(self.in_use(spark) or self.LATEST)

    def train(self, gold: Gold, importance_table: str | None = None) -> ModelStore:
        """Replace ``LATEST`` by a model of all delivered orders and score with it from now on."""
        store, before = self.store(self.LATEST), self.in_use(gold.spark)
        train_delay_model(gold, store, importance_table=importance_table)
        if before not in (None, self.LATEST):
            self.use(gold.spark, self.LATEST, before)
        return store


def promote_better_model(gold: Gold, versions: ModelVersions, current: dt.date = PROMOTION_CURRENT,
                         new: dt.date = BACKTEST_CUTOFF) -> DataFrame:
    """Compare a model of what was known at ``current`` with one of what was known at ``new``.

    Both learn from the orders bought and delivered before their date, are saved as versions named
    by it, and score the delivered orders bought from ``new`` on. The new one is used from then on
    only if its F1-score is higher. One row per model, with its counts and ``in_use``.
    """
    spark = gold.spark
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    orders = gold.silver.orders
    later = orders.where((bought >= F.lit(new)) & delivered.isNotNull())
    # Joined and stored once, then scored by both models.
    write_table(joined_items(later, gold), versions.root, "later_items")
    rows = read_table(spark, versions.root, "later_items")
    labels = rows.groupBy("order_id").agg(F.max(LABEL).alias(LABEL))
    results = []
    for name, until in (("current", current), ("new", new)):
        store = versions.store(until.isoformat())
        train_delay_model(gold, store, orders.where((bought < F.lit(until)) & (delivered < F.lit(until))))
        trained = spark.read.parquet(store.path("summary")).first()
        found = _alert_quality(score_orders(gold, store, rows).join(labels, "order_id")).first()
        hits, either = found["true_alerts"], found["alerts"] + found["delayed"]
        results.append((name, trained["n_train"] + trained["n_valid"], found["orders"], found["delayed"], found["alerts"], hits,
                        2 * hits / either if either else None))
    old_f1, new_f1 = results[0][-1], results[1][-1]
    better = old_f1 is not None and new_f1 is not None and new_f1 > old_f1
    chosen, other = (new, current) if better else (current, new)
    versions.use(spark, chosen.isoformat(), other.isoformat() if better else None)
    return spark.createDataFrame(
        [(*r, int((r[0] == "new") == better)) for r in results],
        "model string, train_items long, orders long, delayed long, alerts long, true_alerts long, f1 double, in_use int")


def critical_orders(predictions: DataFrame, gold: Gold, k: int = 20) -> DataFrame:
    """The ``k`` alerted orders with the highest probability, with value and destination."""
    order = [F.desc("probabilidade_atraso"), F.asc("order_id")]
    top = predictions.where(F.col("alerta_atraso") == 1).orderBy(*order).limit(k)
    top = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    # Only the top k orders are looked up, so both joins are against k rows.
    fv = gold.fato_vendas.join(F.broadcast(top.select("order_id")), "order_id")
    value = fv.groupBy("order_id").agg(F.sum("total_value").cast(REVENUE).alias("order_value"),
                                       F.first("customer_id", ignorenulls=True).alias("customer_id"))
    places = gold.dim_clientes.select("customer_id", "city_final", "customer_state")
    out = top.join(value, "order_id", "left").join(places, "customer_id", "left")
    return out.select("position", "order_id", "probabilidade_atraso", "order_value", "city_final", "customer_state")


# --- query entry points ----------------------------------------------------------------------

def _store(spark: SparkSession, source_dir: str, kind: str) -> ModelStore:
    # The lake's model folder, which the daily refresh scores with as well.
    return ModelStore(f"{layer_root(spark, 'lake', source_dir)}/models/{kind}")


def publish_importance(spark: SparkSession, store: ModelStore, table_path: str) -> None:
    """Replace the importance table at ``table_path`` with the stored model's importances."""
    spark.read.parquet(store.path("feature_importance")).coalesce(1).write.mode("overwrite").parquet(table_path)


def _importance_path(spark: SparkSession, source_dir: str) -> str:
    return f"{layer_root(spark, 'lake', source_dir)}/gold/dim_ml_feature_importance.parquet"


def trained_store(spark: SparkSession, source_dir: str, train: bool = False) -> tuple[Gold, ModelStore]:
    """The delay model for the tables under ``source_dir``: the one in use, or a new one if there
    is none or ``train`` asks for it. Training also replaces the gold table
    ``dim_ml_feature_importance``."""
    gold, versions = Gold(spark, source_dir), ModelVersions(f"{layer_root(spark, 'lake', source_dir)}/models")
    store = versions.to_score_with(spark)
    if train or not store.is_complete(spark):
        store = versions.train(gold, _importance_path(spark, source_dir))
    return gold, store


def in_flight_features_query(spark, source_dir):
    # One plan: the joined delivered items feed both risk fits and, for training, the features;
    # Spark reuses their shuffles instead of rebuilding the joins.
    return in_flight_features(Gold(spark, source_dir))


def delay_training_features_query(spark, source_dir):
    return delay_training_features(Gold(spark, source_dir))


def _fit_and_save(spark: SparkSession, source_dir: str, key: str, name: str) -> DataFrame:
    root = layer_root(spark, "lookups", source_dir)
    write_table(fit_rates(delivered_rows(Gold(spark, source_dir)), key), root, f"{name}_rates")
    rates = read_table(spark, root, f"{name}_rates")
    save_lookup(as_lookup(rates, key), f"{root}/{name}")
    return rates


def fit_route_risk_query(spark, source_dir):
    """Delay rate per route over all delivered items, saved as a route lookup."""
    return _fit_and_save(spark, source_dir, "route_key", "route_risk")


def fit_category_risk_query(spark, source_dir):
    """Delay rate per product category over all delivered items, saved as a category lookup."""
    return _fit_and_save(spark, source_dir, "product_category_name", "category_risk")


def tune_threshold_query(spark, source_dir):
    return tune_threshold(handling_score(Gold(spark, source_dir).silver.orders))


def classification_metrics_query(spark, source_dir):
    return classification_metrics(handling_score(Gold(spark, source_dir).silver.orders), 0.5)


def train_delay_model_query(spark, source_dir):
    _, store = trained_store(spark, source_dir, train=True)
    return spark.read.parquet(store.path("validation.parquet"))


def feature_importance_query(spark, source_dir):
    """The trained forest's importances; replaces ``dim_ml_feature_importance``."""
    _, store = trained_store(spark, source_dir)
    publish_importance(spark, store, _importance_path(spark, source_dir))
    return spark.read.parquet(_importance_path(spark, source_dir))


def delay_model_training_query(spark, source_dir):
    _, store = trained_store(spark, source_dir, train=True)
    return spark.read.parquet(store.path("summary"))


def predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every in-flight order and replace the predictions table; returns the written table."""
    gold, store = trained_store(spark, source_dir)
    scored = score_orders(gold, store, in_flight_rows(gold))
    root = layer_root(spark, "gold", source_dir)
    n = write_counted(scored, root, "fato_previsoes_logistica")  # an empty input still replaces the table
    LOG.info("scored %d in-flight orders", n)
    return spark.read.parquet(f"{root}/fato_previsoes_logistica.parquet")


def critical_orders_query(spark, source_dir):
    """The report over the predictions table as last written; scores the orders only if there is none."""
    try:
        scored = read_table(spark, layer_root(spark, "gold", source_dir), "fato_previsoes_logistica")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        scored = predictions(spark, source_dir)
    return critical_orders(scored, Gold(spark, source_dir))


def delay_model_backtest_query(spark, source_dir):
    return backtest(Gold(spark, source_dir), _store(spark, source_dir, "backtest"))


def delay_model_backtest_by_region_query(spark, source_dir):
    return backtest_by_region(Gold(spark, source_dir), _store(spark, source_dir, "backtest"))


def delay_model_promotion_query(spark, source_dir):
    versions = ModelVersions(f"{layer_root(spark, 'lake', source_dir)}/models")
    return promote_better_model(Gold(spark, source_dir), versions)


# --- reference SQL (DuckDB, over the source tables as views) ----------------------------------

_JOINED = f"""{GOLD_CTES},
clock AS (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS clk FROM shop_orders),
joined AS (
  SELECT o.order_id, i.order_item_id, o.order_status, o.order_delivered_customer_date, o.order_purchase_timestamp,
         o.order_approved_at, o.order_delivered_carrier_date, o.is_delayed, i.price, i.freight_value,
         p.product_category_name, p.product_weight_g, p.volume_cm3, c.customer_state, c.geolocation_lat AS lat_c,
         c.geolocation_lng AS lng_c, v.seller_state, v.geolocation_lat AS lat_s, v.geolocation_lng AS lng_s,
         v.seller_state || '_' || c.customer_state AS route_key
  FROM s_orders o JOIN s_items i ON o.order_id = i.order_id JOIN dim_produtos p ON i.product_id = p.product_id
  JOIN dim_clientes c ON o.customer_id = c.customer_id JOIN dim_vendedores v ON i.seller_id = v.seller_id
),
delivered_rows AS (SELECT * FROM joined WHERE order_delivered_customer_date IS NOT NULL),
route_risk AS (SELECT route_key, count(*) AS items, avg(is_delayed) AS risk FROM delivered_rows WHERE route_key IS NOT NULL GROUP BY route_key),
category_risk AS (SELECT product_category_name, count(*) AS items, avg(is_delayed) AS risk FROM delivered_rows
                  WHERE product_category_name IS NOT NULL GROUP BY product_category_name)"""


def _features_sql(rows: str, label: bool) -> str:
    hav = ("2 * 6371.0 * atan2(sqrt(h), sqrt(1 - h))")
    h = ("pow(sin((radians(lat_s) - radians(lat_c)) / 2), 2) + cos(radians(lat_c)) * cos(radians(lat_s)) "
         "* pow(sin((radians(lng_s) - radians(lng_c)) / 2), 2)")
    hh = "date_diff('microsecond', order_approved_at, coalesce(order_delivered_carrier_date, clk)) / 3600000000.0"
    return f"""WITH {_JOINED}
SELECT order_id, order_item_id,
  coalesce(CAST(price AS DOUBLE), 0) AS price, coalesce(CAST(freight_value AS DOUBLE), 0) AS freight_value,
  coalesce(product_weight_g, 0) AS product_weight_g, coalesce(volume_cm3, 0) AS volume_cm3,
  coalesce({hav.replace('h', '(' + h + ')')}, 0) AS distancia_km,
  coalesce(CASE WHEN volume_cm3 + 1 = 0 THEN NULL ELSE product_weight_g / (volume_cm3 + 1) END, 0) AS densidade_prod,
  coalesce(CAST(isodow(order_purchase_timestamp) - 1 AS DOUBLE), 0) AS dia_semana_compra,
  coalesce(rr.risk, 0.07) AS risk_route, coalesce(cr.risk, 0.07) AS risk_category,
  CASE WHEN {hh} >= 0 THEN {hh} ELSE 24.0 END AS handling_time_h{', is_delayed' if label else ''}
FROM {rows} r, clock
LEFT JOIN route_risk rr ON r.route_key = rr.route_key
LEFT JOIN category_risk cr ON r.product_category_name = cr.product_category_name"""


IN_FLIGHT_FEATURES_SQL = _features_sql("(SELECT * FROM joined WHERE order_status IN ('shipped', 'processing', 'invoiced'))", False)
DELAY_TRAINING_FEATURES_SQL = _features_sql("delivered_rows", True)
FIT_ROUTE_RISK_SQL = f"WITH {_JOINED} SELECT * FROM route_risk"
FIT_CATEGORY_RISK_SQL = f"WITH {_JOINED} SELECT * FROM category_risk"

_HANDLING_SCORE = f"""WITH {GOLD_CTES},
scored AS (
  SELECT order_id, is_delayed, CASE WHEN s < 0 THEN 0.0 WHEN s > 1 THEN 1.0 ELSE s END AS score FROM (
    SELECT order_id, is_delayed, date_diff('microsecond', order_approved_at, order_delivered_carrier_date) / 3600000000.0 / 100 AS s
    FROM s_orders WHERE order_delivered_customer_date IS NOT NULL AND order_approved_at IS NOT NULL
      AND order_delivered_carrier_date IS NOT NULL)
)"""

TUNE_THRESHOLD_SQL = f"""{_HANDLING_SCORE},
cand AS (
  SELECT t, sum(pos) OVER (ORDER BY t DESC) AS tp, sum(neg) OVER (ORDER BY t DESC) AS fp FROM (
    SELECT score AS t, count(*) FILTER (WHERE is_delayed = 1) AS pos, count(*) FILTER (WHERE is_delayed <> 1) AS neg
    FROM scored GROUP BY score)
),
p AS (SELECT count(*) FILTER (WHERE is_delayed = 1) AS npos FROM scored)
SELECT t AS best_threshold, CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision, CAST(tp AS DOUBLE) / nullif(npos, 0) AS recall,
       2.0 * tp / nullif(tp + fp + npos, 0) AS f1, CAST(tp + fp AS BIGINT) AS alerts
FROM cand, p ORDER BY f1 DESC NULLS LAST, t DESC LIMIT 1"""

CLASSIFICATION_METRICS_SQL = f"""{_HANDLING_SCORE}
SELECT tp, fp, fn, tn, CAST(tp + tn AS DOUBLE) / nullif(tp + fp + fn + tn, 0) AS accuracy,
       CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision, CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS recall,
       2.0 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (SELECT count(*) FILTER (WHERE score >= 0.5 AND is_delayed = 1) AS tp, count(*) FILTER (WHERE score >= 0.5 AND is_delayed <> 1) AS fp,
             count(*) FILTER (WHERE score < 0.5 AND is_delayed = 1) AS fn, count(*) FILTER (WHERE score < 0.5 AND is_delayed <> 1) AS tn
      FROM scored)"""
