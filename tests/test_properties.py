"""Properties of the operators and jobs, checked against brute force on rows built here."""

import random

from pyspark.sql import functions as F

from mercadata.operators.ranking import running_totals
from mercadata.plans import analytics as A
from mercadata.plans.delay_model import classification_metrics, tune_threshold
from mercadata.plans.gold import Gold
from mercadata.plans.silver import Silver


def test_running_totals_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, rng.randint(-5, 20)])) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, v int")
    out = running_totals(df, [F.desc("k")], ["v"], num_slices=7, position="pos").collect()
    expected, acc = {}, 0
    for pos, (k, v) in enumerate(sorted(rows, key=lambda r: -r[0]), start=1):
        acc += v or 0
        expected[k] = (acc, pos)
    assert {r["k"]: (r["v_cum"], r["pos"]) for r in out} == expected


def test_tune_threshold_brute_force(spark):
    rng = random.Random(3)
    rows = [(round(rng.random(), 2), int(rng.random() < 0.3)) for _ in range(400)]
    df = spark.createDataFrame(rows, "score double, is_delayed int")
    best = tune_threshold(df).first()
    n_pos = sum(label for _, label in rows)

    def f1(t):
        tp = sum(1 for s, label in rows if s >= t and label == 1)
        fp = sum(1 for s, label in rows if s >= t and label == 0)
        return 2 * tp / (tp + fp + n_pos)

    want = max(sorted({s for s, _ in rows}), key=lambda t: (f1(t), t))
    assert best["best_threshold"] == want
    assert abs(best["f1"] - f1(want)) < 1e-12
    m = classification_metrics(df, want).first()
    assert m["tp"] + m["fp"] == best["alerts"]
    assert abs(m["f1"] - best["f1"]) < 1e-12


def test_threshold_equal_counts_as_alert(spark):
    df = spark.createDataFrame([(0.5, 1), (0.4999, 0)], "score double, is_delayed int")
    m = classification_metrics(df, 0.5).first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (1, 0, 0, 1)


def test_left_joins_keep_rows(spark, odd):
    silver, gold = Silver(spark, odd), Gold(spark, odd)
    assert silver.customers.count() == silver.src.customers.count()
    assert silver.sellers.count() == silver.src.sellers.count()
    assert gold.fato_vendas.count() == silver.src.order_items.count()


def test_revenue_equal_in_silver_and_gold(spark, odd):
    gold = Gold(spark, odd)
    silver_rev = gold.silver.order_items.agg(F.sum("total_value")).first()[0]
    gold_rev = A.average_ticket(gold).first()["revenue"]
    assert silver_rev == gold_rev


def test_results_do_not_depend_on_partitioning(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(A.category_pareto_query(spark, odd).collect(), key=lambda r: r["position"])
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(A.category_pareto_query(spark, odd).collect(), key=lambda r: r["position"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    pick = lambda r: (r["product_category_name"], r["revenue"], r["position"])
    assert [pick(r) for r in one] == [pick(r) for r in many]


def test_dimension_keys_unique(spark, odd):
    gold = Gold(spark, odd)
    for table, key in [("dim_clientes", "customer_id"), ("dim_produtos", "product_id"), ("dim_vendedores", "seller_id")]:
        df = getattr(gold, table)
        assert df.count() == df.select(key).distinct().count()
