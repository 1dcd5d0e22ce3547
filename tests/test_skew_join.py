"""Salted joins equal plain joins, hot keys included."""

import random

from mercadata.operators.skew import hot_keys, salted_join


def _rows(df):
    return sorted(map(lambda r: tuple("" if v is None else v for v in r), df.collect()))


def test_salted_join_equals_plain_join(spark):
    rng = random.Random(1)
    big = spark.createDataFrame(
        [(rng.choice(["hot"] * 6 + ["a", "b", "c", None]), i, rng.randint(0, 3)) for i in range(600)],
        "k string, i int, v int")
    other = spark.createDataFrame([("hot", 1.0), ("a", 2.0), ("a", 3.0), ("z", 4.0), (None, 5.0)], "k string, w double")
    assert [r[0] for r in hot_keys(big, "k", 100).collect()] == ["hot"]
    for how in ["inner", "left"]:
        assert _rows(salted_join(big, other, "k", how, per_task=100)) == _rows(big.join(other, "k", how))


def test_no_hot_key_is_a_plain_join(spark):
    big = spark.createDataFrame([("a", 1), ("b", 2)], "k string, i int")
    other = spark.createDataFrame([("a", 10)], "k string, w int")
    assert _rows(salted_join(big, other, "k", "left")) == [("a", 1, 10), ("b", 2, "")]
