"""Data-quality operators against brute force on random rows with NULLs, repeats and near-misses."""

import collections
import random

from mercadata.operators.quality import key_violations, null_counts, orphans, width_violations


def _random_rows(seed, n=300):
    rng = random.Random(seed)
    keys = ["a", "b", "B", "b ", None, "c"]
    return [(rng.choice(keys), rng.choice([1, 2, None]), rng.choice(["x", "yy", "zzz", None])) for _ in range(n)]


def test_key_violations_brute_force(spark):
    rows = _random_rows(1)
    df = spark.createDataFrame(rows, "k1 string, k2 int, v string")
    got = {(r["key_value"], r["rows"], r["reason"]) for r in key_violations("t", df, ["k1", "k2"]).collect()}
    counts = collections.Counter((k1, k2) for k1, k2, _ in rows)
    want = set()
    for (k1, k2), n in counts.items():
        text = f"{'' if k1 is None else k1}|{'' if k2 is None else k2}"
        if k1 is None or k2 is None:
            want.add((text, n, "null"))
        elif n > 1:
            want.add((text, n, "duplicate"))
    assert got == want


def test_orphans_brute_force(spark):
    rows = _random_rows(2)
    child = spark.createDataFrame(rows, "k string, n int, v string")
    parent = spark.createDataFrame([("a",), ("a",), ("B",), (None,)], "k string")
    got = {(r["child_key"], r["rows"]) for r in orphans("child.k", child, "k", parent, "k").collect()}
    counts = collections.Counter(k for k, _, _ in rows if k is not None and k not in {"a", "B"})
    assert got == set(counts.items())


def test_null_counts_and_widths(spark):
    rows = _random_rows(3)
    df = spark.createDataFrame(rows, "k string, n int, v string")
    got = {r["column_name"]: r["null_rows"] for r in null_counts("t", df, ["k", "n", "v"]).collect()}
    assert got == {"k": sum(r[0] is None for r in rows), "n": sum(r[1] is None for r in rows),
                   "v": sum(r[2] is None for r in rows)}
    wide = {(r["column_name"], r["reason"]): r["rows"] for r in width_violations("t", df, {"v": 2}, []).collect()}
    assert wide == {("v", "too_long"): sum(1 for r in rows if r[2] is not None and len(r[2]) > 2)}
