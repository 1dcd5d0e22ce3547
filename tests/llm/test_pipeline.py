"""Every stage of the corpus pipeline keeps rows and columns as they are, whatever the table holds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from mercadata.llm.exchange import stored
from mercadata.llm.mixture import rake
from mercadata.sources.tables import read_table


@pytest.fixture(scope="module")
def docs(spark, odd):
    """Documents with columns named like those that stages add, and rows made up for the test."""
    rows = read_table(spark, odd, "documents").where("doc_id < 150").withColumns(
        {"score": F.lit("mine"), "weight": F.lit(7), "probability": F.lit(None).cast("string"), "tokens": F.array(F.lit(1)), "kept": F.lit(0)})
    some = rows.where("text is not null").orderBy("doc_id").limit(3)
    extra = [some, some.withColumn("doc_id", F.lit(None).cast("long")), some.withColumn("text", F.lit("")),
             some.withColumn("text", F.lit(None).cast("string")), some.withColumn("text", F.repeat(F.lit("long text of words "), F.lit(20_000)))]
    for e in extra:
        rows = rows.unionByName(e)
    return stored(rows, "pipeline-docs")


@pytest.mark.parametrize("name, stage", STAGES, ids=[n for n, _ in STAGES])
def test_stage_returns_rows_as_they_were(spark, odd, docs, name, stage):
    last = name == STAGES[-1][0]
    out = stored(stage(spark, docs, odd), "pipeline-stage")
    assert out.columns == docs.columns + ["shard"] * last
    assert out.drop("shard").exceptAll(docs).isEmpty()
    assert 0 < out.count() <= docs.count() and (not last or out.where("shard is null").isEmpty())
    assert stage(spark, docs.limit(0), odd).collect() == []


def test_raking_meets_several_targets_at_once(spark):
    draw = np.random.default_rng(5)
    tokens = draw.integers(1, 1000, (3, 4, 2))
    cells = spark.createDataFrame([(str(i), str(j), str(k), int(tokens[i, j, k])) for i, j, k in np.ndindex(tokens.shape)],
                                  "a string, b string, c string, tokens long")
    wanted = [draw.dirichlet(np.ones(n)) for n in tokens.shape]
    targets = {name: spark.createDataFrame([(str(i), float(x)) for i, x in enumerate(w)], f"{name} string, share double")
               for name, w in zip("abc", wanted, strict=True)}
    got = np.zeros(tokens.shape)
    for r in rake(cells, targets).collect():
        got[int(r.a), int(r.b), int(r.c)] = r.tokens * r.scale
    plain = tokens.astype(float)
    for _ in range(200):
        for axis, w in enumerate(wanted):
            others = tuple(k for k in range(3) if k != axis)
            shape = [-1 if k == axis else 1 for k in range(3)]
            plain *= (w / plain.sum(others)).reshape(shape)
    assert np.abs(got / got.sum() - plain).max() < 0.002
