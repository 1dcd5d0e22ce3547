"""Round trips through the file formats at the edges."""

import json
import os
import tempfile

from mercadata.plans.gold import Gold
from mercadata.plans.quality import WAREHOUSE_SCHEMAS, warehouse_rows
from mercadata.sources.lookups import load_lookup, read_rate_map, save_lookup
from mercadata.sources.tables import read_table, write_counted, write_table


def test_rate_map_file(spark):
    folder = tempfile.mkdtemp(prefix="rates-")
    # Made-up rates for the test.
    with open(os.path.join(folder, "route_risk.json"), "w") as fh:
        json.dump({"SP_RJ": 0.1, "": 0.05, "RJ_SP": 0.0}, fh)
    got = dict(read_rate_map(spark, os.path.join(folder, "route_risk.json")).collect())
    assert got == {"SP_RJ": 0.1, "": 0.05, "RJ_SP": 0.0}


def test_lookup_round_trip(spark):
    path = tempfile.mkdtemp(prefix="lookup-") + "/risk"
    lookup = spark.createDataFrame([("a", 0.5), ("", 0.0)], "key string, risk double")
    save_lookup(lookup, path)
    save_lookup(lookup, path)  # replaced, not appended
    assert sorted(map(tuple, load_lookup(spark, path).collect())) == [("", 0.0), ("a", 0.5)]


def test_partitioned_layer_round_trip(spark, sf0001):
    root = tempfile.mkdtemp(prefix="layer-")
    fv = Gold(spark, sf0001).fato_vendas
    assert write_counted(fv, root, "fato_vendas", partition_by=["order_status"]) == fv.count()
    back = read_table(spark, root, "fato_vendas")
    assert back.count() == fv.count()
    assert back.where("order_status = 'delivered'").count() == fv.where("order_status = 'delivered'").count()
    write_table(fv.limit(3), root, "fato_vendas")
    assert read_table(spark, root, "fato_vendas").count() == 3


def test_warehouse_projection(spark, sf0001):
    reviews = Gold(spark, sf0001).fato_reviews
    rows = warehouse_rows("fato_reviews", reviews)
    assert rows.columns == [c for c, _ in WAREHOUSE_SCHEMAS["fato_reviews"]]
    assert "has_comment" not in rows.columns and rows.count() == reviews.count()


def test_hash_bucket_predicates_cover_every_row(spark):
    from mercadata.sources.jdbc import hash_bucket_predicates

    # The predicates are evaluated by Spark SQL here, with its own crc32 standing in for the
    # database's hash function.
    df = spark.createDataFrame([(v,) for v in ["a", "b", None, "c", "d", None]], "k string")
    df.createOrReplaceTempView("bucket_rows")
    preds = hash_bucket_predicates("k", 3, "crc32({c})")
    counts = [spark.sql(f"SELECT count(*) FROM bucket_rows WHERE {p}").first()[0] for p in preds]
    assert sum(counts) == 6
