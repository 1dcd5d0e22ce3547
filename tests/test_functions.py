"""Edge cases of the column functions and small operators, on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from mercadata.functions.geo import haversine_km
from mercadata.functions.regions import state_region
from mercadata.functions.text import (
    clean_comment, default_category, has_comment, location_label, normalize_text, pad_zip, title_case,
)
from mercadata.functions.timefn import date_key, floor_days, handling_hours, late_flag, weekday
from mercadata.operators.aggregates import impute_positive_median, modal_value
from mercadata.operators.lookups import attach_rate
from mercadata.plans.silver import build_payments


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def column(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_pad_zip(spark):
    df = one_col(spark, ["1234", "01234", "1234567", None, ""])
    assert column(df, pad_zip("v")) == ["01234", "01234", "1234567", None, "00000"]


@pytest.mark.parametrize("raw, expected", [
    ("São Paulo", "sao paulo"),
    ("sao paulo - sp", "sao paulo"),
    ("Rio de Janeiro/RJ", "rio de janeiro"),
    ("Mogi-Guaçu", "mogi guacu"),
    ("Santa Fé", "santa"),
    ("SP", "sp"),
    ("sao paulo sp ", "sao paulo sp"),
    ("casa_conforto_2", "casa_conforto_2"),
    ("BELO  HORIZONTE, MG", "belo horizonte"),
    ("Moda Praia SP", "moda praia"),
    ("presentes/datas", "presentes datas"),
    ("4º distrito", "4o distrito"),
    ("ﬁlho…", "filho..."),
    ("", ""),
    (None, None),
])
def test_normalize_text(spark, raw, expected):
    assert column(one_col(spark, [raw]), normalize_text("v")) == [expected]


def test_default_category(spark):
    df = one_col(spark, [None, "", "Eletrônicos"])
    assert column(df, default_category("v")) == ["outros", "", "eletronicos"]


def test_title_and_label(spark):
    df = spark.createDataFrame([("santa barbara d'oeste", "sp"), ("4o distrito", "mg "), (None, "SP"), ("x", None)],
                               "c string, s string")
    assert column(df, title_case("c"))[:2] == ["Santa Barbara D'Oeste", "4O Distrito"]
    assert column(df, location_label("c", "s")) == ["Santa Barbara D'Oeste, SP, Brazil", "4O Distrito, MG , Brazil",
                                                     None, None]


def test_clean_comment(spark):
    # Made-up comments for the test, including placeholder texts.
    df = one_col(spark, ["a\r\nb", "None", "nan", None, "", "NONE", " nan"])
    cleaned = df.select(clean_comment("v").alias("m")).select("m", has_comment("m"))
    assert [tuple(r) for r in cleaned.collect()] == [
        ("a  b", 1), (None, 0), (None, 0), (None, 0), ("", 1), ("NONE", 1), (" nan", 1)]


def test_state_region(spark):
    df = one_col(spark, ["SP", "DF", "AM", "BA", "RS", "sp", "XX", None, "SP "])
    assert column(df, state_region("v")) == ["Sudeste", "Centro-Oeste", "Norte", "Nordeste", "Sul",
                                             "Outros", "Outros", "Outros", "Outros"]


def test_delivery_measures(spark):
    bought, due = dt.datetime(2018, 1, 1, 10), dt.datetime(2018, 1, 10)
    rows = [(bought, due, dt.datetime(2018, 1, 10, 23)), (bought, due, dt.datetime(2018, 1, 11)),
            (bought, due, dt.datetime(2018, 1, 9, 23)), (bought, due, None)]
    df = spark.createDataFrame(rows, "p timestamp_ntz, e timestamp_ntz, d timestamp_ntz")
    out = df.select(floor_days("p", "d").alias("a"), floor_days("e", "d").alias("b")).select(
        "a", "b", late_flag("b")).collect()
    assert [tuple(r) for r in out] == [(9, 0, 0), (9, 1, 1), (8, -1, 0), (None, None, 0)]


def test_date_key_and_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2018, 1, 6),)], "d date")
    r = df.select(date_key("d"), F.quarter("d"), weekday("d"), F.date_format("d", "EEEE")).first()
    assert tuple(r) == (20180106, 1, 5, "Saturday")


def test_handling_hours(spark):
    appr, clock = dt.datetime(2018, 1, 10, 12), dt.datetime(2018, 1, 11, 10)
    rows = [(appr, dt.datetime(2018, 1, 10, 18, 30)), (appr, appr), (appr, dt.datetime(2018, 1, 10, 11)),
            (appr, None), (None, dt.datetime(2018, 1, 10, 18))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, c timestamp_ntz").withColumn("k", F.lit(clock).cast("timestamp_ntz"))
    assert column(df, handling_hours("a", "c", "k")) == [6.5, 0.0, 24.0, 22.0, 24.0]


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (None, 0.0, 1.0, 0.0)], "a double, b double, c double, d double")
    got = column(df, haversine_km("a", "b", "c", "d"))
    assert math.isclose(got[0], 111.194927, rel_tol=1e-8) and got[1] is None


def test_modal_value(spark):
    rows = [("z1", "b"), ("z1", "b"), ("z1", "a"), ("z2", "b"), ("z2", "a"), ("z3", None)]
    df = spark.createDataFrame(rows, "z string, c string")
    got = {r["z"]: r["m"] for r in df.groupBy("z").agg(modal_value("c").alias("m")).collect()}
    assert got == {"z1": "b", "z2": "a", "z3": None}


def test_impute_positive_median(spark):
    df = spark.createDataFrame([(v,) for v in [None, 0, -5, 1, 2, 5, 10]], "w int")
    assert column(impute_positive_median(df, ["w"]), "w") == [3.5, 3.5, -5.0, 1.0, 2.0, 5.0, 10.0]
    none_positive = spark.createDataFrame([(None,), (0,), (-1,)], "w int")
    assert column(impute_positive_median(none_positive, ["w"]), "w") == [None, None, -1.0]


def test_positive_payments(spark):
    df = spark.createDataFrame([(v,) for v in ["10.00", "0.00", "-1.00", None]], "payment_value string").select(
        F.col("payment_value").cast("decimal(10,2)").alias("payment_value"))
    assert [float(v) for v in column(build_payments(df), "payment_value")] == [10.0]


def test_attach_rate(spark):
    lookup = spark.createDataFrame([("SP_RJ", 0.0), ("", 0.5), ("SP_SP", 0.2)], "key string, risk double")
    df = spark.createDataFrame([(1, "SP_RJ"), (2, "XX_YY"), (3, None), (4, ""), (5, "SP_SP")], "i int, k string")
    got = dict(attach_rate(df, F.col("k"), lookup, "r").select("i", "r").collect())
    assert got == {1: 0.0, 2: 0.07, 3: 0.07, 4: 0.5, 5: 0.2}


def test_calendar_covers_every_purchase_year(spark):
    from mercadata.plans.gold import build_calendar_for

    orders = spark.createDataFrame([(dt.datetime(2015, 6, 1, 12),), (dt.datetime(2021, 2, 3),), (None,)],
                                   "order_purchase_timestamp timestamp_ntz")
    cal = build_calendar_for(orders)
    first, last, n = cal.agg(F.min("data"), F.max("data"), F.count("*")).first()
    assert (first, last) == (dt.date(2015, 1, 1), dt.date(2021, 12, 31)) and n == (last - first).days + 1
    no_orders = spark.createDataFrame([], "order_purchase_timestamp timestamp_ntz")
    first, last = build_calendar_for(no_orders).agg(F.min("data"), F.max("data")).first()
    assert (first, last) == (dt.date(2016, 1, 1), dt.date(2020, 12, 31))
