"""The command line: a full reload, then a report over the stored tables."""

import tempfile

from mercadata.__main__ import REPORTS, main
from mercadata.plans import analytics as A
from mercadata.plans.gold import Gold


def test_refresh_then_report(spark, sf0001):
    lake = tempfile.mkdtemp(prefix="cli-lake-")
    assert main(["refresh", "--source", sf0001, "--lake", lake, "--retries", "0"]) == 0
    out = tempfile.mkdtemp(prefix="cli-report-") + "/sla"
    assert main(["report", "sla_by_region", "--lake", lake, "--out", out]) == 0
    got = sorted(map(str, spark.read.parquet(out).collect()))
    assert got == sorted(map(str, A.sla_by_region(A.Marts(Gold(spark, sf0001))).collect()))
    assert main(["report", "critical_orders", "--lake", lake, "--out", out]) == 0
    assert spark.read.parquet(out).columns[:2] == ["position", "order_id"]


def test_every_report_plans(spark, sf0001):
    marts = A.Marts(Gold(spark, sf0001))
    for name, question in REPORTS.items():
        assert question(marts).columns, name
