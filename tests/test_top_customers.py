"""The concentration report on a few exposures worked by hand."""

import pytest

from rwaflow.operators.report import top_customers
from rwaflow.plans import jobs


def test_ranks_shares_and_ties(spark):
    rows = [("B", 30.0, "OK"), ("A", 20.0, "OK"), ("A", 10.0, "OK"), ("A", None, "UNMAPPED"), ("C", 40.0, "OK"), ("D", None, "UNMAPPED")]
    batch = spark.createDataFrame(rows, "customer_id string, rwa_total double, rw_status string")
    names = spark.createDataFrame([("A", "Ann"), ("C", None)], "customer_id string, customer_name string")
    got = sorted(tuple(r) for r in top_customers(batch, names).collect())
    assert [r[:6] for r in got] == [(1, "C", None, 1, 0, 40.0), (2, "A", "Ann", 3, 1, 30.0), (3, "B", None, 1, 0, 30.0)]
    assert [r[6] for r in got] == pytest.approx([0.4, 0.3, 0.3]) and [r[7] for r in got] == pytest.approx([0.4, 0.7, 1.0])
    assert sorted(tuple(r) for r in top_customers(batch, names, 2).collect()) == got[:2]
    nothing = top_customers(batch.where("customer_id = 'A'").selectExpr("customer_id", "0D rwa_total", "rw_status"), names).first()
    assert (nothing["share"], nothing["cumulative_share"]) == (0.0, 0.0)


def test_job_lists_the_largest_customers(spark, small_dir):
    got = jobs.top_customers_by_rwa(spark, small_dir).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 21))
