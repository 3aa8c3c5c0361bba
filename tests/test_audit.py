"""Control totals and unmatched ids: small rows worked by hand, and the laws on the given tables."""

from decimal import Decimal

import pytest

from rwaflow.operators.audit import check_against_report, report_control_totals, unmatched_ids
from rwaflow.plans import jobs


def test_unmatched_ids_by_reference(spark):
    exposures = spark.createDataFrame([("E1", "C1", 5), ("E2", "C2", 7), ("E3", "C2", None)], "exposure_id string, customer_id string, outstanding int")
    customers = spark.createDataFrame([("C1",)], "customer_id string")
    items = spark.createDataFrame([("C1", 1), ("C9", 2), ("C9", None)], "customer_id string, value int")
    netting = spark.createDataFrame([("E1", 1), (None, 3), ("E8", 4), ("E8", 4)], "exposure_id string, value int")
    overdrafts = spark.createDataFrame([("E1",), ("E7",)], "loan_account_no string")
    cards = spark.createDataFrame([("E2",)], "card_account_no string")
    typed = [df.withColumn(c, df[c].cast("decimal(22,4)")) for df, c in ((exposures, "outstanding"), (items, "value"), (netting, "value"))]
    got = {tuple(r) for r in unmatched_ids(typed[0], customers, typed[1], typed[1], typed[2], overdrafts, cards).collect()}
    assert got == {
        ("EXPOSURE_CUSTOMER", "C2", 2, Decimal(7)), ("COLLATERAL_OWNER", "C9", 2, Decimal(2)), ("GUARANTEE_OWNER", "C9", 2, Decimal(2)),
        ("NETTING_EXPOSURE", None, 1, Decimal(3)), ("NETTING_EXPOSURE", "E8", 2, Decimal(8)), ("OVERDRAFT_EXPOSURE", "E7", 1, None),
    }


def test_each_raw_row_ends_in_one_stage(spark):
    raw = spark.createDataFrame([("10",), ("9",), ("4",), ("3",), ("NA",), (None,)], "outstanding_amt_lcy string")
    keyless = spark.createDataFrame([("4",)], "outstanding_amt_lcy string")
    capital = spark.createDataFrame(
        [(10, "NO SUCH CLASS", "OK", 1.0, 1.0, 1.0), (3, "RETAIL", "UNMAPPED", 3.0, 0.0, None)],
        "outstanding int, asset_sub_class string, rw_status string, ead_after_on double, ead_after_off double, rwa_total double",
    )
    capital = capital.withColumn("outstanding", capital["outstanding"].cast("decimal(22,4)"))
    got = sorted(tuple(r) for r in report_control_totals(raw, keyless, capital).collect())
    assert [(r[1], r[2], r[3]) for r in got[:3]] == [("SUPERSEDED", 3, 9), ("NO_CUSTOMER", 1, 4), ("NOT_REPORTED", 1, 10)]
    assert [r[4:] for r in got[:3]] == [(None, None), (None, None), (2.0, 1.0)]
    assert [tuple(r[1:]) for r in got[3:]] == [("NO_WEIGHT", 1, 3, 3.0, 0.0), ("REPORTED", 0, 0, 0.0, 0.0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_control_totals_cover_the_extract(spark, data_root, folder):
    got = jobs.report_control_totals(spark, f"{data_root}/{folder}")
    rows = {r["stage"]: r for r in got.collect()}
    assert len(rows) == 5 and all(r["n_rows"] >= 0 for r in rows.values())
    assert sum(r["n_rows"] for r in rows.values()) == spark.read.parquet(f"{data_root}/{folder}/exposure.parquet").count()
    with pytest.raises(ValueError, match="add up"):
        combined = jobs.report_combined(spark, f"{data_root}/{folder}")
        check_against_report(got, combined.withColumn("outstanding", combined["outstanding"] * 2 + 1))
