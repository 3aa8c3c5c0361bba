"""Edge cases of single rules on small made-up rows and a tiny parameter grid."""

import pytest
from pyspark.sql import functions as F

from rwaflow.operators import accounts, classify, counterparty
from rwaflow.schemas import GRID_COLUMNS, PARAM_SHEET
from rwaflow.sources.params import ParameterSet


def _grid(spark, cells):
    """Grid rows from {(sheet, row_no): {column letter: text}}."""
    rows = []
    for (sheet, row_no), values in cells.items():
        rows.append((sheet, row_no, *[values.get(c) for c in GRID_COLUMNS]))
    return spark.createDataFrame(rows, PARAM_SHEET)


@pytest.fixture()
def params(spark):
    reg, cal, rw = "9. REG TABLE", "7. REG TABLE CAL", "8. ASSET MAPPING"
    return ParameterSet(
        _grid(
            spark,
            {
                (reg, 9): {"af": "FX_HAIRCUT", "ag": "0.08", "x": "0", "y": "0.2", "z": "SP_LT20"},
                (reg, 10): {"af": "CCY_MISMATCH_MULT", "ag": "0.15", "x": "0.2", "y": "0.5", "z": "SP_20_50"},
                (reg, 11): {"af": "CCY_MISMATCH_CAP", "ag": "0.15"},
                (cal, 10): {"n": "FITCHAA", "o": "LT1"},
                (cal, 11): {"b": "CORPORATELARGE", "c": "CORPORATE", "d": "CORP_GEN"},
                (rw, 2): {"a": "FIN_INSTDOM_CISLT2", "b": "0.5", "c": "0.2"},
                (rw, 3): {"a": "RETAILOTHER RETAIL", "b": "0.75", "c": "0.75"},
                (rw, 4): {"a": "RETAILREGULATORY RETAIL", "b": "1.5", "c": "1.5"},
                (rw, 5): {"a": "FIN_INSTDOM_CISLT2", "b": "9.99", "c": "9.99"},  # repeated key: the first row counts
            },
        )
    )


def test_short_term_bank_weight_and_currency_mismatch(spark, params):
    cols = "exposure_id string, asset_class string, asset_sub_class string, re_eligible string, cpty_sub_type string, " \
           "exposure_rating string, ltv_band string, provision_band string, original_maturity double, currency string, income_currency string"
    df = spark.createDataFrame(
        [
            ("B91", "FIN_INST", "DOM_CIS", "N/A", "DOM_CIS", "LT2", "N/A", "SP_LT20", 91 / 365, "VND", "VND"),
            ("B92", "FIN_INST", "DOM_CIS", "N/A", "DOM_CIS", "LT2", "N/A", "SP_LT20", 92 / 365, "VND", "VND"),
            ("R75", "RETAIL", "OTHER RETAIL", "N/A", "RETAIL", "LT7", "N/A", "SP_LT20", 3.0, "USD", "VND"),
            ("R150", "RETAIL", "REGULATORY RETAIL", "N/A", "RETAIL", "LT7", "N/A", "SP_LT20", 3.0, "USD", "VND"),
            ("NOKEY", None, None, "N/A", "RETAIL", "LT7", "N/A", "SP_LT20", 3.0, "USD", "VND"),
        ],
        cols,
    )
    out = {r["exposure_id"]: r for r in classify.with_risk_weight(df, params).collect()}
    assert out["B91"]["risk_weight"] == 0.2
    assert out["B92"]["risk_weight"] == 0.5
    assert out["R75"]["rw_cc"] == pytest.approx(0.1125)
    assert out["R150"]["rw_cc"] == pytest.approx(0.15)
    assert out["NOKEY"]["risk_weight"] is None and out["NOKEY"]["rw_lookup_status"] == "UNMAPPED"


def test_ead_with_unusable_or_missing_outstanding(spark):
    df = spark.createDataFrame(
        [("NA", 5.0, None, True), ("NULL", 5.0, None, False)],
        "exposure_id string, gross double, provision double, outstanding_is_na boolean",
    ).select(
        "exposure_id", F.col("gross").cast("decimal(22,4)").alias("gross"), F.col("provision").cast("decimal(22,4)").alias("provision"),
        "outstanding_is_na", F.lit("N/A").alias("ccf_code"), F.lit(0.0).alias("ccf_rate"),
    )
    out = {r["exposure_id"]: r["ead_before_on"] for r in classify.with_ead_before_crm(df).collect()}
    assert out == {"NA": 0.0, "NULL": 5.0}


def test_card_window_depends_on_the_repayment_tag(spark):
    due = ["10"] * 13
    paid = ["5"] + ["10"] * 12  # underpaid in month 1 only
    cols = ", ".join([f"due_m{i:02d} string" for i in range(1, 14)] + [f"paid_m{i:02d} string" for i in range(1, 14)])
    df = spark.createDataFrame(
        [("A", "M", *due, *paid), ("B", None, *due, *paid)], f"card_account_no string, tag_trano string, {cols}"
    )
    out = {r["card_account_no"]: r["flag"] for r in accounts.card_transactor(df).collect()}
    assert out == {"A": "N", "B": "Y"}


def test_customer_rating_fallbacks(spark, params):
    customers = spark.createDataFrame(
        [("C1", "CORPORATE", "LARGE", None, None), ("C2", "FIN_INST", "DOMESTIC", None, None), ("C3", None, None, "FITCH", "AA"),
         ("C4", "FIN_INST", "DOMESTIC", "STD_POOR", "AAA"), ("C5", "SME", "SME_OTH", "NA", "NA")],
        "customer_id string, raw_type string, raw_sub_type string, agency string, rating string",
    )
    grades = spark.createDataFrame([], "customer_id string, grade string")
    out = {r["customer_id"]: r["rating_code"] for r in counterparty.customer_rating(customers, grades, params).collect()}
    assert out == {"C1": "LT7", "C2": "NA", "C3": "LT1", "C4": "LT1", "C5": "LT7"}
    typed = {r["customer_id"]: (r["cpty_type"], r["cpty_sub_type"]) for r in counterparty.counterparty_type(customers, params).collect()}
    assert typed["C1"] == ("CORPORATE", "CORP_GEN") and typed["C3"] == (None, "Check")
