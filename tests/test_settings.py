"""Each rule setting changes its rule, on made-up rows worked by hand; the defaults keep the established results."""

import pytest

from rwaflow.operators import classify
from rwaflow.settings import DEFAULTS, RuleSettings
from test_edges import params


def test_conversion_key_of_letters_of_credit(spark):
    cols = "source_class string, sub_type_code string, product_type string, original_maturity double"
    rows = spark.createDataFrame([("CLASS_CORP", "LC", "LC", 5.0), ("CLASS_CORP", "LC", "OTHER", 5.0)], cols)
    keys = lambda s: [r[0] for r in rows.select(classify.ccf_key(s)).collect()]
    plain = keys(DEFAULTS)
    assert "< 12 months" in plain[0] and "months" not in plain[1]
    assert "> 12 months" in keys(RuleSettings(lc_term_cutoff=1.0))[0]
    other = keys(RuleSettings(lc_products=("OTHER",)))
    assert "months" not in other[0] and "< 12 months" in other[1]


def test_currency_mismatch_by_workbook_and_by_the_standard(spark, params):
    cols = "asset_class string, asset_sub_class string, re_eligible string, cpty_sub_type string, exposure_rating string, " \
           "ltv_band string, provision_band string, original_maturity double, currency string, income_currency string"
    row = spark.createDataFrame([("RETAIL", "OTHER RETAIL", "N/A", "RETAIL", "LT7", "N/A", "SP_LT20", 3.0, "USD", "VND")], cols)
    weight = lambda s: classify.with_risk_weight(row, params, s).first()["rw_cc"]
    assert weight(DEFAULTS) == pytest.approx(0.75 * 0.15)
    assert weight(RuleSettings(mismatch_multiplier=1.5, mismatch_cap=1.5)) == pytest.approx(0.75 * 1.5)


def test_provision_bands_tried(spark, params):
    rows = spark.createDataFrame([(0.1,), (0.4,), (0.9,)], "provision_ratio double")
    bands = lambda s: [r["provision_band"] for r in classify.with_provision_band(rows, params, s).collect()]
    assert bands(DEFAULTS) == bands(RuleSettings(provision_bands=None)) == ["SP_LT20", "SP_20_50", "CHECK"]
    assert bands(RuleSettings(provision_bands=1)) == ["SP_LT20", "CHECK", "CHECK"]
