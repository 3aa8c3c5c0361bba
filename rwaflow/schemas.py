"""Declared schemas of the raw extracts and of the landed tables.

Raw amounts arrive as text; they are parsed during landing into DECIMAL(22,4) plus an `_is_na` flag.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(22, 4)

S, D, TS, DBL, INT = T.StringType(), T.DateType(), T.TimestampType(), T.DoubleType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


EXPOSURE = _struct(
    ("exposure_id", S), ("customer_id", S), ("asset_class_final", S), ("exposure_sub_type_code", S),
    ("asset_class_manual", S), ("era_product_type", S), ("outstanding_amt", S), ("outstanding_amt_lcy", S),
    ("accrued_interest_lcy", S), ("outstanding_fees_penalties_lcy", S), ("exposure_currency", S),
    ("exposure_original_date", D), ("exposure_maturity_date", D), ("reporting_date", D),
    ("specific_provision", S), ("past_due_flag", S), ("rating_agency_code", S),
    ("specific_rating_covered_bond", S), ("extracted_at", TS),
)

COUNTERPARTY = _struct(
    ("customer_id", S), ("customer_name", S), ("cpty_type", S), ("cpty_sub_type", S),
    ("rating_agency_code", S), ("customer_rating", S), ("borrower_income_source_curr", S), ("reporting_date", D),
)

SCRA = _struct(("customer_id", S), *[(f"q{i}", S) for i in range(1, 9)])

COLLATERAL = _struct(
    ("collateral_id", S), ("customer_id", S), ("coll_type", S), ("coll_ccy", S), ("eligible_real_estate", S),
    ("coll_value", S), ("coll_original_date", D), ("coll_maturity_date", D), ("reporting_date", D),
    ("coll_sec_issuer_rating", S), ("coll_description", S),
)

GUARANTEE = _struct(
    ("guarantee_id", S), ("customer_id", S), ("currency_of_guarantee", S), ("eligible_guarantee_flag", S),
    ("guarantee_value", S), ("guarantee_original_date", D), ("guarantee_remaining_date", D),
    ("reporting_date", D), ("guarantor_rw", DBL),
)

NETTING = _struct(("exposure_id", S), ("netting_exposure_value", S))

OVERDRAFT = _struct(
    ("loan_account_no", S), ("customer_no", S), ("branch_code", S), *[(f"m{i:02d}", S) for i in range(1, 13)],
)

CARD_ACCOUNT = _struct(
    ("card_account_no", S), ("customer_no", S), ("card_product", S), ("tag_trano", S),
    *[(f"due_m{i:02d}", S) for i in range(1, 14)], *[(f"paid_m{i:02d}", S) for i in range(1, 14)],
)

# Results of earlier month-end runs, one row per run date and exposure.
RUN_RESULT = _struct(
    ("run_date", D), ("exposure_id", S), ("customer_id", S), ("asset_class", S), ("asset_sub_class", S),
    ("ead_before_on", DBL), ("ead_before_off", DBL), ("ead_after_on", DBL), ("ead_after_off", DBL),
    ("rwa_total", DBL), ("rwa_total_without_crm", DBL), ("rw_status", S),
)

# Spreadsheet column letters a..aj of the parameter workbook grid.
GRID_COLUMNS = [chr(c) for c in range(ord("a"), ord("z") + 1)] + [f"a{chr(c)}" for c in range(ord("a"), ord("j") + 1)]

PARAM_SHEET = _struct(("sheet", S), ("row_no", INT), *[(c, S) for c in GRID_COLUMNS])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "exposure": EXPOSURE,
    "counterparty": COUNTERPARTY,
    "scra": SCRA,
    "collateral": COLLATERAL,
    "guarantee": GUARANTEE,
    "netting": NETTING,
    "overdraft": OVERDRAFT,
    "card_account": CARD_ACCOUNT,
    "param_sheet": PARAM_SHEET,
    "run_result": RUN_RESULT,
}

# Raw exposure column -> landed name, for the columns copied unchanged.
EXPOSURE_RENAMES = {
    "asset_class_final": "source_class",
    "exposure_sub_type_code": "sub_type_code",
    "asset_class_manual": "manual_class",
    "era_product_type": "product_type",
    "exposure_currency": "currency",
    "exposure_original_date": "start_date",
    "exposure_maturity_date": "maturity_date",
    "rating_agency_code": "issue_agency",
    "specific_rating_covered_bond": "issue_rating",
}

# Raw exposure amount column -> landed amount name.
EXPOSURE_AMOUNTS = {
    "outstanding_amt": "outstanding_orig",
    "outstanding_amt_lcy": "outstanding",
    "accrued_interest_lcy": "interest",
    "outstanding_fees_penalties_lcy": "fees",
    "specific_provision": "provision",
}
