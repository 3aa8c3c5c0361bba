"""Collateral and guarantees: maturities, bands, rating, eligibility, haircut and shares.

Everything here is item-level; customer totals come from an aggregate joined back on customer_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rwaflow.functions.amounts import parse_number, ratio
from rwaflow.functions.bands import first_band
from rwaflow.functions.dates import years_between
from rwaflow.functions.keys import loose_key, strict_key
from rwaflow.operators.relational import attach_totals
from rwaflow.sources.params import ParameterSet

# Collateral types that are debt securities: their eligibility and haircut also depend on term and rating.
DEBT_TYPES = (
    "CRM_DEBT_OTH_BANK",
    "CRM_DEBT_OTH_CORP",
    "CRM_DEBT_PSE",
    "CRM_VAL_PAPER_FOR_GOV",
    "CRM_VAL_PAPER_GOV_SBV",
)

UNRATED = "LT7"
NO_HAIRCUT_CODE = "N/A"


def with_maturities(items: DataFrame) -> DataFrame:
    """original_maturity and remaining_maturity in years; NULL when a date involved is NULL."""
    return items.withColumns(
        {
            "original_maturity": years_between(F.col("maturity_date"), F.col("start_date")),
            "remaining_maturity": years_between(F.col("maturity_date"), F.col("reporting_date")),
        }
    )


def with_maturity_bands(items: DataFrame, params: ParameterSet) -> DataFrame:
    bands = params.rules.maturity_bands
    return items.withColumns(
        {
            "original_band": first_band(F.col("original_maturity"), bands, "NA"),
            "remaining_band": first_band(F.col("remaining_maturity"), bands, "NA"),
        }
    )


def with_collateral_rating(items: DataFrame, params: ParameterSet) -> DataFrame:
    """rating_code: LT7 for a NULL issuer rating, else the rating scale by rating alone; a miss is NULL."""
    looked = params.lookup(items, "rating_scale", F.col("issuer_rating"), {"_scale_code": "f3"})
    return looked.withColumn(
        "rating_code", F.when(F.col("issuer_rating").isNull(), F.lit(UNRATED)).otherwise(F.col("_scale_code"))
    ).drop("_scale_code")


def with_eligibility(items: DataFrame, params: ParameterSet) -> DataFrame:
    """crm_code and eligible from the collateral map; debt keys add the original-term band."""
    is_debt = F.col("coll_type").isin(*DEBT_TYPES)
    key = F.when(is_debt, strict_key(F.col("coll_type"), F.col("rating_code"), F.col("original_band"))).otherwise(
        strict_key(F.col("coll_type"), F.col("rating_code"))
    )
    return params.lookup(items, "collateral_map", key, {"crm_code": "f2", "eligible": "f3"})


def with_haircut(items: DataFrame, params: ParameterSet) -> DataFrame:
    """haircut_code from the haircut map (N/A when not eligible or unmapped) and haircut_rate."""
    is_debt = F.col("coll_type").isin(*DEBT_TYPES)
    key = F.when(
        is_debt, loose_key(F.col("coll_type"), F.col("crm_code"), F.col("remaining_band"), F.col("rating_code"))
    ).otherwise(loose_key(F.col("coll_type"), F.col("crm_code")))
    eligible = F.coalesce(F.col("eligible") == "YES", F.lit(False))
    coded = params.lookup(items, "haircut_map", F.when(eligible, key), {"_hc": "f2"})
    coded = coded.withColumn(
        "haircut_code", F.when(eligible, F.coalesce(F.col("_hc"), F.lit(NO_HAIRCUT_CODE))).otherwise(NO_HAIRCUT_CODE)
    ).drop("_hc")
    rated = params.lookup(coded, "haircut_rates", F.col("haircut_code"), {"_rate": "f2"})
    rate = F.when(F.col("haircut_code") == NO_HAIRCUT_CODE, F.lit(1.0)).otherwise(parse_number(F.col("_rate"), "double"))
    return rated.withColumn("haircut_rate", rate).drop("_rate")


def with_collateral_share(items: DataFrame) -> DataFrame:
    """eligible_total (customer SUMIFS over YES items) and share of it."""
    eligible_value = F.when(F.col("eligible") == "YES", F.col("value"))
    totals = attach_totals(items, ["customer_id"], {"eligible_total": F.sum(eligible_value).cast("decimal(28,4)")})
    total = F.col("eligible_total")
    share = (
        F.when(F.col("eligible").isNull(), F.lit(None).cast("double"))
        .when((F.col("eligible") == "NO") | total.isNull() | (total == 0), F.lit(0.0))
        .otherwise(ratio(F.col("value"), total))
    )
    return totals.withColumn("share", share)


def classify_collateral(collateral: DataFrame, params: ParameterSet) -> DataFrame:
    """All item-level collateral columns up to the share (everything except the allocation)."""
    df = with_maturities(collateral)
    df = with_maturity_bands(df, params)
    df = with_collateral_rating(df, params)
    df = with_eligibility(df, params)
    df = with_haircut(df, params)
    return with_collateral_share(df)


def with_guarantee_share(guarantees: DataFrame) -> DataFrame:
    """share of the customer's guaranteed value flagged Y; 0 for N, NULL value or a zero total."""
    eligible_value = F.when(F.col("eligible_flag") == "Y", F.col("value"))
    totals = attach_totals(guarantees, ["customer_id"], {"eligible_total": F.sum(eligible_value)})
    total = F.col("eligible_total")
    share = (
        F.when(
            F.coalesce(F.col("eligible_flag") == "N", F.lit(False)) | F.col("value").isNull() | total.isNull() | (total == 0),
            F.lit(0.0),
        ).otherwise(ratio(F.col("value"), total))
    )
    return totals.withColumn("share", share).drop("eligible_total")


def classify_guarantees(guarantees: DataFrame) -> DataFrame:
    return with_guarantee_share(with_maturities(guarantees))
