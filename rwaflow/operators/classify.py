"""Exposure classification: maturities, retail tests, product and asset class, rating, provision, LTV, CCF
and risk weight.

Row-level rules are native column expressions; parameter maps are broadcast lookups; customer-level sums
come from one customer table (aggregate of exposures and collateral joined to counterparty attributes)
that is joined to the exposures once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rwaflow.functions.amounts import lenient_sum, parse_number, ratio
from rwaflow.functions.bands import first_band
from rwaflow.functions.dates import years_between_or_zero
from rwaflow.functions.keys import loose_key, strict_key
from rwaflow.settings import DEFAULTS, RuleSettings
from rwaflow.sources.params import ParameterSet

RETAIL_SOURCE_CLASSES = ("CLASS_OTH_RETAIL", "CLASS_REG_RETAIL", "CLASS_SME")
RETAIL_PARTIES = ("RETAIL", "SME_TT41")

REGULATORY_RETAIL = "REGULATORY RETAIL"
NOT_APPLICABLE = "N/A"
CLASS_REG_RETAIL = "CLASS_REG_RETAIL"
CLASS_SME_REG_RETAIL = "CLASS_SME_REGULATORY_RETAIL"

# Manual classes that name their own product line.
MANUAL_PRODUCT_CLASSES = ("General CRE", "Income CRE", "General RRE", "Income RRE")
# Source classes whose product key uses the product type instead of the sub-type code.
SOVEREIGN_SOURCE_CLASSES = ("CLASS_VN_SOV", "CLASS_DATC_VAMC")

# CCF rule: sub-types that are their own key, and LC source classes whose key carries the term.
FC_SUB_TYPES = ("FC_CL", "FC_OD", "FC_LC", "FC_CC")
LC_SOURCE_CLASSES = (
    "CLASS_CORP",
    "CLASS_SME",
    "CLASS_REG_RETAIL",
    "CLASS_CORP_IPRE",
    "CLASS_CORP_CF",
    "CLASS_CORP_OF",
    "CLASS_CORP_PF",
)
ON_BALANCE = "N/A"

# Risk-weight key rule: sub-classes per line.
RW_BAD_DEBT = ("BAD_DEBT", "BAD_DEBT_RRE_GEN")
RW_RATED = (
    "CORP_GEN",
    "SME",
    "DOM_CIS",
    "FOR_CIS",
    "MDB",
    "PSE",
    "SOVEREIGN",
    "COVERED BOND RATED",
    "COVERED BOND UNRATED",
)
RW_INCOME_RE = ("CRE_INC", "RRE_INC")
RW_GENERAL_RE = ("RRE_GEN", "CRE_GEN")
RW_LTV = ("CRE_INC", "RRE_INC", "RRE_GEN")

MISMATCH_CLASSES = ("RETAIL", "RESIDENTIAL_REAL_ESTATE")
SHORT_TERM_MONTHS = 3.0
FIN_INST = "FIN_INST"


def with_basics(exposures: DataFrame, settings: RuleSettings = DEFAULTS) -> DataFrame:
    """Row-level columns that need no parameter: maturities, gross, retail amount, provision ratio."""
    out, interest, fees = F.col("outstanding"), F.col("interest"), F.col("fees")
    applies = F.coalesce(F.col("source_class").isin(*RETAIL_SOURCE_CLASSES), F.lit(False)) & (
        F.col("manual_class").isNull() | ~F.col("manual_class").isin(*settings.retail_excluded)
    )
    orig_part = F.when(F.col("outstanding_orig_is_na"), F.lit(0).cast("decimal(22,4)")).otherwise(F.col("outstanding_orig"))
    retail_amount = F.when(applies, (out + interest + orig_part if settings.retail_with_original else out + interest).cast("decimal(24,4)"))
    provision, prov_na, out_na = F.col("provision"), F.col("provision_is_na"), F.col("outstanding_is_na")
    provision_ratio = (
        F.when(provision.isNull() | prov_na | out_na, F.lit(0.0))
        .when(out.isNull() | (out == 0), F.lit(None).cast("double"))
        .otherwise(ratio(provision, out))
    )
    return exposures.withColumns(
        {
            "original_maturity": years_between_or_zero(F.col("maturity_date"), F.col("start_date")),
            "residual_maturity": years_between_or_zero(F.col("maturity_date"), F.col("reporting_date")),
            "gross": lenient_sum(out, interest, fees),
            "retail_applies": applies,
            "retail_amount": retail_amount,
            "provision_ratio": provision_ratio,
        }
    )


def with_provision_band(exposures: DataFrame, params: ParameterSet, settings: RuleSettings = DEFAULTS) -> DataFrame:
    band = first_band(F.col("provision_ratio"), params.rules.provision_bands[: settings.provision_bands], "CHECK", inclusive=False)
    return exposures.withColumn("provision_band", band)


def ccf_key(settings: RuleSettings = DEFAULTS) -> Column:
    stc, src, prod = F.col("sub_type_code"), F.col("source_class"), F.col("product_type")
    lc = (stc == "LC") & prod.isin(*settings.lc_products) & src.isin(*LC_SOURCE_CLASSES)
    term = F.when(F.col("original_maturity") < settings.lc_term_cutoff, F.lit("< 12 months")).otherwise(F.lit("> 12 months"))
    return (
        F.when(stc.isin(*FC_SUB_TYPES), stc)
        .when(lc, strict_key(src, stc, prod, term))
        .otherwise(strict_key(src, stc, prod))
    )


def with_ccf(exposures: DataFrame, params: ParameterSet, settings: RuleSettings = DEFAULTS) -> DataFrame:
    """ccf_code (N/A marks on-balance) and ccf_rate (0 when the code has no rate)."""
    coded = params.lookup(exposures, "ccf_map", ccf_key(settings), {"_ccf": "f2"})
    coded = coded.withColumn("ccf_code", F.coalesce(F.col("_ccf"), F.lit(ON_BALANCE))).drop("_ccf")
    rated = params.lookup(coded, "ccf_rates", F.col("ccf_code"), {"_rate": "f2"})
    return rated.withColumn("ccf_rate", F.coalesce(parse_number(F.col("_rate"), "double"), F.lit(0.0))).drop("_rate")


def with_ead_before_crm(exposures: DataFrame) -> DataFrame:
    """EAD before mitigation: on-balance gross less provision; off-balance after the conversion factor."""
    g, p = F.col("gross"), F.col("provision")
    on = (F.col("ccf_code") == ON_BALANCE) & ~F.col("outstanding_is_na")
    off = (F.col("ccf_code") != ON_BALANCE) & ~F.col("outstanding_is_na")
    k = F.col("ccf_rate")
    ead_on = F.when(~on, F.lit(0.0)).when(p.isNull(), g.cast("double")).otherwise(F.greatest(F.lit(0.0), (g - p).cast("double")))
    ead_off = (
        F.when(~off, F.lit(0.0))
        .when(p.isNull(), k * g.cast("double"))
        .otherwise(F.greatest(F.lit(0.0), k * (g - p).cast("double")))
    )
    return exposures.withColumns({"ead_before_on": ead_on, "ead_before_off": ead_off})


def exposure_customer_sums(exposures: DataFrame) -> DataFrame:
    """Per customer: gross and outstanding totals, retail totals for the size and granularity tests."""
    performing = F.col("past_due_flag").isNull() | (F.col("past_due_flag") == "P")
    return exposures.groupBy("customer_id").agg(
        F.sum("gross").alias("customer_gross"),
        F.sum(F.coalesce(F.col("outstanding"), F.lit(0).cast("decimal(22,4)"))).alias("customer_outstanding"),
        F.sum("retail_amount").alias("customer_retail"),
        F.sum(F.when(performing, F.col("retail_amount"))).alias("customer_retail_performing"),
    )


def collateral_customer_sums(collateral: DataFrame) -> DataFrame:
    """Per customer: eligible real-estate value and counts for LTV and real-estate eligibility."""
    is_re = F.coalesce(F.col("coll_type") == "CRM_RE", F.lit(False))
    return collateral.groupBy("customer_id").agg(
        F.sum(F.when(is_re & (F.col("real_estate_flag") == "Y"), F.col("value"))).alias("re_value"),
        F.count_if(is_re).alias("n_re"),
        F.count_if(is_re & (F.col("real_estate_flag") == "N")).alias("n_re_not_eligible"),
    )


def customer_table(exposure_sums: DataFrame, attributes: DataFrame, collateral_sums: DataFrame, params: ParameterSet) -> DataFrame:
    """One row per customer with exposures: attributes, exposure sums, collateral sums, retail test."""
    cap = params.rules.retail_size_cap
    table = exposure_sums.join(attributes, "customer_id", "left").join(collateral_sums, "customer_id", "left")
    passes = (
        F.coalesce(F.col("cpty_sub_type").isin(*RETAIL_PARTIES), F.lit(False))
        & F.col("customer_retail").isNotNull()
        & F.coalesce(F.col("customer_retail") <= F.lit(cap), F.lit(False))
    )
    return table.withColumn("retail_customer_ok", passes)


def granularity_total(customers: DataFrame) -> Column:
    """Portfolio total of performing regulatory-retail amounts, as a scalar subquery."""
    return customers.agg(
        F.sum(F.when(F.col("retail_customer_ok"), F.col("customer_retail_performing"))).alias("p")
    ).scalar()


def with_retail_tests(exposures: DataFrame, portfolio_total: Column, params: ParameterSet) -> DataFrame:
    """retail_flag (size test) and regulatory_retail_flag (granularity test)."""
    gcap = params.rules.granularity_cap
    size_ok = F.col("retail_applies") & F.col("retail_customer_ok")
    performing = F.col("past_due_flag").isNull() | (F.col("past_due_flag") == "P")
    share = ratio(F.col("customer_retail_performing"), portfolio_total)
    passes = size_ok & performing & F.coalesce(share <= F.lit(gcap), F.lit(False))
    flag = F.when(passes & (F.col("cpty_sub_type") == "SME_TT41"), F.lit(CLASS_SME_REG_RETAIL)).when(
        passes, F.lit(CLASS_REG_RETAIL)
    ).otherwise(F.lit(NOT_APPLICABLE))
    return exposures.withColumns(
        {
            "retail_flag": F.when(size_ok, F.lit(REGULATORY_RETAIL)).otherwise(F.lit(NOT_APPLICABLE)),
            "regulatory_retail_flag": flag,
        }
    )


def with_exposure_share(exposures: DataFrame) -> DataFrame:
    """exposure_share = gross / customer's gross; 0 for a zero total or a row with an unusable amount."""
    token = F.col("outstanding_is_na") | F.col("interest_is_na") | F.col("fees_is_na")
    total = F.col("customer_gross")
    share = F.when(token | total.isNull() | (total == 0), F.lit(0.0)).otherwise(
        F.coalesce(ratio(F.col("gross"), total), F.lit(0.0))
    )
    return exposures.withColumn("exposure_share", share)


def product_key() -> tuple[Column, Column]:
    mc, rr = F.col("manual_class"), F.col("regulatory_retail_flag")
    src, stc, prod = F.col("source_class"), F.col("sub_type_code"), F.col("product_type")
    no_lookup = F.coalesce(~mc.isin(*MANUAL_PRODUCT_CLASSES), F.lit(True)) & (rr == CLASS_REG_RETAIL)
    key = (
        F.when(mc.isin(*MANUAL_PRODUCT_CLASSES), mc)
        .when(rr == CLASS_REG_RETAIL, F.lit(None).cast("string"))
        .when(rr == CLASS_SME_REG_RETAIL, loose_key(rr, stc, mc))
        .when(src.isin(*SOVEREIGN_SOURCE_CLASSES), loose_key(src, prod))
        .otherwise(loose_key(src, stc, mc))
    )
    return F.trim(key), no_lookup


def with_product(exposures: DataFrame, params: ParameterSet) -> DataFrame:
    key, no_lookup = product_key()
    df = exposures.withColumn("_product_direct", no_lookup)
    looked = params.lookup(df, "product_map", key, {"_prd": "f2", "_sub": "f3"})
    return looked.withColumns(
        {
            "product": F.when(F.col("_product_direct"), F.lit(REGULATORY_RETAIL)).otherwise(F.col("_prd")),
            "sub_product": F.when(F.col("_product_direct"), F.lit(REGULATORY_RETAIL)).otherwise(F.col("_sub")),
        }
    ).drop("_prd", "_sub", "_product_direct")


def asset_class_rule() -> tuple[Column, Column]:
    """(lookup key or NULL, fixed class for lines without lookup or NULL)."""
    pd, prod, sub = F.col("past_due_flag"), F.col("product"), F.col("sub_product")
    defaulted = F.coalesce(pd == "D", F.lit(False))
    fixed = (
        F.when(defaulted & F.coalesce(sub == "RRE_GEN", F.lit(False)), F.lit(None).cast("string"))
        .when(defaulted, F.lit("BAD_DEBT"))
        .when(F.coalesce((prod == REGULATORY_RETAIL) & (F.col("transactor_flag") == "Y"), F.lit(False)), F.lit("RETAIL"))
    )
    key = (
        F.when(defaulted & F.coalesce(sub == "RRE_GEN", F.lit(False)), loose_key(F.lit("D"), prod, sub))
        .when(fixed.isNotNull(), F.lit(None).cast("string"))
        .otherwise(loose_key(prod, sub))
    )
    return key, fixed


def with_asset_class(exposures: DataFrame, params: ParameterSet) -> DataFrame:
    key, fixed = asset_class_rule()
    df = exposures.withColumn("_ac_fixed", fixed)
    looked = params.lookup(df, "asset_class_map", key, {"_ac": "f2", "_asc": "f3"})
    return looked.withColumns(
        {
            "asset_class": F.coalesce(F.col("_ac_fixed"), F.col("_ac")),
            "asset_sub_class": F.coalesce(F.col("_ac_fixed"), F.col("_asc")),
        }
    ).drop("_ac", "_asc", "_ac_fixed")


def with_exposure_rating(exposures: DataFrame, params: ParameterSet) -> DataFrame:
    """The issue rating for rated covered bonds, else the customer's rating code; LT7 when none."""
    agency, rating = F.col("issue_agency"), F.col("issue_rating")
    covered = F.coalesce(F.col("asset_sub_class") == "COVERED BOND RATED", F.lit(False))
    loose = loose_key(agency, rating)
    looked = params.lookup(exposures, "rating_map", F.when(covered, strict_key(agency, rating)), {"_issue_rating": "f2"})
    rated = (
        F.when(F.col("asset_sub_class").isNull(), F.lit(None).cast("string"))
        .when(covered & loose.isin("", "NANA"), F.lit("CHECK_AGAIN"))
        .when(covered, F.col("_issue_rating"))
        .otherwise(F.col("rating_code"))
    )
    return looked.withColumn("exposure_rating", F.coalesce(rated, F.lit("LT7"))).drop("_issue_rating")


def with_ltv(exposures: DataFrame, params: ParameterSet) -> DataFrame:
    """loan_to_value with its status, the LTV band and real-estate eligibility."""
    sub = F.col("asset_sub_class")
    value = F.col("re_value")
    status = (
        F.when(sub.isNull() | sub.isin("", "NA", "N/A"), F.lit("CHECK"))
        .when(F.col("exposure_share") == 0, F.lit("OK"))
        .when(value.isNull() | (value == 0), F.lit("N/A"))
        .otherwise(F.lit("OK"))
    )
    ltv = (
        F.when(sub.isNull() | sub.isin("", "NA", "N/A"), F.lit(None).cast("double"))
        .when(F.col("exposure_share") == 0, F.lit(0.0))
        .when(value.isNull() | (value == 0), F.lit(None).cast("double"))
        .otherwise(ratio(F.col("customer_outstanding"), value))
    )
    df = exposures.withColumns({"ltv_status": status, "ltv": ltv})
    band = (
        F.when(F.col("ltv_status") == "N/A", F.lit("N/A"))
        .when(F.col("ltv_status") == "CHECK", F.lit("ERROR IN CONFIG"))
        .otherwise(first_band(F.col("ltv"), params.rules.ltv_bands, "ERROR IN CONFIG"))
    )
    return df.withColumns({"ltv_band": band, "re_eligible": real_estate_eligibility()})


def real_estate_eligibility() -> Column:
    """Flag from the customer's counts of real-estate collateral (see collateral_customer_sums)."""
    n_re, n_no = F.coalesce(F.col("n_re"), F.lit(0)), F.coalesce(F.col("n_re_not_eligible"), F.lit(0))
    return F.when(n_re == 0, F.lit("N/A")).when(n_no > 0, F.lit("N")).otherwise(F.lit("Y"))


def risk_weight_key() -> Column:
    s, e, p = F.col("asset_sub_class"), F.col("re_eligible"), F.col("cpty_sub_type")
    r, lb = F.col("exposure_rating"), F.col("ltv_band")
    retail = p.isin(*RETAIL_PARTIES)
    suffix = (
        F.when(s.isin(*RW_BAD_DEBT), F.col("provision_band"))
        .when(s.isin(*RW_RATED), r)
        .when(s.isin(*RW_INCOME_RE) & (e == "N"), F.lit("N"))
        .when(s.isin(*RW_GENERAL_RE) & (e == "N") & retail, strict_key(F.lit("N"), p))
        .when(s.isin(*RW_GENERAL_RE) & (e == "N"), strict_key(F.lit("N"), r, p))
        .when(s.isin(*RW_LTV), lb)
        .when((s == "CRE_GEN") & retail, strict_key(r, lb, p))
        .otherwise(F.lit(""))
    )
    return strict_key(F.col("asset_class"), s, suffix)


def with_risk_weight(exposures: DataFrame, params: ParameterSet, settings: RuleSettings = DEFAULTS) -> DataFrame:
    """rw_key, risk_weight (short-term weight for short bank exposures), rw_lookup_status and rw_cc."""
    rules = params.rules
    df = exposures.withColumn("rw_key", risk_weight_key())
    looked = params.lookup(df, "risk_weights", F.col("rw_key"), {"_rw": "f2", "_st": "f3"}, found="_rw_found")
    short = F.coalesce(F.col("original_maturity") * 12 <= SHORT_TERM_MONTHS, F.lit(False)) & (
        F.coalesce(F.col("asset_class") == FIN_INST, F.lit(False)) | F.coalesce(F.col("cpty_sub_type") == FIN_INST, F.lit(False))
    )
    weight = F.when(short, parse_number(F.col("_st"), "double")).otherwise(parse_number(F.col("_rw"), "double"))
    df = looked.withColumns(
        {
            "risk_weight": F.when(F.col("_rw_found"), weight),
            "rw_lookup_status": F.when(F.col("_rw_found"), F.lit("OK")).otherwise(F.lit("UNMAPPED")),
        }
    ).drop("_rw", "_st", "_rw_found")
    w = F.col("risk_weight")
    mismatch = (
        F.coalesce(F.col("asset_class").isin(*MISMATCH_CLASSES), F.lit(False))
        & F.col("currency").isNotNull()
        & F.col("income_currency").isNotNull()
        & (F.col("currency") != F.col("income_currency"))
        & w.isNotNull()
    )
    multiplier = rules.mismatch_multiplier if settings.mismatch_multiplier is None else settings.mismatch_multiplier
    cap = rules.mismatch_cap if settings.mismatch_cap is None else settings.mismatch_cap
    adjusted = F.least(w * F.lit(multiplier), F.lit(cap))
    return df.withColumn("rw_cc", F.when(mismatch, adjusted).otherwise(w))
