"""One job per published query: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds the raw extracts as `<table>.parquet`. Each job builds only the stages it needs from a
`CapitalRun`; the jobs that reach mitigation materialise their intermediate stages in the session's shared
checkpoint folder when one is configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rwaflow.functions.amounts import is_missing_token
from rwaflow.functions.bands import first_band
from rwaflow.functions.keys import strict_key
from rwaflow.functions.labels import percent_label
from rwaflow.operators import accounts, audit, classify, counterparty, distribution, history, mitigation, movement, quality, report
from rwaflow.plans import restatement, runoff, scenarios
from rwaflow.plans import run as run_plan
from rwaflow.plans.batch import CapitalRun, forget_parameters
from rwaflow.session import materialize, release_staged, scratch_folder, staged_count
from rwaflow.sources.landing import Landed
from rwaflow.sources.sink import read_run_partition


_RUNS: dict[tuple[str, str, bool], CapitalRun] = {}


def _run(spark: SparkSession, data_dir: str, staged: bool = False) -> CapitalRun:
    """The run over `data_dir` in this session: one per folder, so every query of a month-end run shares
    the stages already computed (a folder holds one immutable snapshot of the extracts)."""
    key = (spark.sparkContext.applicationId, data_dir, staged)
    if key not in _RUNS:
        _RUNS[key] = CapitalRun(spark, data_dir, materialize_stages=staged)
    return _RUNS[key]


def forget_runs() -> None:
    """Drop the shared runs, e.g. after the extracts in a folder were replaced."""
    _RUNS.clear()
    forget_parameters()


def _written(run: CapitalRun, name: str, df: DataFrame, **beside: DataFrame) -> DataFrame:
    """Write `df` as table `name`, and the tables that go with it, to the run's output folder; `df` as stored."""
    run_plan.write_tables({name: df, **beside}, run.output_dir)
    return read_run_partition(run.spark, f"{run.output_dir}/{name}", run_plan.DEFAULT_RUN_DATE).drop("run_date")


def _landed(run: CapitalRun, table: str, landed: Landed) -> DataFrame:
    """The settled rows of a landing, stored beside the quarantined ones."""
    return _written(run, f"landed_{table}", landed.settled, **{f"quarantine_{table}": landed.quarantine})


def _exposures(spark, data_dir) -> DataFrame:
    return _run(spark, data_dir).exposures_basic


# ---- landing and parameters ---------------------------------------------------------------------------

def parameter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen parameter blocks cut out of the workbook grid as one long table."""
    return _run(spark, data_dir).params.blocks


def unique_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parameter map reduced to one row per key, the first listed row winning."""
    return _run(spark, data_dir).params.maps.select("block", "map_key", "ordinal", "f1", "f2", "f3")


def exposure_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per facility, latest extract wins; keyless facilities are quarantined."""
    run = _run(spark, data_dir)
    return _landed(run, "exposure", run.exposure_landing)


def counterparty_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer; keyless rows and customers whose rows disagree are quarantined."""
    run = _run(spark, data_dir)
    return _landed(run, "counterparty", run.counterparty_landing)


def collateral_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return _landed(run, "collateral", run.collateral_landing)


def guarantee_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return _landed(run, "guarantee", run.guarantee_landing)


def questionnaire_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return _landed(run, "scra", run.questionnaire_landing)


def drop_keyless_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exposure rows with a customer (repeats and versions stay)."""
    raw = _run(spark, data_dir).raw["exposure"]
    return raw.where(F.col("customer_id").isNotNull()).select("exposure_id", "customer_id", "outstanding_amt_lcy", "extracted_at")


def flag_missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw exposure row: which amount cells hold a missing-value token."""
    raw = _run(spark, data_dir).raw["exposure"]
    return raw.select(
        "exposure_id",
        "extracted_at",
        is_missing_token(F.col("outstanding_amt_lcy")).alias("outstanding_lcy_na"),
        is_missing_token(F.col("accrued_interest_lcy")).alias("interest_na"),
        is_missing_token(F.col("outstanding_fees_penalties_lcy")).alias("fees_na"),
        is_missing_token(F.col("specific_provision")).alias("provision_na"),
        is_missing_token(F.col("outstanding_amt")).alias("outstanding_orig_na"),
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Netting rows with empty amounts replaced by zero."""
    return _run(spark, data_dir).netting


def amount_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return quality.amount_quality_profile({t: run.raw[t] for t in ("exposure", "collateral", "guarantee", "netting")})


# ---- counterparties and accounts ----------------------------------------------------------------------

def scra_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return counterparty.scra_grade(_run(spark, data_dir).questionnaire_landing.settled)


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return counterparty.composite_keys(_run(spark, data_dir).counterparty_landing.settled)


def counterparty_type(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return counterparty.counterparty_type(run.counterparty_landing.settled, run.params).select(
        "customer_id", "cpty_type", "cpty_sub_type"
    )


def customer_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return run.customer_attributes.select("customer_id", "rating_code")


def enrich_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collateral items with their owner's raw type, sub-type and name."""
    run = _run(spark, data_dir)
    owners = run.counterparty_landing.settled.select(
        "customer_id",
        F.col("raw_type").alias("owner_type"),
        F.col("raw_sub_type").alias("owner_sub_type"),
        F.col("customer_name").alias("owner_name"),
    )
    return run.collateral_landing.settled.select("collateral_id", "customer_id").join(owners, "customer_id", "left").select(
        "collateral_id", "customer_id", "owner_type", "owner_sub_type", "owner_name"
    )


def _overdraft_counts(spark, data_dir) -> DataFrame:
    return accounts.overdraft_cell_counts(_run(spark, data_dir).overdrafts)


def count_numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _overdraft_counts(spark, data_dir).select("loan_account_no", F.col("n_numeric").alias("n"))


def count_negative_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _overdraft_counts(spark, data_dir).select("loan_account_no", F.col("n_negative").alias("n"))


def count_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _overdraft_counts(spark, data_dir).select("loan_account_no", F.col("n_declines").alias("n"))


def overdraft_transactor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).overdraft_flags


def card_transactor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).card_flags


# ---- exposure classification --------------------------------------------------------------------------

def original_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exposures(spark, data_dir).select("exposure_id", F.col("original_maturity").alias("years"))


def residual_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exposures(spark, data_dir).select("exposure_id", F.col("residual_maturity").alias("years"))


def lenient_row_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exposures(spark, data_dir).select("exposure_id", "gross")


def retail_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exposures(spark, data_dir).select(
        "exposure_id", F.col("retail_applies").alias("applies"), F.col("retail_amount").alias("amount")
    )


def provision_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exposures(spark, data_dir).select("exposure_id", F.col("provision_ratio").alias("ratio"))


def provision_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exposures(spark, data_dir).select("exposure_id", F.col("provision_band").alias("band"))


def ccf_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exposures(spark, data_dir).select("exposure_id", F.col("ccf_code").alias("code"))


def rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exposures(spark, data_dir).select("exposure_id", F.col("ccf_rate").alias("rate"))


def ead_on_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exposures(spark, data_dir).select("exposure_id", F.col("ead_before_on").alias("ead"))


def ead_off_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exposures(spark, data_dir).select("exposure_id", F.col("ead_before_off").alias("ead"))


def code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct product key of the book with its conversion-factor code (N/A when absent)."""
    run = _run(spark, data_dir)
    keyed = run.exposure_landing.settled.select(
        strict_key(F.col("source_class"), F.col("sub_type_code"), F.col("product_type")).alias("key")
    ).where(F.col("key").isNotNull())
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    looked = run.params.lookup(counts, "ccf_map", F.col("key"), {"_code": "f2"})
    return looked.select("key", F.coalesce(F.col("_code"), F.lit("N/A")).alias("code"), "n")


def group_total(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return run.exposures_shared.select(
        "exposure_id", "customer_id", F.col("customer_gross").cast("decimal(28,4)").alias("customer_gross")
    )


def scalar_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each retail customer's total retail amount against the configured size cap."""
    run = _run(spark, data_dir)
    cap = run.params.rules.retail_size_cap
    totals = (
        run.exposures_basic.where(F.col("retail_applies"))
        .groupBy("customer_id")
        .agg(F.sum("retail_amount").cast("decimal(28,4)").alias("total"))
    )
    return totals.select(
        "customer_id", "total", F.lit(cap).cast("double").alias("cap"), (F.col("total") <= F.lit(cap)).alias("within")
    )


def exposure_counterparty(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).exposures_with_customer.select(
        "exposure_id", "customer_id", "income_currency", "cpty_type", "cpty_sub_type", "rating_code"
    )


def exposure_transactor(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    df = accounts.attach_transactor(run.exposure_landing.settled.select("exposure_id"), run.overdraft_flags, run.card_flags)
    return df.select("exposure_id", F.col("transactor_flag").alias("flag"))


def retail_size_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).exposures_retail.select("exposure_id", F.col("retail_flag").alias("flag"))


def retail_granularity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).exposures_retail.select("exposure_id", F.col("regulatory_retail_flag").alias("flag"))


def exposure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).exposures_shared.select("exposure_id", "customer_id", F.col("exposure_share").alias("share"))


def product_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).exposures_asset_class.select("exposure_id", "product", "sub_product")


def asset_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).exposures_asset_class.select("exposure_id", "asset_class", "asset_sub_class")


def exposure_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).classified_unadjusted.select("exposure_id", F.col("exposure_rating").alias("rating"))


def loan_to_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).classified_unadjusted.select("exposure_id", "ltv", F.col("ltv_status").alias("status"))


def ltv_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).classified_unadjusted.select("exposure_id", F.col("ltv_band").alias("band"))


def real_estate_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    counts = classify.collateral_customer_sums(run.collateral_landing.settled)
    rows = run.exposure_landing.settled.join(counts, "customer_id", "left")
    return rows.select("exposure_id", classify.real_estate_eligibility().alias("flag"))


def risk_weight_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).classified_unadjusted.select("exposure_id", "rw_key")


def risk_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).classified_unadjusted.select(
        "exposure_id", F.col("risk_weight").alias("weight"), F.col("rw_lookup_status").alias("status")
    )


def currency_mismatch_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).classified_unadjusted.select("exposure_id", "rw_cc")


# ---- protection ---------------------------------------------------------------------------------------

def collateral_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).collateral.select("collateral_id", "original_maturity", "remaining_maturity")


def collateral_maturity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).collateral.select("collateral_id", "original_band", "remaining_band")


def collateral_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).collateral.select("collateral_id", "rating_code")


def collateral_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).collateral.select("collateral_id", "crm_code", "eligible")


def haircut_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).collateral.select("collateral_id", "haircut_code")


def haircut_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).collateral.select("collateral_id", F.col("haircut_rate").alias("rate"))


def collateral_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).collateral.select("collateral_id", "customer_id", "share")


def conditional_group_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).collateral.select("collateral_id", "customer_id", "eligible_total")


def conditional_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    is_re = F.coalesce(F.col("coll_type") == "CRM_RE", F.lit(False))
    return (
        _run(spark, data_dir)
        .collateral_landing.settled.groupBy("customer_id")
        .agg(F.count_if(is_re).alias("n_re"), F.count_if(is_re & (F.col("real_estate_flag") == "N")).alias("n_re_not_eligible"))
    )


def percent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).collateral.select(
        "collateral_id", percent_label(F.col("haircut_rate")).alias("haircut_label"), percent_label(F.col("share")).alias("share_label")
    )


def guarantee_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).guarantees.select("guarantee_id", "original_maturity", "remaining_maturity")


def guarantee_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).guarantees.select("guarantee_id", "customer_id", "share")


def band_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each guarantee's remaining maturity placed in the maturity bands used for collateral."""
    run = _run(spark, data_dir)
    bands = run.params.rules.maturity_bands
    return run.guarantees.select("guarantee_id", first_band(F.col("remaining_maturity"), bands, "NA").alias("band"))


# ---- mitigation ---------------------------------------------------------------------------------------

def _collateral_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return mitigation.with_collateral_adjustment(run.exposures_shared, run.collateral, classify.with_basics(run.exposure_landing.settled))


def collateral_maturity_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _collateral_adjusted(spark, data_dir).select("exposure_id", F.col("coll_maturity_adjusted").alias("adjusted"))


def conditional_group_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return _collateral_adjusted(spark, data_dir).select("exposure_id", F.col("coll_min_short").alias("min_short"))


def guarantee_maturity_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, staged=True).credited.select("exposure_id", F.col("guar_maturity_adjusted").alias("adjusted"))


def collateral_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, staged=True).allocated_collateral.select("collateral_id", "customer_id", "allocated")


def correlated_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, staged=True).allocated_guarantees.select("guarantee_id", F.col("covered").alias("total"))


def guarantee_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, staged=True).allocated_guarantees.select("guarantee_id", "customer_id", "allocated")


def exposure_collateral(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, staged=True).credited.select("exposure_id", F.col("coll_amt").alias("amount"))


def exposure_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return mitigation.with_exposure_netting(run.exposure_landing.settled, run.netting).select("exposure_id", F.col("netting_amt").alias("amount"))


def exposure_guarantee(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, staged=True).credited.select("exposure_id", F.col("guarantee_amt").alias("amount"))


def guarantee_rwa(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, staged=True).guarantee_rwas.select("guarantee_id", "customer_id", "rwa")


def net_ead_on_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, staged=True).capital.select("exposure_id", F.col("ead_after_on").alias("ead"))


def net_ead_off_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, staged=True).capital.select("exposure_id", F.col("ead_after_off").alias("ead"))


def rwa_on_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, staged=True).capital.select("exposure_id", F.col("rwa_on_balance").alias("rwa"))


def rwa_off_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, staged=True).capital.select("exposure_id", F.col("rwa_off_balance").alias("rwa"))


def rwa_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, staged=True).capital.select(
        "exposure_id", "rwa_on", "rwa_off", "rwa_total", "rwa_on_without_crm", "rwa_off_without_crm",
        "rwa_total_without_crm", "rw_status",
    )


# ---- pipelines ----------------------------------------------------------------------------------------

CLASSIFY_PORTFOLIO_COLUMNS = [
    "exposure_id", "original_maturity", "residual_maturity", "retail_flag", "transactor_flag",
    "regulatory_retail_flag", "product", "sub_product", "asset_class", "asset_sub_class", "provision_ratio",
    "provision_band", "exposure_rating", "ltv", "ltv_band", "ccf_code", "re_eligible", "rw_key", "risk_weight",
    "rw_cc", "exposure_share", "coll_maturity_adjusted",
]


def classify_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """First stage: every classification column and the collateral maturity adjustment."""
    return _run(spark, data_dir, staged=True).classified.select(*CLASSIFY_PORTFOLIO_COLUMNS)


def mitigate_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second stage: protection credited to each exposure and EAD before and after mitigation."""
    run = _run(spark, data_dir, staged=True)
    return _written(run, "mitigation", run.mitigated_columns(), collateral=run.allocated_collateral, guarantee=run.guarantee_rwas)


def capital_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month-end run: exposure-level EAD and RWA.

    It also writes its quarantine, enriched side tables, exposure results and reports to the output folder (see
    plans.run and session.output_root).
    """
    run = _run(spark, data_dir, staged=True)
    return run_plan.run_capital_batch(spark, data_dir, run.output_dir, run=run).capital_batch


def _report_lines(spark, data_dir) -> DataFrame:
    return _run(spark, data_dir, staged=True).report_lines


def leaf_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.leaf_totals(_run(spark, data_dir, staged=True).capital)


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_lines(spark, data_dir)


def mitigation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.mitigation_split(_report_lines(spark, data_dir))


def _report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the reports by its name, stored in line order."""
    run = _run(spark, data_dir, staged=True)
    return _written(run, name, run_plan.in_line_order(getattr(report, name)(run.report_lines)))


def report_on_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "report_on_balance")


def report_off_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "report_off_balance")


def report_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "report_combined")


def report_rwa_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.rwa_share(_report_lines(spark, data_dir))


def top_customers_by_rwa(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Concentration report: the n customers with the largest RWA after mitigation."""
    run = _run(spark, data_dir, staged=True)
    return report.top_customers(run.capital_batch, run.counterparty_landing.settled, n)


def exposure_movement(spark: SparkSession, data_dir: str, from_date: str = "2026-10-31", to_date: str = "2026-11-30") -> DataFrame:
    """Change in EAD and RWA of each exposure between two run dates of the written results."""
    return movement.exposure_movement(_run(spark, data_dir).raw["run_result"], from_date, to_date)


def rwa_flow_statement(spark: SparkSession, data_dir: str, from_date: str = "2026-10-31", to_date: str = "2026-11-30") -> DataFrame:
    """Why the RWA of each asset class moved between two run dates of the written results."""
    return movement.rwa_flow_statement(_run(spark, data_dir).raw["run_result"], from_date, to_date)


def report_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and amounts of the exposure extract by where they end, checked against the combined report."""
    run = _run(spark, data_dir, staged=True)
    totals = audit.report_control_totals(run.raw["exposure"], run.exposure_landing.quarantine, run.capital)
    totals = materialize(totals, "control-totals")
    audit.check_against_report(totals, report.report_combined(run.report_lines))
    return totals


def unmatched_ids_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that point at nothing in the table they refer to, with the amounts the run ignores for it."""
    run = _run(spark, data_dir)
    exposures = materialize(run.exposure_landing.settled.select("exposure_id", "customer_id", "outstanding"), "ids")
    return audit.unmatched_ids(
        exposures, run.counterparty_landing.settled, run.collateral_landing.settled, run.guarantee_landing.settled, run.netting, run.overdrafts, run.cards
    )


def ead_rwa_by_sub_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """EAD and unmitigated RWA by asset class and sub-class."""
    batch = _run(spark, data_dir, staged=True).capital_batch
    return batch.groupBy("asset_class", "asset_sub_class").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("ead_before_on") + F.col("ead_before_off")).alias("ead"),
        F.coalesce(F.sum("rwa_total_without_crm"), F.lit(0.0)).alias("rwa_without_crm"),
        F.count_if(F.col("rw_status") == "UNMAPPED").alias("unmapped"),
    )


def customer_protection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: exposure, protection and EAD before and after mitigation."""
    capital_rows = _run(spark, data_dir, staged=True).capital
    return capital_rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_exposures"),
        F.sum(F.col("gross").cast("double")).alias("gross"),
        F.sum("coll_amt").alias("collateral"),
        F.sum(F.col("netting_amt").cast("double")).alias("netting"),
        F.sum("guarantee_amt").alias("guarantee"),
        F.sum(F.col("ead_before_on") + F.col("ead_before_off")).alias("ead_before"),
        F.sum(F.col("ead_after_on") + F.col("ead_after_off")).alias("ead_after"),
        F.sum("rwa_total").alias("rwa"),
    )


def unmapped_keys_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir, staged=True)
    return quality.unmapped_keys(run.counterparty_landing.settled, run.classified, run.collateral, run.params)


def output_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exposure results in the 57-column export layout."""
    return _run(spark, data_dir, staged=True).exposure_results


def rescore_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch, keep its side tables, then recompute the exposures against the stored tables only."""
    folder = scratch_folder(spark, "rescore")
    since = staged_count(spark)
    run_plan.run_capital_batch(spark, data_dir, folder)
    release_staged(spark, since)  # the side tables are stored, and nothing else of the batch is read again
    rescored = run_plan.RescoreRun(spark, data_dir, folder).capital_batch
    release_staged(spark, since, keep=1)
    return rescored


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows set aside by each landing, per table and reason (NO_CUSTOMER, CONFLICT)."""
    run = _run(spark, data_dir)
    landed = {
        "exposure": run.exposure_landing,
        "counterparty": run.counterparty_landing,
        "scra": run.questionnaire_landing,
        "collateral": run.collateral_landing,
        "guarantee": run.guarantee_landing,
    }
    parts = [
        result.quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "reason", "n")
        for name, result in landed.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def restatement_impact(spark: SparkSession, data_dir: str, close: str = restatement.CLOSE) -> DataFrame:
    """Each customer's figures before and after the exposure corrections extracted from `close` on."""
    return restatement.restatement_impact(_run(spark, data_dir, staged=True), close)


def rule_settings_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined report under each doubtful rule setting, beside the established one."""
    return scenarios.rule_settings_impact(_run(spark, data_dir, staged=True))


def stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined report when property values fall, customers are downgraded or defaults spread."""
    return scenarios.stress_test(_run(spark, data_dir, staged=True))


def rwa_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """EAD and RWA per asset class at the next four quarter-ends, if the book runs off without new business."""
    return runoff.rwa_runoff(_run(spark, data_dir, staged=True))


def collateral_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exposure's collateral and RWA if collateral covered the highest weights of its customer first."""
    return mitigation.collateral_waterfall(_run(spark, data_dir, staged=True).capital)


def exposure_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of each exposure with the time it was valid, from the history that the extract is added to."""
    run = _run(spark, data_dir)
    store = scratch_folder(spark, "history")
    history.add_extract(spark, store, run.raw["exposure"])
    return history.read_history(spark, store)


def amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size distribution of facilities per run date and asset class, from stored summaries."""
    store = scratch_folder(spark, "summaries")
    distribution.add_run_dates(_run(spark, data_dir).raw["run_result"], store)
    return distribution.amount_distribution(distribution.read_summaries(spark, store))
