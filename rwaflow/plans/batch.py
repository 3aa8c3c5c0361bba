"""The month-end capital run, stage by stage.

`CapitalRun` builds every intermediate table lazily and at most once per run object. Queries take the
stage they need; the batch job materialises the classified exposures once (written to the shared
checkpoint folder) because mitigation, the reports and the written tables all read them.

Stages:
  landing        raw extracts -> settled tables + quarantine
  customers      counterparty type, rating code, income currency
  protection     collateral and guarantee item columns up to their shares
  classified     exposure columns up to the risk weight
  credited       maturity adjustments; collateral, netting and guarantees credited
  capital        EAD after mitigation; RWA with guarantor substitution and totals
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rwaflow.operators import accounts, capital, classify, counterparty, mitigation, protection, report
from rwaflow.session import materialize, output_root, sizes_unpacked
from rwaflow.settings import DEFAULTS, RuleSettings
from rwaflow.sources import landing
from rwaflow.sources.params import ParameterSet
from rwaflow.sources.raw import RawTables

# Columns of the narrow exposure frame that mitigation and capital work on.
MITIGATION_COLUMNS = [
    "exposure_id",
    "customer_id",
    "currency",
    "residual_maturity",
    "rw_cc",
    "exposure_share",
    "netting_amt",
    "ccf_code",
    "ead_before_on",
    "ead_before_off",
    "asset_class",
    "asset_sub_class",
    "outstanding",
    "interest",
    "fees",
    "gross",
]

CAPITAL_BATCH_COLUMNS = [
    "exposure_id", "customer_id", "asset_class", "asset_sub_class", "ccf_code", "rw_cc", "exposure_share",
    "coll_amt", "netting_amt", "guarantee_amt", "ead_before_on", "ead_before_off", "ead_after_on",
    "ead_after_off", "rwa_on", "rwa_off", "rwa_total", "rwa_on_without_crm", "rwa_off_without_crm",
    "rwa_total_without_crm", "rw_status",
]

OUTPUT_PROJECTION_COLUMNS = [
    "exposure_id", "customer_id", "source_class", "sub_type_code", "manual_class", "product_type",
    "outstanding_orig", "outstanding", "interest", "fees", "currency", "start_date", "maturity_date",
    "reporting_date", "provision", "past_due_flag", "issue_agency", "issue_rating", "original_maturity",
    "residual_maturity", "income_currency", "cpty_type", "cpty_sub_type", "retail_amount", "retail_flag",
    "transactor_flag", "regulatory_retail_flag", "product", "sub_product", "asset_class", "asset_sub_class",
    "provision_ratio", "provision_band", "exposure_rating", "ltv", "ltv_band", "ccf_code", "re_eligible", "rw_key",
    "risk_weight", "rw_cc", "exposure_share", "coll_maturity_adjusted", "coll_amt", "netting_amt",
    "guar_maturity_adjusted", "guarantee_amt", "ead_before_on", "ead_before_off", "ead_after_on", "ead_after_off",
    "rwa_on", "rwa_off", "rwa_total", "rwa_on_without_crm", "rwa_off_without_crm", "rwa_total_without_crm",
]


_PARAMETERS: dict[tuple[str, str], ParameterSet] = {}


def parameters_for(spark: SparkSession, data_dir: str, grid: DataFrame) -> ParameterSet:
    """The parameter set of a workbook, derived once per session and folder (the grid is small and fixed)."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _PARAMETERS:
        _PARAMETERS[key] = ParameterSet(grid)
    return _PARAMETERS[key]


def forget_parameters() -> None:
    """Drop the derived parameter sets, so that the next run reads its workbook again."""
    _PARAMETERS.clear()


class CapitalRun:
    """One run over the raw tables in `data_dir` (one `<table>.parquet` per extract)."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet", materialize_stages: bool = False, settings: RuleSettings = DEFAULTS):
        self.spark = spark
        self.raw = RawTables(spark, data_dir, fmt)
        self.data_dir = data_dir
        self.materialize_stages = materialize_stages
        self.settings = settings
        self.mitigates = False  # whether the exposures that are stored next need their netting amounts

    @cached_property
    def output_dir(self) -> str:
        """Folder of the tables that jobs over this run write."""
        return output_root(self.spark)

    @cached_property
    def params(self) -> ParameterSet:
        return parameters_for(self.spark, self.data_dir, self.raw["param_sheet"])

    # ---- landing -------------------------------------------------------------------------------------
    @cached_property
    def exposure_landing(self) -> landing.Landed:
        return landing.land_exposures(self.raw["exposure"])

    @cached_property
    def counterparty_landing(self) -> landing.Landed:
        return landing.land_counterparties(self.raw["counterparty"])

    @cached_property
    def questionnaire_landing(self) -> landing.Landed:
        return landing.land_questionnaires(self.raw["scra"])

    @cached_property
    def collateral_landing(self) -> landing.Landed:
        return landing.land_collateral(self.raw["collateral"])

    @cached_property
    def guarantee_landing(self) -> landing.Landed:
        return landing.land_guarantees(self.raw["guarantee"])

    @cached_property
    def netting(self) -> DataFrame:
        return landing.netting_amounts(self.raw["netting"])

    @cached_property
    def overdrafts(self) -> DataFrame:
        return landing.unique_accounts(self.raw["overdraft"], "loan_account_no")

    @cached_property
    def cards(self) -> DataFrame:
        return landing.unique_accounts(self.raw["card_account"], "card_account_no")

    # ---- customers and accounts ----------------------------------------------------------------------
    @cached_property
    def customer_attributes(self) -> DataFrame:
        return counterparty.customer_attributes(
            self.counterparty_landing.settled, self.questionnaire_landing.settled, self.params
        )

    @cached_property
    def overdraft_flags(self) -> DataFrame:
        return accounts.overdraft_transactor(self.overdrafts)

    @cached_property
    def card_flags(self) -> DataFrame:
        return accounts.card_transactor(self.cards)

    # ---- protection ----------------------------------------------------------------------------------
    @cached_property
    def collateral(self) -> DataFrame:
        return self._stage(protection.classify_collateral(self.collateral_landing.settled, self.params), "collateral")

    @cached_property
    def guarantees(self) -> DataFrame:
        return self._stage(protection.classify_guarantees(self.guarantee_landing.settled), "guarantees")

    # ---- exposure classification ---------------------------------------------------------------------
    @cached_property
    def landed_exposures(self) -> DataFrame:
        """The settled exposures, with transactor flag and netting, as a stage of its own for runs that start from them."""
        self.mitigates = True
        return self._stage(self._with_accounts(self.exposure_landing.settled), "landed")

    @cached_property
    def exposures_shared(self) -> DataFrame:
        """Landed exposures with their customer's gross total and their share of it, from the exposures alone."""
        rows = classify.with_basics(self.exposure_landing.settled, self.settings)
        totals = classify.exposure_customer_sums(rows).select("customer_id", "customer_gross")
        return classify.with_exposure_share(rows.join(totals, "customer_id", "left"))

    def _with_accounts(self, exposures: DataFrame) -> DataFrame:
        """Add what other tables hold under an exposure's id: the transactor flag and, for mitigation, the netting amount.

        Stored stages take them while the exposures are still dealt out by their id after landing.
        """
        if "transactor_flag" not in exposures.columns:
            exposures = accounts.attach_transactor(exposures, self.overdraft_flags, self.card_flags)
        if self.mitigates and "netting_amt" not in exposures.columns:
            exposures = mitigation.with_exposure_netting(exposures, self.netting)
        return exposures

    @cached_property
    def exposures_basic(self) -> DataFrame:
        """Row-level exposure columns: maturities, gross, retail amount, provision, CCF, EAD before CRM."""
        rows = self.exposure_landing.settled
        df = classify.with_basics(self._with_accounts(rows) if self.materialize_stages else rows, self.settings)
        df = classify.with_provision_band(df, self.params, self.settings)
        return self._stage(classify.with_ead_before_crm(classify.with_ccf(df, self.params, self.settings)), "exposures")

    @cached_property
    def customer_table(self) -> DataFrame:
        table = classify.customer_table(
            classify.exposure_customer_sums(self.exposures_basic),
            self.customer_attributes,
            classify.collateral_customer_sums(self.collateral_landing.settled),
            self.params,
        )
        return self._stage(table, "customers")

    @cached_property
    def exposures_with_customer(self) -> DataFrame:
        """Row-level columns plus transactor flag and the customer table (attributes and sums)."""
        return self._with_accounts(self.exposures_basic).join(self.customer_table, "customer_id", "left")

    @cached_property
    def exposures_retail(self) -> DataFrame:
        df = classify.with_retail_tests(
            self.exposures_with_customer, classify.granularity_total(self.customer_table), self.params
        )
        return classify.with_exposure_share(df)

    @cached_property
    def exposures_asset_class(self) -> DataFrame:
        df = classify.with_product(self.exposures_retail, self.params)
        return classify.with_asset_class(df, self.params)

    @cached_property
    def classified_unadjusted(self) -> DataFrame:
        """Every classification column up to rw_cc."""
        df = classify.with_exposure_rating(self.exposures_asset_class, self.params)
        df = classify.with_ltv(df, self.params)
        return classify.with_risk_weight(df, self.params, self.settings)

    @cached_property
    def classified(self) -> DataFrame:
        """Classified exposures, with the maturity adjustment of collateral; materialised once when the run asks."""
        return self._stage(mitigation.with_collateral_adjustment(self.classified_unadjusted, self.collateral, self.exposures_basic), "classified")

    @cached_property
    def weighted(self) -> DataFrame:
        """The exposures with every classification column, stored for the tables that show them all."""
        self.mitigates = True
        return self._stage(self._with_accounts(self.classified_unadjusted), "weighted")

    @cached_property
    def claims(self) -> DataFrame:
        """The exposures that mitigation starts from.

        They have every classification column if the run has stored those. Otherwise only the columns that mitigation needs
        are computed and stored: all are more than twice as large, and reports do not show them.
        """
        if "weighted" in vars(self):
            return self.weighted
        self.mitigates = True
        return self._stage(self._with_accounts(self.classified_unadjusted).select(*MITIGATION_COLUMNS), "claims")

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise a stage read by several later steps (see session.materialize), when the run asks."""
        if not self.materialize_stages:
            return df
        with sizes_unpacked(self.spark):
            return materialize(df, name)

    # ---- mitigation and capital ----------------------------------------------------------------------
    def _credited(self, claims: DataFrame) -> DataFrame:
        return mitigation.with_protection(claims, self.collateral, self.guarantees, self.params.rules.fx_haircut)

    @cached_property
    def credited(self) -> DataFrame:
        """Exposures with both maturity adjustments, collateral, netting and guarantee amounts and their guarantors' RWA."""
        return self._stage(self._credited(self.claims), "credited")

    @cached_property
    def capital(self) -> DataFrame:
        """Every mitigation, EAD and RWA column per exposure."""
        return capital.with_substituted_rwa(capital.with_ead_after_crm(self.credited))

    @cached_property
    def allocated_collateral(self) -> DataFrame:
        return mitigation.allocate_collateral(self.collateral, self.credited)

    @cached_property
    def allocated_guarantees(self) -> DataFrame:
        return mitigation.allocate_guarantees(self.guarantees, self.credited)

    @cached_property
    def guarantee_rwas(self) -> DataFrame:
        return mitigation.guarantee_rwa(self.allocated_guarantees, self.credited)

    @cached_property
    def report_lines(self) -> DataFrame:
        """The 26 report lines with every measure (read by each report, so computed once)."""
        return self._stage(report.hierarchy_rollup(report.leaf_totals(self.capital)), "report_lines")

    @cached_property
    def capital_batch(self) -> DataFrame:
        cols = [F.col(c).cast("double").alias(c) if c == "netting_amt" else F.col(c) for c in CAPITAL_BATCH_COLUMNS]
        return self.capital.select(*cols)

    def mitigated_columns(self) -> DataFrame:
        return self.capital.select(
            "exposure_id", F.col("coll_amt"), F.col("netting_amt").cast("double").alias("netting_amt"),
            "guar_maturity_adjusted", "guarantee_amt", "ead_before_on", "ead_before_off", "ead_after_on",
            "ead_after_off",
        )

    @cached_property
    def exposure_results(self) -> DataFrame:
        """The 57-column exposure results (classification, mitigation, EAD and RWA)."""
        weighted = self.weighted  # first, so that mitigation keeps every column if it has not run yet
        rows = self.capital
        if not set(weighted.columns) <= set(rows.columns):
            rows = capital.with_substituted_rwa(capital.with_ead_after_crm(self._credited(weighted)))
        doubles = {name: F.col(name).cast("double") for name in ("retail_amount", "netting_amt")}
        return rows.withColumns(doubles).select(*OUTPUT_PROJECTION_COLUMNS)
