"""Landing: raw extracts become typed, keyed tables; rows that cannot be settled go to quarantine.

Every landing returns the settled table and a quarantine table with a `reason` column. Nothing is
collected: de-duplication and conflict checks are aggregations keyed on the table's own key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rwaflow.functions.amounts import amount_columns, zero_if_null
from rwaflow.schemas import EXPOSURE, EXPOSURE_AMOUNTS, EXPOSURE_RENAMES

NO_CUSTOMER = "NO_CUSTOMER"
CONFLICT = "CONFLICT"


@dataclass
class Landed:
    settled: DataFrame
    quarantine: DataFrame


def _quarantine(df: DataFrame, reason: str) -> DataFrame:
    return df.withColumn("reason", F.lit(reason))


def latest_versions(rows: DataFrame, key: str = "exposure_id", order: str = "extracted_at") -> DataFrame:
    """One row per key: the version with the latest `order` value, columns unchanged.

    Rows equal in (key, order) are copies, so a tie may pick either. The aggregation is keyed on the
    facility and combines map-side, so a facility with many versions costs one row per task. The result is still dealt
    out by the key, so joins on it need not shuffle it again.
    """
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*(c for c in rows.columns if c != key)), order).alias("latest"))
    return latest.select(*(key if c == key else F.col(f"latest.{c}").alias(c) for c in rows.columns))


def parse_exposure_columns(latest: DataFrame) -> DataFrame:
    """Typed exposure columns: amounts parsed with `_is_na` flags, codes renamed and copied unchanged."""
    amounts: dict = {}
    for raw_name, name in EXPOSURE_AMOUNTS.items():
        amounts.update(amount_columns(F.col(raw_name), name))
    out = [F.col("exposure_id"), F.col("customer_id")]
    for raw_name in ("asset_class_final", "exposure_sub_type_code", "asset_class_manual", "era_product_type"):
        out.append(F.col(raw_name).alias(EXPOSURE_RENAMES[raw_name]))
    for name in ("outstanding_orig", "outstanding", "interest", "fees", "provision"):
        out += [amounts[name].alias(name), amounts[f"{name}_is_na"].alias(f"{name}_is_na")]
    out += [
        F.col("exposure_currency").alias("currency"),
        F.col("exposure_original_date").alias("start_date"),
        F.col("exposure_maturity_date").alias("maturity_date"),
        F.col("reporting_date"),
        F.col("past_due_flag"),
        F.col("rating_agency_code").alias("issue_agency"),
        F.col("specific_rating_covered_bond").alias("issue_rating"),
        F.col("extracted_at"),
    ]
    return latest.select(*out)


def land_exposures(raw_exposures: DataFrame, quarantine_keyless: bool = True) -> Landed:
    """exposure_landing: latest version per facility, parsed; a keyless latest version is quarantined."""
    latest = latest_versions(raw_exposures.select(*EXPOSURE.fieldNames()))
    keyless = F.col("customer_id").isNull()
    if quarantine_keyless:
        settled = parse_exposure_columns(latest.where(~keyless))
    else:
        settled = parse_exposure_columns(latest)
    return Landed(settled, _quarantine(latest.where(keyless), NO_CUSTOMER))


def _one_row_per_key(raw: DataFrame, key: str) -> Landed:
    """Exact repeats count once; a key with several distinct rows is quarantined whole (CONFLICT)."""
    keyed = raw.where(F.col(key).isNotNull())
    # The least and the greatest row of a key are equal if all are; both combine before the shuffle.
    row = F.struct(*raw.columns)
    seen = keyed.groupBy(F.col(key).alias("_key")).agg(F.min(row).alias("_least"), F.max(row).alias("_greatest"))
    agree = F.col("_least").eqNullSafe(F.col("_greatest"))
    settled = seen.where(agree).select("_least.*")
    disputed = seen.where(~agree).select("_key")
    conflicts = _quarantine(keyed.join(disputed, F.col(key) == F.col("_key"), "left_semi").dropDuplicates(), CONFLICT)
    keyless = _quarantine(raw.where(F.col(key).isNull()), NO_CUSTOMER)
    return Landed(settled, keyless.unionByName(conflicts))


def land_counterparties(raw: DataFrame) -> Landed:
    """counterparty_landing: one row per customer, keyless and conflicting customers quarantined."""
    landed = _one_row_per_key(raw, "customer_id")
    settled = landed.settled.select(
        "customer_id",
        "customer_name",
        F.col("cpty_type").alias("raw_type"),
        F.col("cpty_sub_type").alias("raw_sub_type"),
        F.col("rating_agency_code").alias("agency"),
        F.col("customer_rating").alias("rating"),
        F.col("borrower_income_source_curr").alias("income_currency"),
        "reporting_date",
    )
    return Landed(settled, landed.quarantine)


def land_questionnaires(raw: DataFrame) -> Landed:
    """questionnaire_scan: one row per bank customer with its eight answers copied unchanged."""
    landed = _one_row_per_key(raw, "customer_id")
    return Landed(landed.settled.select("customer_id", *[f"q{i}" for i in range(1, 9)]), landed.quarantine)


def land_collateral(raw: DataFrame) -> Landed:
    """collateral_landing: one row per item (repeats are copies), keyless items quarantined."""
    items = raw.drop("coll_description").dropDuplicates(["collateral_id"])
    value = amount_columns(F.col("coll_value"), "value")
    settled = items.where(F.col("customer_id").isNotNull()).select(
        "collateral_id",
        "customer_id",
        "coll_type",
        F.col("coll_ccy").alias("currency"),
        F.col("eligible_real_estate").alias("real_estate_flag"),
        value["value"].alias("value"),
        value["value_is_na"].alias("value_is_na"),
        F.col("coll_original_date").alias("start_date"),
        F.col("coll_maturity_date").alias("maturity_date"),
        "reporting_date",
        F.col("coll_sec_issuer_rating").alias("issuer_rating"),
    )
    return Landed(settled, _quarantine(items.where(F.col("customer_id").isNull()), NO_CUSTOMER))


def land_guarantees(raw: DataFrame) -> Landed:
    """guarantee_landing: one row per guarantee (repeats are copies), keyless guarantees quarantined."""
    items = raw.dropDuplicates(["guarantee_id"])
    value = amount_columns(F.col("guarantee_value"), "value")
    settled = items.where(F.col("customer_id").isNotNull()).select(
        "guarantee_id",
        "customer_id",
        F.col("currency_of_guarantee").alias("currency"),
        F.col("eligible_guarantee_flag").alias("eligible_flag"),
        value["value"].alias("value"),
        value["value_is_na"].alias("value_is_na"),
        F.col("guarantee_original_date").alias("start_date"),
        F.col("guarantee_remaining_date").alias("maturity_date"),
        "reporting_date",
        "guarantor_rw",
    )
    return Landed(settled, _quarantine(items.where(F.col("customer_id").isNull()), NO_CUSTOMER))


def netting_amounts(raw: DataFrame) -> DataFrame:
    """fill_defaults: every netting row (repeats and keyless rows included) with its value, NULL as 0."""
    value = amount_columns(F.col("netting_exposure_value"), "value")["value"]
    return raw.select("exposure_id", zero_if_null(value).alias("value"))


def unique_accounts(raw: DataFrame, key: str) -> DataFrame:
    """Overdraft and card histories: rows equal in the account number are copies and count once."""
    return raw.dropDuplicates([key])
