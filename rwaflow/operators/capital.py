"""Exposure at default after mitigation and risk-weighted assets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rwaflow.operators.mitigation import with_guarantor_rwa

ON_BALANCE = "N/A"


def with_ead_after_crm(exposures: DataFrame) -> DataFrame:
    """EAD after mitigation, floored at 0; collateral, netting and guarantee apply after the CCF."""
    on = F.col("ccf_code") == ON_BALANCE
    mitigation = (
        F.coalesce(F.col("coll_amt"), F.lit(0.0))
        + F.coalesce(F.col("netting_amt").cast("double"), F.lit(0.0))
        + F.coalesce(F.col("guarantee_amt"), F.lit(0.0))
    )
    return exposures.withColumns(
        {
            "ead_after_on": F.when(on, F.greatest(F.lit(0.0), F.col("ead_before_on") - mitigation)).otherwise(F.lit(0.0)),
            "ead_after_off": F.when(~on, F.greatest(F.lit(0.0), F.col("ead_before_off") - mitigation)).otherwise(F.lit(0.0)),
        }
    )


def with_rwa(exposures: DataFrame, guarantee_rwas: DataFrame) -> DataFrame:
    """As with_substituted_rwa, from the RWA of each guarantee."""
    return with_substituted_rwa(with_guarantor_rwa(exposures, guarantee_rwas))


def with_substituted_rwa(exposures: DataFrame) -> DataFrame:
    """rwa_on_balance and rwa_off_balance with guarantor risk (guarantor_rwa) substituted, then the totals.

    The guaranteed part carries the guarantor's weight: each exposure adds its share of the RWA of the
    customer's guarantors weighted below it. Protection is not capped at the exposure.
    """
    on = F.col("ccf_code") == ON_BALANCE
    w = F.col("rw_cc")
    substituted = F.col("guarantor_rwa")
    rwa_on_balance = F.when(~on, F.lit(0.0)).when(w.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(0.0), F.col("ead_after_on") * w + substituted)
    )
    rwa_off_balance = F.when(on, F.lit(0.0)).when(w.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(0.0), F.col("ead_after_off") * w + substituted)
    )
    df = exposures.withColumns({"rwa_on_balance": rwa_on_balance, "rwa_off_balance": rwa_off_balance}).drop("guarantor_rwa")
    return with_rwa_totals(df)


def with_rwa_totals(exposures: DataFrame) -> DataFrame:
    """Totals with and without mitigation; all NULL with rw_status UNMAPPED when no weight was found."""
    w = F.col("rw_cc")
    mapped = w.isNotNull()

    def when_mapped(c):
        return F.when(mapped, c)

    return exposures.withColumns(
        {
            "rwa_on": when_mapped(F.col("rwa_on_balance")),
            "rwa_off": when_mapped(F.col("rwa_off_balance")),
            "rwa_total": when_mapped(F.col("rwa_on_balance") + F.col("rwa_off_balance")),
            "rwa_on_without_crm": when_mapped(F.col("ead_before_on") * w),
            "rwa_off_without_crm": when_mapped(F.col("ead_before_off") * w),
            "rwa_total_without_crm": when_mapped(F.col("ead_before_on") * w + F.col("ead_before_off") * w),
            "rw_status": F.when(mapped, F.lit("OK")).otherwise(F.lit("UNMAPPED")),
        }
    )
