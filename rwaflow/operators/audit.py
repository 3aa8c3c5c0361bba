"""Audits for whoever signs the capital report: what the run left out, and which ids point at nothing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rwaflow.functions.amounts import amount_columns
from rwaflow.operators.report import LEAVES, TOP_LEVEL_LINES, leaf_of_exposure
from rwaflow.schemas import MONEY

STAGES = ("SUPERSEDED", "NO_CUSTOMER", "NOT_REPORTED", "NO_WEIGHT", "REPORTED")
ROUNDING = 1e-9  # share of a total by which sums of doubles may differ between two orders of adding


def report_control_totals(raw: DataFrame, keyless: DataFrame, capital: DataFrame) -> DataFrame:
    """Every raw exposure row under the first stage that fits it, with the amounts that end there.

    `raw` is the exposure extract, `keyless` its latest versions without a customer, `capital` one row per exposure with
    outstanding, EAD and RWA. What is in `raw` but in neither of the others are superseded versions.
    """
    nothing = F.lit(0).cast("decimal(32,4)")
    outstanding = amount_columns(F.col("outstanding_amt_lcy"), "outstanding")["outstanding"]
    sums = [F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("outstanding"), nothing).alias("outstanding")]
    stage = F.when(F.coalesce(leaf_of_exposure().isin(*LEAVES), F.lit(False)), F.when(F.col("rw_status") == "UNMAPPED", 4).otherwise(5)).otherwise(3)
    settled = capital.withColumn("stage_no", stage).groupBy("stage_no").agg(
        *sums, F.sum(F.col("ead_after_on") + F.col("ead_after_off")).alias("ead"), F.sum("rwa_total").alias("rwa")
    )
    no_figures = [F.lit(None).cast("double").alias(name) for name in ("ead", "rwa")]
    unkeyed = keyless.select(outstanding.alias("outstanding")).agg(*sums).select(F.lit(2).alias("stage_no"), "*", *no_figures)
    every = raw.select(outstanding.alias("outstanding")).agg(*sums).select(F.lit(1).alias("stage_no"), "*", *no_figures)
    # Superseded rows are those of the extract less all that went further.
    taken = settled.unionByName(unkeyed).select(F.lit(1).alias("stage_no"), -F.col("n_rows"), -F.col("outstanding"), *no_figures)
    parts = every.union(taken).unionByName(unkeyed).unionByName(settled)
    names = raw.sparkSession.createDataFrame([(i, name) for i, name in enumerate(STAGES, 1)], "stage_no int, stage string")
    figures = {name: F.when(F.col("stage_no") > 2, F.coalesce(F.sum(name), F.lit(0.0))).alias(name) for name in ("ead", "rwa")}
    return names.join(parts, "stage_no", "left").groupBy("stage_no", "stage").agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum("outstanding"), nothing).cast("decimal(32,4)").alias("outstanding"),
        *figures.values(),
    )


def check_against_report(totals: DataFrame, combined: DataFrame) -> None:
    """Raise ValueError unless the reported stages of `totals` add up to the top-level lines of the combined report."""
    ours = totals.where("stage_no >= 4").agg(F.sum("outstanding").cast("double"), F.sum("ead"), F.sum("rwa")).first()
    theirs = combined.where(F.col("line_no").isin(*TOP_LEVEL_LINES)).agg(F.sum("outstanding"), F.sum("ead_after_crm"), F.sum("rwa_with_crm")).first()
    for name, a, b in zip(("outstanding", "ead", "rwa"), ours, theirs):
        if abs(a - b) > ROUNDING * max(abs(a), abs(b), 1.0):
            raise ValueError(f"{name} of the reported exposures is {a}, but the report's lines add up to {b}")


def unmatched_ids(
    exposures: DataFrame, customers: DataFrame, collateral: DataFrame, guarantees: DataFrame, netting: DataFrame, overdrafts: DataFrame, cards: DataFrame
) -> DataFrame:
    """Ids without a row in the table they refer to, with the number of rows and the amounts concerned.

    All tables are landed ones, so a quarantined exposure or customer counts as absent. Each side is reduced to its ids
    before they are compared.
    """
    owners = exposures.select(F.col("customer_id").alias("id")).distinct()
    accounts = exposures.select(F.col("exposure_id").alias("id"))
    no_amount = F.lit(None).cast(MONEY)
    zero = F.lit(0).cast(MONEY)
    references = [
        ("EXPOSURE_CUSTOMER", exposures, "customer_id", F.coalesce("outstanding", zero), customers.select(F.col("customer_id").alias("id"))),
        ("COLLATERAL_OWNER", collateral, "customer_id", F.coalesce("value", zero), owners),
        ("GUARANTEE_OWNER", guarantees, "customer_id", F.coalesce("value", zero), owners),
        ("NETTING_EXPOSURE", netting, "exposure_id", F.coalesce("value", zero), accounts),
        ("OVERDRAFT_EXPOSURE", overdrafts, "loan_account_no", no_amount, accounts),
        ("CARD_EXPOSURE", cards, "card_account_no", no_amount, accounts),
    ]
    found = []
    for name, rows, key, amount, known in references:
        ids = rows.select(F.col(key).alias("id"), amount.alias("amount")).groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
        found.append(ids.join(known, "id", "left_anti").select(F.lit(name).alias("reference"), "id", "n", F.col("amount").cast("decimal(32,4)").alias("amount")))
    return reduce(DataFrame.unionByName, found)
