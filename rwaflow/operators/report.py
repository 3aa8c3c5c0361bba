"""Capital reports: leaf totals, the 26-line asset-class hierarchy, the on/off-balance split and RWA shares.

The whole report is one aggregation of the exposure results by leaf code (a handful of rows), joined to
a small bridge table that lists which leaves each report line adds up. The hierarchy is ragged, so it is a
bridge join rather than ROLLUP.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The 27 report leaf codes (asset sub-classes), in report order.
LEAVES = (
    "CASH", "VAMC", "DATC", "SOVEREIGN", "PSE", "MDB", "DOM_CIS", "FOR_CIS", "COVERED BOND RATED",
    "COVERED BOND UNRATED", "CORP_GEN", "SME", "SL", "REGULATORY RETAIL", "TRANSACTOR", "REG_RETAIL_SME",
    "OTHER RETAIL", "CRE_INC", "CRE_GEN", "RRE_INC", "RRE_GEN", "ADC", "ADC_RRE", "BAD_DEBT",
    "BAD_DEBT_RRE_GEN", "EQUITY_INV", "OTHER ASSETS",
)

# The 26 report lines in order, each with the leaves it adds up (a parent lists its children's leaves).
LINES = (
    ("CASH, GOLD AND CASH EQUIVALENT", ("CASH",)),
    ("EXPOSURE TO SOVEREIGNS", ("VAMC", "DATC", "SOVEREIGN")),
    ("VAMC/DATC", ("VAMC", "DATC")),
    ("SOVEREIGN", ("SOVEREIGN",)),
    ("EXPOSURE TO PSEs", ("PSE",)),
    ("EXPOSURE TO MDBs", ("MDB",)),
    ("EXPOSURE TO BANKS", ("DOM_CIS", "FOR_CIS", "COVERED BOND RATED", "COVERED BOND UNRATED")),
    ("EXPOSURE TO CORPORATES", ("CORP_GEN", "SME", "SL")),
    ("GENERAL CORPORATE EXPOSURE", ("CORP_GEN", "SME")),
    ("SPECIALIZED LENDING EXPOSURE", ("SL",)),
    ("RETAIL EXPOSURES", ("REGULATORY RETAIL", "TRANSACTOR", "REG_RETAIL_SME", "OTHER RETAIL")),
    ("REGULATORY RETAIL", ("REGULATORY RETAIL",)),
    ("TRANSACTORS", ("TRANSACTOR",)),
    ("REGULATORY RETAIL SME", ("REG_RETAIL_SME",)),
    ("OTHER RETAIL", ("OTHER RETAIL",)),
    ("REAL ESTATE EXPOSURE", ("CRE_INC", "CRE_GEN", "RRE_INC", "RRE_GEN", "ADC", "ADC_RRE")),
    ("COMMERCIAL REAL ESTATE", ("CRE_INC", "CRE_GEN")),
    ("INCOME PRODUCING CRE", ("CRE_INC",)),
    ("GENERAL CRE", ("CRE_GEN",)),
    ("RESIDENTIAL REAL ESTATE", ("RRE_INC", "RRE_GEN")),
    ("INCOME PRODUCING RRE", ("RRE_INC",)),
    ("GENERAL RRE", ("RRE_GEN",)),
    ("LAND ACQUISITION, DEVELOPMENT AND CONSTRUCTION", ("ADC", "ADC_RRE")),
    ("DEFAULTED EXPOSURES", ("BAD_DEBT", "BAD_DEBT_RRE_GEN")),
    ("SUBORDINATED DEBT AND EQUITY", ("EQUITY_INV",)),
    ("OTHER ASSETS", ("OTHER ASSETS",)),
)

# Lines that are not part of another line; their sum is the report total.
TOP_LEVEL_LINES = (1, 2, 5, 6, 7, 8, 11, 16, 24, 25, 26)

# The sub-class given to transactors, reported under the TRANSACTOR leaf.
TRANSACTOR_SUB_CLASS = "RETAIL"

MEASURES = (
    "ead_before_on", "ead_before_off", "coll_amt", "netting_amt", "guarantee_amt", "rwa_on", "rwa_off",
    "rwa_on_without_crm", "rwa_off_without_crm", "outstanding", "interest", "fees", "ead_after_on", "ead_after_off",
)

MITIGATIONS = ("coll", "netting", "guarantee")

REPORT_COLUMNS = (
    "line_no", "line", "ead_before_crm", "coll_amt", "netting_amt", "guarantee_amt", "rwa_with_crm",
    "rwa_without_crm", "pct_of_rwa", "outstanding", "interest", "fee", "ead_after_crm", "total",
)


def leaf_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(leaf,) for leaf in LEAVES], "leaf string")


def bridge_table(spark: SparkSession) -> DataFrame:
    rows = [(i, line, leaf) for i, (line, leaves) in enumerate(LINES, start=1) for leaf in leaves]
    return spark.createDataFrame(rows, "line_no int, line string, leaf string")


def leaf_of_exposure() -> Column:
    """The report leaf of an exposure, from its asset_sub_class."""
    return F.when(F.col("asset_sub_class") == TRANSACTOR_SUB_CLASS, F.lit("TRANSACTOR")).otherwise(F.col("asset_sub_class"))


def leaf_totals(results: DataFrame) -> DataFrame:
    """Sum every measure per leaf; all 27 leaves appear, with 0 when no exposure falls in a leaf.

    `results` holds one row per exposure with asset_sub_class and the MEASURES columns.
    """
    spark = results.sparkSession
    sums = (
        results.withColumn("leaf", leaf_of_exposure())
        .where(F.col("leaf").isin(*LEAVES))
        .groupBy("leaf")
        .agg(*[F.sum(F.col(m).cast("double")).alias(m) for m in MEASURES])
    )
    out = leaf_table(spark).join(F.broadcast(sums), "leaf", "left")
    return out.select("leaf", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in MEASURES])


def hierarchy_rollup(leaves: DataFrame) -> DataFrame:
    """Add leaf totals into the 26 ordered report lines."""
    bridge = bridge_table(leaves.sparkSession)
    joined = bridge.join(F.broadcast(leaves), "leaf", "left")
    return (
        joined.groupBy("line_no", "line")
        .agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in MEASURES])
        .orderBy("line_no")
    )


def _part(amount: str, side: str) -> Column:
    """The share of a line's amount that falls to one side (on or off), by EAD before mitigation."""
    both = F.col("ead_before_on") + F.col("ead_before_off")
    return F.when(both == 0, F.lit(0.0)).otherwise(F.col(amount) * F.col(f"ead_before_{side}") / both)


def mitigation_split(lines: DataFrame) -> DataFrame:
    """Split each line's collateral, netting and guarantee between on and off balance by EAD before CRM."""
    return lines.select("line_no", *(_part(f"{kind}_amt", side).alias(f"{kind}_{side}") for kind in MITIGATIONS for side in ("on", "off")))


def rwa_share(lines: DataFrame) -> DataFrame:
    """pct of the report's total RWA after mitigation per line, for the ON, OFF and COMBINED reports."""
    per_report = lines.select(
        "line_no",
        F.inline(
            F.array(
                F.struct(F.lit("ON").alias("report"), F.col("rwa_on").alias("rwa")),
                F.struct(F.lit("OFF").alias("report"), F.col("rwa_off").alias("rwa")),
                F.struct(F.lit("COMBINED").alias("report"), (F.col("rwa_on") + F.col("rwa_off")).alias("rwa")),
            )
        ),
    )
    totals = per_report.where(F.col("line_no").isin(*TOP_LEVEL_LINES)).groupBy("report").agg(F.sum("rwa").alias("_total"))
    out = per_report.join(F.broadcast(totals), "report", "left")
    pct = F.when(F.coalesce(F.col("_total"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.col("rwa") / F.col("_total"))
    return out.select("report", "line_no", pct.alias("pct"))


def _figures(side: str) -> dict[str, Column]:
    """The columns of a line in the report of one side; balances are shown on the balance sheet only."""
    balance = {name: F.col(column) if side == "on" else F.lit(0.0) for name, column in (("outstanding", "outstanding"), ("interest", "interest"), ("fee", "fees"))}
    return {
        "ead_before_crm": F.col(f"ead_before_{side}"),
        **{f"{kind}_amt": _part(f"{kind}_amt", side) for kind in MITIGATIONS},
        "rwa_with_crm": F.col(f"rwa_{side}"),
        "rwa_without_crm": F.col(f"rwa_{side}_without_crm"),
        **balance,
        "ead_after_crm": F.col(f"ead_after_{side}"),
        "total": balance["outstanding"] + balance["interest"] + balance["fee"],
    }


def _report(lines: DataFrame, figures: dict[str, Column]) -> DataFrame:
    """The report's columns in line order, with each line's share of the total RWA of the top-level lines."""
    rwa = figures["rwa_with_crm"]
    total = F.sum(F.when(F.col("line_no").isin(*TOP_LEVEL_LINES), rwa)).over(Window.partitionBy(F.lit(0)))  # over the 26 lines only
    share = F.when(F.coalesce(total, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(rwa / total)
    columns = {"line_no": F.col("line_no"), "line": F.col("line"), **figures, "pct_of_rwa": share}
    return lines.select(*(columns[c].alias(c) for c in REPORT_COLUMNS)).orderBy("line_no")


def report_on_balance(lines: DataFrame) -> DataFrame:
    return _report(lines, _figures("on"))


def report_off_balance(lines: DataFrame) -> DataFrame:
    return _report(lines, _figures("off"))


def report_combined(lines: DataFrame) -> DataFrame:
    """On plus off per line; total is the outstanding amount alone, as the combined layout shows it."""
    on, off = _figures("on"), _figures("off")
    both = {name: on[name] + off[name] for name in on}
    return _report(lines, both | {"total": both["outstanding"]})


def lines_by(results: DataFrame, group: str, groups: list[str]) -> DataFrame:
    """The combined report's EAD and RWA after mitigation for each of `groups`, and the exposures without a weight.

    `results` holds one row per exposure and group. Every group has all 26 lines, with 0 where no exposure falls.
    """
    figures = {
        "ead_after_crm": F.coalesce(F.sum("ead_after_on"), F.lit(0.0)) + F.coalesce(F.sum("ead_after_off"), F.lit(0.0)),
        "rwa_with_crm": F.coalesce(F.sum("rwa_on"), F.lit(0.0)) + F.coalesce(F.sum("rwa_off"), F.lit(0.0)),
        "unmapped": F.count_if(F.col("rw_status") == "UNMAPPED"),
    }
    leaves = results.groupBy(group, leaf_of_exposure().alias("leaf")).agg(*(v.alias(k) for k, v in figures.items()))
    bridge = bridge_table(results.sparkSession).withColumn(group, F.explode(F.array(*map(F.lit, groups))))
    zero = {"ead_after_crm": 0.0, "rwa_with_crm": 0.0, "unmapped": 0}
    return bridge.join(leaves, [group, "leaf"], "left").groupBy(group, "line_no", "line").agg(*(F.coalesce(F.sum(c), F.lit(z)).alias(c) for c, z in zero.items()))


def top_customers(batch: DataFrame, names: DataFrame, n: int = 20) -> DataFrame:
    """The n customers with the largest RWA after mitigation, with their share of the portfolio's total.

    `batch` has customer_id, rwa_total and rw_status per exposure; `names` has customer_id and customer_name. Exposures
    without a mapped weight have no RWA and are counted in `unmapped`; customers with no RWA at all are not ranked.
    """
    sums = batch.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_exposures"), F.count_if(F.col("rw_status") == "UNMAPPED").alias("unmapped"), F.sum("rwa_total").alias("rwa")
    )
    order = [F.col("rwa").desc(), F.col("customer_id")]
    top = sums.where("customer_id is not null and rwa is not null").orderBy(*order).limit(n)
    total = batch.agg(F.sum("rwa_total")).scalar()
    top = top.withColumn("share", F.coalesce(F.try_divide("rwa", total), F.lit(0.0)))
    ranks = Window.orderBy(*order)  # over the n rows of the report only
    top = top.withColumns({"rank": F.row_number().over(ranks), "cumulative_share": F.sum("share").over(ranks.rowsBetween(Window.unboundedPreceding, 0))})
    named = top.join(names.select("customer_id", "customer_name"), "customer_id", "left")
    return named.select("rank", "customer_id", "customer_name", "n_exposures", "unmapped", "rwa", "share", "cumulative_share")
