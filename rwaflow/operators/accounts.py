"""Account behaviour: transactor flags from overdraft and card histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rwaflow.functions import history

OD_MONTHS = [f"m{i:02d}" for i in range(1, 13)]
CARD_DUE = [f"due_m{i:02d}" for i in range(1, 14)]
CARD_PAID = [f"paid_m{i:02d}" for i in range(1, 14)]

# Card repayment tags whose window is months 1-12; every other tag (and NULL) uses months 2-13.
EARLY_WINDOW_TAGS = ("M", "JCB")


def overdraft_cell_counts(overdrafts: DataFrame) -> DataFrame:
    """Per account: numeric cells, negative or unusable cells, month-on-month declines."""
    cells = history.month_array(OD_MONTHS)
    return overdrafts.select(
        "loan_account_no",
        "customer_no",
        history.count_numeric_cells(cells).alias("n_numeric"),
        history.count_negative_cells(cells).alias("n_negative"),
        history.count_declines(cells).alias("n_declines"),
    )


def overdraft_transactor(overdrafts: DataFrame) -> DataFrame:
    """Y for a clean 12-month history: all numeric, at most one negative month, no decline."""
    counts = overdraft_cell_counts(overdrafts.where(F.col("customer_no").isNotNull()))
    clean = (F.col("n_numeric") == 12) & (F.col("n_negative") <= 1) & (F.col("n_declines") == 0)
    return counts.select("loan_account_no", F.when(clean, "Y").otherwise("N").alias("flag"))


def card_transactor(cards: DataFrame) -> DataFrame:
    """Y when paid covers due in each of the twelve window months."""
    early = F.coalesce(F.col("tag_trano").isin(*EARLY_WINDOW_TAGS), F.lit(False))
    start = F.when(early, F.lit(1)).otherwise(F.lit(2))
    due = F.slice(history.month_array(CARD_DUE), start, F.lit(12))
    paid = F.slice(history.month_array(CARD_PAID), start, F.lit(12))
    ok = F.coalesce(history.paid_covers_due(due, paid), F.lit(False))
    return cards.select("card_account_no", F.when(ok, "Y").otherwise("N").alias("flag"))


def attach_transactor(exposures: DataFrame, od_flags: DataFrame, card_flags: DataFrame) -> DataFrame:
    """transactor_flag: the overdraft flag, else the card flag, else N (an overdraft N beats a card Y)."""
    od = od_flags.select(F.col("loan_account_no").alias("exposure_id"), F.col("flag").alias("_od_flag"))
    cc = card_flags.select(F.col("card_account_no").alias("exposure_id"), F.col("flag").alias("_cc_flag"))
    joined = exposures.join(od, "exposure_id", "left").join(cc, "exposure_id", "left")
    return joined.withColumn(
        "transactor_flag", F.coalesce(F.col("_od_flag"), F.col("_cc_flag"), F.lit("N"))
    ).drop("_od_flag", "_cc_flag")
