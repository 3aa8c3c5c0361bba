"""What exposure corrections that arrive after the close change, customer by customer.

Only customers that a corrected exposure names can change on their own; all others are touched at most through the
portfolio's retail total. So both books are classified far enough for that total, and the stages after it run for the
named customers alone.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rwaflow.plans.batch import CapitalRun
from rwaflow.session import materialize
from rwaflow.sources import landing

CLOSE = "2027-01-02 00:00:00"


class PartialRun(CapitalRun):
    """A run over other exposure rows than `base`, whose results cover some customers only.

    Sums over the portfolio count every customer. Stages that do not depend on exposures are those of `base`.
    """

    def __init__(self, base: CapitalRun, exposures: DataFrame, customers: DataFrame):
        super().__init__(base.spark, base.data_dir, base.raw.fmt, materialize_stages=True, settings=base.settings)
        self.base, self.rows, self.customers = base, exposures, customers.select("customer_id")

    def _chosen(self, df: DataFrame) -> DataFrame:
        return df.join(self.customers, "customer_id", "left_semi")

    @cached_property
    def exposure_landing(self) -> landing.Landed:
        return landing.land_exposures(self.rows)

    @cached_property
    def customer_attributes(self) -> DataFrame:
        return self.base.customer_attributes

    @cached_property
    def collateral_landing(self) -> landing.Landed:
        return self.base.collateral_landing

    @cached_property
    def collateral(self) -> DataFrame:
        return self._chosen(self.base.collateral)

    @cached_property
    def guarantees(self) -> DataFrame:
        return self._chosen(self.base.guarantees)

    @cached_property
    def exposures_with_customer(self) -> DataFrame:
        return self._chosen(super().exposures_with_customer)


def late_exposures(exposures: DataFrame, late: Column) -> DataFrame:
    """Customers on any row of an exposure that has a late row, and the number of such exposures (n_late)."""
    ids = exposures.where(late).select("exposure_id").distinct()
    named = exposures.join(ids, "exposure_id", "left_semi").where("customer_id is not null").select("customer_id", "exposure_id").distinct()
    return named.groupBy("customer_id").agg(F.count("*").alias("n_late"))


def _customer_sums(run: CapitalRun, suffix: str) -> DataFrame:
    sums = {"outstanding": F.col("outstanding").cast("decimal(22,4)"), "ead": F.col("ead_after_on") + F.col("ead_after_off"), "rwa": F.col("rwa_total")}
    return run.capital.groupBy("customer_id").agg(*(F.sum(v).alias(f"{k}_{suffix}") for k, v in sums.items()))


def restatement_impact(base: CapitalRun, close: str = CLOSE) -> DataFrame:
    """EAD and RWA of each customer with late corrections, from the rows extracted before `close` and from all rows.

    A late exposure has a row extracted at or after `close`; it counts for every customer that any of its rows names.
    """
    raw = base.raw["exposure"]
    late = F.col("extracted_at") >= F.lit(close).cast(raw.schema["extracted_at"].dataType)
    touched = materialize(late_exposures(raw, late), "touched")
    out = touched
    for suffix, rows in (("close", raw.where(~late)), ("final", raw)):
        out = out.join(_customer_sums(PartialRun(base, rows, touched), suffix), "customer_id", "left")
    figures = [f"{name}_{suffix}" for name in ("outstanding", "ead", "rwa") for suffix in ("close", "final")]
    return out.select("customer_id", "n_late", *(F.coalesce(c, F.lit(0).cast(out.schema[c].dataType)).alias(c) for c in figures))
