"""Month-on-month comparison of the written exposure results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIGURES = ("ead_before", "ead_after", "rwa")


def _two_dates(results: DataFrame, from_date: dt.date | str, to_date: dt.date | str, figures: dict[str, Column]) -> DataFrame:
    """One row per exposure with what it was on each date: `old` and `new`, NULL where it is absent.

    Both dates are read in one pass and meet in one aggregation. Repeats of a row count once.
    """
    start, end = F.lit(str(from_date)).cast("date"), F.lit(str(to_date)).cast("date")
    state = F.struct("customer_id", "asset_class", *[column.alias(name) for name, column in figures.items()])
    return results.where(F.col("run_date").isin(start, end)).groupBy("exposure_id").agg(
        F.max(F.when(F.col("run_date") == start, state)).alias("old"), F.max(F.when(F.col("run_date") == end, state)).alias("new")
    )


def exposure_movement(results: DataFrame, from_date: dt.date | str, to_date: dt.date | str) -> DataFrame:
    """Change in EAD and RWA of each exposure between two run dates.

    An absent exposure has 0 on that date. A figure missing from a present exposure stays NULL, and so does its change:
    a lost risk weight is no fall in RWA.
    """
    figures = {
        "ead_before": F.col("ead_before_on") + F.col("ead_before_off"),
        "ead_after": F.col("ead_after_on") + F.col("ead_after_off"),
        "rwa": F.col("rwa_total"),
    }
    rows = _two_dates(results, from_date, to_date, figures)
    old, new = F.col("old"), F.col("new")
    latest = F.coalesce(new, old)
    changes = []
    for name in FIGURES:
        before, after = (F.when(side.isNull(), F.lit(0.0)).otherwise(side[name]) for side in (old, new))
        changes += [before.alias(f"{name}_from"), after.alias(f"{name}_to"), (after - before).alias(f"{name}_change")]
    status = F.when(old.isNull(), "NEW").when(new.isNull(), "GONE").otherwise("KEPT")
    return rows.select("exposure_id", latest["customer_id"].alias("customer_id"), latest["asset_class"].alias("asset_class"), status.alias("status"), *changes)


def rwa_flow_statement(results: DataFrame, from_date: dt.date | str, to_date: dt.date | str) -> DataFrame:
    """Why the RWA of each asset class moved between two run dates; the parts add up from opening to closing.

    The size effect is what the change in EAD would have done at the old weight, in whole units per exposure; `other` is
    the rest, from weights and mitigation. Missing figures count as 0.
    """
    zero = F.lit(0.0)
    figures = {
        "ead": F.coalesce("ead_before_on", zero) + F.coalesce("ead_before_off", zero),
        "rwa": F.coalesce("rwa_total", zero),
    }
    rows = _two_dates(results, from_date, to_date, figures)
    old, new = F.col("old"), F.col("new")
    both = old.isNotNull() & new.isNotNull()
    same = both & old["asset_class"].eqNullSafe(new["asset_class"])
    size = F.when(old["ead"] == 0, zero).otherwise(F.round((new["ead"] - old["ead"]) * old["rwa"] / F.nullif(old["ead"], zero)))

    def part(condition: Column, value: Column) -> Column:
        return F.when(condition, value).otherwise(zero)

    leaving = F.struct(
        old["asset_class"].alias("asset_class"), old["rwa"].alias("opening"), zero.alias("originated"),
        part(new.isNull(), -old["rwa"]).alias("repaid"), part(both & ~same, -old["rwa"]).alias("reclassified"),
        part(same, size).alias("size"), part(same, new["rwa"] - old["rwa"] - size).alias("other"), zero.alias("closing"),
    )
    arriving = F.struct(
        new["asset_class"].alias("asset_class"), zero.alias("opening"), part(old.isNull(), new["rwa"]).alias("originated"),
        zero.alias("repaid"), part(both & ~same, new["rwa"]).alias("reclassified"), zero.alias("size"), zero.alias("other"),
        new["rwa"].alias("closing"),
    )
    sides = F.array_compact(F.array(F.when(old.isNotNull(), leaving), F.when(new.isNotNull(), arriving)))
    parts = ("opening", "originated", "repaid", "reclassified", "size", "other", "closing")
    return rows.select(F.inline(sides)).groupBy("asset_class").agg(*[F.sum(name).alias(name) for name in parts])
