"""Credit risk mitigation: collateral, netting and guarantees shared out to exposures.

Protection belongs to the customer, not to a facility. Each exposure claims its share (exposure_share) of
the customer's qualifying protection, with protection that ends before the exposure scaled down for the
maturity mismatch. Guarantees only help exposures weighted above the guarantor.

All comparisons between an exposure and its customer's items go through running totals, so no step pairs every exposure
with every item of a customer. `with_protection` does all steps for a book at once and shuffles its exposures once; the
functions before it do one step each, for single figures and for rescoring against stored allocations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rwaflow.operators.relational import threshold_totals, total_before

MIN_ORIGINAL_YEARS = 1.0
MIN_REMAINING_YEARS = 0.25
HORIZON_YEARS = 5.0


def _lasts() -> Column:
    """At least a year's original term and a quarter left."""
    return (F.col("original_maturity") >= MIN_ORIGINAL_YEARS) & (F.col("remaining_maturity") >= MIN_REMAINING_YEARS)


def collateral_qualifies() -> Column:
    return (F.col("eligible") == "YES") & _lasts()


def guarantee_qualifies() -> Column:
    return (F.col("eligible_flag") == "Y") & _lasts()


def qualifying_collateral(collateral: DataFrame) -> DataFrame:
    return collateral.where(collateral_qualifies())


def qualifying_guarantees(guarantees: DataFrame) -> DataFrame:
    return guarantees.where(guarantee_qualifies())


def _d(c: Column) -> Column:
    return c.cast("double")


def maturity_factor(residual: Column, least_short: Column) -> Column:
    """Mismatch factor f = (t - 0.25) / (T - 0.25) with T = min(R, 5) and t = min(T, least short maturity)."""
    horizon = F.least(residual, F.lit(HORIZON_YEARS))
    t = F.least(horizon, least_short)
    return F.try_divide(t - MIN_REMAINING_YEARS, horizon - MIN_REMAINING_YEARS)


def _adjusted(share: Column, factor: Column, short: Column, total: Column) -> Column:
    """share x (factor x short-dated value + the rest of the total); 0 where the sum is unknown."""
    zero = F.lit(0).cast("decimal(22,4)")
    short = _d(F.coalesce(short, zero))
    matched = _d(F.coalesce(total, zero)) - short
    return F.coalesce(share * (F.when(short == 0, F.lit(0.0)).otherwise(factor * short) + matched), F.lit(0.0))


def _values_by_maturity(points: DataFrame, items: DataFrame) -> DataFrame:
    """Value and least maturity of a customer's items that end before each residual maturity, and of all items."""
    value = F.coalesce(F.col("value"), F.lit(0).cast("decimal(22,4)"))
    return threshold_totals(
        points,
        items,
        by=["customer_id"],
        query_key="residual_maturity",
        item_key="remaining_maturity",
        aggregates={"short": ("sum", value), "least": ("min", F.col("remaining_maturity"))},
        side="below",
        with_group_totals=True,
    )


def with_collateral_adjustment(exposures: DataFrame, collateral: DataFrame, points: DataFrame | None = None) -> DataFrame:
    """coll_maturity_adjusted and coll_min_short for each exposure.

    Needs exposure columns customer_id, residual_maturity, exposure_share. `points` may give a cheaper table with the
    customer_id and residual_maturity of the same exposures.
    """
    totals = _values_by_maturity(exposures if points is None else points, qualifying_collateral(collateral))
    df = exposures.join(totals, ["customer_id", "residual_maturity"], "left")
    r = F.col("residual_maturity")
    min_short = F.when(F.col("least_all") < r, F.col("least_all"))
    adjusted = _adjusted(F.col("exposure_share"), maturity_factor(r, min_short), F.col("short"), F.col("short_all"))
    return df.withColumns({"coll_min_short": min_short, "coll_maturity_adjusted": adjusted}).drop(*totals.columns[2:])


def with_guarantee_adjustment(exposures: DataFrame, guarantees: DataFrame) -> DataFrame:
    """guar_maturity_adjusted for each exposure.

    Needs exposure columns customer_id, residual_maturity, rw_cc, exposure_share. The factor takes the least maturity
    among guarantors weighted below the exposure.
    """
    items = qualifying_guarantees(guarantees)
    totals = _values_by_maturity(exposures, items)
    by_weight = threshold_totals(
        exposures,
        items,
        by=["customer_id"],
        query_key="rw_cc",
        item_key="guarantor_rw",
        aggregates={"least_below_rw": ("min", F.col("remaining_maturity"))},
        side="below",
    )
    df = exposures.join(totals, ["customer_id", "residual_maturity"], "left").join(by_weight, ["customer_id", "rw_cc"], "left")
    r = F.col("residual_maturity")
    min_short = F.when(F.col("least_below_rw") < r, F.col("least_below_rw"))
    factor = F.when(min_short.isNull(), F.lit(0.0)).otherwise(maturity_factor(r, min_short))
    adjusted = _adjusted(F.col("exposure_share"), factor, F.col("short"), F.col("short_all"))
    return df.withColumn("guar_maturity_adjusted", adjusted).drop(*totals.columns[2:], "least_below_rw")


def allocate_collateral(collateral: DataFrame, adjusted_exposures: DataFrame) -> DataFrame:
    """allocated = (customer's sum of coll_maturity_adjusted) x share x (1 - haircut).

    The sum is 0 for a customer without exposures; a missing share or haircut gives NULL whatever the sum is.
    """
    sums = adjusted_exposures.groupBy("customer_id").agg(F.sum("coll_maturity_adjusted").alias("_s"))
    df = collateral.join(sums, "customer_id", "left")
    allocated = F.coalesce("_s", F.lit(0.0)) * F.col("share") * (F.lit(1.0) - F.col("haircut_rate"))
    return df.withColumn("allocated", allocated).drop("_s")


def with_exposure_collateral(exposures: DataFrame, allocated_collateral: DataFrame, fx_haircut: float) -> DataFrame:
    """coll_amt = share x sum(allocated x fx); fx is 1 in the exposure's currency and 1 - h otherwise.

    Per customer the allocation is summed in total and per currency (a small map, one entry per currency),
    so the exposures need one join on customer_id.
    """
    per_ccy = (
        allocated_collateral.where(F.col("currency").isNotNull())
        .groupBy("customer_id", "currency")
        .agg(F.sum(F.coalesce(F.col("allocated"), F.lit(0.0))).alias("a"))
        .groupBy("customer_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("currency", "a"))).alias("_alloc_by_ccy"))
    )
    totals = allocated_collateral.groupBy("customer_id").agg(
        F.sum(F.coalesce(F.col("allocated"), F.lit(0.0))).alias("_alloc_total")
    )
    customer = totals.join(per_ccy, "customer_id", "left")
    df = exposures.join(customer, "customer_id", "left")
    h = F.lit(fx_haircut)
    same = F.coalesce(F.element_at(F.col("_alloc_by_ccy"), F.col("currency")), F.lit(0.0))
    total = F.coalesce(F.col("_alloc_total"), F.lit(0.0))
    amount = F.when(F.col("currency").isNull(), F.lit(0.0)).otherwise(
        F.col("exposure_share") * ((F.lit(1.0) - h) * total + h * same)
    )
    return df.withColumn("coll_amt", F.coalesce(amount, F.lit(0.0))).drop("_alloc_by_ccy", "_alloc_total")


def with_exposure_netting(exposures: DataFrame, netting: DataFrame) -> DataFrame:
    """netting_amt = sum of the exposure's netting values (NULL and tokens as 0); 0 when none."""
    sums = (
        netting.where(F.col("exposure_id").isNotNull())
        .groupBy("exposure_id")
        .agg(F.sum("value").cast("decimal(24,4)").alias("netting_amt"))
    )
    df = exposures.join(sums, "exposure_id", "left")
    return df.withColumn("netting_amt", F.coalesce(F.col("netting_amt"), F.lit(0).cast("decimal(24,4)")))


def exposures_at_or_above(guarantees: DataFrame, exposures: DataFrame, value: str, out: str) -> DataFrame:
    """For each guarantee: sum of `value` over its customer's exposures with rw_cc (NULL as 0) >= guarantor_rw."""
    items = exposures.select("customer_id", F.coalesce(F.col("rw_cc"), F.lit(0.0)).alias("rw0"), F.col(value).alias("_v"))
    totals = threshold_totals(
        guarantees, items, by=["customer_id"], query_key="guarantor_rw", item_key="rw0",
        aggregates={out: ("sum", F.col("_v"))}, side="at_or_above",
    )
    df = guarantees.join(totals, ["customer_id", "guarantor_rw"], "left")
    return df.withColumn(out, F.coalesce(F.col(out), F.lit(0.0)))


def allocate_guarantees(guarantees: DataFrame, adjusted_exposures: DataFrame) -> DataFrame:
    """covered (the SUMIFS over exposures weighted at least as high) and allocated = share x covered."""
    df = exposures_at_or_above(guarantees, adjusted_exposures, "guar_maturity_adjusted", "covered")
    return df.withColumn("allocated", F.col("share") * F.col("covered"))


def guarantees_below(exposures: DataFrame, guarantees: DataFrame, value: str, out: str, by_currency: bool = False) -> DataFrame:
    """For each exposure: sum of `value` over its customer's guarantees with guarantor_rw < rw_cc.

    by_currency restricts to guarantees in the exposure's currency (both non-NULL).
    """
    by = ["customer_id", "currency"] if by_currency else ["customer_id"]
    items = guarantees.select(*by, "guarantor_rw", F.col(value).alias("_v"))
    queries = exposures
    if by_currency:
        items = items.where(F.col("currency").isNotNull())
        queries = exposures.where(F.col("currency").isNotNull())
    totals = threshold_totals(
        queries, items, by=by, query_key="rw_cc", item_key="guarantor_rw",
        aggregates={out: ("sum", F.col("_v"))}, side="below",
    )
    return exposures.join(totals, [*by, "rw_cc"], "left")


def with_exposure_guarantee(exposures: DataFrame, allocated_guarantees: DataFrame, fx_haircut: float) -> DataFrame:
    """guarantee_amt = share x sum(allocated x fx) over guarantors weighted below the exposure."""
    df = guarantees_below(exposures, allocated_guarantees, "allocated", "_g_all")
    df = guarantees_below(df, allocated_guarantees, "allocated", "_g_same", by_currency=True)
    h = F.lit(fx_haircut)
    amount = F.col("exposure_share") * (
        (F.lit(1.0) - h) * F.coalesce(F.col("_g_all"), F.lit(0.0)) + h * F.coalesce(F.col("_g_same"), F.lit(0.0))
    )
    return df.withColumn(
        "guarantee_amt", F.when(F.col("rw_cc").isNull(), F.lit(0.0)).otherwise(F.coalesce(amount, F.lit(0.0)))
    ).drop("_g_all", "_g_same")


def guarantee_rwa(allocated_guarantees: DataFrame, credited_exposures: DataFrame) -> DataFrame:
    """rwa = share x guarantor_rw x sum of guarantee_amt over exposures weighted at least as high."""
    df = exposures_at_or_above(allocated_guarantees, credited_exposures, "guarantee_amt", "_credited")
    rwa = F.when(F.col("guarantor_rw").isNull(), F.lit(0.0)).otherwise(
        F.col("share") * F.col("guarantor_rw") * F.col("_credited")
    )
    return df.withColumn("rwa", F.coalesce(rwa, F.lit(0.0))).drop("_credited")


def with_guarantor_rwa(exposures: DataFrame, guarantee_rwas: DataFrame) -> DataFrame:
    """guarantor_rwa = share x RWA of the customer's guarantors weighted below the exposure."""
    df = guarantees_below(exposures, guarantee_rwas, "rwa", "_rwa_below")
    return df.withColumn("guarantor_rwa", F.col("exposure_share") * F.coalesce(F.col("_rwa_below"), F.lit(0.0))).drop("_rwa_below")


# An exposure's amounts and the rates, for each unit of its share, that they come from.
PROTECTION_RATES = {
    "coll_maturity_adjusted": "coll_maturity_rate",
    "guar_maturity_adjusted": "guar_maturity_rate",
    "coll_amt": "coll_rate",
    "guarantee_amt": "guarantee_rate",
    "guarantor_rwa": "guarantor_rwa_rate",
}


def protection_rates(exposures: DataFrame, collateral: DataFrame, guarantees: DataFrame, fx_haircut: float) -> DataFrame:
    """What exposures get for each unit of their exposure_share, by customer_id, currency, term and weight.

    `term` is an exposure's residual_maturity and `weight` its rw_cc. Claims and items of a customer meet in one partition
    after both were summed up by these keys, so the work per customer is bounded by the number of different dates, weights
    and currencies, not by that of exposures. Customers without protection are left out.
    """
    zero, h = F.lit(0.0), F.lit(fx_haircut)
    term, weight, currency = F.col("term"), F.col("weight"), F.col("currency")
    value = F.coalesce(F.col("value"), F.lit(0).cast("decimal(22,4)"))

    def summed(items: DataFrame, qualifies: Column, keys: list[Column], **sums: Column) -> DataFrame:
        keys = ["customer_id", "currency", F.when(qualifies, F.col("remaining_maturity")).alias("term"), *keys]
        return items.groupBy(*keys).agg(*(F.sum(v).alias(k) for k, v in sums.items())).withColumn("item", F.lit(1))

    lasting = collateral_qualifies()
    pledged = summed(collateral, lasting, [], coll_value=F.when(lasting, value), coll_part=F.col("share") * (F.lit(1.0) - F.col("haircut_rate")))
    lasting = guarantee_qualifies()
    given = summed(guarantees, lasting, [F.col("guarantor_rw").alias("weight")], guar_value=F.when(lasting, value), guar_share=F.col("share"))
    keys = ["customer_id", "currency", F.col("residual_maturity").alias("term"), F.col("rw_cc").alias("weight")]
    claims = exposures.groupBy(*keys).agg(F.sum("exposure_share").alias("claimed")).withColumn("item", F.lit(0))
    rows = claims.unionByName(pledged, allowMissingColumns=True).unionByName(given, allowMissingColumns=True).where("customer_id is not null")

    def until(*order: Column, by: tuple[str, ...] = ()) -> Window:
        """The rows up to a row, claims before the items that are equal to them."""
        return Window.partitionBy("customer_id", *by).orderBy(*order, F.asc("item")).rowsBetween(Window.unboundedPreceding, 0)

    whole, same_currency = Window.partitionBy("customer_id"), Window.partitionBy("customer_id", "currency")
    shorter, lighter, heavier = until(term.asc()), until(weight.asc()), until(F.coalesce(weight, zero).desc())

    rows = rows.withColumns(
        {
            "items": F.max("item").over(whole),
            "least_coll": F.min(F.when(F.col("coll_value").isNotNull(), term)).over(whole),
            "all_coll": F.sum("coll_value").over(whole),
            "all_guar": F.sum("guar_value").over(whole),
            "all_parts": F.sum("coll_part").over(whole),
        }
    ).where("items = 1")
    rows = rows.withColumns(
        {
            "same_parts": F.when(currency.isNotNull(), F.sum("coll_part").over(same_currency)),
            "short_coll": F.sum("coll_value").over(shorter),
            "short_guar": F.sum("guar_value").over(shorter),
            "least_guar": F.when(weight.isNotNull(), F.min(F.when(F.col("guar_value").isNotNull() & weight.isNotNull(), term)).over(lighter)),
        }
    )
    short_coll, short_guar = (F.when(F.col(c) < term, F.col(c)) for c in ("least_coll", "least_guar"))
    factor = F.when(short_guar.isNull(), zero).otherwise(maturity_factor(term, short_guar))
    one, dated = F.lit(1.0), term.isNotNull()
    rows = rows.withColumns(
        {
            "coll_maturity_rate": F.when(dated, _adjusted(one, maturity_factor(term, short_coll), F.col("short_coll"), F.col("all_coll"))).otherwise(zero),
            "guar_maturity_rate": F.when(dated, _adjusted(one, factor, F.col("short_guar"), F.col("all_guar"))).otherwise(zero),
        }
    )
    rows = rows.withColumns(
        {
            "used": F.coalesce(F.sum(F.col("coll_maturity_rate") * F.col("claimed")).over(whole), zero),
            "covered": F.coalesce(F.sum(F.col("guar_maturity_rate") * F.col("claimed")).over(heavier), zero),
        }
    )

    def with_haircut(total: Column, same: Column) -> Column:
        return F.coalesce((F.lit(1.0) - h) * F.coalesce(total, zero) + h * F.coalesce(same, zero), zero)

    allocated = F.when(weight.isNotNull(), F.col("guar_share") * F.col("covered"))
    below = F.sum("allocated").over(lighter)
    below_same = F.when(currency.isNotNull(), F.sum("allocated").over(until(weight.asc(), by=("currency",))))
    rows = rows.withColumn("allocated", allocated).withColumns(
        {
            "coll_rate": F.when(currency.isNull(), zero).otherwise(F.col("used") * with_haircut(F.col("all_parts"), F.col("same_parts"))),
            "guarantee_rate": F.when(weight.isNull(), zero).otherwise(with_haircut(below, below_same)),
        }
    )
    credited = F.coalesce(F.sum(F.col("guarantee_rate") * F.col("claimed")).over(heavier), zero)
    rows = rows.withColumn("rwa", F.col("guar_share") * weight * credited)
    rows = rows.withColumn("guarantor_rwa_rate", F.coalesce(F.sum("rwa").over(lighter), zero))
    return rows.where("item = 0").select("customer_id", "currency", "term", "weight", *PROTECTION_RATES.values())


def with_protection(exposures: DataFrame, collateral: DataFrame, guarantees: DataFrame, fx_haircut: float) -> DataFrame:
    """Both maturity adjustments, the collateral and guarantee amounts and the guarantors' RWA of each exposure.

    Each is the exposure's share times a rate of `protection_rates`.
    """
    rates = protection_rates(exposures, collateral, guarantees, fx_haircut)
    rates = rates.withColumnsRenamed({"customer_id": "_customer", "currency": "_currency"})
    same = F.col("currency").eqNullSafe(F.col("_currency")) & F.col("residual_maturity").eqNullSafe(F.col("term")) & F.col("rw_cc").eqNullSafe(F.col("weight"))
    df = exposures.join(rates, (F.col("customer_id") == F.col("_customer")) & same, "left")
    amounts = {name: F.coalesce(F.col("exposure_share") * F.col(rate), F.lit(0.0)) for name, rate in PROTECTION_RATES.items()}
    return df.withColumns(amounts).drop("_customer", "_currency", "term", "weight", *PROTECTION_RATES.values())


def collateral_waterfall(results: DataFrame) -> DataFrame:
    """Give each customer's credited collateral to its exposures with the highest weights first, beside today's shares.

    results: the capital columns, one row per exposure. An exposure takes what it still needs after netting and guarantees,
    as long as the customer's pool lasts; equal weights go by exposure_id. Without a weight it takes nothing. The part of
    the RWA that guarantors carry is the same either way and left out.
    """
    zero = F.lit(0.0)
    need = F.greatest(zero, F.col("ead_before_on") + F.col("ead_before_off") - F.col("netting_amt").cast("double") - F.col("guarantee_amt"))
    rows = results.select(
        "exposure_id", "customer_id", "rw_cc", F.col("coll_amt").alias("coll_now"), (F.col("ead_after_on") + F.col("ead_after_off")).alias("ead_now"),
        need.alias("need"), F.when(F.col("rw_cc").isNull(), zero).otherwise(need).alias("wanted"),
    )
    rows = total_before(rows, "customer_id", [F.desc("rw_cc"), F.asc("exposure_id")], "wanted", "before")
    pools = rows.groupBy("customer_id").agg(F.greatest(zero, F.sum("coll_now")).alias("pool"))
    taken = F.greatest(zero, F.least(F.col("wanted"), F.col("pool") - F.col("before")))
    rows = rows.join(pools, "customer_id").withColumn("coll_new", taken).withColumn("ead_new", F.col("need") - F.col("coll_new"))
    weighted = {f"rwa_{when}": F.col(f"ead_{when}") * F.col("rw_cc") for when in ("now", "new")}
    return rows.withColumns(weighted).select("exposure_id", "customer_id", "rw_cc", "coll_now", "coll_new", "ead_now", "ead_new", "rwa_now", "rwa_new")
