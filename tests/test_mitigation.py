"""Mitigation, EAD and RWA on a hand-worked customer, and the threshold totals against brute force."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rwaflow.operators import capital, mitigation
from rwaflow.operators.relational import threshold_totals
from rwaflow.sources.landing import latest_versions

FX_HAIRCUT = 0.08


@pytest.fixture()
def worked(spark):
    """One customer: E1 on balance (600, provision 10, 4 years left), E2 off balance at CCF 0.5 (400, 1 year),
    collateral K1 (300, 3-year term, 2 years left, haircut 0.1), guarantee G1 (100, 6-year term, 5 years left,
    guarantor weight 0.2, foreign currency), netting 30 and 20 on E1."""
    exposures = spark.createDataFrame(
        [("E1", "C1", "VND", 4.0, 1.0, 0.6, "N/A", 590.0, 0.0), ("E2", "C1", "VND", 1.0, 1.0, 0.4, "CCF_50", 0.0, 200.0)],
        "exposure_id string, customer_id string, currency string, residual_maturity double, rw_cc double, "
        "exposure_share double, ccf_code string, ead_before_on double, ead_before_off double",
    )
    collateral = spark.createDataFrame(
        [("K1", "C1", "VND", 300.0, "YES", 3.0, 2.0, 1.0, 0.1)],
        "collateral_id string, customer_id string, currency string, value double, eligible string, "
        "original_maturity double, remaining_maturity double, share double, haircut_rate double",
    ).withColumn("value", F.col("value").cast("decimal(22,4)"))
    guarantees = spark.createDataFrame(
        [("G1", "C1", "USD", 100.0, "Y", 6.0, 5.0, 0.2, 1.0)],
        "guarantee_id string, customer_id string, currency string, value double, eligible_flag string, "
        "original_maturity double, remaining_maturity double, guarantor_rw double, share double",
    ).withColumn("value", F.col("value").cast("decimal(22,4)"))
    netting = spark.createDataFrame([("E1", 30.0), ("E1", 20.0)], "exposure_id string, value double").withColumn(
        "value", F.col("value").cast("decimal(22,4)")
    )
    return exposures, collateral, guarantees, netting


def test_worked_example(worked):
    exposures, collateral, guarantees, netting = worked
    adjusted = mitigation.with_guarantee_adjustment(mitigation.with_collateral_adjustment(exposures, collateral), guarantees)
    got = {r["exposure_id"]: r for r in adjusted.collect()}
    assert got["E1"]["coll_maturity_adjusted"] == pytest.approx(84.0)
    assert got["E2"]["coll_maturity_adjusted"] == pytest.approx(120.0)
    assert got["E1"]["guar_maturity_adjusted"] == pytest.approx(60.0)
    assert got["E2"]["guar_maturity_adjusted"] == pytest.approx(40.0)

    coll = mitigation.allocate_collateral(collateral, adjusted)
    assert coll.collect()[0]["allocated"] == pytest.approx(183.6)
    guar = mitigation.allocate_guarantees(guarantees, adjusted)
    assert guar.collect()[0]["allocated"] == pytest.approx(100.0)

    credited = mitigation.with_exposure_collateral(adjusted, coll, FX_HAIRCUT)
    credited = mitigation.with_exposure_netting(credited, netting)
    credited = mitigation.with_exposure_guarantee(credited, guar, FX_HAIRCUT)
    rwas = mitigation.guarantee_rwa(guar, credited)
    assert rwas.collect()[0]["rwa"] == pytest.approx(18.4)

    result = capital.with_rwa(capital.with_ead_after_crm(credited), rwas)
    r = {x["exposure_id"]: x for x in result.collect()}
    assert r["E1"]["coll_amt"] == pytest.approx(110.16)
    assert r["E2"]["coll_amt"] == pytest.approx(73.44)
    assert float(r["E1"]["netting_amt"]) == pytest.approx(50.0)
    assert float(r["E2"]["netting_amt"]) == pytest.approx(0.0)
    assert r["E1"]["guarantee_amt"] == pytest.approx(55.2)
    assert r["E2"]["guarantee_amt"] == pytest.approx(36.8)
    assert r["E1"]["ead_after_on"] == pytest.approx(374.64)
    assert r["E2"]["ead_after_off"] == pytest.approx(89.76)
    assert r["E1"]["rwa_on"] == pytest.approx(385.68)
    assert r["E2"]["rwa_off"] == pytest.approx(97.12)
    assert r["E1"]["rwa_on_without_crm"] == pytest.approx(590.0)
    assert r["E2"]["rwa_off_without_crm"] == pytest.approx(200.0)
    assert r["E1"]["rw_status"] == "OK"


def test_mitigation_above_ead_floors_at_zero(worked, spark):
    exposures, collateral, guarantees, netting = worked
    big_netting = spark.createDataFrame([("E1", 10_000.0)], "exposure_id string, value double").withColumn(
        "value", F.col("value").cast("decimal(22,4)")
    )
    adjusted = mitigation.with_guarantee_adjustment(mitigation.with_collateral_adjustment(exposures, collateral), guarantees)
    credited = mitigation.with_exposure_netting(adjusted.withColumns({"coll_amt": F.lit(0.0), "guarantee_amt": F.lit(0.0)}), big_netting)
    out = {r["exposure_id"]: r["ead_after_on"] for r in capital.with_ead_after_crm(credited).collect()}
    assert out["E1"] == 0.0


def test_short_protection_that_does_not_qualify(spark):
    """A 364-day term, 91 days left, or no dates: the item does not qualify."""
    exposures = spark.createDataFrame(
        [("E1", "C1", "VND", 4.0, 1.0, 1.0)],
        "exposure_id string, customer_id string, currency string, residual_maturity double, rw_cc double, exposure_share double",
    )
    collateral = spark.createDataFrame(
        [("K1", "C1", "VND", 100.0, "YES", 364 / 365, 2.0), ("K2", "C1", "VND", 100.0, "YES", 3.0, 91 / 365),
         ("K3", "C1", "VND", 100.0, "YES", None, None)],
        "collateral_id string, customer_id string, currency string, value double, eligible string, "
        "original_maturity double, remaining_maturity double",
    ).withColumn("value", F.col("value").cast("decimal(22,4)"))
    guarantees = spark.createDataFrame(
        [], "guarantee_id string, customer_id string, currency string, value decimal(22,4), eligible_flag string, "
        "original_maturity double, remaining_maturity double, guarantor_rw double",
    )
    out = mitigation.with_guarantee_adjustment(mitigation.with_collateral_adjustment(exposures, collateral), guarantees).collect()[0]
    assert out["coll_maturity_adjusted"] == 0.0


def _brute(queries, items, side):
    ops = {"below": lambda i, q: i < q, "at_or_below": lambda i, q: i <= q, "above": lambda i, q: i > q,
           "at_or_above": lambda i, q: i >= q}[side]
    out = {}
    for c, q in queries:
        if q is None:
            continue
        vals = [v for (ic, k, v) in items if ic == c and k is not None and ops(k, q)]
        out[(c, q)] = (sum(vals) if vals else None, min(vals) if vals else None)
    return out


@pytest.mark.parametrize("side", ["below", "at_or_below", "above", "at_or_above"])
def test_threshold_totals_match_brute_force(spark, side):
    rng = random.Random(7)
    customers = ["A", "B", "C"]
    keys = [0.0, 0.2, 0.5, 1.0, 1.5, None]
    items = [(rng.choice(customers), rng.choice(keys), float(rng.randint(1, 9))) for _ in range(60)]
    queries = [(rng.choice(customers), rng.choice(keys)) for _ in range(40)]
    items_df = spark.createDataFrame(items, "customer_id string, k double, v double")
    queries_df = spark.createDataFrame(queries, "customer_id string, q double")
    got = threshold_totals(
        queries_df, items_df, ["customer_id"], "q", "k",
        {"s": ("sum", F.col("v")), "m": ("min", F.col("v"))}, side,
    )
    got_map = {(r["customer_id"], r["q"]): (r["s"], r["m"]) for r in got.collect()}
    assert got_map == _brute(queries, items, side)


def test_protection_in_one_pass_equals_the_single_steps(spark):
    """Random customers with equal keys, missing weights, currencies and maturities."""
    rng = random.Random(11)
    pick, customers, currencies = rng.choice, ["A", "B", "C", None], ["VND", "USD", None]
    weights, terms = [0.0, 0.2, 0.5, 1.0, None], [0.1, 0.5, 1.0, 2.0, 6.0, None]
    exposures = spark.createDataFrame(
        [(f"E{i}", pick(customers + ["D"]), pick(currencies), pick(terms), pick(weights), rng.random()) for i in range(80)],
        "exposure_id string, customer_id string, currency string, residual_maturity double, rw_cc double, exposure_share double",
    )
    item = "customer_id string, currency string, value decimal(22,4), original_maturity double, remaining_maturity double, share double"
    items = lambda n, *more: [(pick(customers), pick(currencies), pick([Decimal(rng.randint(1, 99)), None]), pick([0.5, 3.0]), pick(terms), pick([rng.random(), None]), *(pick(m) for m in more)) for _ in range(n)]
    collateral = spark.createDataFrame(items(40, ["YES", "YES", "NO", None], [0.0, 0.25, None]), f"{item}, eligible string, haircut_rate double")
    guarantees = spark.createDataFrame(items(40, ["Y", "Y", "N"], weights), f"{item}, eligible_flag string, guarantor_rw double")

    steps = mitigation.with_guarantee_adjustment(mitigation.with_collateral_adjustment(exposures, collateral), guarantees)
    given = mitigation.allocate_guarantees(guarantees, steps)
    steps = mitigation.with_exposure_collateral(steps, mitigation.allocate_collateral(collateral, steps), FX_HAIRCUT)
    steps = mitigation.with_exposure_guarantee(steps, given, FX_HAIRCUT)
    steps = mitigation.with_guarantor_rwa(steps, mitigation.guarantee_rwa(given, steps))
    at_once = mitigation.with_protection(exposures, collateral, guarantees, FX_HAIRCUT)

    columns = ["exposure_id", *mitigation.PROTECTION_RATES]
    expected, got = ({r[0]: tuple(r)[1:] for r in df.select(*columns).collect()} for df in (steps, at_once))
    assert len(got) == 80 and got.keys() == expected.keys()
    assert all(got[i] == pytest.approx(expected[i], abs=1e-9) for i in got)
    assert all(any(row[k] for row in got.values()) for k in range(len(columns) - 1))


def test_joins_on_the_id_do_not_shuffle_landed_rows_again(spark):
    rows = spark.createDataFrame([("E1", 1, "old"), ("E1", 2, "new"), ("E2", 1, "only")], "exposure_id string, extracted_at int, text string")
    latest = latest_versions(rows)
    other = rows.groupBy("exposure_id").count()
    joined = latest.join(other.hint("merge"), "exposure_id")
    assert sorted(tuple(r) for r in latest.collect()) == [("E1", 2, "new"), ("E2", 1, "only")]
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
