"""Restatements and rule settings against separate full runs."""

import pytest
from pyspark.sql import functions as F

from frames import compare_rows
from rwaflow.plans import jobs, restatement
from rwaflow.plans.batch import CapitalRun


@pytest.fixture(scope="module")
def base(spark, small_dir):
    return CapitalRun(spark, small_dir, materialize_stages=True)


def test_restatement_equals_two_full_runs(spark, small_dir, base):
    raw = base.raw["exposure"]
    early = CapitalRun(spark, small_dir, materialize_stages=True)
    early.raw._cache["exposure"] = raw.where(F.col("extracted_at") < restatement.CLOSE)
    figures = {}
    for place, run in enumerate((early, base)):
        for r in run.capital.select("customer_id", "outstanding", (F.col("ead_after_on") + F.col("ead_after_off")).alias("ead"), "rwa_total").collect():
            sums = figures.setdefault(r[0], [0.0] * 6)
            for k in range(3):
                sums[2 * k + place] += float(r[k + 1] or 0)
    rows = raw.select("exposure_id", "customer_id", (F.col("extracted_at") >= restatement.CLOSE).alias("late")).collect()
    late = {r.exposure_id for r in rows if r.late}
    named = {(r.customer_id, r.exposure_id) for r in rows if r.exposure_id in late and r.customer_id is not None}
    expected = [(c, sum(x == c for x, _ in named), *figures.get(c, [0.0] * 6)) for c in {c for c, _ in named}]
    assert expected and not compare_rows([tuple(r) for r in restatement.restatement_impact(base).collect()], expected)
    assert restatement.restatement_impact(base, "2100-01-01 00:00:00").isEmpty()


def test_exposures_without_a_customer_share_their_total(spark, small_dir):
    shares = jobs.rescore_exposures(spark, small_dir).where("customer_id is null").select("exposure_id", "exposure_share", "coll_amt", "guarantee_amt").collect()
    gross = {r.exposure_id: r for r in jobs._run(spark, small_dir).raw["exposure"].where("customer_id is null").collect()}
    assert shares and sum(r.exposure_share for r in shares) == pytest.approx(1)
    assert all(r.coll_amt == 0 and r.guarantee_amt == 0 and r.exposure_id in gross for r in shares)


def test_allocation_without_share_or_exposure(spark):
    """Worked by hand: a sum of 204 with a haircut of 0.1 gives 183.6; without exposures 0; without a share nothing."""
    from rwaflow.operators.mitigation import allocate_collateral

    items = spark.createDataFrame([("a", 1.0, 0.1), ("b", 1.0, 0.1), ("b", None, 0.1), ("b", 1.0, None), ("a", None, 0.1)], "customer_id string, share double, haircut_rate double")
    sums = spark.createDataFrame([("a", 200.0), ("a", 4.0)], "customer_id string, coll_maturity_adjusted double")
    found = [r.allocated for r in allocate_collateral(items, sums).orderBy("customer_id", F.col("share").desc(), F.col("haircut_rate").desc()).collect()]
    assert found == [pytest.approx(183.6), None, 0.0, None, None]
