"""Plan shape and laws of the results on the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

from rwaflow.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = _plan(jobs.drop_keyless_rows(spark, small_dir))
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert "ReadSchema: struct<exposure_id:string,customer_id:string,outstanding_amt_lcy:string,extracted_at:timestamp>" in plan


def test_no_cartesian_products_or_python_rows_in_the_batch(spark, small_dir):
    for name in ("classify_portfolio", "capital_batch", "report_combined"):
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_batch_keeps_one_row_per_landed_exposure(spark, small_dir):
    landed = jobs.exposure_landing(spark, small_dir)
    batch = jobs.capital_batch(spark, small_dir)
    assert batch.count() == landed.count() == batch.select("exposure_id").distinct().count()


def test_shares_sum_to_one_for_clean_customers(spark, small_dir):
    landed = jobs.exposure_landing(spark, small_dir)
    clean = (
        landed.groupBy("customer_id")
        .agg(
            F.min(F.coalesce(F.col("outstanding"), F.lit(0)) + F.coalesce(F.col("interest"), F.lit(0)) + F.coalesce(F.col("fees"), F.lit(0))).alias("lo"),
            F.max(F.col("outstanding_is_na") | F.col("interest_is_na") | F.col("fees_is_na")).alias("tokens"),
        )
        .where((F.col("lo") > 0) & ~F.col("tokens"))
    )
    sums = jobs.exposure_share(spark, small_dir).join(clean, "customer_id").groupBy("customer_id").agg(F.sum("share").alias("s"))
    assert sums.count() > 0
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_allocated_protection_never_exceeds_its_value(spark, small_dir):
    coll = jobs.collateral_allocation(spark, small_dir).join(jobs.collateral_landing(spark, small_dir), ["collateral_id", "customer_id"])
    assert coll.where(F.col("allocated") > F.col("value").cast("double") + 1e-6).count() == 0


def test_top_level_lines_add_up_to_the_mapped_portfolio(spark, small_dir):
    lines = jobs.hierarchy_rollup(spark, small_dir)
    leaves = jobs.leaf_totals(spark, small_dir)
    top = lines.where(F.col("line_no").isin(1, 2, 5, 6, 7, 8, 11, 16, 24, 25, 26)).agg(F.sum("ead_before_on")).first()[0]
    total = leaves.agg(F.sum("ead_before_on")).first()[0]
    assert abs(top - total) <= 1e-9 * max(1.0, abs(total))


def test_rescore_matches_the_batch_on_shared_exposures(spark, small_dir):
    from frames import compare_rows

    batch = {r["exposure_id"]: tuple(r) for r in jobs.capital_batch(spark, small_dir).collect()}
    rescored = {r["exposure_id"]: tuple(r) for r in jobs.rescore_exposures(spark, small_dir).collect()}
    assert set(batch) <= set(rescored)
    assert not compare_rows([rescored[k] for k in batch], list(batch.values()))


@pytest.mark.parametrize(
    "name, tables",
    [
        ("group_total", "exposure"),
        ("exposure_share", "exposure"),
        ("exposure_netting", "exposure netting"),
        ("real_estate_eligibility", "exposure collateral"),
        ("collateral_maturity_adjustment", "exposure collateral param_sheet"),
        ("conditional_group_min", "exposure collateral param_sheet"),
        ("classify_portfolio", "counterparty scra exposure collateral overdraft card_account param_sheet"),
    ],
)
def test_queries_need_only_their_own_tables(spark, small_dir, scratch, name, tables):
    for table in tables.split():
        os.symlink(f"{small_dir}/{table}.parquet", f"{scratch}/{table}.parquet")
    assert getattr(jobs, name)(spark, scratch).count() == jobs.exposure_landing(spark, scratch).count()
