"""Stored stages leave no shuffle files behind, and scenarios none of their stages."""

import glob
import os

from pyspark.sql import functions as F

from rwaflow.plans import batch
from rwaflow.plans.batch import CapitalRun
from rwaflow.session import FILE_SIZE_FACTOR, SHUFFLE_CLEANUP, materialize

LIMIT = "spark.sql.autoBroadcastJoinThreshold"


def test_a_stage_leaves_no_shuffle_files(spark):
    files = lambda: {f for d in spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs() for f in glob.glob(f"{d}/*/shuffle_*.data")}
    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP, None)
    counts = materialize(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count())
    assert counts.count() == 100 and not {f for f in files() - before if os.path.getsize(f) > 500}
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting


def test_stages_do_not_broadcast_tables_that_are_small_only_as_files(spark, small_dir, tmp_path, monkeypatch):
    """The account flags are made up for the test."""
    for name, n in (("many", 100_000), ("few", 10)):
        spark.range(n).select(F.format_string("ACCOUNT-%012d", "id").alias("id"), F.lit("Y").alias("flag")).coalesce(1).write.parquet(f"{tmp_path}/{name}")
    monkeypatch.setattr(batch, "materialize", lambda df, name: df._jdf.queryExecution().executedPlan().toString())
    rows, run = spark.range(200_000).select(F.format_string("ACCOUNT-%012d", "id").alias("id")), CapitalRun(spark, small_dir, materialize_stages=True)
    limit, factor = (spark.conf.get(key, None) for key in (LIMIT, FILE_SIZE_FACTOR))
    spark.conf.set(LIMIT, 3 * sum(os.path.getsize(f) for f in glob.glob(f"{tmp_path}/many/*.parquet")))
    try:
        plans = {name: run._stage(rows.join(spark.read.parquet(f"{tmp_path}/{name}"), "id", "left"), name) for name in ("many", "few")}
    finally:
        spark.conf.unset(LIMIT) if limit is None else spark.conf.set(LIMIT, limit)
    assert "BroadcastHashJoin" in plans["few"] and "BroadcastHashJoin" not in plans["many"]
    assert spark.conf.get(FILE_SIZE_FACTOR, None) == factor
