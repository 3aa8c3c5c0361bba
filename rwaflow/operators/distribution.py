"""Size distribution of facilities by asset class, from one small stored summary per run date and class.

A summary holds a KLL quantile sketch. Sketches merge, so the whole book and later comparisons need no exposure rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rwaflow.session import materialize
from rwaflow.sources import sink

SKETCH_SIZE = 4000  # ranks are off by about 0.13 % of the rows at most, in 99 of 100 sketches
SHARES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def summarise(results: DataFrame) -> DataFrame:
    """One summary per run date and asset class (NULL is a class) of EAD before mitigation; rows without EAD don't count."""
    rows = results.select("run_date", "asset_class", (F.col("ead_before_on") + F.col("ead_before_off")).alias("ead"))
    return rows.groupBy("run_date", "asset_class").agg(
        F.count("ead").alias("n"), F.min("ead").alias("smallest"), F.max("ead").alias("largest"),
        F.kll_sketch_agg_double("ead", SKETCH_SIZE).alias("sketch"),
    )


def add_run_dates(results: DataFrame, store: str) -> None:
    """Store the summaries of the run dates in `results`; a date that is already stored is replaced, others are not read."""
    summaries = materialize(summarise(results), "summaries")
    for (run_date,) in summaries.select("run_date").distinct().collect():
        sink.write_run_partition(summaries.where(F.col("run_date") == F.lit(run_date)).drop("run_date"), store, run_date)


def read_summaries(spark: SparkSession, store: str) -> DataFrame:
    """The stored summaries of all run dates."""
    return reduce(DataFrame.unionByName, [sink.read_run_partition(spark, store, date) for date in sink.run_dates(spark, store)])


def amount_distribution(summaries: DataFrame) -> DataFrame:
    """Per run date a row for each asset class (scope CLASS) and one for all together (BOOK), from summaries alone.

    Percentiles are approximate and each is an amount that occurs; smallest and largest are exact.
    """
    classes = summaries.withColumn("scope", F.lit("CLASS"))
    book = summaries.groupBy("run_date").agg(
        F.sum("n").alias("n"), F.min("smallest").alias("smallest"), F.max("largest").alias("largest"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    rows = classes.unionByName(book.withColumns({"scope": F.lit("BOOK"), "asset_class": F.lit(None).cast("string")}))
    shares = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(share))).alias(name) for name, share in SHARES.items()]
    return rows.select("run_date", "scope", "asset_class", "n", "smallest", *shares, "largest")
