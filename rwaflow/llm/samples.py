"""Bounded training samples and the held-out fold of documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rwaflow.llm.tables import small
from rwaflow.session import materialize


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept out of training: a fifth of all, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0, F.lit(False))


def highest_rank(counts: list[int], size: int) -> float:
    """A rank below which about a fifth more than `size` rows lie, if `counts` are the rows of each label."""
    counts, wanted = np.array(counts, float), 1.2 * size + 100
    if counts.sum() <= wanted:
        return float("inf")
    low, high = 0.0, 40 * counts.max()
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (-counts * np.expm1(-middle / counts)).sum() < wanted else (low, middle)
    return high


def balanced_sample(rows: DataFrame, label: str, size: int, *key: str) -> DataFrame:
    """At most `size` rows, drawn with equal shares of the labels as far as these last; the same rows on each run.

    A row's rank is an exponential draw from the hash of its key, slower for frequent labels. Rows that rank too high to
    be drawn are dropped before the sort, so that no task sends the driver a sample of its own.
    """
    counts = materialize(rows.groupBy(label).agg(F.count("*").alias("_count")), "labels")
    drawn = (F.xxhash64(*key).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    ranked = rows.join(small(counts), label).withColumn("_rank", -F.log(drawn) * F.col("_count"))
    last = highest_rank([r[0] for r in counts.where(F.col(label).isNotNull()).select("_count").collect()], size)
    return ranked.where(F.col("_rank") <= last).orderBy("_rank", *key).limit(size).drop("_rank", "_count")
