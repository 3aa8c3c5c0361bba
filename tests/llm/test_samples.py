"""Bounded samples equal those of a full sort, and substring indexes find every code within a radius."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rwaflow.llm.neighbours import Index
from rwaflow.llm.samples import balanced_sample, highest_rank


def test_the_cut_off_keeps_the_whole_sample(spark):
    rows = spark.range(30_000).select("id", F.when(F.col("id") % 100 == 0, "rare").when(F.col("id") % 7 > 0, "common").alias("label"))
    sample = balanced_sample(rows, "label", 1_000, "id").collect()
    counts = {r["label"]: r["count"] for r in rows.where("label is not null").groupBy("label").count().collect()}
    drawn = rows.where("label is not null").select("id", "label", F.xxhash64("id").alias("draw")).collect()
    rank = lambda r: -np.log(((r["draw"] & ((1 << 52) - 1)) + 0.5) / (1 << 52)) * counts[r["label"]]
    assert {r["id"] for r in sample} == {r["id"] for r in sorted(drawn, key=rank)[:1_000]}
    assert sum(r["label"] == "rare" for r in sample) > 200


@pytest.mark.parametrize("counts, size", [([], 10), ([5], 10), ([0], 0)])
def test_small_tables_have_no_cut_off(counts, size):
    assert highest_rank(counts, size) == float("inf")


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 17, 40, 64, 80])
def test_every_code_within_the_radius_is_found(radius):
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 1 << 16, (500, 4)).astype(np.uint16)
    codes[250:] = codes[:250] ^ (1 << rng.integers(0, 16, (250, 4))).astype(np.uint16) * rng.integers(0, 2, (250, 4)).astype(np.uint16)
    index = Index(codes)
    for code in codes[::50]:
        apart = [sum(bin(int(a) ^ int(b)).count("1") for a, b in zip(code, other)) for other in codes]
        assert index.within(code, radius).tolist() == [i for i, n in enumerate(apart) if n <= radius]
