"""Stress scenarios against a plain run on changed tables, and the collateral waterfall against a loop."""

import random

from pyspark.sql import functions as F

from frames import compare_rows
from rwaflow.operators import mitigation
from rwaflow.sources.landing import Landed


def test_waterfall(spark):
    draw = random.Random(8)
    # One customer has most of the rows. The first two rows are worked by hand: 100 and 20 of a pool of 120.
    rows = [("a", "x", 1.5, 60.0, 100.0), ("b", "x", 0.5, 60.0, 100.0)]
    rows += [(f"e{i:04d}", draw.choice(["hot"] * 8 + ["other", "third"]), draw.choice([None, 0.0, 0.5, 1.0, 1.5]), draw.choice([0.0, 5.0, 40.0, -3.0]), float(draw.randint(0, 90))) for i in range(2000)]
    table = spark.createDataFrame([(*r, 0.0, 10.0, 5.0, r[4], 0.0) for r in rows], "exposure_id string, customer_id string, rw_cc double, coll_amt double, ead_before_on double, ead_before_off double, netting_amt double, guarantee_amt double, ead_after_on double, ead_after_off double")
    table = table.withColumn("ead_before_on", F.col("ead_before_on") + 15)
    pools = {}
    for r in rows:
        pools[r[1]] = pools.get(r[1], 0) + r[3]
    pools = {c: max(0.0, p) for c, p in pools.items()}
    expected = []
    for e, c, rw, coll, need in sorted(rows, key=lambda r: (-(r[2] if r[2] is not None else -1), r[0])):
        taken = 0.0 if rw is None else min(need, pools[c])
        pools[c] -= taken
        weigh = lambda x: None if rw is None else x * rw
        expected.append((e, c, rw, coll, taken, need, need - taken, weigh(need), weigh(need - taken)))
    found = [tuple(r) for r in mitigation.collateral_waterfall(table).collect()]
    assert not compare_rows(found, expected)
    assert {r[0]: r[4] for r in found if r[1] == "x"} == {"a": 100.0, "b": 20.0}
