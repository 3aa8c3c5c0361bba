"""Amount distribution from stored summaries, against the sorted amounts."""

import datetime as dt
import random

from rwaflow.operators import distribution

OCT, NOV = dt.date(2026, 10, 31), dt.date(2026, 11, 30)
SCHEMA = "run_date date, asset_class string, ead_before_on double, ead_before_off double"


def test_percentiles_lie_within_the_allowed_ranks(spark, scratch):
    rng = random.Random(7)
    rows = [(day, rng.choice(["RETAIL", "CORPORATE", None]), float(rng.randrange(9000)), float(rng.randrange(3))) for day in (OCT, NOV) for _ in range(20_000)]
    rows += [(NOV, "EMPTY", None, 1.0), (NOV, "ONE", 4.0, 0.5), (OCT, "RETAIL", 1.0, None)]
    store = f"{scratch}/summaries"
    for day in (NOV, OCT, NOV):  # a repeated date replaces itself
        distribution.add_run_dates(spark.createDataFrame([r for r in rows if r[0] == day], SCHEMA), store)
    found = distribution.amount_distribution(distribution.read_summaries(spark, store)).collect()
    assert len(found) == 3 + 5 + 2
    for row in found:
        amounts = [a + b for day, name, a, b in rows if day == row["run_date"] and None not in (a, b) and (row["scope"] == "BOOK" or name == row["asset_class"])]
        assert row["n"] == len(amounts)
        assert (row["smallest"], row["largest"]) == ((min(amounts), max(amounts)) if amounts else (None, None))
        for name, share in distribution.SHARES.items():
            value = row[name]
            if not amounts:
                assert value is None
                continue
            assert value in amounts
            assert sum(x < value for x in amounts) <= (share + 0.005) * len(amounts)
            assert sum(x <= value for x in amounts) >= (share - 0.005) * len(amounts)


def test_no_results_give_no_rows(spark):
    assert distribution.amount_distribution(distribution.summarise(spark.createDataFrame([], SCHEMA))).count() == 0
