"""Valid periods of exposure versions, on a few made-up versions worked by hand."""

import datetime as dt

import pytest

from rwaflow.operators import history
from rwaflow.schemas import EXPOSURE
from rwaflow.sources.landing import latest_versions


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 12, n)


def version(exposure: str, n: int, amount: str | None, customer: str | None = "C") -> dict:
    return {"exposure_id": exposure, "customer_id": customer, "outstanding_amt": amount, "extracted_at": day(n)}


VERSIONS = [
    version("A", 1, "5"), version("A", 2, "5"), version("A", 2, "5"), version("A", 4, "7"), version("A", 6, "5"),
    version("B", 3, None), version("B", 5, None), version("B", 7, None, customer=None),
    version("C", 8, "1"),
]
PERIODS = {
    ("A", day(1), day(4), "5"), ("A", day(4), day(6), "7"), ("A", day(6), None, "5"),
    ("B", day(3), day(7), None), ("B", day(7), None, None), ("C", day(8), None, "1"),
}


def periods(df) -> list[tuple]:
    return [tuple(row) for row in df.select("exposure_id", "valid_from", "valid_to", "outstanding_amt").collect()]


def frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(row.get(name) for name in EXPOSURE.fieldNames()) for row in rows], EXPOSURE)


@pytest.mark.parametrize("days", [(1, 2, 3, 4, 5, 6, 7, 8), (8, 6, 4, 2, 1, 3, 5, 7, 4)])
def test_extracts_in_any_order_give_the_same_periods(spark, scratch, days):
    for n in days:
        history.add_extract(spark, f"{scratch}/history", frame(spark, [row for row in VERSIONS if row["extracted_at"] == day(n)]))
    found = periods(history.read_history(spark, f"{scratch}/history"))
    assert len(found) == len(PERIODS) and set(found) == PERIODS


def test_a_late_version_splits_a_period(spark):
    found = periods(history.valid_periods(frame(spark, [*VERSIONS, version("B", 4, "2")])))
    assert {row for row in found if row[0] == "B"} == {("B", day(3), day(4), None), ("B", day(4), day(5), "2"), ("B", day(5), day(7), None), ("B", day(7), None, None)}


def test_the_book_at_a_moment_has_the_latest_versions_until_then(spark):
    versions = frame(spark, VERSIONS)
    moments = [day(1) - dt.timedelta(hours=1), day(4), day(5) + dt.timedelta(hours=1), day(30)]
    books = history.book_at(history.valid_periods(versions), moments).collect()
    for moment in moments:
        book = {(r["exposure_id"], r["customer_id"], r["outstanding_amt"]) for r in books if r["moment"] == moment}
        latest = latest_versions(versions.where(versions.extracted_at <= moment)).collect()
        assert book == {(r["exposure_id"], r["customer_id"], r["outstanding_amt"]) for r in latest}
