"""Comparison of two run dates on a few made-up exposures worked by hand."""

import datetime as dt

import pytest

from rwaflow.operators.movement import exposure_movement, rwa_flow_statement

OCT, NOV = dt.date(2026, 10, 31), dt.date(2026, 11, 30)


@pytest.fixture()
def results(spark):
    rows = [
        # kept, grown by half at the same weight, then mitigated a little more
        (OCT, "K", "C1", "CORPORATE", 100.0, 0.0, 100.0, 0.0, 50.0), (NOV, "K", "C1", "CORPORATE", 100.0, 50.0, 90.0, 50.0, 70.0),
        (OCT, "G", "C1", "CORPORATE", 10.0, 0.0, 10.0, 0.0, 10.0),
        (NOV, "N", "C2", None, 20.0, 0.0, 20.0, 0.0, 15.0), (NOV, "N", "C2", None, 20.0, 0.0, 20.0, 0.0, 15.0),  # written twice
        (OCT, "M", "C3", "RETAIL", 8.0, 0.0, 8.0, 0.0, 6.0), (NOV, "M", "C4", "CORPORATE", 8.0, 0.0, 8.0, 0.0, 8.0),
        (OCT, "L", "C3", "RETAIL", 0.0, 0.0, 0.0, None, 5.0), (NOV, "L", "C3", "RETAIL", 4.0, 0.0, 4.0, 0.0, None),
        (dt.date(2026, 9, 30), "OLD", "C9", "RETAIL", 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    return spark.createDataFrame(
        rows,
        "run_date date, exposure_id string, customer_id string, asset_class string, ead_before_on double, ead_before_off double, "
        "ead_after_on double, ead_after_off double, rwa_total double",
    )


def test_movement_of_each_exposure(results):
    got = {r["exposure_id"]: tuple(r)[1:] for r in exposure_movement(results, OCT, NOV).collect()}
    assert got == {
        "K": ("C1", "CORPORATE", "KEPT", 100.0, 150.0, 50.0, 100.0, 140.0, 40.0, 50.0, 70.0, 20.0),
        "G": ("C1", "CORPORATE", "GONE", 10.0, 0.0, -10.0, 10.0, 0.0, -10.0, 10.0, 0.0, -10.0),
        "N": ("C2", None, "NEW", 0.0, 20.0, 20.0, 0.0, 20.0, 20.0, 0.0, 15.0, 15.0),
        "M": ("C4", "CORPORATE", "KEPT", 8.0, 8.0, 0.0, 8.0, 8.0, 0.0, 6.0, 8.0, 2.0),
        "L": ("C3", "RETAIL", "KEPT", 0.0, 4.0, 4.0, None, 4.0, None, 5.0, None, None),
    }


def test_swapped_dates_turn_the_changes(results):
    there = {r["exposure_id"]: r for r in exposure_movement(results, OCT, NOV).collect()}
    back = {r["exposure_id"]: r for r in exposure_movement(results, NOV, OCT).collect()}
    swapped = {"NEW": "GONE", "GONE": "NEW", "KEPT": "KEPT"}
    for key, row in there.items():
        assert back[key]["status"] == swapped[row["status"]]
        assert back[key]["rwa_change"] == (None if row["rwa_change"] is None else -row["rwa_change"])


def test_flow_statement_explains_each_class(results):
    rows = {r["asset_class"]: r.asDict() for r in rwa_flow_statement(results, OCT, NOV).collect()}
    got = {name: tuple(row.values())[1:] for name, row in rows.items()}
    # opening, originated, repaid, reclassified, size, other, closing
    assert got == {
        "CORPORATE": (60.0, 0.0, -10.0, 8.0, 25.0, -5.0, 78.0),
        "RETAIL": (11.0, 0.0, 0.0, -6.0, 0.0, -5.0, 0.0),
        None: (0.0, 15.0, 0.0, 0.0, 0.0, 0.0, 15.0),
    }
    for opening, *flows, closing in got.values():
        assert opening + sum(flows) == closing
