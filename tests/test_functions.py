"""Column expressions on small rows built here, including odd cells."""

from pyspark.sql import functions as F

from rwaflow.functions import history
from rwaflow.functions.amounts import amount_columns, is_missing_token, lenient_sum
from rwaflow.functions.bands import first_band
from rwaflow.functions.dates import years_between_or_zero
from rwaflow.functions.keys import left_trimmed_key, loose_key, strict_key
from rwaflow.functions.labels import percent_label
from rwaflow.operators.quality import PROFILED_AMOUNTS, amount_quality_profile


def test_missing_tokens(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("NA",), ("N/A",), ("  ",), ("NaN",), (" 12.00 ",)], "x string")
    got = [r[0] for r in df.select(is_missing_token(F.col("x"))).collect()]
    assert got == [False, True, True, True, True, False, False, False]


def test_amount_rule(spark):
    df = spark.createDataFrame([(None,), ("",), ("NA",), ("abc",), (" 12.50 ",), ("-3",), ("NaN",), ("1e5",)], "x string")
    cols = amount_columns(F.col("x"), "v")
    got = [(None if r[0] is None else float(r[0]), r[1]) for r in df.select(cols["v"], cols["v_is_na"]).collect()]
    assert got == [(None, False), (None, True), (None, True), (None, True), (12.5, False), (-3.0, False), (None, True), (None, True)]


def test_lenient_sum_skips_nulls(spark):
    df = spark.createDataFrame([(None, None, None), (5.0, None, 1.0)], "a double, b double, c double")
    got = [float(r[0]) for r in df.select(lenient_sum(*(F.col(c).cast("decimal(22,4)") for c in "abc"))).collect()]
    assert got == [0.0, 6.0]


def test_keys(spark):
    df = spark.createDataFrame([("A", "B"), (None, "B"), (" A", None), (None, None)], "a string, b string")
    got = df.select(strict_key(F.col("a"), F.col("b")), loose_key(F.col("a"), F.col("b")), left_trimmed_key(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in got] == [("AB", "AB", "AB"), (None, "B", "B"), (None, " A", "A"), (None, "", "")]


def test_maturity_null_rules(spark):
    df = spark.createDataFrame([(None, None), ("2027-12-31", None), ("2027-12-31", "2026-12-31")], "e string, s string")
    got = [r[0] for r in df.select(years_between_or_zero(F.to_date("e"), F.to_date("s"))).collect()]
    assert got == [0.0, None, 1.0]


def test_bands_inclusive_and_exclusive(spark):
    bands = ((0.5, "L1"), (1.0, "L2"))
    df = spark.createDataFrame([(0.5,), (0.7,), (2.0,), (None,)], "x double")
    inclusive = [r[0] for r in df.select(first_band(F.col("x"), bands, "NONE")).collect()]
    exclusive = [r[0] for r in df.select(first_band(F.col("x"), bands, "NONE", inclusive=False)).collect()]
    assert inclusive == ["L1", "L2", "NONE", "NONE"]
    assert exclusive == ["L2", "L2", "NONE", "NONE"]


def test_history_counts(spark):
    rows = [
        (["5"] * 12,),  # constant
        (["0"] * 12,),  # all zero
        (["5"] * 6 + ["4"] + ["4"] * 5,),  # one decline
        (["5"] * 11 + [None],),  # one NULL
        (["-5.00", "-", "n/a", "#VALUE!"] + ["1"] * 8,),  # text cells and a negative
    ]
    df = spark.createDataFrame(rows, "m array<string>")
    got = df.select(
        history.count_numeric_cells(F.col("m")), history.count_negative_cells(F.col("m")), history.count_declines(F.col("m"))
    ).collect()
    assert [tuple(r) for r in got] == [(12, 0, 0), (12, 0, 0), (12, 0, 1), (11, 1, 0), (9, 4, 0)]


def test_paid_covers_due(spark):
    df = spark.createDataFrame(
        [(["10", "10"], ["10", "11"]), (["10", "10"], ["9", "11"]), (["10", None], ["10", "10"]), (["10", "-"], ["10", "10"])],
        "d array<string>, p array<string>",
    )
    got = [r[0] for r in df.select(history.paid_covers_due(F.col("d"), F.col("p"))).collect()]
    assert got == [True, False, False, False]


def test_percent_label(spark):
    df = spark.createDataFrame([(0.125,), (1.0,), (None,), (0.00125,)], "x double")
    assert [r[0] for r in df.select(percent_label(F.col("x"))).collect()] == ["12.50%", "100.00%", None, "0.13%"]


def test_long_band_table_gives_the_first_band_that_fits(spark):
    bands = [(None, "none")] + [((i * 7919) % 12_011 + 0.5, f"band {i}" if i % 5 else None) for i in range(12_000)]
    values = [-1.0, 0.5, 77.25, 6000.0, 12_010.4, 12_010.5, 99_999.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for inclusive in (True, False):
        got = [r[0] for r in df.select(first_band(F.col("x"), bands, "above", inclusive)).collect()]
        fits = lambda v, u: u is not None and v is not None and (v <= u if inclusive else v < u)
        assert got == [next((t for u, t in bands if fits(v, u)), "above") for v in values]


def test_amount_profile_has_a_row_for_each_column_of_empty_tables(spark):
    tables = {t: spark.createDataFrame([], ", ".join(f"{c} string" for c in columns)) for t, columns in PROFILED_AMOUNTS}
    tables["netting"] = spark.createDataFrame([(" -1 ",), ("NA",), (None,), ("x",)], "netting_exposure_value string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in amount_quality_profile(tables).collect()}
    assert len(got) == 8 and got.pop(("netting", "netting_exposure_value")) == (4, 1, 1, 1, 1, 1)
    assert set(got.values()) == {(0,) * 6}
