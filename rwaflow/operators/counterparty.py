"""Counterparties: questionnaire grade, regulatory type and rating code, one row per customer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rwaflow.functions.keys import left_trimmed_key, loose_key, strict_key
from rwaflow.sources.params import ParameterSet

# Grades of the bank questionnaire, best first.
GRADE_INVALID = "INVALID"
GRADE_A_PLUS = "Group A and satisfy #"
GRADE_A = "Group A"
GRADE_B = "Group B"
GRADE_C = "Group C"


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def scra_grade(questionnaires: DataFrame) -> DataFrame:
    """Grade each questionnaire: any blank answer is INVALID, then groups A+, A, B, C by the answers."""
    q = {i: F.col(f"q{i}") for i in range(1, 9)}
    yes = {i: F.coalesce(q[i] == "Y", F.lit(False)) for i in q}
    any_blank = reduce(lambda a, b: a | b, [_blank(q[i]) for i in q])
    grade = (
        F.when(any_blank, GRADE_INVALID)
        .when(yes[1] & yes[2] & yes[8], GRADE_A_PLUS)
        .when(yes[1] & yes[2], GRADE_A)
        .when(yes[4], GRADE_B)
        .otherwise(GRADE_C)
    )
    return questionnaires.select("customer_id", grade.alias("grade"))


def composite_keys(customers: DataFrame) -> DataFrame:
    """The three key forms over raw_type and raw_sub_type: strict, loose and left-trimmed."""
    parts = (F.col("raw_type"), F.col("raw_sub_type"))
    return customers.select(
        "customer_id",
        strict_key(*parts).alias("strict_key"),
        loose_key(*parts).alias("loose_key"),
        left_trimmed_key(*parts).alias("trimmed_key"),
    )


def counterparty_type(customers: DataFrame, params: ParameterSet) -> DataFrame:
    """Adds cpty_type and cpty_sub_type from the counterparty map; a miss gives NULL and 'Check'."""
    key = strict_key(F.col("raw_type"), F.col("raw_sub_type"))
    looked = params.lookup(customers, "counterparty_map", key, {"_cp_type": "f2", "_cp_sub": "f3"}, found="_cp_hit")
    return looked.withColumns(
        {
            "cpty_type": F.col("_cp_type"),
            "cpty_sub_type": F.when(F.col("_cp_hit"), F.col("_cp_sub")).otherwise(F.lit("Check")),
        }
    ).drop("_cp_type", "_cp_sub", "_cp_hit")


STD_POOR_AAA = "STD_POORAAA"


def customer_rating(customers: DataFrame, grades: DataFrame, params: ParameterSet) -> DataFrame:
    """Adds rating_code: the mapped external rating, else LT7 for non-banks, else the questionnaire grade."""
    k = strict_key(F.col("agency"), F.col("rating"))
    with_grade = customers.join(grades.select("customer_id", F.col("grade").alias("_grade")), "customer_id", "left")
    looked = params.lookup(with_grade, "rating_map", k, {"_mapped": "f2"})
    rated = k.isNotNull() & (k != "") & (k != "NANA")
    code = (
        F.when(rated & (k == STD_POOR_AAA), F.lit("LT1"))
        .when(rated, F.coalesce(F.col("_mapped"), F.lit("NA")))
        .when(F.col("raw_type").isNotNull() & (F.col("raw_type") != "FIN_INST"), F.lit("LT7"))
        .otherwise(F.coalesce(F.col("_grade"), F.lit("NA")))
    )
    return looked.withColumn("rating_code", code).drop("_mapped", "_grade")


def customer_attributes(customers: DataFrame, questionnaires: DataFrame, params: ParameterSet) -> DataFrame:
    """One row per settled customer with income currency, regulatory type, sub-type and rating code."""
    typed = counterparty_type(customers, params)
    rated = customer_rating(typed, scra_grade(questionnaires), params)
    return rated.select("customer_id", "income_currency", "cpty_type", "cpty_sub_type", "rating_code")
