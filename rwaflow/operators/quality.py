"""Data-quality views of a run: raw amount profiles and lookup keys missing from the parameter workbook."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rwaflow.functions.amounts import DECIMAL_PATTERN, is_missing_token
from rwaflow.functions.keys import strict_key
from rwaflow.operators import classify, protection
from rwaflow.sources.params import ParameterSet

# (table, amount columns) profiled by amount_quality_profile.
PROFILED_AMOUNTS = (
    ("exposure", ("outstanding_amt", "outstanding_amt_lcy", "accrued_interest_lcy", "outstanding_fees_penalties_lcy", "specific_provision")),
    ("collateral", ("coll_value",)),
    ("guarantee", ("guarantee_value",)),
    ("netting", ("netting_exposure_value",)),
)


def _amount_counts(table: str, column: str) -> Column:
    c = F.col(column)
    trimmed = F.trim(c)
    token = is_missing_token(c)
    parsable = c.isNotNull() & ~token & F.coalesce(trimmed.rlike(DECIMAL_PATTERN), F.lit(False))
    number = F.when(parsable, trimmed.try_cast("decimal(38,4)"))
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(c.isNull()).alias("n_null"),
        F.count_if(token).alias("n_token"),
        F.count_if(c.isNotNull() & ~token & ~parsable).alias("n_bad"),
        F.count_if(parsable & (number < 0)).alias("n_negative"),
        F.count_if(parsable & (trimmed != c)).alias("n_padded"),
    )


def amount_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw amount column: rows, NULLs, missing tokens, unparsable, negative and space-padded cells.

    Columns of an empty table have a row of zeros.
    """
    counts = [tables[t].agg(F.array(*(_amount_counts(t, c) for c in columns)).alias("counts")) for t, columns in PROFILED_AMOUNTS]
    return reduce(DataFrame.unionByName, counts).select(F.inline("counts"))


def _missed(rows: DataFrame, key, params: ParameterSet, block: str) -> DataFrame:
    keyed = rows.select(key.alias("key"))
    keys = params.map(block).select(F.col("map_key").alias("key"))
    absent = keyed.join(F.broadcast(keys) if params.is_small(block) else keys, "key", "left_anti")
    return absent.groupBy("key").agg(F.count(F.lit(1)).alias("n")).select(F.lit(block).alias("lookup"), "key", "n")


def unmapped_keys(
    customers: DataFrame, exposures_classified: DataFrame, collateral_classified: DataFrame, params: ParameterSet
) -> DataFrame:
    """Lookup keys that found no parameter row, with the number of rows affected (NULL keys included)."""
    cp = _missed(customers, strict_key(F.col("raw_type"), F.col("raw_sub_type")), params, "counterparty_map")
    p_key, p_direct = classify.product_key()
    prd = _missed(exposures_classified.where(~p_direct), p_key, params, "product_map")
    a_key, a_fixed = classify.asset_class_rule()
    ac = _missed(exposures_classified.where(a_fixed.isNull()), a_key, params, "asset_class_map")
    rw = _missed(exposures_classified, F.col("rw_key"), params, "risk_weights")
    is_debt = F.col("coll_type").isin(*protection.DEBT_TYPES)
    c_key = F.when(is_debt, strict_key(F.col("coll_type"), F.col("rating_code"), F.col("original_band"))).otherwise(
        strict_key(F.col("coll_type"), F.col("rating_code"))
    )
    col = _missed(collateral_classified, c_key, params, "collateral_map")
    return reduce(DataFrame.unionByName, [cp, prd, ac, rw, col])
