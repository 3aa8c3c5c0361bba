"""Each job against its DuckDB statement, on the smallest tables and on the odd tables (nulls, repeats)."""

import os

import pytest

from frames import compare_rows, duck_rows, duckdb_connection, spark_rows
from rwaflow.plans import jobs
from rwaflow.plans.duckdb_sql import DUCKDB_SQL

# Queries re-checked on the odd tables: landings, classification, protection and the full batch.
ODD_CHECKED = [
    "parameter_load", "unique_mapping", "exposure_landing", "counterparty_landing", "questionnaire_scan",
    "collateral_landing", "guarantee_landing", "count_declines", "overdraft_transactor", "card_transactor",
    "customer_rating", "exposure_counterparty", "retail_granularity_test", "risk_weight", "collateral_share",
    "guarantee_share", "capital_batch", "guarantee_rwa", "collateral_allocation", "customer_protection_coverage", "exposure_as_of",
]


def _check(spark, data_dir, name):
    con = duckdb_connection(data_dir)
    duck_cols, duck = duck_rows(con, DUCKDB_SQL[name])
    cols, rows = spark_rows(getattr(jobs, name)(spark, data_dir))
    assert cols == duck_cols
    problems = compare_rows(rows, duck)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
def test_small_tables(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_odd_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    _check(spark, odd, name)
