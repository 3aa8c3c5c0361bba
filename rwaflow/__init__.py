"""Credit-risk capital on Spark.

The package turns a bank's month-end extracts (counterparties, exposures, collateral, guarantees, netting,
account histories) and a regulatory parameter workbook into exposure-level EAD and RWA under the
standardised approach, plus the on-balance, off-balance and combined capital reports.

Layout:
  sources    reading, landing and writing tables; the parameter workbook; spreadsheet ingest
  functions  column expressions (amount parsing, keys, maturities, bands, month histories)
  operators  DataFrame-to-DataFrame steps of the calculation
  plans      the batch stages and one job per published query
  streaming  incremental upkeep of the current exposure table
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
