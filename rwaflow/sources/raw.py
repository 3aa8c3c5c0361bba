"""Reading the raw extracts with declared schemas (no inference, so scans prune columns and push filters)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rwaflow.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Load one raw table from `<data_dir>/<name>.<fmt>` with its declared schema.

    Parquet is the default; CSV extracts with a header row are read with the same schema and empty cells
    become NULL.
    """
    schema = RAW_SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(data_dir, name))
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .csv(os.path.join(data_dir, f"{name}.csv"))
        )
    raise ValueError(f"unsupported format {fmt!r}")


class RawTables:
    """The raw extracts of one run, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name, self.fmt)
        return self._cache[name]
