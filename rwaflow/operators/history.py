"""Every version of each exposure with the time it was valid, kept from daily extracts.

The stored history is the extracts themselves. When each row was valid is derived on reading, so an extract that
arrives late, or twice, needs no repair of what is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rwaflow.schemas import EXPOSURE
from rwaflow.sources import sink

UNCHANGED = [name for name in EXPOSURE.fieldNames() if name not in ("exposure_id", "extracted_at")]


def valid_periods(versions: DataFrame) -> DataFrame:
    """One row per exposure and state, with valid_from and valid_to (NULL: still valid).

    A version equal to the one before it in all but extracted_at continues that one's row; so do copies. NULL equals NULL.
    Versions are ranked within an exposure and never gathered, so an exposure with very many of them only takes longer.
    """
    timeline = Window.partitionBy("exposure_id").orderBy("extracted_at")
    state = F.struct(*UNCHANGED)
    rows = versions.select(*EXPOSURE.fieldNames()).withColumn("_before", F.lag(state).over(timeline))
    changed = rows.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state))
    return changed.select("exposure_id", F.col("extracted_at").alias("valid_from"), F.lead("extracted_at").over(timeline).alias("valid_to"), *UNCHANGED)


def add_extract(spark: SparkSession, store: str, extract: DataFrame) -> None:
    """Add an extract to the history at `store`; the cost depends on the extract alone."""
    sink.merge_latest(spark, store, extract.select(*EXPOSURE.fieldNames()))


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """The valid periods of all extracts added so far, in whatever order they came."""
    return valid_periods(sink.read_batches(spark, store))


def book_at(history: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """The exposures as they stood at each of the moments, in one pass over the history; adds the column moment."""
    asked = F.array(*[F.lit(moment) for moment in moments])
    held = F.filter(asked, lambda moment: (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
    return history.select(F.explode(held).alias("moment"), "*")
