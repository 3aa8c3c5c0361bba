"""Export formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_label(ratio: Column) -> Column:
    """A ratio as percent text with two decimals, rounded half up: 0.125 -> '12.50%'. NULL stays NULL."""
    percent = F.round(ratio.try_cast("decimal(38,18)") * 100, 2).cast("decimal(38,2)")
    return F.when(percent.isNotNull(), F.concat(percent.cast("string"), F.lit("%")))
