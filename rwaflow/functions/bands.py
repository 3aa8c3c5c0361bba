"""Band lookups: the label of the first band, in table order, whose upper bound admits the value.

Band tables are parameters, usually a handful of rows, so a lookup is compiled into one CASE expression that runs
inside whole-stage code generation instead of a join. Long tables are searched as one constant array.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CASE_BRANCHES = 100  # longer band tables become an array, as generated code has a size limit; the labels are the same

Band = tuple[float | None, str | None]  # (upper bound, label), in table order


def first_band(x: Column, bands: Sequence[Band], default: str | None, inclusive: bool = True) -> Column:
    """Label of the first band with x <= upper (x < upper when not inclusive); `default` otherwise.

    Lower bounds are ignored. A NULL x, or a band without a numeric bound, never matches.
    """
    bounded = [(upper, label) for upper, label in bands if upper is not None]
    if not bounded:
        return F.lit(default)
    fits = (lambda upper: x <= upper) if inclusive else (lambda upper: x < upper)
    if len(bounded) > CASE_BRANCHES:
        table = F.from_json(F.lit(json.dumps([{"upper": u, "label": t} for u, t in bounded])), "array<struct<upper: double, label: string>>")
        found = F.get(F.filter(table, lambda band: fits(band["upper"])), F.lit(0))
        return F.when(found.isNull(), F.lit(default)).otherwise(found["label"])
    expr = F
    for upper, label in bounded:
        expr = expr.when(fits(F.lit(upper)), F.lit(label))
    return expr.otherwise(F.lit(default))
