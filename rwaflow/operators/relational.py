"""Relational building blocks: map lookups, per-key totals and threshold (SUMIFS-style) totals.

Customer-level protection is compared with each exposure on an inequality (remaining maturity below the
exposure's, guarantor weight below the exposure's). Joining every exposure with every item of its
customer would be quadratic in the largest customer, and one customer may own a third of the book.
`threshold_totals` instead pre-aggregates both sides to their distinct key values and answers all
comparisons with one running aggregate per customer, so the work per customer is bounded by the number of
distinct key values (dates, weights), not by its row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rwaflow.session import materialize


def attach_totals(df: DataFrame, by: list[str], totals: dict[str, Column]) -> DataFrame:
    """Attach per-key aggregates to every row (a spreadsheet SUMIFS over the same table).

    Aggregate-then-join rather than a window: the aggregate combines map-side, and the join back lets
    adaptive execution broadcast the small side or split a skewed key across tasks.
    """
    agg = df.groupBy(*by).agg(*[expr.alias(name) for name, expr in totals.items()])
    return df.join(agg, on=by, how="left")


def threshold_totals(
    queries: DataFrame,
    items: DataFrame,
    by: list[str],
    query_key: str,
    item_key: str,
    aggregates: dict[str, tuple[str, Column]],
    side: str,
    with_group_totals: bool = False,
) -> DataFrame:
    """For each distinct (by, query_key) of `queries`, aggregate the `items` of the same `by` whose
    item_key compares with the query key as `side` says.

    side: 'below' (item < query), 'at_or_below' (item <= query), 'above' (item > query) or
    'at_or_above' (item >= query).
    aggregates: output name -> ('sum' | 'min' | 'max', item value expression). An empty set gives NULL.
    with_group_totals: also return `<name>_all`, the aggregate over every item of the group.

    Returns (by..., query_key, outputs...), one row per distinct query point with a non-NULL key.
    """
    k, kind = "_k", "_kind"
    agg_fns = {"sum": F.sum, "min": F.min, "max": F.max}

    item_rows = (
        items.where(F.col(item_key).isNotNull())
        .groupBy(*by, F.col(item_key).alias(k))
        .agg(*[agg_fns[fn](expr).alias(name) for name, (fn, expr) in aggregates.items()])
        .withColumn(kind, F.lit(1))
    )
    query_rows = (
        queries.where(F.col(query_key).isNotNull())
        .select(*by, F.col(query_key).alias(k))
        .distinct()
        .withColumn(kind, F.lit(0))
    )
    for name in aggregates:
        query_rows = query_rows.withColumn(name, F.lit(None).cast(item_rows.schema[name].dataType))

    ascending = side in ("below", "at_or_below")
    items_first_on_tie = side in ("at_or_below", "at_or_above")
    order_key = F.col(k).asc() if ascending else F.col(k).desc()
    tie = F.col(kind).desc() if items_first_on_tie else F.col(kind).asc()
    window = Window.partitionBy(*by).orderBy(order_key, tie).rowsBetween(Window.unboundedPreceding, 0)

    combined = item_rows.unionByName(query_rows)
    outputs = [agg_fns[fn](F.col(name)).over(window).alias(name) for name, (fn, _) in aggregates.items()]
    names = list(aggregates.keys())
    if with_group_totals:
        whole = Window.partitionBy(*by)
        outputs += [agg_fns[fn](F.col(name)).over(whole).alias(f"{name}_all") for name, (fn, _) in aggregates.items()]
        names += [f"{name}_all" for name in aggregates]
    running = combined.select(*by, k, kind, *outputs)
    return running.where(F.col(kind) == 0).select(*by, F.col(k).alias(query_key), *names)


def total_before(df: DataFrame, by: str, order: list[Column], value: str, name: str) -> DataFrame:
    """Add the sum of `value` over the rows that come before each row in its group, in the given order.

    The table is sorted and cut into even slices; rows are summed within their slice and continue from the totals of the
    group's earlier slices. A group of any size is therefore worked on by several tasks.
    """
    cut = materialize(df.repartitionByRange(F.col(by), *order).withColumn("_slice", F.spark_partition_id()), "slices")
    earlier = Window.partitionBy(by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy(by, "_slice").agg(F.sum(value).alias("_total")).withColumn("_earlier", F.sum("_total").over(earlier)).drop("_total")
    within = Window.partitionBy(by, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(df.schema[value].dataType)
    summed = cut.withColumn("_within", F.sum(value).over(within)).join(totals, [by, "_slice"])
    return summed.withColumn(name, F.coalesce("_within", zero) + F.coalesce("_earlier", zero)).drop("_slice", "_within", "_earlier")
