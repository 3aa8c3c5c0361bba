"""Helpers for tables of documents: typed Arrow output, joins against checked small sides, connected components."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rwaflow.session import materialize

# A side of a join is broadcast only if its counted rows hold at most this many bytes; beyond, both sides are shuffled.
BROADCAST_BYTES = 32 << 20
# Rows that pass between Spark and Python at once. They hold whole texts, of which Spark's usual 10,000 take much memory.
ROWS_AT_ONCE = 1_000
EDGES_AT_ONCE = 200_000  # of a graph, in one task


def _give_back() -> None:
    """Return freed memory to the system: a Python worker serves one task after another and would keep its peak."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def arrow(df: DataFrame, step: Callable[[pa.RecordBatch], Iterator[dict] | Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply `step` to each Arrow batch; it yields record batches or dicts of columns in the schema's order.

    Lowers the session's number of rows in an Arrow batch to ROWS_AT_ONCE if it is higher.
    """
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(batch_rows)) <= ROWS_AT_ONCE:
        df.sparkSession.conf.set(batch_rows, ROWS_AT_ONCE)
    types = df.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    target = to_arrow_schema(types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _give_back()
            for out in step(batch):
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) and c.type == f.type else pa.array(c, f.type) if not isinstance(c, pa.Array) else c.cast(f.type) for c, f in zip(out.values(), target, strict=True)], schema=target)

    return df.mapInArrow(run, types)


def set_aside(df: DataFrame, *kept: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Rename all columns but `kept`, so that names used inside an operator cannot clash with them.

    Also returns a function that gives the columns of df, named and ordered as before, from a table that still has them.
    """
    names = [c if c in kept else f"other_{i}" for i, c in enumerate(df.columns)]
    return df.toDF(*names), lambda out: out.select(names).toDF(*df.columns)


def small(df: DataFrame, row_bytes: int = 64) -> DataFrame:
    """Mark a stored table for broadcast if its counted size is within BROADCAST_BYTES; else leave the join to Spark."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of an undirected graph, a stored table: (node, component), the smallest node reached.

    Alternates two steps on stored edges: each node's larger neighbours, then its smaller ones, are tied to the
    smallest node around. Nodes come together in about log(diameter) rounds; no neighbourhood is ever collected.
    It ends once each node is tied to one other that is tied to none.
    """
    # Few edges need few tasks, however many partitions the session's shuffles have.
    tasks = max(edges.sparkSession.sparkContext.defaultParallelism, edges.count() // EDGES_AT_ONCE)
    current = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).where("u <> v").distinct()
    current = materialize(current.coalesce(tasks), "edges")
    while True:
        ends = current.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(current.select("v", F.lit(0), F.lit(1)))
        ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).coalesce(tasks)
        if not ends.where("up > 1 or up = 1 and down = 1").count():
            break
        both = current.select("u", "v").union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").coalesce(tasks).distinct().coalesce(tasks)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        tied = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least).where("u <> v").coalesce(tasks).distinct()
        current = materialize(tied.coalesce(tasks), "edges")
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(current.select("v", "v").distinct().coalesce(tasks))
