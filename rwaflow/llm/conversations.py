"""The prefix trie of conversations: which openings are shared, by how many, and what reusing them would save.

A node stands for a distinct sequence of first turns. Nodes are named by hashes of their turns, so counting them is an
aggregation. Totals over subtrees are added up by centroid decomposition, as a conversation may have any number of turns
and going up level by level would take as many rounds: each component of the forest is cut at its centroid, the deepest
node with more than half of the weight below it; the total below the centroid is added to all nodes on the way to the
component's top; then the parts, each at most half as heavy, go on in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rwaflow.llm.tables import small
from rwaflow.llm.texts import WORD
from rwaflow.session import materialize, release_staged, staged_count

ID_BITS = 12  # ids that agree but for so many low bits are joined into one string before a node's strings are hashed in order


def _node(a: Column, b: Column) -> Column:
    return F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))


def _xor(x: Column, y: Column) -> Column:
    return _node(x["a"].bitwiseXOR(y["a"]), x["b"].bitwiseXOR(y["b"]))


ROOT = (0, 0)


def numbered(turns: DataFrame) -> DataFrame:
    """Add the place of each turn in its conversation, from 1, and the slice of the sorted table that holds it.

    Turns are ordered by `turn` (null first), ties by a hash of role and text. Slices cut the table evenly, so that a
    conversation of any length is numbered in several tasks. Rows without a conv_id are left out.
    """
    turns = turns.where("conv_id is not null").withColumn("tie", F.xxhash64("role", "text"))
    cut = materialize(turns.repartitionByRange("conv_id", "turn", "tie").withColumn("slice", F.spark_partition_id()), "turns")
    held = cut.groupBy("conv_id", "slice").agg(F.count("*").alias("held"))
    before = F.sum("held").over(Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    held = materialize(held.select("conv_id", "slice", F.coalesce(before, F.lit(0)).alias("before")), "slices")
    place = F.row_number().over(Window.partitionBy("conv_id", "slice").orderBy("turn", "tie"))
    return cut.withColumn("place", place).join(small(held), ["conv_id", "slice"]).withColumn("place", F.col("place") + F.col("before")).drop("before", "tie")


def openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every opening of every conversation: conv_id, depth, node, parent, words (of its last turn), length (all turns).

    A node is the XOR of two 64-bit hashes of each turn with its place, so equal openings have equal nodes.
    """
    texts = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    placed = numbered(turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *texts))
    own = _node(F.xxhash64("place", "role", "text"), F.xxhash64(F.lit("second"), "text", "place", "role"))
    placed = materialize(placed.select("conv_id", "slice", "place", own.alias("own"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")), "places")

    # Nodes are running XORs within a slice, continued from the conversation's earlier slices.
    parts = placed.groupBy("conv_id", "slice").agg(F.bit_xor("own.a").alias("a"), F.bit_xor("own.b").alias("b"), F.max("place").alias("last"))
    sliced = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = _node(*(F.coalesce(F.bit_xor(c).over(sliced), F.lit(0)) for c in "ab"))
    parts = materialize(parts.select("conv_id", "slice", earlier.alias("earlier"), F.max("last").over(Window.partitionBy("conv_id")).alias("length")), "slices")
    running = Window.partitionBy("conv_id", "slice").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("node", _node(*(F.bit_xor(f"own.{c}").over(running) for c in "ab"))).join(small(parts), ["conv_id", "slice"])
    placed = placed.withColumn("node", _xor(F.col("node"), F.col("earlier"))).withColumn("parent", _xor(F.col("node"), F.col("own")))
    deeper = placed.select("conv_id", F.col("place").cast("long").alias("depth"), "node", "parent", "words", F.col("length").cast("long").alias("length"))

    known = parts.select("conv_id", F.col("length").cast("long").alias("length"))
    if conversations is not None:
        known = known.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("length")))
    top = {"depth": F.lit(0).cast("long"), "node": _node(*map(F.lit, ROOT)), "parent": F.lit(None).cast("struct<a: long, b: long>"), "words": F.lit(0).cast("long")}
    return known.groupBy("conv_id").agg(F.max("length").alias("length")).withColumns(top).unionByName(deeper)


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """Sum `values` over the subtree of each node, itself included, by centroid decomposition: (node, *values).

    nodes: node, conv_id (a conversation through it), depth, weight (above zero, and above the sum of its children's)
    and the values. paths: conv_id, depth, node and parent of each opening of these conversations.
    """
    sums = [f"sum_{v}" for v in values]
    current = nodes.select("node", "conv_id", "depth", "weight", *values, *(F.lit(0).cast("long").alias(s) for s in sums), _node(*map(F.lit, ROOT)).alias("top"))
    way = paths.select(F.col("conv_id").alias("via"), F.col("depth").alias("at"), F.col("node").alias("step"), F.col("parent").alias("above"))
    done = []
    while True:
        # A component is named by its top.
        whole = materialize(current.groupBy("top").agg(F.max("weight").alias("whole"), F.min("depth").alias("begin")), "whole")
        # Stored before they are aggregated, so that the rows of a large component need not stay together in the join.
        heavy = materialize(current.join(small(whole, 48), "top").where(2 * F.col("weight") > F.col("whole")), "heavy")
        centre = F.max_by(F.struct("node", "conv_id", "depth", "weight", "begin"), "depth").alias("centre")
        centres = materialize(heavy.groupBy("top").agg(centre), "centres")
        if centres.isEmpty():
            break
        # A node is below the centre if its conversation passes through it; the step after it is the top of a new component.
        placed = current.join(small(centres, 128), "top")
        next_step = (F.col("conv_id") == F.col("via")) & (F.col("at") == F.col("centre.depth") + 1) & (F.col("depth") > F.col("centre.depth"))
        placed = placed.join(way, next_step & (F.col("above") == F.col("centre.node")), "left").drop("via", "at", "above")
        placed = materialize(placed, "placed")
        below = placed.where("step is not null or node = centre.node").groupBy("top").agg(*(F.sum(v).alias(f"add_{v}") for v in values))
        up = below.join(small(centres, 128), "top").join(way, (F.col("centre.conv_id") == F.col("via")) & F.col("at").between(F.col("centre.begin"), F.col("centre.depth")))
        up = up.select(F.col("step").alias("node"), F.col("centre.weight").alias("cut"), *(f"add_{v}" for v in values))
        added = {s: F.col(s) + F.coalesce(f"add_{v}", F.lit(0)) for v, s in zip(values, sums, strict=True)}
        left = F.when(F.col("step").isNull(), F.col("weight") - F.coalesce("cut", F.lit(0))).otherwise(F.col("weight"))
        moved = placed.join(up, "node", "left").withColumns(added | {"weight": left, "is_centre": F.col("node") == F.col("centre.node"), "top": F.coalesce("step", "top")})
        moved = materialize(moved.select(*current.columns, "is_centre"), "moved")
        done.append(moved.where("is_centre").select("node", *(F.col(s).alias(v) for v, s in zip(values, sums, strict=True))))
        current = moved.where("not is_centre").drop("is_centre")
    return reduce(DataFrame.unionAll, done) if done else nodes.select("node", *values)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's strings, joined by commas; rows come sorted, a node's after one another."""
    node, digest = None, None
    for batch in batches:
        ready = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if key != node:
                if node:
                    ready.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        yield _digest_rows(ready)
    if node:
        yield _digest_rows([(node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[dict, str]]) -> pa.RecordBatch:
    kind = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in rows], kind), pa.array([d for _, d in rows], pa.string())], ["node", "ends_sha256"])


def ends(paths: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids in ascending order, joined by commas."""
    last = paths.where("depth = length").select("node", "conv_id", F.shiftright("conv_id", ID_BITS).alias("block"))
    ids = last.groupBy("node", "block").agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    ids = ids.select("node", "block", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    return ids.repartition("node").sortWithinPartitions("node", "block").mapInArrow(_digests, "node struct<a: long, b: long>, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all openings of conversations, one row for each node.

    turns: conv_id, turn, role, text; turns are ordered by `turn`, null first, ties in a fixed order. A null role or text
    counts as empty. conversations: conv_id of all conversations, only needed for those without turns, which end at
    the root. Rows without a conv_id are left out; without conversations the result is empty. Returns conv_id (smallest
    with this opening) and depth, which name the node; parent_conv_id; n_convs with this opening; n_children; n_leaves
    below or at the node; saved_tokens, the words that need not be read again below or at the node if each opening is
    read once; ends_sha256, a digest of the ids of conversations that end here.
    """
    spark = turns.sparkSession
    mark = staged_count(spark)
    paths = materialize(openings(turns, conversations), "openings")
    found = {"conv_id": F.min("conv_id"), "depth": F.max("depth"), "n_convs": F.count("*"), "weight": F.sum(F.col("length") - F.col("depth") + 1), "words": F.max("words")}
    nodes = paths.groupBy("node").agg(*(v.alias(k) for k, v in found.items()), F.max("parent.a").alias("a"), F.max("parent.b").alias("b"))
    nodes = materialize(nodes.withColumn("parent", F.when(F.col("depth") > 0, F.struct("a", "b"))).drop("a", "b"), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    values = {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}
    nodes = materialize(nodes.withColumns(values), "nodes")

    named = materialize(nodes.select("conv_id").distinct(), "named")
    totals = subtree_totals(nodes, materialize(paths.join(small(named, 16), "conv_id", "left_semi"), "paths"), list(values))
    above = small(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), 32)
    out = nodes.drop(*values).join(totals, "node").join(above, "parent", "left").join(ends(paths), "node", "left")
    none = F.lit(hashlib.sha256(b"").hexdigest())
    out = out.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *values, F.coalesce("ends_sha256", none).alias("ends_sha256"))
    out = materialize(out, "trie")
    release_staged(spark, mark, keep=1)
    return out
