"""Mixing of sources to target weights, with an exact plan of which output shard takes which documents.

Documents of a source are dealt into blocks by hash. A source's target is met by taking its blocks in order, again
from the start when it takes more than it has. A splitting tree deals the drawn blocks among the output shards: each
node halves its shards and draws how many blocks of each source go left from a multivariate hypergeometric
distribution, so every shard gets its exact number of blocks and a random mix of sources. Blocks are then assigned in
ranges, and each shard is shuffled by itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rwaflow.llm.tables import set_aside, small
from rwaflow.llm.texts import WORD
from rwaflow.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)  # by place in the order of sources, repeating
MOST_REPEATS = 3  # times a source may be used
SHARD_WORDS = 4_000_000  # words of an output shard, unless the number of shards is given
BLOCK_DOCUMENTS = 64  # documents of a block, until a source has MOST_BLOCKS
MOST_BLOCKS = 1 << 16
GROUP = 1024  # sources split together


def split_quotas(counts: np.ndarray, capacities: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Deal counts[s] blocks of each source among shards that take capacities[k] blocks each: sources x shards."""
    if len(capacities) == 1:
        return counts[:, None]
    half = len(capacities) // 2
    left = rng.multivariate_hypergeometric(counts, int(capacities[:half].sum()), method="marginals") if counts.sum() else counts
    return np.hstack([split_quotas(left, capacities[:half], rng), split_quotas(counts - left, capacities[half:], rng)])


def ranked(table: DataFrame, order: Column) -> DataFrame:
    """Add `rank`, counted from 0 in the given order, without bringing the table together in one task."""
    parts = table.repartitionByRange(order).sortWithinPartitions(order)
    parts = materialize(parts.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), "ranked")
    counts = sorted(parts.groupBy("_part").count().collect())
    before = dict(zip([c[0] for c in counts], np.cumsum([0, *[c[1] for c in counts]]).tolist()))
    start = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("_part")] if before else F.lit(0)
    return parts.withColumn("rank", (start + F.col("_row")).cast("long")).drop("_part", "_row")


def targets(sources: DataFrame) -> DataFrame:
    """Add each source's target: its share by weight of all words, at most MOST_REPEATS times its size.

    What a source cannot take is shared by weight among the others until none is above its limit.
    """
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("rank") % len(WEIGHTS) + 1).cast("int"))
    sources = materialize(sources.withColumn("weight", weight), "weighted")
    limit = F.col("source_size") * float(MOST_REPEATS)
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level = total / weights if weights else 0.0
    while True:
        full = F.col("weight") * level > limit
        taken, free = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        raised = (total - taken) / free if free else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(F.col("weight") * float(level), limit))


def plan(docs: DataFrame, shards: int | None = None, *carried: str) -> DataFrame:
    """Decide how often and for which shards each document is taken.

    docs: doc_id, source, text; other columns are ignored. Returns a row for each row of docs: doc_id, size (words),
    source_size, target (both of its source), taken (words taken, repeats counted), shards (one entry for each time).
    Without a given number, there is a shard for each SHARD_WORDS words of the mix. Sources without a word give nothing.
    Null texts have size 0. A null source is a source of its own, last in order. Rows that repeat a doc_id are further
    documents of the source. The same input gives the same plan. Columns named in `carried` are returned as well.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))  # "" stands for null
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    # Rows without a doc_id are dealt by their text, or they would all fall into one block.
    draw = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(17))).otherwise(F.xxhash64(F.col("doc_id").cast("long"), F.lit(17)))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), source.alias("key"), size.alias("size"), draw.alias("draw"), *carried)
    rows = materialize(rows, "sizes")
    sources = rows.groupBy("key").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    sources = targets(ranked(sources, F.when(F.col("key") != "", F.col("key")).asc_nulls_last()))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    sources = materialize(sources.withColumn("n_blocks", F.least(F.ceil(F.col("n_docs") / BLOCK_DOCUMENTS), F.lit(MOST_BLOCKS))), "sources")

    known = small(sources.select("key", "rank", "source_size", "target", "whole", "rest", "n_blocks"), 200)
    rows = rows.join(known, "key").withColumn("block", F.pmod(F.col("draw"), F.col("n_blocks")))
    blocks = rows.groupBy("rank", "block", "whole", "rest").agg(F.sum("size").alias("words"))
    order = Window.partitionBy("rank").orderBy("block")
    blocks = blocks.withColumn("place", F.row_number().over(order) - 1).withColumn("before", F.sum("words").over(order) - F.col("words"))
    blocks = materialize(blocks.select("rank", "block", "place", "before", "words", "whole", "rest"), "blocks")

    # Blocks that a source gives: all of them `whole` times, then those that begin before the rest is reached.
    quotas = blocks.groupBy("rank").agg(F.count("*").alias("n"), (F.first("whole") * F.count("*") + F.sum((F.col("before") < F.col("rest")).cast("long"))).alias("quota"))
    quotas = materialize(quotas.withColumn("part", F.floor(F.col("rank") / GROUP)), "quotas")
    parts = sorted(quotas.groupBy("part").agg(F.sum("quota")).collect())
    total = sum(p[1] for p in parts)
    shards = shards or max(1, -(-int(sources.agg(F.sum("target")).first()[0] or 0) // SHARD_WORDS))
    even = np.diff(np.arange(shards + 1) * total // shards)
    capacities = dict(zip([p[0] for p in parts], split_quotas(np.array([p[1] for p in parts], np.int64), even, np.random.default_rng(1)))) if parts else {}

    def deal(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("rank")
        part = int(group["part"].iloc[0])
        found = split_quotas(group["quota"].to_numpy(np.int64), capacities[part], np.random.default_rng([2, part]))
        return pd.DataFrame({"rank": group["rank"], "n": group["n"], "ends": list(found.cumsum(1))})

    ends = materialize(quotas.groupBy("part").applyInPandas(deal, "rank long, n long, ends array<long>"), "ends")
    blocks = blocks.join(small(ends, 16 * shards), "rank")
    rows = rows.join(blocks.select("rank", "block", "place", "before", "words", "n", "ends"), ["rank", "block"])
    # Only the block in which the rest ends is cut, between documents.
    inner = Window.partitionBy("rank", "block").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("before") + F.coalesce(F.sum("size").over(inner), F.lit(0))
    once_more = (F.col("source_size") > 0) & ((F.col("before") + F.col("words") <= F.col("rest")) | (ahead + F.col("size") / 2 < F.col("rest")))
    times = (F.col("whole") + F.when(once_more, 1).otherwise(0)).cast("int")
    rows = rows.withColumn("times", times)
    turns = F.when(F.col("times") > 0, F.sequence(F.lit(0), F.col("times") - 1)).otherwise(F.array().cast("array<int>"))
    shard = F.transform(turns, lambda k: F.size(F.filter("ends", lambda e: e <= k * F.col("n") + F.col("place"))))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), shard.alias("shards"), *carried)


def mix_documents(docs: DataFrame, shards: int | None = None) -> DataFrame:
    """The documents of the mix, repeats included, each shard shuffled by itself; columns stay.

    Rows of one doc_id are taken as often as its first row in the plan; each row without a doc_id is a document of its own.
    """
    # These rows are stored with a number, so that it is the same in the plan and in the mix.
    docs, restored = set_aside(docs, "doc_id", "source", "text")
    unnamed = materialize(docs.where("doc_id is null").withColumn("_row", F.monotonically_increasing_id()), "unnamed")
    rows = docs.where("doc_id is not null").withColumn("_row", F.lit(-1).cast("long")).unionByName(unnamed)
    rows = rows.withColumn("_doc", F.coalesce(F.col("doc_id").cast("long"), F.lit(0)))
    taken = plan(rows, shards, "_doc", "_row").where("size(shards) > 0").groupBy("_doc", "_row").agg(F.max("shards").alias("_shards"))
    taken = materialize(taken, "taken")
    count = (taken.agg(F.max(F.array_max("_shards"))).first()[0] or 0) + 1
    rows = rows.join(small(taken), ["_doc", "_row"]).withColumn("_shard", F.explode("_shards"))
    return restored(rows.repartitionById(count, "_shard").sortWithinPartitions(F.xxhash64("_doc", "_row", "_shard")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix of all documents by source: size, source size, target, words taken and shards of each."""
    return plan(spark.read.parquet(f"{data_dir}/documents.parquet"))
