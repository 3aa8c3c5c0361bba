"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a sample turns each vector into a binary code whose bits split the data evenly. Codes are cut
into substrings, each with an index from its values to the vectors that have them. If two codes differ in at most r
bits, some substring differs in at most its share of r: probing each index within that share finds every code within
the radius, and the vectors behind these codes are ranked by their true distance.

Vectors are dealt into blocks by hash, and each block of queries meets each block of vectors, so a task holds two blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rwaflow.session import materialize

SAMPLE = 10_000  # vectors on which the rotation and the radius are fitted
BITS = 64  # longest code
SUBSTRING = 16
BLOCK = 20_000  # vectors of a block
RECALL = 0.98  # share of sampled neighbours that the radius must reach

_ONES = np.array([bin(i).count("1") for i in range(1 << SUBSTRING)], np.uint8)
_FLIPS = np.argsort(_ONES, kind="stable").astype(np.uint16)  # differences between two values, those of few bits first
_UP_TO = np.cumsum(np.bincount(_ONES))  # how many differences have at most so many bits


@dataclass
class Codes:
    """mean and rotation (dimension x bits) of the code, and the Hamming radius that finds near vectors."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Substrings of each vector's code (vector x substring)."""
        bits = (vectors - self.mean) @ self.rotation > 0
        bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % SUBSTRING)))
        return np.packbits(bits, axis=1).view(">u2").astype(np.uint16)


def learn(sample: np.ndarray, k: int = 10, turns: int = 30) -> Codes:
    """Iterative quantisation: principal directions, then the rotation that brings values closest to their signs."""
    mean = sample.mean(0)
    values, axes = np.linalg.eigh(np.cov((sample - mean).T).reshape(len(mean), -1))
    axes = axes[:, np.argsort(-values)[: min(BITS, len(mean))]]
    flat = (sample - mean) @ axes
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(turns):
        u, _, v = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = (u @ v).T
    codes = Codes(mean, axes @ turn, 0)
    own = codes.encode(sample)
    gaps = []
    for i in range(0, len(sample), -(-len(sample) // 200)):
        distance = ((sample - sample[i]) ** 2).sum(1)
        distance[i] = np.inf
        near = np.argsort(distance)[: min(k, len(sample) - 1)]
        gaps.append(_ONES[own[near] ^ own[i]].sum(1))
    gaps = np.concatenate(gaps)
    codes.radius = int(np.quantile(gaps, RECALL, method="higher")) if len(gaps) else 0
    return codes


class Index:
    """The substrings' indexes of a block of codes: for each value, the vectors that have it."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.members = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[order], np.arange((1 << SUBSTRING) + 1)) for column, order in zip(codes.T, self.members)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All vectors whose code differs from `code` in at most `radius` bits."""
        n = len(code)
        shares = [(radius - n + 1 + i) // n for i in range(n)]  # they add up to radius - n + 1
        found = np.zeros(len(self.codes), bool)
        for members, starts, value, share in zip(self.members, self.starts, code, shares):
            if share < 0:
                continue
            probes = (_FLIPS[: _UP_TO[min(share, SUBSTRING)]] ^ value).astype(np.int64)
            begin, count = starts[probes], starts[probes + 1] - starts[probes]
            found[members[np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())]] = True
        found = np.flatnonzero(found)
        return found[_ONES[self.codes[found] ^ code].sum(1, dtype=np.int64) <= radius]


def nearest(ids: np.ndarray, vectors: np.ndarray, index: Index, query: int, vector: np.ndarray, code: np.ndarray, radius: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k nearest vectors found for a query, other than itself; the radius grows until there are k."""
    enough = min(k, int((ids != query).sum()))
    while True:
        found = index.within(code, radius)
        found = found[ids[found] != query]
        if len(found) >= enough or radius > SUBSTRING * len(code):
            break
        radius += 4
    distance = np.sqrt(((vectors[found] - vector) ** 2).sum(1))
    if len(found) > k:
        keep = distance <= np.partition(distance, k - 1)[k - 1]
        found, distance = found[keep], distance[keep]
    order = np.lexsort((ids[found], distance))[:k]
    return ids[found[order]], distance[order]


def _search(codes: Codes, k: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        columns: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            matrix = lambda t: t.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(t.num_rows, -1)
            ids, vectors, queries = left.column("vec_id").to_numpy(), matrix(left), matrix(right)
            index = Index(codes.encode(vectors))
            for query, vector, code in zip(right.column("vec_id").to_numpy(), queries, codes.encode(queries)):
                near, distance = nearest(ids, vectors, index, query, vector, code, codes.radius, k)
                columns["query_id"].append(np.full(len(near), query))
                columns["vec_id"].append(near)
                columns["score"].append(distance)
        join = lambda name, kind: pa.array(np.concatenate(columns[name]) if columns[name] else [], kind)
        return pa.table({"query_id": join("query_id", pa.int64()), "vec_id": join("vec_id", pa.int64()), "score": join("score", pa.float64())})

    return run


def search(table: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The k nearest vectors of each query row, by Euclidean distance in double precision.

    table: vec_id, embedding (array of numbers); other columns are ignored. `queries` is true for the rows to search
    for; every other row is a candidate. Returns query_id, rank (from 1), vec_id, score, ties by smaller vec_id.
    Vectors that are null, zero, hold null or non-finite components or differ in length from most take no part, nor do
    rows without a vec_id. Of rows with one vec_id, one takes part.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked"))
    rows = rows.where("vec_id is not null and vector is not null").where(sound)
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if sizes is None:
        return empty
    rows = materialize(rows.where(F.size("vector") == sizes["n"]).groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked")), "vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    if not asked or total < 2:
        return empty
    # Only rows with a low draw are sorted, a few more than the sample needs, so that no task sends a sample of its own.
    drawn = rows.withColumn("draw", F.xxhash64("vec_id").bitwiseAND((1 << 52) - 1)).where(F.col("draw") <= 1.2 * SAMPLE / total * (1 << 52))
    sample = drawn.orderBy("draw", "vec_id").limit(SAMPLE).select("vector").collect()
    codes = learn(np.array([r[0] for r in sample]), k)

    n, m = -(-total // BLOCK), -(-asked // BLOCK)
    deal = lambda seed, count: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(count))
    left = rows.select("vec_id", "vector", deal(1, n).alias("i"), F.explode(F.expr(f"sequence(0L, {m - 1}L)")).alias("j"))
    right = rows.where("asked").select("vec_id", "vector", deal(2, m).alias("j"), F.explode(F.expr(f"sequence(0L, {n - 1}L)")).alias("i"))
    found = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(_search(codes, k), "query_id long, vec_id long, score double")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding among all of them."""
    return search(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
