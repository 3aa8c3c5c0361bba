"""Groups of documents whose word shingles overlap: a Jaccard similarity join by parity sketches.

Each document's set of distinct word shingles is cut by hash into parts, and the shingles of a part are XORed into
one 64-bit sketch. One differing shingle changes one part, so two sets that differ in at most d shingles agree in at
least one of d + 1 parts: joining on equal parts finds every pair that can reach the similarity. The number of parts
follows from the sizes, so it is set for bands of sizes. There are a few parts more than that, so each set may leave out
as many: it leaves out those that most sets share, which keeps a passage found everywhere from bringing together sets
that have little else in common. A second sketch, one bit for each shingle, has a Hamming
distance that never exceeds the number of differing shingles; pairs beyond the allowed number are dropped by it, and
the rest are decided on the shingles themselves.

Groups of copies may be large. Equal sets are one node from the start, and each part ties its documents to one pivot
instead of pairing them all; only documents that are still apart are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rwaflow.llm.tables import arrow, components, small
from rwaflow.llm.texts import HASH_BITS, LOWER, flat, mix, shingle_sets, slices
from rwaflow.session import materialize, release_staged, staged_count

FOLDED = 4  # 64-bit words of the folded sketch that is compared first
PARITY_WORDS = 8  # 64-bit words of the smallest parity sketch; larger sets have two bits for each shingle
SPARE = 8  # one part more for so many that may differ
BEFORE = 8  # parts just before a part, by which a pair that has met in one of them is left out


def size_bands(percent: int, most: int = 1 << 40) -> np.ndarray:
    """Lower edges of size bands; sets that reach the similarity lie in the same or adjoining bands."""
    edges = [1]
    while edges[-1] < most:
        edges.append(max(edges[-1] + 1, -(-edges[-1] * 100 // percent)))
    return np.array(edges)


def part_counts(edges: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of parts for each band of sizes, and how many of them each set may leave out of the join.

    Sets of the band that reach the similarity s differ in at most (1 - s) / (1 + s) of their joint size, so they agree
    in more parts than may be left out. If all sets leave out the first parts in one common order, the last part in which
    two sets agree stays in both.
    """
    differ = ((100 - percent) * 2 * (edges[1:] - 1)) // (100 + percent)
    spare = np.where(differ > 0, 1 + differ // SPARE, 0)
    return differ + 1 + spare, spare


def _segments(sets: np.ndarray, bounds: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of runs of equal parts within rows, and each run's row."""
    new = np.ones(len(sets), bool)
    new[1:] = part[1:] != part[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(new)
    return starts, np.searchsorted(bounds, starts, "right") - 1


def _empty_parts(few: np.ndarray, count: np.ndarray, spare: np.ndarray, index: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Empty parts of the rows `few`, but for the first `spare` of each row, and their rows.

    count: parts of each of these rows; index, owner: the parts that hold shingles, of all n rows.
    """
    begin = np.cumsum(count) - count
    free = np.ones(int(count.sum()), bool)
    place = np.full(n, -1)
    place[few] = begin
    at = place[owner]
    free[at[at >= 0] + index[at >= 0].astype(np.int64)] = False
    seen = np.append(0, np.cumsum(free))
    found = np.flatnonzero(free & (seen[1:] - np.repeat(seen[begin], count) > np.repeat(spare, count)))
    rows = np.repeat(few, count)[found]
    return (found - place[rows]).astype(np.uint64), rows


def parity_bits(spread: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parity sketches of all sets in one array of 64-bit words, and each set's offsets in it.

    A shingle flips the bit that its hash names. Lengths are powers of two, so halves can be folded onto each other.
    """
    words = np.maximum(PARITY_WORDS, 1 << np.ceil(np.log2(np.maximum(size, 1) / 32)).astype(np.int64).clip(0))
    offsets = np.append(0, np.cumsum(words))
    place = (spread & np.repeat(words * 64 - 1, size).astype(np.uint64)).astype(np.int64) + np.repeat(offsets[:-1] * 64, size)
    odd = (np.bincount(place, minlength=offsets[-1] * 64) & 1).astype(np.uint8)
    return offsets, np.packbits(odd, bitorder="little").view(np.int64)


def parity_distance(a: Column, b: Column) -> Column:
    """Bits in which two parity sketches differ, the longer folded to the length of the shorter."""
    fold = lambda x, n: F.when(F.size(x) > n, F.transform(F.slice(x, 1, n), lambda v, i: F.aggregate(F.sequence(F.lit(1), (F.size(x) / n).cast("int") - 1), v, lambda t, k: t.bitwiseXOR(F.get(x, i + k * n))))).otherwise(x)
    n = F.least(F.size(a), F.size(b))
    return F.aggregate(F.zip_with(fold(a, n), fold(b, n), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, x: t + x)


def _sketch(words: int, percent: int):
    edges = size_bands(percent)
    parts, spare = part_counts(edges, percent)

    def step(batch: pa.RecordBatch) -> Iterator[dict]:
        for rows in slices(batch):
            data, offsets = flat(rows.column("text"))
            sets, bounds = shingle_sets(LOWER[data], offsets, words)
            size = np.diff(bounds)
            full = np.flatnonzero(size)
            begin = bounds[:-1][full]
            spread = mix(sets)
            identity = np.zeros((2, len(size)), np.uint64)
            length, bits = parity_bits(spread, size)
            keys, owners = [], []
            left = np.zeros((len(size), 2), np.int32)
            if len(full):
                identity[0, full] = np.bitwise_xor.reduceat(spread, begin)
                identity[1, full] = np.add.reduceat(spread * spread, begin)
                own = np.searchsorted(edges, np.maximum(size, 1), "right") - 1
                for band in (own, own + 1):
                    count = np.repeat(parts[band], size).astype(np.uint64)
                    # The sets are sorted, so cutting the range of hashes evenly leaves each part in one run.
                    part = ((sets >> np.uint64(HASH_BITS - 32)) * count) >> np.uint64(32)
                    starts, owner = _segments(sets, bounds, part)
                    value = np.bitwise_xor.reduceat(spread, starts)
                    index = part[starts]
                    # Equal empty parts say least, so they are the first to be left out; more of them are joined as others are.
                    empty = parts[band] - np.bincount(owner, minlength=len(size))
                    left[np.arange(len(size)), band & 1] = np.maximum(spare[band] - empty, 0)
                    few = np.flatnonzero((empty > spare[band]) & (size > 0))
                    more, rows_of_more = _empty_parts(few, parts[band[few]], spare[band[few]], index, owner, len(size))
                    index, owner = np.append(index, more), np.append(owner, rows_of_more)
                    value = np.append(value, np.zeros(len(more), np.uint64))
                    salt = band[owner].astype(np.uint64) << np.uint64(40) | index
                    # The last bit tells a set's two bands apart.
                    keys.append(mix(value ^ mix(salt)) & ~np.uint64(1) | (band[owner] & 1).astype(np.uint64))
                    owners.append(owner)
            key, owner = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, owners))
            order = np.argsort(owner, kind="stable")
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner.astype(np.int64), minlength=len(size)))]).astype(np.int32)
            yield {
                "doc_id": rows.column("doc_id"),
                "n": pa.array(size),
                "a": pa.array(identity[0].view(np.int64)),
                "b": pa.array(identity[1].view(np.int64)),
                "parity": pa.ListArray.from_arrays(pa.array(length.astype(np.int32)), pa.array(bits)),
                "left": pa.FixedSizeListArray.from_arrays(pa.array(left.ravel()), 2).cast(pa.list_(pa.int32())),
                "parts": pa.ListArray.from_arrays(pa.array(ends), pa.array(key[order].astype(np.uint64).view(np.int64))),
            }

    return step


def _sets(words: int):
    def step(batch: pa.RecordBatch) -> Iterator[dict]:
        for rows in slices(batch):
            data, offsets = flat(rows.column("text"))
            sets, bounds = shingle_sets(LOWER[data], offsets, words)
            yield {"doc": rows.column("doc_id"), "shingles": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(sets.view(np.int64)))}

    return step


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (x, y) whose shingle sets reach the similarity."""
    first = sets.select(F.col("doc").alias("x"), F.col("shingles").alias("sx"))
    second = sets.select(F.col("doc").alias("y"), F.col("shingles").alias("sy"))
    both = pairs.join(first, "x").join(second, "y").withColumn("common", F.size(F.array_intersect("sx", "sy")).cast("long"))
    return both.where(F.col("common") * (100 + percent) >= percent * (F.size("sx") + F.size("sy"))).select("x", "y")


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `percent` hundredths of their word shingles.

    docs: doc_id, text; other columns are ignored. Returns a row for each row of docs: doc_id, n_shingles (distinct
    shingles, A-Z lower-cased), component_id (smallest doc_id reachable by links, itself included). A text with fewer
    words than a shingle has its whole sequence as one; null and empty texts and those of white space have no
    shingle and no link. Rows of one doc_id are taken as one document; rows without a doc_id keep a null component_id.
    """
    spark = docs.sparkSession
    mark = staged_count(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    fields = "doc_id long, n long, a long, b long, parity array<long>, left array<int>, parts array<long>"
    rows = materialize(arrow(docs, _sketch(words, percent), fields), "sketches")
    known = rows.where("doc_id is not null and n > 0")
    classes = materialize(known.groupBy("n", "a", "b").agg(F.min("doc_id").alias("doc")), "classes")
    single = known.join(small(classes.select(F.col("doc").alias("doc_id")), 16), "doc_id", "left_semi")

    same = F.count("*").over(Window.partitionBy("part"))
    band = F.col("part").bitwiseAND(1)
    parts = single.select(F.explode("parts").alias("part"), F.col("doc_id").alias("doc"), "left")
    parts = parts.withColumn("left", F.get("left", band.cast("int"))).withColumn("shared", same).where("shared > 1")
    frequent = F.row_number().over(Window.partitionBy("doc", band).orderBy(F.desc("shared"), "part"))
    parts = parts.withColumn("rank", frequent).where(F.col("rank") > F.col("left"))
    parts = materialize(parts.select("part", "doc", "shared"), "parts")
    met = materialize(parts.select("doc").distinct(), "met")
    identities = materialize(rows.select("doc_id", "n", "a", "b"), "identities")
    sketches = single.select(F.col("doc_id").alias("doc"), "n", "parity").join(small(met, 16), "doc", "left_semi")
    short = [F.aggregate(F.filter("parity", lambda x, i: i % FOLDED == k), F.lit(0).cast("long"), lambda t, x: t.bitwiseXOR(x)).alias(f"folded_{k}") for k in range(FOLDED)]
    sketches = materialize(sketches.dropDuplicates(["doc"]).select("*", *short), "met")
    # The sketches are the largest stage; parts, identities and the sketches of documents that met have what is needed.
    stages = staged_count(spark) - mark
    release_staged(spark, mark, keep=stages - 1)
    sets = arrow(docs.join(small(met.withColumnRenamed("doc", "doc_id"), 16), "doc_id", "left_semi"), _sets(words), "doc long, shingles array<long>")
    sets = materialize(sets, "sets").dropDuplicates(["doc"])

    def near(a: str, b: str, first: Column = F.lit(True)) -> Column:
        """Whether sizes and parity sketches of two documents allow the similarity; `first` is asked before the long sketch."""
        x, y = F.col(f"{a}.n"), F.col(f"{b}.n")
        sized = F.least(x, y) * 100 >= percent * F.greatest(x, y)
        folded = sum((F.bit_count(F.col(f"{a}.folded_{k}").bitwiseXOR(F.col(f"{b}.folded_{k}"))) for k in range(FOLDED)), F.lit(0))
        allowed = (x + y) * (100 - percent)
        return sized & (folded * (100 + percent) <= allowed) & first & (parity_distance(F.col(f"{a}.parity"), F.col(f"{b}.parity")) * (100 + percent) <= allowed)

    groups = None
    before = Window.partitionBy("doc").orderBy("part").rowsBetween(-BEFORE, -1)
    # First all documents of a part are compared with its first one in a random order, then with its last one, which
    # settles parts of up to three. Of larger parts, documents that are still apart are compared with each other.
    # Two more orders before that bring large groups together, so few documents are still apart. Close documents meet in
    # most of their parts, so a pair is passed over where it also met shortly before; its first meeting always counts.
    for turn, (pick, order) in enumerate(((F.min_by, 0), (F.max_by, 0), (F.min_by, 1), (F.max_by, 1), (None, 0))):
        current = parts.where(F.col("shared") >= min(turn, 2) + 2).select("part", "doc")
        if groups is None:
            current = current.withColumn("component", F.col("doc"))
        else:
            found = small(groups.withColumnRenamed("node", "doc"), 32)
            current = current.join(found, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
        if pick:
            split = current.groupBy("part").agg(F.min("component").alias("low"), F.max("component").alias("high"), pick(F.struct("doc", "component"), F.xxhash64("doc", F.lit(order))).alias("pivot"))
            pairs = current.join(split.where("low < high").select("part", "pivot"), "part").where("component <> pivot.component")
            pairs = pairs.select(F.least("doc", "pivot.doc").alias("x"), F.greatest("doc", "pivot.doc").alias("y")).distinct()
            known_sketches = small(sketches, 500)
            pairs = pairs.join(known_sketches.alias("a"), F.col("x") == F.col("a.doc")).join(known_sketches.alias("b"), F.col("y") == F.col("b.doc"))
        else:
            held = current.groupBy("part", "component").agg(F.count("*").alias("held"))
            split = held.groupBy("part").agg(F.count("*").alias("groups"), F.max_by("component", F.struct("held", "component")).alias("major")).where("groups > 1")
            rest = current.join(split.select("part", "major"), "part").withColumn("before", F.collect_list("part").over(before))
            rest = materialize(rest.join(small(sketches, 500), "doc"), "rest")
            # One side leaves out the largest group of the part, whose documents need no comparison among themselves.
            pairs = rest.where("component <> major").alias("a").join(rest.alias("b"), "part")
            pairs = pairs.where("a.component < b.component or a.component > b.component and b.component = b.major")
            pairs = pairs.withColumns({"x": F.least("a.doc", "b.doc"), "y": F.greatest("a.doc", "b.doc")})
        close = near("a", "b") if pick else near("a", "b", ~F.arrays_overlap("a.before", "b.before"))
        pairs = pairs.where(close).select("x", "y")
        pairs = materialize(pairs if pick else pairs.distinct(), "pairs")
        if groups is not None and pairs.isEmpty():
            continue
        links = materialize(_linked(pairs, sets, percent), "links")
        # The groups so far stand for the links that made them.
        links = links if groups is None else links.union(groups.where("node <> component"))
        groups = materialize(components(links, "x", "y"), "found")

    named = classes.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select("n", "a", "b", F.coalesce("component", "doc").alias("component_id"))
    out = identities.join(named, ["n", "a", "b"], "left")
    lone = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    out = materialize(out.select("doc_id", F.col("n").alias("n_shingles"), lone.alias("component_id")), "groups")
    release_staged(spark, mark, keep=1)
    return out


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents: three-word shingles with a similarity of 0.9 or more."""
    return near_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=90)


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """Keep one document, that of the smallest doc_id, of each group of near copies (five words, 0.8); columns stay.

    Rows without a doc_id stay; of several rows with one doc_id, one stays.
    """
    groups = near_groups(docs)
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("times"), F.min("component_id").alias("component_id"))
    lost = ids.where("component_id <> doc_id").select("doc_id")
    again = ids.where("component_id = doc_id and times > 1").select("doc_id")
    kept = docs.join(small(materialize(lost, "lost")), "doc_id", "left_anti")
    again = materialize(again, "again")
    if again.isEmpty():
        return kept.select(docs.columns)
    repeated = kept.join(small(again), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(small(again), "doc_id", "left_anti").select(docs.columns).unionByName(repeated.select(docs.columns))
