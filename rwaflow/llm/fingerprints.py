"""Near copies by SimHash fingerprints that differ in at most two bits: meet-in-the-middle ball hashing.

Every distinct fingerprint is sent to itself and to its 64 variants with one flipped bit. Two fingerprints that differ
in one or two bits meet at a variant that lies between them, so one shuffle on the variants finds every pair. A
variant can be reached by 65 fingerprints at most, each named by the bit that was flipped: whoever meets there is held
in one 64-bit mask, and no group grows with the data. Equal fingerprints, however many, are one node from the start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rwaflow.llm.tables import arrow, components, small
from rwaflow.llm.texts import SLICE_BYTES
from rwaflow.session import materialize, release_staged, staged_count

BITS = 64
RADIUS = 2  # bits in which linked fingerprints may differ; variants have half as many flipped
SEED = 42
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingles(text: bytes, size: int) -> Iterator[list[bytes]]:
    """Word shingles of a text, repeats included, in lists that cover about SLICE_BYTES each.

    A text with fewer words than a shingle has its whole sequence as one; a text without words has none.
    """
    words: list[bytes] = []
    begin, found = 0, False
    while begin < len(text):
        edge = _SPACE.search(text, begin + SLICE_BYTES)
        end = edge.start() if edge else len(text)
        words = words[max(len(words) - size + 1, 0) :] + text[begin:end].split()
        if len(words) >= size:
            found = True
            yield list(map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False)))
        begin = end
    if words and not found:
        yield [b" ".join(words)]


def simhash(text: bytes, size: int = 3) -> int:
    """The bits that are set in over half of the hashes of a text's shingles; zero without words."""
    counts, total = np.zeros(BITS, np.int64), 0
    for part in shingles(text.lower(), size):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(SEED)), np.uint64, len(part))
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.int64)[0])


def _fingerprints(size: int):
    def step(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = batch.column("text")
        yield {"doc_id": batch.column("doc_id"), "print": pa.array([simhash(t.as_buffer().to_pybytes(), size) if t.is_valid else 0 for t in texts], pa.int64())}

    return step


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links (x, y) between distinct fingerprints in column `print` that connect all within RADIUS bits of each other.

    Those that meet at a variant are within RADIUS of one another, so each is tied to one of them instead of to all.
    """
    # Each row becomes 65, so the few files that hold the fingerprints are dealt out first.
    prints = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "print")
    flip = F.when(F.col("bit") < BITS, F.expr("shiftleft(1L, bit)")).otherwise(F.lit(0).cast("long"))
    sent = prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(BITS))).alias("bit")).withColumn("flip", flip)
    met = sent.groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("variant")).agg(F.bit_or("flip").alias("flips"), F.max(F.col("flip") == 0).alias("own"))
    met = met.where(F.bit_count("flips") + F.col("own").cast("int") > 1)
    flips = F.filter(F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), k)), lambda f: f.bitwiseAND(F.col("flips")) != 0)
    flips = F.when(F.col("own"), F.concat(F.array(F.lit(0).cast("long")), flips)).otherwise(flips)
    members = met.select(F.transform(flips, lambda f: f.bitwiseXOR(F.col("variant"))).alias("members"))
    pairs = members.select(F.array_min("members").alias("x"), F.explode("members").alias("y")).where("x <> y").distinct()
    return pairs.where(F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= RADIUS)


def fingerprint_groups(docs: DataFrame, size: int = 5) -> DataFrame:
    """Group documents linked by SimHash fingerprints that differ in at most two of 64 bits.

    docs: doc_id, text; other columns are ignored. Returns a row for each row of docs: doc_id, fingerprint (16 hex
    digits), component_id (smallest doc_id reachable by links, itself included). The fingerprint is taken over shingles
    of `size` words with A-Z lower-cased. Texts that are null, empty or only white space have fingerprint zero and are
    linked like any other. Rows of one doc_id are separate documents with that id; rows without a doc_id take part, and
    their component_id is null only if no linked row has an id.
    """
    spark = docs.sparkSession
    mark = staged_count(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = materialize(arrow(docs, _fingerprints(size), "doc_id long, print long"), "fingerprints")
    classes = materialize(rows.groupBy("print").agg(F.min("doc_id").alias("doc")), "classes")
    links = materialize(close_pairs(classes), "links")
    found = materialize(components(links, "x", "y").withColumnRenamed("node", "print"), "found")
    least = found.join(classes, "print").groupBy("component").agg(F.min("doc").alias("least"))
    linked = materialize(found.join(least, "component").select("print", "least"), "linked")
    named = materialize(classes.join(small(linked, 32), "print", "left").select("print", F.coalesce("least", "doc").alias("component_id")), "named")
    out = rows.join(small(named, 32), "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
    out = materialize(out, "groups")
    release_staged(spark, mark, keep=1)
    return out


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents by fingerprints over three-word shingles."""
    return fingerprint_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3)
