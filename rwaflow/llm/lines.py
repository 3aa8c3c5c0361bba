"""Removal of runs of lines that other documents have as well.

Texts are cut into content-defined chunks: a rolling hash over the hashes of neighbouring lines decides where a chunk
ends, so a shared passage is cut alike wherever it stands. Chunks that occur again are removed first, after their bytes
have been compared, which settles most of every long run. What is left of it at its edges is settled by the finest
chunks, every two neighbouring lines; pairs that are gone already take no part. The first place of a chunk is kept, so
the first place of each line is kept too. Blank lines do not count as lines; they go with the line before them. A text of
a single line is one chunk, so that it goes if another text consists of the same line. Two lines without a letter or
digit, such as closing braces, are no chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rwaflow.llm.tables import arrow, set_aside, small
from rwaflow.llm.texts import SPACE, SpanHash, flat, slices, windows
from rwaflow.session import materialize, release_staged, staged_count

CHUNK_LINES = 8  # mean length of a content-defined chunk
_WORDED = np.zeros(256, bool)  # letters and digits, all of them beyond ASCII
_WORDED[48:58] = _WORDED[65:91] = _WORDED[97:123] = _WORDED[128:] = True


def worded_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (before the line feed) and row of each line that is not blank."""
    ends = np.union1d(np.flatnonzero(data == 10) + 1, offsets[1:][np.diff(offsets) > 0])
    starts = np.append(0, ends)[:-1]
    filled = np.append(0, np.cumsum(~SPACE[data]))
    worded = filled[ends] > filled[starts]
    starts, ends = starts[worded], ends[worded]
    return starts, ends - (data[ends - 1] == 10), np.searchsorted(offsets, starts, "right") - 1


def pairs(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last line of each pair of neighbouring lines, given the rows of all lines; a lone line is a pair with itself."""
    same = rows[1:] == rows[:-1]
    alone = ~(np.append(False, same) | np.append(same, False))[: len(rows)]
    first = np.flatnonzero(np.append(same, False)[: len(rows)] | alone)
    return first, first + ~alone[first]


def content_chunks(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last line of each content-defined chunk of two or more lines, given the hashes and rows of all lines.

    A chunk ends after a line if the rolling hash of this line and the one before it is a multiple of CHUNK_LINES.
    """
    rolling, at = windows(hashes, rows, 2)
    start = np.ones(len(rows) + 1, bool)
    start[1:-1] = rows[1:] != rows[:-1]
    start[at[rolling % np.uint64(CHUNK_LINES) == 0] + 2] = True
    edges = np.flatnonzero(start)
    first, last = edges[:-1], edges[1:] - 1
    return first[last > first], last[last > first]


def removed_lines(part: pa.RecordBatch, starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which lines lie in the byte ranges of the column `gone` (place, until); a null has none."""
    gone = part.column("gone")
    owner, ranges = np.asarray(pc.list_parent_indices(gone)), pc.list_flatten(gone)
    edge = np.zeros(len(starts) + 1, np.int64)
    for name, step in (("place", 1), ("until", -1)):
        np.add.at(edge, np.searchsorted(starts, offsets[owner] + np.asarray(pc.struct_field(ranges, name))), step)
    return np.cumsum(edge[:-1]) > 0


def _cut(batch: pa.RecordBatch) -> Iterator[dict]:
    """The chunks' places, ends and digests: content-defined ones, or pairs of lines if there is a column `gone`.

    With a column `places`, only the chunks there, and their bytes.
    """
    for part in slices(batch):
        data, offsets = flat(part.column("text"))
        starts, ends, rows = worded_lines(data, offsets)
        digest = SpanHash(data)
        if "gone" in part.schema.names:
            first, last = pairs(rows)
            gone = removed_lines(part, starts, offsets)
            worded = np.append(0, np.cumsum(_WORDED[data]))
            keep = ~(gone[first] & gone[last]) & (worded[ends[last]] > worded[starts[first]])
            first, last = first[keep], last[keep]
        else:
            first, last = content_chunks(digest(starts, ends), rows)
        starts, ends, rows = starts[first], ends[last], rows[first]
        places = starts - offsets[rows]
        more = {}
        if "places" in part.schema.names:
            wanted = [set(p) for p in part.column("places").to_pylist()]
            keep = np.array([p in wanted[r] for p, r in zip(places.tolist(), rows.tolist())], bool)
            starts, ends, rows, places = starts[keep], ends[keep], rows[keep], places[keep]
            raw = data.tobytes()
            more = {"chunk": pa.array([raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())}
        found = {"place": pa.array(places), "until": pa.array(ends - offsets[rows]), "digest": pa.array(digest(starts, ends).view(np.int64))}
        yield {"doc_id": part.column("doc_id").take(pa.array(rows))} | found | more


def _by_document(chunks: DataFrame, name: str, *columns: str) -> DataFrame:
    """Stored lists of the given columns for each doc_id, marked for broadcast if they are small."""
    item = F.struct(*columns) if len(columns) > 1 else F.col(columns[0])
    lists = materialize(chunks.groupBy("doc_id").agg(F.collect_list(item).alias(name)), name)
    return small(lists, 64 + 40 * int(lists.agg(F.avg(F.size(name))).first()[0] or 0))


def _later(docs: DataFrame) -> DataFrame:
    """The chunks of docs but for the first place, by doc_id and then by place, of each: doc_id, place, until."""
    fields = "doc_id long, place long, until long, digest long"
    cut = materialize(arrow(docs, _cut, fields), "chunks")
    often = materialize(cut.groupBy("digest").agg(F.count("*").alias("times")).where("times > 1").select("digest"), "often")
    places = _by_document(cut.join(small(often), "digest", "left_semi"), "places", "place")
    again = materialize(arrow(docs.join(places, "doc_id"), _cut, f"{fields}, chunk binary"), "again")
    first = again.groupBy("digest", "chunk").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("times"))
    first = materialize(first.where("times > 1").drop("times"), "first")
    # The join compares the bytes, not only their digests.
    later = again.join(first, ["digest", "chunk"]).where(F.struct("doc_id", "place") != F.col("first"))
    return materialize(later.select("doc_id", "place", "until").distinct(), "later")


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """The chunks to remove: doc_id, place and until (first byte in the text and the one after the last)."""
    mark = staged_count(docs.sparkSession)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chunks = _later(docs)
    edges = _later(docs.join(_by_document(chunks, "gone", "place", "until"), "doc_id", "left"))
    removed = materialize(chunks.union(edges), "removed")
    release_staged(docs.sparkSession, mark, keep=1)
    return removed


def _strip(batch: pa.RecordBatch) -> Iterator[dict]:
    for part in slices(batch):
        data, offsets = flat(part.column("text"))
        starts, _, rows = worded_lines(data, offsets)
        lost = removed_lines(part, starts, offsets)
        until = np.minimum(np.append(starts[1:], len(data)), offsets[rows + 1])
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, starts[lost], 1)
        np.add.at(edge, until[lost], -1)
        kept = np.cumsum(edge[:-1]) == 0
        texts = []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            text = data[a:b][kept[a:b]].tobytes()
            # A text that ended without a line feed still does.
            texts.append((text[:-1] if text.endswith(b"\n") and data[b - 1] != 10 else text).decode("utf-8", "replace"))
        others = {c: part.column(c) for c in part.schema.names if c not in ("gone", "text")}
        yield others | {"text": pa.array(texts, pa.string()), "_lost": pa.array(np.bincount(rows[lost], minlength=part.num_rows))}


def without_chunks(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """docs with the lines of the given chunks cut out of text, and their number as _lost; all else as it is."""
    gone = _by_document(removed, "gone", "place", "until")
    others = [c for c in docs.columns if c != "text"]
    touched = docs.join(gone, "doc_id").select(*others, "text", "gone")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in touched.schema if f.name not in ("gone", "text"))
    stripped = arrow(touched, _strip, f"{fields}, text string, _lost long")
    whole = docs.join(gone, "doc_id", "left_anti").select(*docs.columns, F.lit(0).cast("long").alias("_lost"))
    return whole.unionByName(stripped)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Cut repeated runs of lines out of the texts; documents left without a letter or digit go; n_chars follows the text if present.

    Null texts and documents that were blank before stay as they are, as do rows without a doc_id. Rows of one doc_id
    are one document.
    """
    plain, restored = set_aside(docs, "doc_id", "text", "n_chars")
    left = without_chunks(plain, repeated_chunks(plain))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return restored(left.where((F.col("_lost") == 0) | F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]")))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of lines they share with earlier ones: doc_id, text, n_removed_lines."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_chunks(docs, repeated_chunks(docs)).withColumnRenamed("_lost", "n_removed_lines")
