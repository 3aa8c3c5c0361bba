"""Removal of byte strings that occur earlier in the corpus.

Every window of `length` bytes is named by the smallest hash among the short strings in it, its anchor. Equal windows
have equal anchors at equal places, so the corpus falls apart by anchor: neighbouring windows with one anchor form a
run, and runs that are equal throughout need no more than a comparison. What remains are runs that share an anchor but
differ somewhere, mostly at the edges of repeated passages.

These are lined up at their anchor and sorted from right to left as in a (positional) Burrows-Wheeler transform: all
intervals of strings with a common beginning are extended backwards by one byte at a time, for all anchors at once,
which yields the common prefix of neighbours from those of the step before. Prefixes count up to `length` only, and
intervals that reach it are equal windows, of which all but the first go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rwaflow.llm.tables import arrow, small
from rwaflow.llm.texts import SpanHash, flat, mix, slices
from rwaflow.session import materialize

LENGTH = 100
ANCHOR = 20  # bytes of the strings among which an anchor is chosen
PIECE = 4 << 20  # bytes of a text handled at once
BLOCK = 20_000  # runs sorted together; anchors with more runs are compared window by window instead


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` consecutive values."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[: len(x) - (width - span)], x[width - span :]) if span < width else x


def runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: hash of the anchor, hash of the run's bytes, row, start in the row, windows,
    and distance from the start to the anchor."""
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64, np.int64, np.int64))
    digest = SpanHash(data)
    places = np.arange(len(data) - ANCHOR + 1)
    hashes = digest(places, places + ANCHOR)
    at = (_smallest(hashes >> np.uint64(24) << np.uint64(24) | places.astype(np.uint64), length - ANCHOR + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
    whole = np.zeros(len(at), bool)  # windows that end in their row
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        whole[a : max(a, b - length + 1)] = True
    new = whole.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new)
    last = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True))
    row = np.searchsorted(offsets, first, "right") - 1
    return hashes[at[first]], digest(first, last + length), row, first - offsets[row], last - first + 1, at[first] - first


def _pieces(batch: pa.RecordBatch, length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, int]]:
    """Slices of a batch; a text beyond PIECE comes in pieces that overlap by one byte less than a window."""
    for part in slices(batch):
        data, offsets = flat(part.column("text"))
        for begin in range(0, max(len(data) - length + 1, 1), PIECE):
            cut = data[begin : begin + PIECE + length - 1]
            yield part, cut, offsets if len(cut) == len(data) else np.array([0, len(cut)]), begin


def _runs(length: int):
    def step(batch: pa.RecordBatch) -> Iterator[dict]:
        for part, data, offsets, begin in _pieces(batch, length):
            anchor, content, row, start, n, ahead = runs(data, offsets, length)
            # What repeats within the slice is settled here, and spread out so that no frequent passage fills a task.
            doc = part.column("doc_id").to_numpy()[row]
            order = np.lexsort((start, doc, content))
            new = np.append(True, content[order[1:]] != content[order[:-1]])[: len(order)]
            first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
            copy = np.zeros(len(order), bool)
            copy[order] = (doc[order] != doc[first]) | (start[order] != start[first])
            anchor = np.where(copy, mix(content + mix(doc.astype(np.uint64) << np.uint64(24) ^ start.astype(np.uint64))), anchor)
            yield {
                "copy": pa.array(copy),
                "anchor": pa.array(anchor.view(np.int64)),
                "content": pa.array(content.view(np.int64)),
                "doc": pa.array(doc),
                "start": pa.array(start + begin),
                "n": pa.array(n.astype(np.int16)),
                "ahead": pa.array(ahead.astype(np.int16)),
            }

    return step


def _bytes_of_runs(length: int):
    def step(batch: pa.RecordBatch) -> Iterator[dict]:
        for part in slices(batch):
            data, offsets = flat(part.column("text"))
            lists = part.column("runs")
            items = lists.flatten()
            row = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
            start, n = items.field("start").to_numpy(), items.field("n").to_numpy().astype(np.int64)
            begin = offsets[row] + start
            raw = data.tobytes()
            held = pa.array([raw[a:b] for a, b in zip(begin.tolist(), (begin + n + length - 1).tolist())], pa.binary())
            yield {"anchor": items.field("anchor"), "doc": part.column("doc_id").take(pa.array(row)), "start": items.field("start"), "n": items.field("n"), "ahead": items.field("ahead"), "bytes": held}

    return step


def repeated_windows(group: np.ndarray, order: np.ndarray, text: np.ndarray, there: np.ndarray, length: int) -> np.ndarray:
    """Which windows of lined-up runs are equal to a window of an earlier run of their group (run x column).

    group: non-decreasing; order: a smaller number comes earlier; text: run x column; there: run x column, whether the
    run has a window that starts in the column.
    """
    n, width = text.shape
    columns = there.shape[1]
    out = np.zeros(there.shape, bool)
    rank = np.arange(n)  # runs in order of their group and of their text from the present column on
    edge = np.append(True, group[1:] != group[:-1])
    common = np.where(edge, -1, 0)  # bytes that each has in common with the one before it in this order
    base = group.astype(np.int64) << 8
    far = np.iinfo(np.int64).max
    for column in range(width - 1, -1, -1):
        byte = base[rank] | text[rank, column]
        moved = np.argsort(byte, kind="stable")
        byte = byte[moved]
        same = np.append(False, byte[1:] == byte[:-1])
        fresh = np.where(same, common[moved], 0)
        apart = np.flatnonzero(same & np.append(False, moved[1:] != moved[:-1] + 1))
        if len(apart):
            # The common prefix with the last one of the same byte is the smallest on the way to it.
            bounds = np.column_stack([moved[apart - 1] + 1, moved[apart] + 1]).ravel()
            fresh[apart] = np.minimum.reduceat(np.append(common, far), bounds)[::2]
        common = np.where(same, np.minimum(fresh + 1, length), np.where(edge, -1, 0))
        rank = rank[moved]
        if column < columns:
            starts = np.flatnonzero(common < length)
            if len(starts) < n:
                valid = there[rank, column]
                least = np.minimum.reduceat(np.where(valid, order[rank], far), starts)
                out[rank, column] = valid & (order[rank] > np.repeat(least, np.diff(np.append(starts, n))))
    return out


def _compare(length: int):
    left = length - ANCHOR

    def solve(rows: pa.Table) -> dict:
        rows = rows.combine_chunks()
        column = lambda name: rows.column(name).to_numpy().astype(np.int64)
        anchor, doc, start, n, ahead = map(column, ("anchor", "doc", "start", "n", "ahead"))
        data, offsets = flat(rows.column("bytes").combine_chunks() if rows.num_rows else pa.array([], pa.binary()))
        group = np.cumsum(np.append(True, anchor[1:] != anchor[:-1]))
        text = np.zeros((len(doc), 2 * left + ANCHOR), np.uint8)
        size = np.diff(offsets)
        owner = np.repeat(np.arange(len(doc)), size)
        text[owner, np.arange(len(data)) - offsets[owner] + left - ahead[owner]] = data
        columns = np.arange(left + 1)
        there = (columns >= (left - ahead)[:, None]) & (columns < (left - ahead + n)[:, None])
        by = np.lexsort((start + ahead, doc))
        place = np.column_stack([doc[by], (start + ahead)[by]])
        order = np.empty(len(doc), np.int64)
        order[by] = np.cumsum(np.append(True, (place[1:] != place[:-1]).any(1)))
        gone = np.pad(repeated_windows(group, order, text, there, length), ((0, 0), (1, 1))).astype(np.int8)
        change = np.diff(gone, axis=1)
        run, first = np.nonzero(change == 1)
        last = np.nonzero(change == -1)[1]
        begin = start[run] + first - (left - ahead[run])
        return {"doc": pa.array(doc[run]), "start": pa.array(begin), "end": pa.array(begin + last - first + length - 1)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        count = 0
        schema = pa.schema([("doc", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK):
                held.append(batch.slice(i, BLOCK))
                count += held[-1].num_rows
                if count < BLOCK:
                    continue
                rows = pa.Table.from_batches(held)
                anchor = rows.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
                if whole:
                    yield pa.RecordBatch.from_pydict(solve(rows.slice(0, whole)), schema)
                    held = rows.slice(whole).to_batches()
                    count -= whole
        if count:
            yield pa.RecordBatch.from_pydict(solve(pa.Table.from_batches(held)), schema)

    return run


def _windows(length: int):
    def step(batch: pa.RecordBatch) -> Iterator[dict]:
        for i in range(0, batch.num_rows, BLOCK):
            part = batch.slice(i, BLOCK)
            data, offsets = flat(part.column("bytes"))
            n = part.column("n").to_numpy().astype(np.int64)
            row = np.repeat(np.arange(part.num_rows), n)
            k = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            found = SpanHash(data)(offsets[row] + k, offsets[row] + k + length)
            yield {"window": pa.array(found.view(np.int64)), "doc": part.column("doc").take(pa.array(row)), "start": pa.array(part.column("start").to_numpy()[row] + k)}

    return step


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans of bytes, possibly overlapping, covered by windows that occur earlier: doc, start, end."""
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = arrow(docs, _runs(length), "copy boolean, anchor long, content long, doc long, start long, n short, ahead short")
    by_anchor = Window.partitionBy("anchor")
    place = F.struct("doc", "start")
    found = found.withColumn("mixed", F.min("content").over(by_anchor) < F.max("content").over(by_anchor))
    found = found.withColumn("copy", F.col("copy") | (F.min(place).over(Window.partitionBy("anchor", "content")) < place)).where("copy or mixed")
    found = materialize(found.select(F.when(~F.col("copy"), F.col("anchor")).alias("anchor"), "doc", "start", "n", "ahead"), "runs")
    whole = found.where("anchor is null").select("doc", "start", (F.col("start") + F.col("n") + (length - 1)).alias("end"))

    edges = found.where("anchor is not null")
    lists = edges.groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "n", "ahead")).alias("runs")).withColumnRenamed("doc", "doc_id")
    fields = "anchor long, doc long, start long, n short, ahead short, bytes binary"
    edges = materialize(arrow(docs.join(lists, "doc_id"), _bytes_of_runs(length), fields).dropDuplicates(["anchor", "doc", "start"]), "edges")
    crowded = materialize(edges.groupBy("anchor").count().where(F.col("count") > BLOCK).select("anchor"), "crowded")
    few = edges.join(small(crowded), "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    spans = whole.union(few.mapInArrow(_compare(length), "doc long, start long, end long"))
    if not crowded.isEmpty():
        each = materialize(arrow(edges.join(small(crowded), "anchor", "left_semi"), _windows(length), "window long, doc long, start long"), "windows")
        first = each.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
        spans = spans.union(each.join(first, "window").where(F.col("first") < place).select("doc", "start", (F.col("start") + length).alias("end")))
    return spans


def _cut(with_text: bool):
    def step(batch: pa.RecordBatch) -> Iterator[dict]:
        for part in slices(batch):
            data, offsets = flat(part.column("text"))
            lists = part.column("spans")
            items = lists.flatten()
            ends = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))
            first, last = items.field("start").to_numpy(), items.field("end").to_numpy()
            removed, count, digests, texts = [], [], [], []
            for i, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                depth = np.zeros(b - a + 1, np.int32)
                mine = np.arange(ends[i], ends[i + 1])
                np.add.at(depth, first[mine], 1)
                np.add.at(depth, last[mine], -1)
                gone = np.cumsum(depth[:-1]) > 0
                kept = data[a:b][~gone].tobytes()
                removed.append(int(gone.sum()))
                count.append(int(np.count_nonzero(np.diff(np.append(0, gone.astype(np.int8))) == 1)))
                digests.append(hashlib.sha256(kept).hexdigest())
                texts.append(kept)
            out = {"doc_id": part.column("doc_id"), "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(count, pa.int64()), "kept_sha256": pa.array(digests, pa.string())}
            yield out | ({"kept": pa.array(texts, pa.binary())} if with_text else {})

    return step


def remove_repeats(docs: DataFrame, length: int = LENGTH, with_text: bool = True) -> DataFrame:
    """Remove each byte covered by a string of `length` bytes that also starts earlier in the corpus.

    docs: doc_id, text; other columns are ignored. Earlier is a smaller doc_id, or an earlier start in the same
    document; matches never cross documents and are judged on the texts as they came. Returns for each row doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and, with `with_text`, kept (the remaining bytes in
    order; a cut may fall within a character). A null text is empty. Rows of one doc_id are one document; rows without
    a doc_id are returned whole.
    """
    spans = repeated_spans(docs, length).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    joined = docs.join(spans.withColumnRenamed("doc", "doc_id"), "doc_id", "left")
    fields = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return arrow(joined, _cut(with_text), fields)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of all documents that a string of a hundred bytes repeats from earlier on."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), with_text=False)
