"""Quality rules judged by host.

Each document is measured against a few rules. Failures are counted by host, and each host's failure rates are shrunk
towards the rate of all hosts with a beta prior fitted to the hosts themselves, so a host with few documents is not
condemned by one of them. The verdict on a host decides about its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rwaflow.llm.tables import arrow, small
from rwaflow.llm.texts import HASH_BITS, SPACE, SpanHash, flat, slices, spans, windows
from rwaflow.session import materialize

REJECT = 0.6  # a host whose shrunk failure rate of a rule exceeds this loses all its documents
WATCH = 0.3  # a host above this loses the documents that fail that rule

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
# Each rule is true for a failing document.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_words": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 15 * n_words)",
}
BASE = ["too_short", "repetitive"]

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_NEWLINE = np.zeros(256, bool)
_NEWLINE[10] = True


def _by_row(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (rows.astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS))


def _measure(batch: pa.RecordBatch) -> Iterator[dict]:
    for rows in slices(batch):
        data, offsets = flat(rows.column("text"))
        n = rows.num_rows
        starts, ends, owner = spans(data, offsets)
        digest = SpanHash(data)
        within = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])

        begin, end, line_of = spans(data, offsets, _NEWLINE)
        filled = np.append(0, np.cumsum(~SPACE[data]))
        full = filled[end] > filled[begin]
        lines = np.sort(_by_row(line_of[full], digest(begin[full], end[full])))
        repeated = lines[1:][lines[1:] == lines[:-1]] >> np.uint64(HASH_BITS)

        found, first = windows(digest(starts, ends), owner, 3)
        keys = _by_row(owner[first], found)
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        twice = first[order[np.append(same, False) | np.append(False, same)]] if len(order) else first
        covered = np.zeros(len(starts), bool)
        for k in range(3):
            covered[twice + k] = True
        values = [
            np.bincount(owner, minlength=n),
            within(~SPACE[data] & ((data & 0xC0) != 0x80)),
            within(_SYMBOL[data]),
            np.bincount(repeated.astype(np.int64), minlength=n),
            np.bincount(owner[covered], minlength=n),
            np.bincount(line_of[full], minlength=n),
        ]
        yield {"doc_id": rows.column("doc_id"), "host": rows.column("host")} | {c: pa.array(v.astype(np.int64)) for c, v in zip(MEASURES, values)}


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, host and the measures of each text; a null text measures 0 throughout."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("host"), F.col("text").cast("string").alias("text"))
    return arrow(docs, _measure, "doc_id long, host string, " + ", ".join(f"{c} long" for c in MEASURES))


def host_rates(measured: DataFrame) -> DataFrame:
    """Shrunk failure rate of each rule by host: host, n_docs, then a column for each rule.

    The beta prior of a rule has the mean rate over all documents; its strength follows from how much more the hosts'
    rates vary than chance alone would make them.
    """
    fails = [F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in RULES.items()]
    hosts = materialize(measured.where("host is not null").groupBy("host").agg(F.count("*").alias("n_docs"), *fails), "hosts")
    totals = hosts.agg(F.count("*"), F.sum("n_docs"), F.sum(F.col("n_docs").cast("double") ** 2), *[F.sum(name) for name in RULES]).first()
    if not totals[0]:
        return hosts
    n_hosts, n_docs, squares = totals[:3]
    means = {name: fails / n_docs for name, fails in zip(RULES, totals[3:])}
    spread = hosts.agg(*[F.sum(F.col("n_docs") * (F.col(name) / F.col("n_docs") - means[name]) ** 2) for name in RULES]).first()
    shrunk = []
    for (name, mean), total in zip(means.items(), spread):
        chance = mean * (1 - mean)
        between = (total - (n_hosts - 1) * chance) / max(n_docs - squares / n_docs, 1.0)
        strength = min(max(chance / between - 1, 2.0), 1000.0) if between > 0 else 1000.0
        shrunk.append(((F.col(name) + strength * mean) / (F.col("n_docs") + strength)).alias(name))
    return hosts.select("host", "n_docs", *shrunk)


def judge(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each document: doc_id, the measures, base_failed, kept.

    docs: doc_id, text, source (the host); other columns are ignored. A document is not kept if it fails a base rule,
    if its host is rejected, or if it fails a rule that its host fails often. Without a host only the base rules count.
    Repeated rows count and are judged like any other.
    """
    measured = materialize(measure(docs), "measures")
    rates = host_rates(measured)
    bad = F.lit(False)
    for name in RULES:
        if name not in BASE:
            bad = bad | (F.col(f"rate.{name}") > REJECT) | ((F.col(f"rate.{name}") > WATCH) & F.expr(RULES[name]))
        else:
            bad = bad | (F.col(f"rate.{name}") > REJECT)
    base = F.expr(" or ".join(f"({RULES[name]})" for name in BASE))
    joined = measured.join(small(materialize(rates, "rates"), 200).alias("rate"), "host", "left")
    return joined.select("doc_id", *MEASURES[:5], base.alias("base_failed"), (~base & ~F.coalesce(bad, F.lit(False))).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
