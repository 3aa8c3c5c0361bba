"""Toxicity scores that see through disguised spelling.

A disguised word is read as the output of a noisy channel: digits and signs that stand for letters, separators put
between letters, letters repeated or spaced out. Each such token becomes a lattice of letters, and Viterbi decoding
under a character model of the whole corpus restores the likeliest word. Spaced-out letters are then cut into the
likeliest words of the labelled documents. The document is scored on its plain words
and the restored ones by a logistic model over words and word stems that labelled toxic documents use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rwaflow.llm.samples import held_out
from rwaflow.llm.tables import arrow, set_aside, small
from rwaflow.llm.texts import LOWER, SpanHash, flat, slices, spans
from rwaflow.session import materialize, release_staged, staged_count

TERMS = 4_000  # bound of the words and stems in the model
STEMS = (4, 5, 6)  # bytes of a word's beginning that count as its stem
WORDS = 50_000  # bound of the words that spaced-out letters are cut into
LONGEST_WORD = 24  # letters of the longest of them
SHRINK = 1e-4  # by which the model's weights are held small
THRESHOLD = 0.5  # least score of a text that is predicted to be toxic
WINDOW, MARGIN = 48, 12  # bytes decoded at once, and those at an inner edge that the neighbouring window decides

# Letters that a character may stand for, likeliest first.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c"}
SEPARATORS = ".-_*~'`^/\\"
CHANNEL, DROPPED, REPEATED = -1.0, -1.5, -2.0  # log costs of a stand-in, of a dropped separator and of a dropped repeat

_ALPHABET = 27  # a to z and the edge of a word
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[65:91] = _LETTER[128:] = True
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[ord(c) for c in SEPARATORS]] = True
_READABLE = _LETTER.copy()  # letters and what may stand for one
_READABLE[[ord(c) for c in STANDS_FOR]] = True
_WORDLIKE = _LETTER.copy()  # a token without any of these is a number or punctuation
_WORDLIKE[[ord(c) for c in "@$"]] = True
_END = _WORDLIKE.copy()
_END[48:58] = True


@dataclass
class ToxicityModel:
    pairs: np.ndarray  # log-probability of a letter after another
    terms: np.ndarray  # sorted hashes of words and stems
    weights: np.ndarray
    bias: float
    words: np.ndarray  # sorted hashes of frequent words
    chances: np.ndarray  # their log-probabilities


def _pair_counts(batch: pa.RecordBatch) -> Iterator[dict]:
    """Counts of neighbouring letters, edges of words included, summed over a batch."""
    total = np.zeros(_ALPHABET**2, np.int64)
    for rows in slices(batch):
        data, _ = flat(rows.column("text"))
        code = LOWER[data].astype(np.int64) - 96
        code = np.where((code > 0) & (code < _ALPHABET), code, 0)
        total += np.bincount(np.append(0, code) * _ALPHABET + np.append(code, 0), minlength=_ALPHABET**2)
    yield {"pair": pa.array(np.arange(_ALPHABET**2)), "times": pa.array(total)}


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of a letter after another, from all texts; always 27 x 27 numbers."""
    counts = np.full(_ALPHABET**2, 0.5)
    for pair, times in arrow(docs.select("text"), _pair_counts, "pair int, times long").groupBy("pair").agg(F.sum("times")).collect():
        counts[pair] += times
    counts = counts.reshape(_ALPHABET, _ALPHABET)
    return np.log(counts / counts.sum(1, keepdims=True))


def restore(tokens: list[bytes], pairs: np.ndarray) -> list[bytes]:
    """The likeliest plain word behind each lower-case token; long tokens are decoded in overlapping windows."""
    step = WINDOW - 2 * MARGIN
    windows = [(i, a) for i, t in enumerate(tokens) for a in range(0, max(len(t) - 2 * MARGIN, 1), step)]
    out: list[list[bytes]] = [[] for _ in tokens]
    for k in range(0, len(windows), 1 << 14):
        some = windows[k : k + (1 << 14)]
        for (i, a), row in zip(some, _decode([tokens[i][a : a + WINDOW] for i, a in some], pairs)):
            row = row[MARGIN if a else 0 : WINDOW - MARGIN if a + WINDOW < len(tokens[i]) else WINDOW]
            out[i].append(row[row > 0].tobytes())
    return [b"".join(parts) for parts in out]


def _decode(tokens: list[bytes], pairs: np.ndarray) -> np.ndarray:
    """The letter behind each byte of each token, 0 for dropped ones, by Viterbi decoding of all lattices at once."""
    lengths = np.array([len(t) for t in tokens])
    text = np.frombuffer(b"".join(t.ljust(lengths.max(), b"\0") for t in tokens), np.uint8).reshape(len(tokens), -1)
    best = np.full((len(tokens), _ALPHABET), -np.inf)
    best[:, 0] = 0
    every = np.arange(len(tokens))
    trail = []
    for t in range(text.shape[1]):
        now = text[:, t]
        # Dropping the character keeps the state; only separators and repeats may be dropped.
        again = (now == text[:, t - 1]) & (t > 0)
        drop = np.select([np.isin(now, np.frombuffer(SEPARATORS.encode(), np.uint8)), again, (now == 0) | (now == 32)], [DROPPED, REPEATED, 0], -np.inf)
        score, step = best + drop[:, None], np.full(best.shape, -1, np.int8)
        for options in range(3):
            letter = np.zeros(len(tokens), np.int64)
            if options == 0:
                letter = np.where((now >= 97) & (now < 123), now.astype(np.int64) - 96, 0)
            for c, letters in STANDS_FOR.items() if options else ():
                if len(letters) >= options:
                    letter[now == ord(c)] = ord(letters[options - 1]) - 96
            one = np.flatnonzero(letter)
            to = letter[one]
            ways = best[one] + pairs[:, to].T
            came = ways.argmax(1)
            value = ways[every[: len(one)], came] + (CHANNEL if options else 0)
            better = value > score[one, to]
            score[one[better], to[better]] = value[better]
            step[one[better], to[better]] = came[better]
        # A character that stands for nothing is passed over rather than ending the word.
        lost = ~np.isfinite(score).any(1)
        score[lost] = best[lost] + 4 * CHANNEL
        step[lost] = -1
        trail.append(step)
        best = score
    state = (best + pairs[:, 0]).argmax(1)
    letters = np.zeros(text.shape, np.uint8)
    for t in range(text.shape[1] - 1, -1, -1):
        came = trail[t][every, state]
        letters[:, t] = np.where(came >= 0, state + 96, 0)
        state = np.where(came >= 0, came, state)
    return letters


def cut_words(letters: bytes, words: np.ndarray, chances: np.ndarray) -> bytes:
    """The likeliest words that letters without word edges consist of, with spaces between them."""
    if not len(words) or not letters:
        return letters
    data = np.frombuffer(letters, np.uint8)
    digest, n = SpanHash(data), len(data)
    chance = np.full((n, min(LONGEST_WORD, n)), -np.inf, np.float32)
    for size in range(1, chance.shape[1] + 1):
        starts = np.arange(n - size + 1)
        found = digest(starts, starts + size)
        at = np.minimum(np.searchsorted(words, found), len(words) - 1)
        chance[starts, size - 1] = np.where(words[at] == found, chances[at], -np.inf)
    chance[:, 0] = np.maximum(chance[:, 0], np.float32(chances.min() - 3))  # a letter that belongs to no known word
    best, came = np.full(n + 1, -np.inf), np.zeros(n + 1, np.int64)
    best[0] = 0
    for i in range(n):
        ways = best[i] + chance[i, : n - i]
        better = np.flatnonzero(ways > best[i + 1 : i + 1 + len(ways)])
        best[i + 1 + better], came[i + 1 + better] = ways[better], i
    parts = []
    while n:
        parts.append(letters[came[n] : n])
        n = came[n]
    return b" ".join(reversed(parts))


def disguised(data: np.ndarray, offsets: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Tokens that may be disguised words, and their rows: signs among letters, letters repeated or spaced out."""
    starts, ends, rows = spans(data, offsets)
    if not len(starts):
        return [], rows
    place = np.arange(len(data))
    last = np.maximum.accumulate(np.where(_END[data], place, -1))[ends - 1] + 1  # without signs at the end
    last = np.maximum(last, starts)
    count = lambda flags: np.append(0, np.cumsum(flags))
    within = lambda flags: (total := count(flags))[last] - total[starts]
    readable, separators = within(_READABLE[data]), within(_SEPARATOR[data])
    signs = separators + within(_READABLE[data] & ~_LETTER[data])
    twice = count(np.append(False, (data[1:] == data[:-1]) & _LETTER[data[1:]]))
    repeated = twice[last] - twice[np.minimum(starts + 1, last)] > 0
    mixed = ((signs > 0) & (2 * readable >= last - starts - separators)) | repeated
    found = np.flatnonzero(mixed & (within(_WORDLIKE[data]) > 0) & (readable > 2))
    raw = data.tobytes()
    out = [raw[a:b] for a, b in zip(starts[found].tolist(), last[found].tolist())]
    # Runs of three or more words of one character.
    lone = (last - starts == 1) & (data[starts] < 128)
    edge = np.flatnonzero(np.diff(np.concatenate([[False], lone, [False]]).astype(np.int8)))
    owners = [rows[found]]
    for a, b in zip(edge[::2].tolist(), edge[1::2].tolist()):
        for row in range(rows[a], rows[b - 1] + 1) if b - a > 2 else ():
            i, j = np.searchsorted(rows, [row, row + 1]).clip(a, b)
            if j - i > 2 and _WORDLIKE[data[starts[i:j]]].any():
                out.append(b" ".join(data[starts[i:j]].tobytes()[k : k + 1] for k in range(j - i)))
                owners.append(np.array([row]))
    return out, np.concatenate(owners)


def _spaced(token: bytes) -> bool:
    """Whether the letters of a token stand one by one between spaces or separators."""
    return b" " in token or 2 * sum(map(token.count, SEPARATORS.encode())) + 1 >= len(token)


def terms(data: np.ndarray, offsets: np.ndarray, pairs: np.ndarray, memo: dict, words: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and stems of each row, plain and restored, and their rows (with repeats)."""
    data = LOWER[data]
    tokens, owners = disguised(data, offsets)
    if len(memo) > 200_000:
        memo.clear()
    new = [t for t in dict.fromkeys(tokens) if t not in memo]
    memo.update((t, cut_words(p, words, chances) if _spaced(t) else p) for t, p in zip(new, restore(new, pairs)))
    plain = [memo[t] for t in tokens]
    for t in new:
        if len(t) > WINDOW:  # long tokens hardly come again
            del memo[t]
    hashes, rows = [], []
    more = np.frombuffer(b"".join(plain), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in plain])]).astype(np.int64)
    for text, bounds, owner in ((data, offsets, None), (*more, owners)):
        starts, ends, row = spans(text, bounds, ~_LETTER)
        if not len(starts):
            continue
        row = row if owner is None else owner[row]
        digest = SpanHash(text)
        hashes.append(digest(starts, ends))
        rows.append(row)
        for n in STEMS:
            long = ends - starts > n
            hashes.append(digest(starts[long], starts[long] + n) + np.uint64(n))  # a stem is not the word of its letters
            rows.append(row[long])
    return (np.concatenate(hashes), np.concatenate(rows)) if hashes else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _document_terms(pairs: np.ndarray):
    memo: dict = {}
    none = np.zeros(0, np.uint64), np.zeros(0)

    def step(batch: pa.RecordBatch) -> Iterator[dict]:
        for rows in slices(batch):
            data, offsets = flat(rows.column("text"))
            hashes, owner = terms(data, offsets, pairs, memo, *none)
            order = np.lexsort((hashes, owner))
            hashes, owner = hashes[order], owner[order]
            new = np.ones(len(order), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            ends = np.searchsorted(owner[new], np.arange(rows.num_rows + 1)).astype(np.int32)
            yield {"toxic": rows.column("toxic"), "terms": pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[new].view(np.int64)))}

    return step


def _fit(rows: DataFrame, known: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on the `known` terms of each document; documents that share them are one row with a weight.

    The order in which tasks end moves the last digits of sums, so weights are rounded and repeated runs agree.
    """
    ids = known.view(np.int64).tolist()
    held = rows.select("toxic", F.filter("terms", lambda t: t.isin(ids)).alias("terms")).groupBy("toxic", "terms").agg(F.count("*").alias("times"))
    held = materialize(held.select("toxic", F.col("terms").cast("array<string>").alias("terms"), F.col("times").cast("double").alias("times")), "known")
    marks = CountVectorizerModel.from_vocabulary([str(i) for i in ids], "terms", "marks").transform(held)
    fitted = LogisticRegression(featuresCol="marks", labelCol="toxic", weightCol="times", regParam=SHRINK, standardization=False).fit(marks)
    return np.round(fitted.coefficients.toArray(), 4), round(fitted.intercept, 4)


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the letter model on all texts and the word model on all labelled documents.

    labels: doc_id, toxic (0 or 1; other values are ignored). Terms enter the model if toxic documents use them clearly
    more often than others. Without labels of both kinds every text scores the share of toxic labels, or 0.
    """
    spark = docs.sparkSession
    mark = staged_count(spark)
    try:
        return _train(docs, labels)
    finally:
        release_staged(spark, mark)


def _train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pairs = letter_model(docs)
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    labels = materialize(labels.distinct(), "labels")
    share = labels.agg(F.avg("toxic")).first()[0] or 0.0
    base = float(np.log((share + 1e-4) / (1 - share + 1e-4)))
    constant = ToxicityModel(pairs, np.zeros(0, np.uint64), np.zeros(0, np.float32), base, np.zeros(0, np.uint64), np.zeros(0))
    rows = materialize(arrow(docs.join(small(labels, 16), "doc_id"), _document_terms(pairs), "toxic int, terms array<long>"), "terms")
    sizes = dict(rows.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return constant
    counts = rows.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("toxic").alias("yes"), F.sum(1 - F.col("toxic")).alias("no"))
    counts = materialize(counts.where("yes + no > 1"), "counts")
    ratio = F.log((F.col("yes") + 0.5) / sizes[1]) - F.log((F.col("no") + 0.5) / sizes[0])
    chosen = counts.where(F.col("yes") >= 3).withColumn("gain", F.col("yes") * ratio).where(ratio > 1.5).orderBy(F.desc("gain"), "term").limit(TERMS)
    known = np.sort(np.array([r[0] for r in chosen.select("term").collect()], np.int64).view(np.uint64))
    if not len(known):
        return constant
    # Stems are among them, but no word has the hash of a stem.
    often = counts.select("term", (F.col("yes") + F.col("no")).alias("n")).orderBy(F.desc("n"), "term").limit(WORDS).collect()
    words, times = np.array([r[0] for r in often], np.int64).view(np.uint64), np.array([r[1] for r in often], float)
    order = np.argsort(words)
    weights, bias = _fit(rows, known)
    return ToxicityModel(pairs, known, weights, bias, words[order], np.log(times[order] / times.sum()))


def _score(model: ToxicityModel, only_clean: bool = False):
    """Score each row; with `only_clean`, return the rows themselves, without those predicted to be toxic."""
    memo: dict = {}

    def step(batch: pa.RecordBatch) -> Iterator[dict]:
        for rows in slices(batch):
            total = np.full(rows.num_rows, model.bias)
            if len(model.terms):
                data, offsets = flat(rows.column("text"))
                hashes, owner = terms(data, offsets, model.pairs, memo, model.words, model.chances)
                at = np.searchsorted(model.terms, hashes)
                hit = np.flatnonzero(model.terms[np.minimum(at, len(model.terms) - 1)] == hashes)
                seen = np.unique(owner[hit] * len(model.terms) + at[hit])
                total += np.bincount(seen // len(model.terms), model.weights[seen % len(model.terms)], rows.num_rows)
            score = 1 / (1 + np.exp(-total))
            if only_clean:
                clean = rows.filter(pa.array(score < THRESHOLD))
                yield dict(zip(clean.schema.names, clean.columns, strict=True))
            else:
                yield {"doc_id": rows.column("doc_id"), "score": pa.array(score)}

    return step


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability that each text is toxic: doc_id, score (0 to 1), predicted (1 if score >= 0.5, else 0).

    docs: doc_id, text; other columns are ignored. Null and empty texts get the score of a text without any known
    term. Repeated rows and null doc_ids are scored like any other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return arrow(docs, _score(model), "doc_id long, score double").withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _model(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    return train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scores = score_documents(docs, _model(spark, docs, data_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that are not predicted to be toxic; columns stay.

    Each row is judged by its own text, also those without a doc_id or with that of another row.
    """
    plain, restored = set_aside(docs, "text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema)
    return restored(arrow(plain, _score(_model(spark, docs, data_dir), only_clean=True), fields))
