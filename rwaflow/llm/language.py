"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads windows of a text in both directions and gives every byte position a probability for each language;
a document's probabilities are the mean over all its positions. It is trained in numpy by backpropagation through
time on a bounded sample of windows and applied to every window of every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rwaflow.llm.samples import balanced_sample, held_out
from rwaflow.llm.tables import arrow
from rwaflow.llm.texts import flat, slices

WINDOW = 64  # bytes read at once in each direction
HIDDEN = 8
TRAINING_WINDOWS = 8_000  # bound of the training sample
PIECES = 2  # windows offered by each document
UNKNOWN = "und"


class Network:
    """Weights of each direction: byte tables (3 x 256 x hidden) and recurrent matrices (3 x hidden x hidden) of the
    update gate, the reset gate and the candidate; then those of the output layer. A gate is (1 + tanh) / 2.

    Texts are position x window, states window x hidden, so every step works on whole contiguous arrays.
    """

    def __init__(self, labels: list[str], hidden: int = HIDDEN, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.hidden = hidden
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        ways = [draw(3, *shape, hidden, scale=scale) for _ in range(2) for shape, scale in (((256,), 0.4), ((hidden,), 0.3))]
        self.weights = [*ways, draw(2, hidden, len(labels), scale=0.3), np.zeros((1, len(labels)), np.float32)]

    def states(self, text: np.ndarray, there: np.ndarray | None, back: bool, keep: list | None = None) -> np.ndarray:
        """Hidden state at each position (position x window x hidden); `there` marks bytes that are not padding."""
        table, u = self.weights[2 * back : 2 * back + 2]
        steps, n = text.shape
        text = text.astype(np.intp)
        out = np.empty((steps, n, self.hidden), np.float32)
        h = np.zeros((n, self.hidden), np.float32)
        for t in range(steps - 1, -1, -1) if back else range(steps):
            z, r, c = (table[k].take(text[t], axis=0, mode="clip") for k in range(3))
            z += h @ u[0]
            r += h @ u[1]
            for gate in (z, r):
                np.tanh(gate, out=gate)
                gate += 1
                gate *= 0.5
            a = h @ u[2]
            c += a * r
            np.tanh(c, out=c)
            if keep is not None:
                keep.append((t, z, r, c, a, h))
            h = np.subtract(h, c, out=out[t])
            h *= z
            h += c
            if there is not None:
                h *= there[t, :, None]
        return out

    def probabilities(self, both: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Probabilities at each position (position x window x label)."""
        v, b = self.weights[4:]
        z = both[0] @ v[0]
        z += both[1] @ v[1]
        z += b
        np.exp(z, out=z)
        z /= z @ np.ones((len(self.labels),) * 2, np.float32)
        return z

    def read(self, text: np.ndarray, there: np.ndarray | None = None) -> np.ndarray:
        """Sum of the position probabilities of each window (window x label)."""
        p = self.probabilities((self.states(text, there, False), self.states(text, there, True)))
        return (p if there is None else p * there[:, :, None]).sum(0)

    def gradients(self, text: np.ndarray, there: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over positions, by backpropagation through time."""
        kept: tuple[list, list] = ([], [])
        both = tuple(self.states(text, there, bool(d), kept[d]) for d in (0, 1))
        out = self.probabilities(both)
        out[:, np.arange(text.shape[1]), target] -= 1
        out *= there[:, :, None] / there.sum()
        grads = [np.zeros_like(w) for w in self.weights]
        grads[5][0] = out.sum((0, 1))
        for d in (0, 1):
            grads[4][d] = np.einsum("twh,twl->hl", both[d], out)
            v, u = self.weights[4][d], self.weights[2 * d + 1]
            dh = np.zeros_like(both[d][0])
            for t, z, r, c, a, h in reversed(kept[d]):
                dh = (dh + out[t] @ v.T) * there[t, :, None]
                dc = dh * (1 - z) * (1 - c * c)
                steps = dh * (h - c) * 2 * z * (1 - z), dc * a * 2 * r * (1 - r), dc
                dh = dh * z
                for k, g in enumerate(steps):
                    for i in range(self.hidden):
                        grads[2 * d][k, :, i] += np.bincount(text[t], g[:, i], 256)
                    g = g * r if k == 2 else g
                    grads[2 * d + 1][k] += h.T @ g
                    dh += g @ u[k].T
        return grads

    def fit(self, text: np.ndarray, there: np.ndarray, target: np.ndarray, epochs: int = 12, batch: int = 256, rate: float = 0.02) -> None:
        """Adam over shuffled batches; the order is fixed, so the same sample gives the same network."""
        rng = np.random.default_rng(11)
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        step, total = 0, epochs * -(-len(target) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(target))
            for i in range(0, len(order), batch):
                part = order[i : i + batch]
                step += 1
                speed = rate * (1 - step / (total + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                for w, g, m, v in zip(self.weights, self.gradients(text[:, part], there[:, part], target[part]), first, second):
                    np.clip(g, -1, 1, out=g)
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= speed * m / (np.sqrt(v) + 1e-7)


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of the windows that cover each row, and each window's row."""
    count = -(-np.diff(offsets) // WINDOW)
    rows = np.repeat(np.arange(len(count)), count)
    starts = offsets[rows] + (np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    return starts, np.minimum(WINDOW, offsets[rows + 1] - starts), rows


def _columns(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    there = np.arange(WINDOW)[:, None] < lengths
    return np.where(there, data[np.minimum(starts + np.arange(WINDOW)[:, None], len(data) - 1)], 0), there.astype(np.float32)


def train(labelled: DataFrame, size: int = TRAINING_WINDOWS) -> Network | None:
    """Train on at most `size` windows of labelled documents (doc_id, text, lang), with equal shares of the languages."""
    place = lambda k: 1 + F.pmod(F.xxhash64("doc_id", F.lit(k)), F.greatest(F.length("text") - WINDOW // 2, F.lit(1))).cast("int")
    pieces = labelled.where("lang is not null and text is not null").select("doc_id", "lang", F.posexplode(F.array(*[F.col("text").substr(place(k), F.lit(WINDOW)) for k in range(PIECES)])).alias("k", "piece"))
    rows = balanced_sample(pieces.where(F.col("piece").rlike(r"\p{L}")), "lang", size, "doc_id", "k", "piece").select("lang", "piece").toPandas()
    if rows.empty:
        return None
    labels = sorted(rows["lang"].unique())
    data, offsets = flat(pa.array(rows["piece"], pa.string()))
    network = Network(labels)
    text, there = _columns(data, offsets[:-1], np.minimum(np.diff(offsets), WINDOW))
    network.fit(text, there, np.searchsorted(labels, rows["lang"].to_numpy(str)))
    return network


def _label(network: Network, batch: int = 8192):
    def step(rows_in: pa.RecordBatch) -> Iterator[dict]:
        for rows in slices(rows_in, size=1 << 20):
            data, offsets = flat(rows.column("text"))
            starts, lengths, owner = cut(data, offsets)
            total = np.zeros((rows.num_rows, len(network.labels)))
            whole = lengths == WINDOW
            for index, padded in ((np.flatnonzero(whole), False), (np.flatnonzero(~whole), True)):
                for i in range(0, len(index), batch):
                    part = index[i : i + batch]
                    text, there = _columns(data, starts[part], lengths[part]) if padded else (data[starts[part] + np.arange(WINDOW)[:, None]], None)
                    found = network.read(text, there)
                    for k in range(found.shape[1]):
                        total[:, k] += np.bincount(owner[part], found[:, k], rows.num_rows)
            total /= np.maximum(np.diff(offsets), 1)[:, None]
            best = total.argmax(1)
            yield {"doc_id": rows.column("doc_id"), "letters": rows.column("letters"), "lang_pred": pa.array([network.labels[k] for k in best], pa.string()), "score": pa.array(np.clip(total[np.arange(len(best)), best], 0, 1))}

    return step


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """Language of each text: doc_id, lang_pred, score (the mean probability over all positions, 0 to 1).

    docs: doc_id, text; other columns are ignored. A text that is null or has no letter gives `und` with score 0, and
    so does every text if there was nothing to train on. Repeated rows and null doc_ids are labelled like any other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    if network is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = arrow(docs, _label(network), "doc_id long, letters boolean, lang_pred string, score double")
    return found.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"), F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents, trained on the documents outside the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    network = train(docs.where(~held_out()))
    found = identify(docs, network)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
