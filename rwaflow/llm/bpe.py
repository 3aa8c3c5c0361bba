"""Byte-pair encoding of whole corpora that encodes a shared passage once.

A text is cut into chunks where a rolling hash over its bytes says so, so a passage that occurs in many documents
falls into the same chunks in each. A task encodes each distinct chunk once and keeps the ids. Chunks end anywhere,
also inside a word, so the ids around each join are encoded anew: the stretch between two places where the
tokenizer always splits, widened until it also agrees with the ids that the chunks have outside it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rwaflow.llm.tables import arrow
from rwaflow.llm.texts import flat, slices

# The split pattern of byte-level vocabularies of this family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BITS = 11  # chunks have 2 ** CHUNK_BITS bytes on average
WINDOW = 16  # bytes that decide on a boundary
MEMO_BYTES = 32 << 20  # chunks kept by a task hold about this many bytes, ids included; older ones are encoded again

_GEAR = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)
# A blank between two ASCII characters that are not white space always starts a token.
_SPLIT = re.compile(rb"(?<=[!-~]) (?=[!-~])")


class ByteVocabulary:
    """A byte-level BPE vocabulary read from a tokenizer file: encode and decode without normalisation or padding."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the file
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.coder = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = np.empty(max([*ranks.values(), *self.special.values()]) + 1, object)
        self.tokens[:] = b""
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.tokens[i] = token
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.marks = re.compile(b"(" + b"|".join(re.escape(t.encode()) for t in self.special) + b")") if self.special else None

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of valid UTF-8 text that holds no special token."""
        return self.coder.encode_to_numpy(text.decode("utf-8"), disallowed_special=()).astype(np.uint32, copy=False)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(self.tokens[ids].tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> ByteVocabulary:
    return ByteVocabulary(path)


def boundaries(data: np.ndarray) -> np.ndarray:
    """Places to cut: where the hash of the WINDOW bytes before has CHUNK_BITS zero bits; never inside a character."""
    if len(data) <= WINDOW:
        return np.zeros(0, np.int64)
    gear = (_GEAR[data] >> np.uint64(8)).cumsum(dtype=np.uint64)
    total = gear[WINDOW:] - gear[:-WINDOW]
    total *= np.uint64(0x9E3779B97F4A7C15)
    places = np.flatnonzero(total >> np.uint64(64 - CHUNK_BITS) == 0) + WINDOW + 1
    places = places[places < len(data)]
    return places[(data[places] & 0xC0) != 0x80]


class ChunkEncoder:
    """Encodes texts through a memo of chunks."""

    def __init__(self, vocabulary: ByteVocabulary):
        self.vocabulary = vocabulary
        self.memo: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        self.held = 0

    def chunk(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a chunk and the places where its tokens end."""
        known = self.memo.get(text)
        if known is None:
            ids = self.vocabulary.encode(text)
            known = ids, np.cumsum(self.vocabulary.lengths[ids])
            if self.held > MEMO_BYTES:
                self.memo.clear()
                self.held = 0
            self.memo[text] = known
            self.held += len(text) + 12 * len(ids) + 300
        return known

    def encode(self, text: bytes, cuts: list[int]) -> np.ndarray:
        """Ids of the text, cut at `cuts`; exactly those of encoding it whole."""
        if not cuts:
            return self.vocabulary.encode(text)
        edges = [0, *cuts, len(text)]
        chunks = [self.chunk(text[a:b]) for a, b in zip(edges, edges[1:])]
        out: list[np.ndarray] = []
        done = 0  # bytes whose ids are in `out`
        for i in range(len(cuts)):
            if edges[i + 1] < done:
                continue
            left = self._before(text, max(done, edges[i]), edges[i + 1], chunks[i], edges[i])
            if left is None:
                left = done
            elif left > done:
                out.append(self._between(chunks[i], done - edges[i], left - edges[i]))
            right, k = len(text), i + 1
            while k < len(chunks):
                found = self._after(text, edges[k], edges[k + 1], chunks[k])
                if found is not None:
                    right = found
                    break
                k += 1
            out.append(self.vocabulary.encode(text[left:right]))
            done = right
        if done < len(text):
            out.append(self._between(chunks[-1], done - edges[-2], len(text) - edges[-2]))
        return np.concatenate(out)

    @staticmethod
    def _between(chunk: tuple[np.ndarray, np.ndarray], begin: int, end: int) -> np.ndarray:
        ids, ends = chunk
        return ids[np.searchsorted(ends, begin, "right") : np.searchsorted(ends, end, "right")]

    @staticmethod
    def _agrees(chunk: tuple[np.ndarray, np.ndarray], place: int) -> bool:
        at = np.searchsorted(chunk[1], place)
        return at < len(chunk[1]) and chunk[1][at] == place

    def _before(self, text: bytes, low: int, high: int, chunk: tuple, base: int) -> int | None:
        """The last sure split in text[low:high] at which a token of the chunk ends."""
        reach = 64
        while True:
            begin = max(low, high - reach)
            for m in reversed(list(_SPLIT.finditer(text, begin, high))):
                if m.start() > low and self._agrees(chunk, m.start() - base):
                    return m.start()
            if begin == low:
                return None
            reach *= 8

    def _after(self, text: bytes, low: int, high: int, chunk: tuple) -> int | None:
        """The first sure split in text[low:high] at which a token of the chunk ends."""
        for m in _SPLIT.finditer(text, low, high):
            if m.start() > low and self._agrees(chunk, m.start() - low):
                return m.start()
        return None


def _encode(path: str, full: bool):
    coder: list[ChunkEncoder] = []

    def step(batch: pa.RecordBatch) -> Iterator[dict]:
        if not coder:
            coder.append(ChunkEncoder(vocabulary(path)))
        own = coder[0]
        words = own.vocabulary
        for rows in slices(batch):
            data, offsets = flat(rows.column("text"))
            places = boundaries(data)
            found = np.searchsorted(places, offsets)
            raw = data.tobytes()
            counts, hashes, back, kept = [], [], [], []
            for i, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                text = raw[a:b]
                cuts = (places[found[i] : found[i + 1]] - a).tolist()
                if cuts and cuts[0] == 0:
                    cuts = cuts[1:]
                if words.marks is not None and (pieces := words.marks.split(text))[1:]:
                    ids = np.concatenate([np.array([words.special[p.decode()]], np.uint32) if k % 2 else own.encode(p, []) for k, p in enumerate(pieces) if p])
                else:
                    ids = own.encode(text, cuts)
                counts.append(len(ids))
                hashes.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                decoded = words.decode(ids)
                back.append(hashlib.sha256(decoded.encode("utf-8")).hexdigest())
                if full:
                    kept.append(ids)
            out = {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(hashes, pa.string()), "decoded_sha256": pa.array(back, pa.string())}
            if full:
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                out["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(kept).astype(np.int32)))
            yield {"doc_id": rows.column("doc_id")} | out

    return step


def encode_documents(docs: DataFrame, tokenizer: str, with_ids: bool = True) -> DataFrame:
    """Encode each text with a byte-level BPE vocabulary and decode it again.

    docs: doc_id, text; other columns are ignored. tokenizer: path of the vocabulary file, readable on each executor.
    Returns for each row doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers),
    decoded_sha256 (of the decoded text in UTF-8) and, with `with_ids`, ids. A null text counts as empty; repeated
    rows and null doc_ids are encoded like any other. Strings of special tokens in a text become those tokens.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    fields = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return arrow(docs, _encode(tokenizer, with_ids), fields)


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of all documents; tokenizer defaults to the byte-level file in TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer, with_ids=False)
