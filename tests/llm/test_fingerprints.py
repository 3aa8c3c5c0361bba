"""SimHash groups against a plain computation over made-up texts."""

import re

import numpy as np
import pytest
import xxhash

from rwaflow.llm import fingerprints

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text: str | None, size: int) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [words[k : k + size] for k in range(len(words) - size + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(p).encode(), 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(ids: list, prints: list[int]) -> list:
    group = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    return [min((ids[k] for k in range(len(ids)) if group[k] == g and ids[k] is not None), default=None) for g in group]


@pytest.mark.parametrize("size", [3, 5])
def test_groups_of_odd_texts(docs, texts, size):
    prints = [plain_fingerprint(t[1], size) for t in texts]
    expected = sorted(((t[0], f"{p:016x}", g) for t, p, g in zip(texts, prints, plain_groups([t[0] for t in texts], prints))), key=str)
    assert sorted(map(tuple, fingerprints.fingerprint_groups(docs, size).collect()), key=str) == expected


def test_links_at_every_distance(spark):
    rng = np.random.default_rng(3)
    prints = [int(p) for p in rng.integers(0, 1 << 63, 30)]
    for p in prints[:20]:  # chains of one, two and three flipped bits, the sign bit among them
        for bits in ((63,), (0, 63), (5, 9, 11), (5, 9)):
            for bit in bits:
                p ^= 1 << bit
            prints.append(p)
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = fingerprints.close_pairs(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    groups = plain_groups(list(range(len(prints))), prints)
    found = {p: p for p in signed}
    for _ in found:
        for x, y in links:
            found[x] = found[y] = min(found[x], found[y])
    assert len(set(groups)) == len(set(found.values())) and all((found[a] == found[b]) == (ga == gb) for a, ga in zip(signed, groups) for b, gb in zip(signed, groups))


def test_long_text_is_read_in_pieces(monkeypatch):
    text = " ".join(f"W{i % 97}  x\n" for i in range(4000))
    whole = fingerprints.simhash(text.encode())
    monkeypatch.setattr(fingerprints, "SLICE_BYTES", 50)
    assert fingerprints.simhash(text.encode()) == whole == (lambda v: v - (1 << 64) if v >> 63 else v)(plain_fingerprint(text, 3))


def test_empty_table(docs):
    assert fingerprints.fingerprint_groups(docs.where("false")).collect() == []
