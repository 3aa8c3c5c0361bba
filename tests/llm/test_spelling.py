"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from rwaflow.llm.spelling import document_variants, variant_groups, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int], times: int = 10) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}
    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_all_words_over_a_small_alphabet(spark):
    # Many repeated letters, so that different deletions lead to the same word; frequencies form chains and ties.
    draw = random.Random(5)
    words = {"".join(draw.choices("abÿ", k=draw.randint(1, 5))) for _ in range(250)}
    counts = {w: draw.choice([2, 2, 3, 20, 30, 400, 5000, 60000]) for w in words}
    found = variant_groups(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert set(map(tuple, found.collect())) == plain_variants(counts)


def test_words_of_odd_texts(spark):
    # Made-up texts: capitals, accents, letters beyond the range, short and single words, null and empty texts.
    texts = [
        "Separate SEPARATE separate " * 10, "seperate seperate", "Élégante élégante Élégante", "separates separates x", None, "", "a b c",
        "Łódźlike łódźlike naïvetés naïvetés", "onceonly", "sep-arate separate1separate " * 3,
    ]
    runs = Counter()
    for text in texts:
        word = ""
        for c in (text or "") + " ":
            if "a" <= c <= "z" or "A" <= c <= "Z" or "À" <= c <= "ÿ":
                word += c.lower() if c < "\x80" else c
            else:
                runs[word] += 1
                word = ""
    counts = {w: n for w, n in runs.items() if len(w) >= 7 and n >= 2}
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    assert {r.word: r.n for r in word_counts(docs).collect()} == counts
    assert set(map(tuple, document_variants(docs).collect())) == plain_variants(counts)
    assert document_variants(docs.where("false")).collect() == []
