"""Each text operator against a plain computation over small made-up rows."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(df, key="doc_id"):
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_groups(docs, texts, size, percent):
    from rwaflow.llm.near_copies import near_groups

    sets = {}
    for i, text, *_ in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in filter(None, sets):
            for b in filter(None, sets):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = rows(near_groups(docs, size, percent))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeated_strings(docs, texts):
    from rwaflow.llm.repeats import remove_repeats

    seen, expected = set(), {}
    for i, text, *_ in sorted(texts, key=lambda t: (t[0] is None, t[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99) if i is not None else ():
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        expected[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    found = rows(remove_repeats(docs))
    assert {i: bytes(r["kept"]) for i, r in found.items()} == expected
    assert found[2]["n_removed"] == found[2]["n_bytes"] and found[2]["n_spans"] == 1


def test_encoding_equals_the_tokenizers_library(docs, texts):
    from tokenizers import Tokenizer

    from rwaflow.llm.bpe import ChunkEncoder, boundaries, encode_documents, vocabulary

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    for i, r in rows(encode_documents(docs, path)).items():
        text = next(t[1] for t in texts if t[0] == i) or ""
        assert r["ids"] == plain.encode(text, add_special_tokens=False).ids
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    # Chunks cut anywhere, also within words and white space, give the same ids.
    rng = np.random.default_rng(0)
    coder = ChunkEncoder(vocabulary(path))
    for _ in range(200):
        text = "".join(rng.choice(list("ab c  \n1.'sé東"), 300))
        data = np.frombuffer(text.encode(), np.uint8)
        cuts = [int(c) for c in np.unique(rng.integers(1, len(data), 6)) if data[c] & 0xC0 != 0x80]
        assert coder.encode(text.encode(), cuts).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(boundaries(np.zeros(5, np.uint8))) == 0


def test_quality_measures(docs, texts):
    from rwaflow.llm.quality import judge

    found = rows(judge(docs))
    for i, text, *_ in texts:
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)
        assert tuple(found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert found[i]["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))


def test_mix_meets_targets(spark):
    from rwaflow.llm.mixing import mix_documents, plan, split_quotas

    made = [(i, "w " * (i % 5 + 1), "abc"[min(i % 10, 2)]) for i in range(900)] + [(900, None, None)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    found = plan(docs, shards=4).join(docs.select("doc_id", "source"), "doc_id")
    for r in found.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect():
        assert abs(r["taken"] - r["target"]) <= 5 and r["target"] <= 3 * r["size"]
    assert found.where("taken > 3 * size").isEmpty()
    assert mix_documents(docs, 4).count() == found.agg(F.sum(F.size("shards"))).first()[0]
    quotas = split_quotas(np.array([5, 0, 7]), np.array([4, 4, 4]), np.random.default_rng(0))
    assert quotas.sum(1).tolist() == [5, 0, 7] and quotas.sum(0).tolist() == [4, 4, 4]


def test_rows_without_an_id_are_mixed(spark):
    from rwaflow.llm.mixing import mix_documents, plan

    made = [(None if i % 3 else i, f"text {i}", "ab"[i % 2]) for i in range(600)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    mixed = mix_documents(docs, 4)
    assert mixed.count() == plan(docs, 4).agg(F.sum(F.size("shards"))).first()[0]
    assert mixed.where("doc_id is null and source = 'a'").select("text").distinct().count() == 200


def test_archives_round_trip(spark, scratch):
    from rwaflow.llm.warc import parse, read_archives, record, write_archives

    made = [(1, "http://a/", "x" * 2000), (2, None, "x" * 2000), (3, "http://c/ d", None), (4, "u", "short"), (5, "u", "short"), (None, "u", "é" * 700)]
    found = read_archives(write_archives(spark.createDataFrame(made, "page_id long, url string, html string"), scratch)).collect()
    by_id = {r["page_id"]: r for r in found}
    assert (by_id[1]["record_type"], by_id[1]["refers_to"], by_id[1]["payload_bytes"]) == ("revisit", 2, 2000)
    assert all(bytes(by_id[i]["payload"]).decode() == (html or "") for i, _, html in made if i != 1)
    with pytest.raises(ValueError):
        parse(record(1, "u", b"text", 5, hashlib.sha1(b"text").digest(), None))


def test_neighbours(spark):
    from rwaflow.llm.neighbours import search

    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16))
    vectors[7] = vectors[300]
    made = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0, None])]
    found = search(spark.createDataFrame(made, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 600, 100):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [m[0] for m in mine] == list(range(1, 11)) and all(distance[v] == s for _, v, s in mine)
        hits += len({m[1] for m in mine} & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 60


def test_lines_shared_by_documents_go(docs, texts):
    from rwaflow.llm.lines import drop_repeated_lines

    found = rows(drop_repeated_lines(docs))
    assert found[1]["text"] and 2 not in found
    own = next(t[1] for t in texts if t[0] == 5).split("\n")[:5]
    assert found[5]["text"] == "\n".join(own) and found[5]["n_chars"] == len(found[5]["text"])
    assert found[6]["text"] is None and found[7]["text"] == "" and None in found


def test_every_shared_run_of_lines_goes(spark):
    from rwaflow.llm.lines import drop_repeated_lines

    # Made-up texts: runs of 2 to 7 lines of the first one, each between lines of its own.
    made = [(0, "\n".join(f"shared line {k}" for k in range(30)))]
    made += [(i, "\n".join([f"own {i}", *made[0][1].split("\n")[i : i + 2 + i % 6], "", f"end {i}"])) for i in range(1, 24)]
    made += [(30, "own 30\nshared line 3\nend 30")]
    found = rows(drop_repeated_lines(spark.createDataFrame(made, "doc_id long, text string")))
    assert {i: r["text"] for i, r in found.items()} == {0: made[0][1], 30: made[-1][1]} | {i: f"own {i}\nend {i}" for i in range(1, 24)}


def test_full_copies_go_completely(spark):
    from rwaflow.llm.lines import drop_repeated_lines

    # Made-up texts of one to nine lines, each there three times; the last one only holds a line that is a text elsewhere.
    made = [(100 * copy + n, "\n".join(f"text {n} line {k}" for k in range(n))) for copy in range(3) for n in range(1, 10)]
    made += [(300, "before\ntext 1 line 0\nafter")]
    found = rows(drop_repeated_lines(spark.createDataFrame(made, "doc_id long, text string")))
    assert {i: r["text"] for i, r in found.items()} == dict(made[:9] + made[-1:])


def test_disguised_words_are_restored():
    from rwaflow.llm.toxicity import restore

    counts = np.full((27, 27), 0.1)
    for word in ("idiot", "moron", "loser", "stupid") * 5:
        codes = [0, *(ord(c) - 96 for c in word), 0]
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    pairs = np.log(counts / counts.sum(1, keepdims=True))
    assert restore([b"1d10t", b"m0r0n", b"l.o.s.e.r", b"stuuupid", b"idiot"], pairs) == [b"idiot", b"moron", b"loser", b"stupid", b"idiot"]


@pytest.fixture(scope="module")
def insult_model(spark):
    """A model of made-up texts, of which those with an insult are labelled toxic."""
    from rwaflow.llm.toxicity import train

    rng = np.random.default_rng(3)
    plain = "you are a the garden letter morning will see water table they open window number house small river green today".split()
    made = [(i, " ".join([*rng.choice(plain, 12), *(rng.choice(["idiot", "loser", "stupid", "moron"], 2) if i % 2 else ()), *rng.choice(plain, 3)])) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in made], "doc_id long, toxic int")
    return train(spark.createDataFrame(made, "doc_id long, text string"), labels)


def toxic_texts(spark, model, texts):
    from rwaflow.llm.toxicity import score_documents

    found = rows(score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model))
    return [t for i, t in enumerate(texts) if found[i]["predicted"]]


def test_disguised_words_count_in_documents(spark, insult_model):
    # Made-up spellings.
    toxic = ["1d10t", "l053r", "1d!0t", "i--d--i--o--t", "stuupid", "m0r0n", "5tup1d", "idiot"]
    toxic = [f"you see the {word} today" for word in toxic]
    assert toxic_texts(spark, insult_model, toxic + ["you see the letter today", "open 1001 small 10-10 tables"]) == toxic


def test_spaced_out_words_count_in_documents(spark, insult_model):
    # Made-up texts; the last toxic ones are a spaced-out sentence of over 48 letters and a token of over 48 bytes.
    long = "they see the small green house and you are a stupid idiot"
    toxic = [" ".join(t.replace(" ", "")) for t in ("a loser", "you idiot", long)] + ["i.a.m.a.l.o.s.e.r", "-".join("thegardenwaterwindow" + "1d10t" + "morning")]
    clean = [" ".join("theyseethesmallgreenhouse" * 4), "1 2 3 4 5 6 7 8 9 0 " * 9]
    assert toxic_texts(spark, insult_model, toxic + clean) == toxic


def test_all_labelled_documents_are_learned_from(spark):
    from rwaflow.llm.toxicity import score_documents, train

    # Made-up texts: half of 16,000 labelled documents have an insult; each of 40 invented ones is in three of them.
    insults = [f"{a}{b}x" for a in ("zo", "bi", "fu", "qa", "dre", "klu", "vy", "pe") for b in ("wa", "no", "pu", "ge", "mi")]
    rare = {122 * k + 1: word for k, word in enumerate(insults * 3)}
    made = [(i, f"you see the {rare.get(i, 'idiot') if i % 2 else 'garden'} today", i % 2) for i in range(16_000)]
    docs = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    asked = [(i, f"you see the {word} today") for i, word in enumerate([*insults, "window"])]
    found = rows(score_documents(spark.createDataFrame(asked, "doc_id long, text string"), train(docs, docs.select("doc_id", "toxic"))))
    assert [i for i in range(len(insults)) if found[i]["score"] < 2 * found[len(insults)]["score"]] == []


def test_long_tokens_are_decoded_like_short_ones():
    from rwaflow.llm.toxicity import restore

    pairs = np.log(np.full((27, 27), 1 / 27))
    token = b"".join(b"%c." % (97 + i * 7 % 26) for i in range(500))
    assert restore([token, b"a.b", token[:49]], pairs) == [token.replace(b".", b""), b"ab", token[:49].replace(b".", b"")]


def test_held_out_accuracy(spark, data_root):
    from rwaflow.llm.language import document_languages
    from rwaflow.llm.toxicity import document_toxicity

    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    right = document_languages(spark, folder).where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.9


@pytest.mark.parametrize("keep", ["false", "doc_id in (6, 7, 8)"])
def test_empty_tables_and_blank_texts(spark, docs, keep):
    from rwaflow.llm import bpe, language, lines, mixing, near_copies, quality, repeats, toxicity

    few = docs.where(keep)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    n = few.count()
    for found in (near_copies.near_groups(few), repeats.remove_repeats(few), quality.judge(few), mixing.plan(few), bpe.encode_documents(few, path), lines.drop_repeated_lines(few), language.identify(few, language.train(few)), toxicity.score_documents(few, toxicity.train(few, labels))):
        assert found.count() == n
