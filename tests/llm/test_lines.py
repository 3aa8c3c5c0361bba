"""Line removal against a plain rule: a line goes if it is in a pair of neighbouring lines that stood somewhere before."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rwaflow.llm import lines


def plain_removal(texts: dict[int, str]) -> dict[int, int]:
    seen, lost = set(), {}
    for i in sorted(texts):
        worded = [m for m in re.finditer(r"[^\n]+", texts[i]) if m[0].strip(" \t\r\v\f")]
        pairs = list(zip(worded, worded[1:])) or [(m, m) for m in worded]
        gone = set()
        for a, b in pairs:
            chunk = texts[i][a.start() : b.end()]
            if re.search(r"\w", chunk.replace("_", " ")):
                gone |= {a.start(), b.start()} if chunk in seen else set()
                seen.add(chunk)
        lost[i] = len(gone)
    return lost


def test_random_lines(spark):
    # Made-up texts of few different lines, with long shared runs, blank lines and some closing braces.
    draw = random.Random(4)
    stock = [f"line {k}" for k in range(300)] + ["  ", ""]
    texts = {}
    for i in range(300):
        a, n = draw.randint(0, 290), draw.randint(0, 60)
        texts[i] = "\n".join([*draw.choices(stock, k=draw.randint(0, 4)), *stock[a : a + n], *draw.choices(["}", f"own {i}"])])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r["_lost"] for r in lines.without_chunks(docs, lines.repeated_chunks(docs)).collect()}
    expected = plain_removal(texts)
    assert {i: (found[i], n, texts[i]) for i, n in expected.items() if found[i] != n} == {}


def test_removed_lines_of_a_slice():
    gone = pa.array([[{"place": 0, "until": 3}], None, [{"place": 2, "until": 5}], []], pa.list_(pa.struct([("place", pa.int64()), ("until", pa.int64())])))
    part = pa.RecordBatch.from_arrays([gone], ["gone"]).slice(1)
    assert pc.list_parent_indices(part.column("gone")).to_pylist() == [1]
    import numpy as np

    assert lines.removed_lines(part, np.array([0, 10, 12, 15, 20]), np.array([0, 10, 20, 30])).tolist() == [False, False, True, False, False]


def test_code_keeps_its_closing_braces(spark):
    made = [(1, "int f() {\n  if (x) {\n  }\n}"), (2, "int g() {\n  for (;;) {\n  }\n}"), (3, "int f() {\n  if (x) {\n  }\n}")]
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert found == dict(made[:2])
