import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from rows made up for a test."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)


# Made-up texts: copies, a near copy, repeated lines and passages, blanks, nulls and odd characters.
WORDS = [f"w{i}x{i * 7 % 31}" for i in range(400)]


def text(begin: int, end: int, per_line: int = 8) -> str:
    words = [WORDS[i % len(WORDS)] for i in range(begin, end)]
    return "\n".join(" ".join(words[i : i + per_line]) for i in range(0, len(words), per_line))


@pytest.fixture(scope="session")
def texts():
    shared = text(100, 180)
    return [
        (1, text(0, 90), "en", "a"), (2, text(0, 90), "en", "a"), (3, text(0, 90).replace("w40x", "changed"), "en", None),
        (4, shared + "\n" + text(200, 260), None, "b"), (5, text(300, 340) + "\n" + shared, "de", "b"), (6, None, "de", "c"),
        (7, "", None, None), (8, " \n\t", "de", "c"), (9, "one", "en", "a"), (10, "ONE", "en", "a"), (11, "aaaa" * 120, None, "a"),
        (12, "grüße 東京 <|endoftext|> 's  x y\r\n\n end" * 9, "de", "b"), (None, text(0, 90), "en", "a"), (13, "same line here\n" * 40, "en", "é"),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents with further columns whose names clash with those used inside the operators."""
    from pyspark.sql import functions as F

    out = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    return out.withColumns({"n_chars": F.length("text").cast("long"), "n": F.lit(1), "doc": F.lit("x"), "start": F.lit(0)})
