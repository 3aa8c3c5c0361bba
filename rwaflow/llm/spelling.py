"""Spelling variants of words: neighbours at one edit, found by sorting permuterm rotations.

A word is marked with a terminator and rotated; the rotation that ends in a letter, without that letter, is what the
word shares with every word that has another letter there or none at all. "colour" without its u is "r$colo", a full
rotation of "color" and the common prefix of all words "colo?r". Sorting by these prefixes brings neighbours together.
A scan of each run then gives every word its number of neighbours and the most frequent one without listing pairs; a run
never holds more words than the alphabet has letters, plus one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rwaflow.llm.tables import small
from rwaflow.session import materialize, release_staged, staged_count

END = "$"  # ends a word in its rotations; words hold letters only
LETTERS = r"A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_counts(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """Words of the column `text` and how often they occur (word, n), from `shortest` letters and `least` occurrences on.

    A word is a maximal run of Latin letters up to U+00FF; only A-Z are lower-cased. Null texts have none.
    """
    found = F.regexp_extract_all(F.translate("text", CAPITALS, CAPITALS.lower()), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def rotations(words: DataFrame) -> DataFrame:
    """Sort keys of all words (word, n): one full rotation for each place where a letter may be missing, and one for
    each letter that is skipped. `skipped` tells them apart; `counts` is false where the skipped letter equals the one
    before it, as skipping that one gives the same key."""
    place = F.explode(F.sequence(F.lit(0), F.length("word"))).alias("place")
    head, tail = F.expr("substr(word, 1, place)"), F.expr("substr(word, place + 1)")
    full = words.select("word", "n", place).select(F.concat(tail, F.lit(END), head).alias("key"), "word", "n", F.lit(False).alias("skipped"), F.lit(False).alias("counts"))
    letter, before = F.expr("substr(word, place + 1, 1)"), F.expr("substr(word, place, 1)")
    cut = words.select("word", "n", place).where(F.col("place") < F.length("word"))
    cut = cut.select(F.concat(F.expr("substr(word, place + 2)"), F.lit(END), head).alias("key"), "word", "n", F.lit(True).alias("skipped"), ((F.col("place") == 0) | (letter != before)).alias("counts"))
    return full.unionAll(cut)


def neighbours(words: DataFrame) -> DataFrame:
    """For each word that has any, the number of words at one edit (n_near) and the most frequent of them (best: n, word).

    Ties go to the word that is smallest in code-point order.
    """
    run = Window.partitionBy("key")
    ranked = run.orderBy(F.desc("n"), "word")
    whole = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("order"), F.col("word").alias("word"))
    seen = {
        "first": F.first(entry).over(whole), "second": F.nth_value(entry, 2).over(whole),
        "cut": F.count_if("skipped").over(whole), "counted": F.count_if("counts").over(whole), "full": F.count_if(~F.col("skipped")).over(whole),
    }
    scanned = rotations(words).withColumns(seen).where("second is not null")
    # Words with a skipped letter are neighbours of one another; the full rotation is one of those that lack the letter.
    near = F.when(F.col("skipped"), F.col("cut") - 1 + F.when(F.col("counts"), F.col("full")).otherwise(0)).otherwise(F.col("counted"))
    best = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    return scanned.select("word", near.alias("near"), best.alias("best")).groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """Follow forms (word, form) to the last one: (word, root). Each step doubles the distance that is covered."""
    current = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = small(current.select(F.col("word").alias("root"), F.col("root").alias("further")), 128)
        moved = materialize(current.join(ahead, "root", "left").select("word", "root", "further"), "roots")
        if moved.where("further is not null").isEmpty():
            return current
        current = moved.select("word", F.coalesce("further", "root").alias("root"))


def variant_groups(words: DataFrame, times: int = 10) -> DataFrame:
    """Tie rare spellings to the frequent word one edit away.

    words: word, n; each word once. Returns for each: word, n, n_near (words that differ by one inserted, deleted or
    replaced letter), form (its most frequent neighbour, ties to the smallest, if at least `times` as frequent, else
    null), form_n, root (the last word reached by following forms; the word itself without a form).
    """
    mark = staged_count(words.sparkSession)
    words = materialize(words.select("word", "n"), "words")
    enough: Column = -F.col("best.order") >= times * F.col("n")
    near = words.join(neighbours(words), "word", "left")
    near = near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(enough, F.col("best.word")).alias("form"), F.when(enough, -F.col("best.order")).alias("form_n"))
    near = materialize(near, "near")
    last = roots(near.where("form is not null"))
    out = near.join(small(last, 128), "word", "left").withColumn("root", F.coalesce("root", "word"))
    out = materialize(out.select("word", "form", "root", "n", "n_near", "form_n"), "variants")
    release_staged(words.sparkSession, mark, keep=1)
    return out


def document_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of at least seven letters that occur twice or more in the column `text`."""
    return variant_groups(word_counts(docs))
