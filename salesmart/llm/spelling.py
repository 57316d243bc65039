"""Spelling variants: words that differ by one letter, grouped under their most common form.

Every word is marked with an end sign and turned round at each letter.  Turned
so that the edited letter comes last, a word and its variants share all that
stands before that letter: a replaced letter gives rotations that differ in the
last letter only, and a word without the letter is the shared part itself.
Sorted by that shared part, variants stand together.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.text import send_package, slices, stored
from salesmart.sources.tables import read_table

END = "$"
RUNS = re.compile("[a-zA-ZÀ-ÿ]+")
LOWER = {ord(c): c.lower() for c in string.ascii_uppercase}
WORDS_AT_ONCE = 400_000
CHARACTERS_AT_ONCE = 1 << 20


def _pieces(text: str) -> Iterator[str]:
    """A long text in pieces that end between words."""
    start = 0
    while len(text) - start > CHARACTERS_AT_ONCE:
        end = start + CHARACTERS_AT_ONCE
        run = RUNS.match(text, end)
        end = run.end() if run else end
        yield text[start:end]
        start = end
    yield text[start:] if start else text


def text_words(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 5,
               typing_errors: int = 97) -> DataFrame:
    """``(word, n)``: how often each word of at least ``shortest`` letters stands in all texts.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased.  One word
    in ``typing_errors`` (chosen by a checksum of key and word) loses a letter, so
    that any corpus holds known misspellings; 0 leaves all words as they are.
    Null and empty texts have no words; a null key counts as an empty one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[str] = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                for row, content in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    start = crc32(f"{'' if row is None else row}:".encode())
                    for piece in _pieces(content or ""):
                        for word, n in Counter(RUNS.findall(piece.translate(LOWER))).items():
                            if len(word) < shortest:
                                continue
                            if typing_errors:
                                check = crc32(word.encode(), start)
                                if not check % typing_errors:
                                    at = check % len(word)
                                    word = word[:at] + word[at + 1:]
                                    if len(word) < shortest:
                                        continue
                            totals[word] += n
                if len(totals) >= WORDS_AT_ONCE:
                    yield pa.record_batch([pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())],
                                          names=["word", "n"])
                    totals.clear()
        yield pa.record_batch([pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())],
                              names=["word", "n"])

    send_package(docs.sparkSession)
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return chosen.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def rotations(words: DataFrame) -> DataFrame:
    """``(shared, letter, counts_once, n)``: each word turned round at each letter.

    ``shared`` is the rotation up to its last letter and ``letter`` that letter, or
    ``shared`` is the whole rotation and ``letter`` is empty.  Leaving out either of
    two equal neighbours gives the same word; ``counts_once`` marks the first.
    """
    at, length = F.col("at"), F.char_length("word")
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), length)).alias("at"))
    before, after = F.substring("word", F.lit(1), at), F.substring("word", at + 1, length)
    letter = F.substring("word", at + 1, F.lit(1))
    rest = F.substring("word", at + 2, length)
    first = (at == 0) | (letter != F.substring("word", at, F.lit(1)))

    def row(shared: Column, letter: Column, counts_once: Column) -> Column:
        return F.struct(shared.alias("shared"), letter.alias("letter"), counts_once.alias("counts_once"))

    whole = row(F.concat(after, F.lit(END), before), F.lit(""), F.lit(False))
    without = row(F.concat(rest, F.lit(END), before), letter, first)
    both = F.when(at < length, F.array(whole, without)).otherwise(F.array(whole))
    return turned.select(F.inline(both), "n")


def near_words(words: DataFrame) -> DataFrame:
    """``words`` with ``n_near``, the number of words one letter away, and the most common of them.

    ``near`` and ``near_n`` name that word (ties: the first in code-point order) and
    its count.  A replaced, added or missing letter counts; a group of
    rotations holds at most one word for each letter and one without, and no pairs
    are formed in it.
    """
    end = F.instr("shared", END)
    word = F.concat(F.substring("shared", end + 1, F.char_length("shared")), "letter",
                    F.substring("shared", F.lit(1), end - 1))
    group = Window.partitionBy("shared")
    ranked = group.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rank = F.struct((-F.col("n")).alias("less_n"), word.alias("word"))
    without = F.col("letter") == ""
    met = (rotations(words).repartition("shared").select("shared", "letter", "counts_once", rank.alias("rank"))
           .withColumn("members", F.count("*").over(ranked)).where("members > 1")
           .withColumn("first", F.first("rank").over(ranked))
           .withColumn("second", F.nth_value("rank", 2).over(ranked))
           .withColumn("replaced", F.count_if(~without).over(ranked))
           .withColumn("added", F.count_if("counts_once").over(ranked))
           .withColumn("shorter", F.col("members") - F.col("replaced")))
    near = (F.when(without, F.col("added"))
            .otherwise(F.col("replaced") - 1 + F.when(F.col("counts_once"), F.col("shorter")).otherwise(0)))
    other = F.when(F.col("first") == F.col("rank"), F.col("second")).otherwise(F.col("first"))
    found = met.select(F.col("rank.word").alias("word"), F.lit(None).cast("bigint").alias("n"),
                       near.cast("bigint").alias("n_near"), other.alias("other"))
    alone = words.select("word", "n", F.lit(0).cast("bigint").alias("n_near"),
                         F.lit(None).cast(found.schema["other"].dataType).alias("other"))
    best = F.min("other")
    return found.union(alone).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best["word"].alias("near"), (-best["less_n"]).alias("near_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) with ``root``: the last word when forms are followed from each word.

    Each round doubles the steps taken, and a form is more common than its word by a
    factor, so few rounds are needed.
    """
    steps = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    while True:
        after = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(steps.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "forms")
        if not further.where("moved").limit(1).count():
            return forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))
        steps = further.select("word", "root")


def spelling_groups(words: DataFrame, least: int = 3, factor: int = 2) -> DataFrame:
    """Each word of ``words`` (word, n) seen at least ``least`` times, with its form and its root.

    A word's form is its most common neighbour if that is at least ``factor`` times
    as common, else null.  Words must be distinct and free of ``$``.
    """
    near = stored(near_words(stored(words.where(F.col("n") >= least), "words")), "near-words")
    is_form = F.col("near_n") >= factor * F.col("n")
    return with_roots(near.select("word", "n", "n_near", F.when(is_form, F.col("near")).alias("form"),
                                  F.when(is_form, F.col("near_n")).alias("form_n")))


def corpus_spelling(spark: SparkSession, root: str) -> DataFrame:
    """Spelling groups of all words of five letters or more in the documents."""
    grouped = spelling_groups(text_words(read_table(spark, root, "documents")))
    return grouped.select("word", "form", "root", "n", "n_near", "form_n")
