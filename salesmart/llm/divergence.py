"""Quality rules by distribution divergence.

Natural prose uses characters and common words in proportions that are stable
for its language.  Two histograms of every document, one over character
classes and one over the language's most common words, are compared with the
language's own histograms by Jensen-Shannon distance (base 2, from 0 to 1).
Text in capitals, symbol noise, tables and word lists lie far from them.

The references come from all documents of the corpus, by their language.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.text import SPACE, TextBlock, combine, free_name, map_text, mix, signed, stored
from salesmart.session import bounded_broadcast
from salesmart.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"


def _classes() -> np.ndarray:
    """Class of each byte: 0 lower, 1 upper, 2 digit, 3 space, 4 stop, 5 other mark, 6 listed symbol, 7-9 by
    the length of a character beyond ASCII, 10 inside a character."""
    kind = np.full(256, 5, np.uint8)
    kind[97:123], kind[65:91], kind[48:58], kind[SPACE] = 0, 1, 2, 3
    kind[list(b".,;:'\"?-")] = 4
    kind[list(SYMBOLS)] = 6
    kind[128:192], kind[192:224], kind[224:240], kind[240:] = 10, 7, 8, 9
    return kind


CLASS_OF = _classes()
N_CLASSES = 10


@dataclass(frozen=True)
class QualityLimits:
    """Documents beyond a limit are rejected.

    A histogram of a short text says little, so each distance counts only from
    its least number of words on.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    repeat_window: int = 3
    common_words: int = 100
    nearest_of: int = 64
    max_class_distance: float = 0.3
    max_word_distance: float = 0.5
    max_distance_sum: float = 0.62
    class_min_words: int = 50
    word_min_words: int = 50


@dataclass(frozen=True)
class Reference:
    language: str
    classes: np.ndarray
    words: np.ndarray
    shares: np.ndarray


class References(NamedTuple):
    """``shared``: the largest languages, also compared with texts of unknown language; ``others``: a table
    of ``language, histogram`` for all further ones."""

    shared: list[Reference]
    others: DataFrame


def class_counts(block: TextBlock) -> np.ndarray:
    """Characters of each row by class."""
    row = np.repeat(np.arange(block.rows), np.diff(block.bounds))
    counts = np.bincount(row * 11 + CLASS_OF[block.data], minlength=block.rows * 11)
    return counts.reshape(block.rows, 11)[:, :N_CLASSES]


def language_references(docs: DataFrame, text: str = "text", language: str = "lang",
                        limits: QualityLimits = QualityLimits()) -> References:
    """Histograms of each language over all its documents.

    The share of a character class is the median over the documents that are
    read together, averaged over all of those runs, so junk does not shift it.
    The ``nearest_of`` languages with the most words reach the driver, with
    ``common_words`` words each; those of all others stay in a table.  Rows without
    a language are left out here.
    """

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        block = TextBlock(part.column(0))
        codes = part.column(1).dictionary_encode()
        lang = pc.fill_null(codes.indices, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        starts, ends, firsts = block.words()
        words, of_word = block.hash_spans(starts, ends), np.repeat(lang, np.diff(firsts))
        n_words, classes = np.diff(firsts), class_counts(block)
        shares = classes / np.maximum(classes.sum(axis=1, keepdims=True), 1)
        rows = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for code in np.unique(lang[lang >= 0]):
            found, n = np.unique(words[of_word == code], return_counts=True)
            judged = shares[(lang == code) & (n_words >= limits.class_min_words)]
            middle = np.median(judged, axis=0) * len(judged) * 1e6 if len(judged) else np.zeros(N_CLASSES)
            for kind, keys, counts in ((0, np.arange(N_CLASSES, dtype=np.uint64), middle),
                                       (1, found, n), (2, np.zeros(1, np.uint64), np.array([n.sum()]))):
                rows.append((np.full(len(keys), code), np.full(len(keys), kind), keys, counts))
        code, kind, key, n = (np.concatenate(x) for x in zip(*rows))
        return pa.record_batch([codes.dictionary.take(pa.array(code)), pa.array(kind.astype(np.int32)), signed(key),
                                pa.array(n.astype(np.int64))], names=["language", "kind", "key", "n"])

    source = docs.select(F.col(text).alias("text"), F.col(language).cast("string").alias("language"))
    counts = (map_text(source, "text", count, "language string, kind int, key bigint, n bigint")
              .groupBy("language", "kind", "key").agg(F.sum("n").alias("n")))
    ranked = counts.withColumn("place", F.row_number().over(
        Window.partitionBy("language", "kind").orderBy(F.desc("n"), "key"))).where(F.col("place") <= limits.common_words)
    # at most common_words + N_CLASSES + 1 rows a language
    histograms = stored(ranked.groupBy("language").agg(
        F.max(F.when(F.col("kind") == 2, F.col("n"))).alias("size"),
        F.array_sort(F.collect_list(F.struct("kind", "key", "n"))).alias("histogram")), "language-histograms")
    largest = histograms.orderBy(F.desc("size"), "language").limit(limits.nearest_of).collect()
    shared = [r for r in (reference(row.language, row.histogram) for row in largest) if r]
    others = histograms.where(~F.col("language").isin([row.language for row in largest])).select("language", "histogram")
    return References(shared, others)


def reference(language: str, histogram: list) -> Reference | None:
    """A language's reference from rows of ``kind, key, n``; none if all its texts are short."""
    classes, words = np.zeros(N_CLASSES), {}
    total = 1
    for kind, key, n in histogram:
        if kind == 0:
            classes[key] = n
        elif kind == 1:
            words[key] = n
        else:
            total = n
    if not words or not classes.any():
        return None
    keys, counts = np.array(list(words), np.int64).view(np.uint64), np.array(list(words.values()))
    order = np.argsort(keys)
    return Reference(language, classes / classes.sum(), keys[order], counts[order] / total)


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of ``p`` from the histogram ``q``."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        a = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=1)
        b = np.where(q > 0, q * np.log2(q / m), 0).sum(axis=1)
    return np.sqrt(np.clip((a + b) / 2, 0, 1))


def _distances(block: TextBlock, words: np.ndarray, firsts: np.ndarray, language: list[str | None],
               shared: list[Reference], own: list[Reference]) -> tuple[np.ndarray, np.ndarray]:
    """Class and word distance of each row from its language, or from the nearest ``shared`` one if that is unknown."""
    classes, n_words = class_counts(block).astype(float), np.diff(firsts)
    classes /= np.maximum(classes.sum(axis=1, keepdims=True), 1)
    row = np.repeat(np.arange(block.rows), n_words)
    known = {r.language for r in (*shared, *own)}
    by_class, by_word = np.full(block.rows, np.inf), np.full(block.rows, np.inf)
    for i, ref in enumerate((*shared, *own)):
        rows = np.array([x == ref.language or (i < len(shared) and x not in known) for x in language], bool)
        if not rows.any():
            continue
        place = np.minimum(np.searchsorted(ref.words, words), len(ref.words) - 1)
        hit = (ref.words[place] == words) & rows[row]
        width = len(ref.words) + 1
        counts = np.bincount(row[hit] * width + place[hit], minlength=block.rows * width).reshape(-1, width)[rows]
        counts[:, -1] = n_words[rows] - counts.sum(axis=1)
        shares = counts / np.maximum(n_words[rows], 1)[:, None]
        c = js_distance(classes[rows], ref.classes)
        w = js_distance(shares, np.append(ref.shares, max(0.0, 1 - ref.shares.sum())))
        better = c + w < by_class[rows] + by_word[rows]
        at = np.flatnonzero(rows)[better]
        by_class[at], by_word[at] = c[better], w[better]
    return by_class, by_word


def _repeats(block: TextBlock, words: np.ndarray, firsts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row: lines with a word equal to an earlier line, and words in word windows found twice or more."""
    starts, ends, rows = block.lines()
    inked = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum(~SPACE[block.data], out=inked[1:])
    some = inked[ends] > inked[starts]
    keys = mix(block.hash_spans(starts[some], ends[some]) ^ mix(rows[some].astype(np.uint64)))
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    lines = np.bincount(rows[some][~first], minlength=block.rows)

    row = np.repeat(np.arange(block.rows), np.diff(firsts))
    h = combine(words, window)
    at = np.flatnonzero(row[:len(h)] == row[window - 1:window - 1 + len(h)])
    keys = mix(h[at] ^ mix(row[at].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, at[twice], 1)
    np.add.at(cover, at[twice] + window, -1)
    return lines, np.bincount(row[np.cumsum(cover)[:-1] > 0], minlength=block.rows)


MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "class_distance double, word_distance double, base_failed boolean, kept boolean")


def judge_quality(docs: DataFrame, references: References, text: str = "text", language: str = "lang",
                  limits: QualityLimits = QualityLimits(), into: str = "quality") -> DataFrame:
    """All rows and columns of ``docs`` with a struct column ``into`` of measures and verdict.

    A null or empty text has no words and is rejected.  A null or unknown
    language is compared with the nearest reference; without any reference
    only the base rules decide.  Rows are judged one by one, so repeated rows
    and ids get equal verdicts.  An existing column ``into`` is replaced.
    """
    docs = docs.drop(into)
    measures = T.StructType.fromDDL(MEASURES)
    fields = measures.names
    schema = T.StructType(docs.schema.fields + [T.StructField(into, measures)])
    at_text, at_lang, columns = docs.columns.index(text), docs.columns.index(language), len(docs.columns)
    code, histogram, shared = free_name(docs, "code"), free_name(docs, "histogram"), references.shared
    # a row of another language brings its reference along; a reference takes about 2 KB
    others = bounded_broadcast(references.others.toDF(code, histogram), max_rows=10_000)
    docs = docs.join(others, F.col(language).cast("string") == F.col(code), "left").select(*docs.columns, histogram)

    def judge(part: pa.RecordBatch) -> pa.RecordBatch:
        block = TextBlock(part.column(at_text))
        starts, ends, firsts = block.words()
        words, n_words = block.hash_spans(starts, ends), np.diff(firsts)
        lines, repeated = _repeats(block, words, firsts, limits.repeat_window)
        languages, found = part.column(at_lang).cast(pa.string()).to_pylist(), {}
        for i in np.flatnonzero(part.column(columns).is_valid()):
            if languages[i] not in found:
                found[languages[i]] = reference(languages[i], [r.values() for r in part.column(columns)[i].as_py()])
        c, w = _distances(block, words, firsts, languages, shared, [r for r in found.values() if r])
        c, w = (np.where(np.isfinite(x), x, 0) for x in (c, w))
        failed = (n_words < limits.min_words) | (100 * repeated > limits.max_repeat_percent * n_words)
        c_far, w_far = n_words >= limits.class_min_words, n_words >= limits.word_min_words
        far = ((c_far & (c > limits.max_class_distance)) | (w_far & (w > limits.max_word_distance))
               | (c_far & w_far & (c + w > limits.max_distance_sum)))
        values = [n_words, block.per_row(~SPACE[block.data] & (CLASS_OF[block.data] != 10)),
                  block.per_row(CLASS_OF[block.data] == 6), lines, repeated, c, w, failed, ~failed & ~far]
        return pa.record_batch([*part.columns[:columns], pa.StructArray.from_arrays([pa.array(x) for x in values], fields)],
                               names=schema.names)

    return map_text(docs, text, judge, schema)


def keep_good(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with their columns as they are."""
    verdict = free_name(docs, "quality")
    judged = judge_quality(docs, language_references(docs, limits=limits), limits=limits, into=verdict)
    return judged.where(F.col(verdict)["kept"]).drop(verdict)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    judged = judge_quality(docs, language_references(docs))
    return judged.select("doc_id", "quality.*")
