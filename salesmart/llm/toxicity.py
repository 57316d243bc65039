"""Toxicity of texts, learnt from confirmed toxic examples and unlabelled text.

Unlabelled text is mostly clean but holds toxic texts as well, in a known share
(the prior).  A linear classifier on the words of a text is trained with numpy so
that this share is taken out of the unlabelled part of the risk.  That part can't
be below zero; where it falls below, training steps back instead of fitting
the examples ever closer (non-negative risk estimator).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.text import TextBlock, map_text, signed
from salesmart.sources.tables import read_table

EXAMPLES = 5_000     # at most so many toxic texts are used for training, and
UNLABELLED = 5_000   # so many others; both are chosen by a hash of their ids
STEPS = 400
LEAST_TEXTS = 3      # toxic texts that a feature must stand in, near copies counted once
LEAST_EVIDENCE = 4   # standard errors by which it must be more frequent there

# Features are words and how they begin, up to so many bytes.
BEGINNINGS = range(4, 9)

PIECE_BYTES = 1 << 22

# Letters in lower case; every other ASCII character separates words.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[:128] = 32
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)


class Classifier(NamedTuple):
    """Features in ascending order, the weight of each, and the score of a text without them."""

    features: np.ndarray
    weights: np.ndarray
    start: float


def pieces(column: pa.Array) -> Iterator[pa.Array]:
    """The column as it is, or its only text in pieces that end at a space if it is very long."""
    text = column[0].as_buffer() if len(column) == 1 and column[0].is_valid else b""
    if len(text) <= PIECE_BYTES:
        yield column
        return
    text, start = memoryview(text), 0
    while start < len(text):
        piece = bytes(text[start:start + PIECE_BYTES])
        end = piece.rfind(b" ") + 1 if start + PIECE_BYTES < len(text) else 0
        yield pa.array([piece[:end or len(piece)]], pa.binary())
        start += end or len(piece)


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of each text as hashes, and their rows; the last four bits hold the length."""
    block = TextBlock(column)
    block.data = LETTERS[block.data]
    starts, ends, firsts = block.words()
    row = np.repeat(np.arange(block.rows), np.diff(firsts))
    hashes, rows = [], []
    for size in (0, *BEGINNINGS):
        longer = ends - starts > size
        last = starts[longer] + size if size else ends[longer]
        lengths = np.minimum(last - starts[longer], 15).astype(np.uint64)
        hashes.append(block.hash_spans(starts[longer], last) & ~np.uint64(15) | lengths)
        rows.append(row[longer])
    return np.concatenate(hashes), np.concatenate(rows)


def distinct_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of values once, ordered by the first."""
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    return first[new], second[new]


def copy_weights(features: np.ndarray, rows: np.ndarray, texts: int) -> np.ndarray:
    """A weight for each text; near copies share one.

    Texts count as copies when they have the same smallest hash among their rarer features.
    """
    _, index, spread = np.unique(features, return_inverse=True, return_counts=True)
    rare = spread[index] <= max(2, texts // 100)
    lowest = np.arange(texts, dtype=np.uint64)  # a text without rare features stands alone
    ranked = np.full(texts, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(ranked, rows[rare], features[rare])
    lowest = np.where(ranked == np.iinfo(np.uint64).max, lowest, ranked)
    _, group, size = np.unique(lowest, return_inverse=True, return_counts=True)
    return 1 / size[group]


def choose_features(features: np.ndarray, rows: np.ndarray, toxic: np.ndarray, share: np.ndarray,
                    sizes: tuple[float, float]) -> np.ndarray:
    """Features that are clearly more frequent in toxic texts; of those in the same texts only the longest.

    ``share`` is each text's part of its kind and ``sizes`` the number of toxic and other texts.
    """
    found, index = np.unique(features, return_inverse=True)
    in_toxic, in_others = (np.bincount(index, np.where(kind, share, 0)[rows], len(found)) for kind in (toxic, ~toxic))
    error = np.sqrt((in_others + 1 / max(1, sizes[1])) / max(1, sizes[0]))
    chosen = (in_toxic * sizes[0] >= LEAST_TEXTS) & (in_toxic - in_others > LEAST_EVIDENCE * error)
    texts = np.bincount(index, np.random.default_rng(0).random(len(toxic))[rows], len(found))
    order = np.lexsort((-(found & np.uint64(15)).astype(int), texts))
    order = order[chosen[order]]
    return np.sort(found[order[np.append(True, np.diff(texts[order]) > 1e-9)[:len(order)]]])


def train(features: np.ndarray, rows: np.ndarray, toxic: np.ndarray, prior: float) -> Classifier:
    """Fit the classifier to texts of which ``toxic`` marks the confirmed ones; the others are unlabelled.

    ``features`` and ``rows`` are distinct pairs; ``prior`` is the share of toxic texts among the unlabelled.
    """
    own = toxic[rows]
    weight = np.ones(len(toxic))
    weight[toxic] = copy_weights(features[own], (np.cumsum(toxic) - 1)[rows[own]], int(toxic.sum()))
    sizes = weight[toxic].sum(), weight[~toxic].sum()
    share = weight / np.where(toxic, max(sizes[0], 1), max(sizes[1], 1))
    chosen = choose_features(features, rows, toxic, share, sizes)
    column, used = locate(chosen, features)
    row = rows[used]
    weights, start = np.zeros(len(chosen)), float(np.log(prior / (1 - prior)))
    moments = np.zeros((2, len(weights) + 1))
    for step in range(1, STEPS + 1):
        score = start + np.bincount(row, weights[column], len(toxic))
        toxicity = 1 / (1 + np.exp(-score))
        # the loss of calling each text clean, and the part of it that toxic texts cause among the unlabelled
        clean_loss = np.logaddexp(0, score) * share
        remaining = clean_loss[~toxic].sum() - prior * clean_loss[toxic].sum()
        as_clean = np.where(toxic, -prior, 1) * share * toxicity
        as_toxic = np.where(toxic, prior * share * (toxicity - 1), 0)
        slope = as_clean + as_toxic if remaining >= 0 else -as_clean
        gradient = np.append(np.bincount(column, slope[row], len(weights)), slope.sum())
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.001 * (gradient ** 2 - moments[1])
        move = 0.05 * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.999 ** step)) + 1e-8)
        weights = np.maximum(0, weights - move[:-1])
        start -= move[-1]
    return Classifier(chosen, weights, float(start))


def locate(known: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted ``known`` of those ``features`` that it has, and where they stand."""
    if not len(known):
        return np.zeros(0, int), np.zeros(0, int)
    place = np.searchsorted(known, features).clip(max=len(known) - 1)
    found = np.flatnonzero(known[place] == features)
    return place[found], found


def toxicity(model: Classifier, column: pa.Array) -> np.ndarray:
    """The score of each text: how likely it is toxic, from 0 to 1."""
    rows, places = [], []
    for piece in pieces(column):
        features, row = text_features(piece)
        place, found = locate(model.features, features)
        rows.append(row[found])
        places.append(place)
    row, place = distinct_pairs(np.concatenate(rows), np.concatenate(places))
    return 1 / (1 + np.exp(-(model.start + np.bincount(row, model.weights[place], len(column)))))


def learn(docs: DataFrame, examples: DataFrame, prior: float, key: str = "doc_id", text: str = "text") -> Classifier:
    """Train on the texts of ``docs``: those whose keys ``examples`` holds are toxic, the others unlabelled.

    ``prior`` is the share of toxic texts in ``docs``.  At most ``EXAMPLES`` toxic and
    ``UNLABELLED`` other texts are used; the latter are drawn from all of ``docs``.  Rows
    without a key are not used.  Without examples every text scores the prior.
    """

    def chosen(rows: DataFrame, limit: int, toxic: bool) -> DataFrame:
        keys = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("chosen")).distinct()
        return keys.orderBy(F.xxhash64("chosen"), "chosen").limit(limit).withColumn("toxic", F.lit(toxic))

    def features(part: pa.RecordBatch) -> pa.RecordBatch:
        parts = [distinct_pairs(*text_features(piece)[::-1]) for piece in pieces(part.column("text"))]
        rows, hashes = distinct_pairs(*(np.concatenate(arrays) for arrays in zip(*parts)))
        ends = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
        return pa.record_batch([part.column("toxic"), pa.ListArray.from_arrays(ends, signed(hashes))], names=["toxic", "features"])

    keys = chosen(docs.join(examples.select(key), key, "left_semi"), EXAMPLES, True).union(chosen(docs, UNLABELLED, False))
    texts = (docs.select(F.col(key).alias("chosen"), F.col(text).alias("text"))
             .join(F.broadcast(keys), "chosen").select("toxic", "text"))  # at most EXAMPLES + UNLABELLED keys
    table = map_text(texts, "text", features, "toxic boolean, features array<bigint>").toArrow().combine_chunks()
    lists = table.column("features").combine_chunks()
    hashes = pc.list_flatten(lists).to_numpy(zero_copy_only=False).view(np.uint64)
    rows = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    toxic = table.column("toxic").to_numpy().astype(bool)
    return train(hashes, rows, toxic, min(max(prior, 1e-6), 1 - 1e-6))


def score_texts(docs: DataFrame, model: Classifier, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with each text's score in column ``into`` (replaced if there is one); null texts score as empty ones."""
    docs = docs.drop(into)
    at = docs.columns.index(text)

    def score(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([*part.columns, pa.array(toxicity(model, part.column(at)))], names=[*part.schema.names, into])

    return map_text(docs, text, score, T.StructType([*docs.schema.fields, T.StructField(into, T.DoubleType())]))


def held_out(key: str, folds: int = 5) -> Column:
    """True for the fifth of all keys that is not learnt from; a null key is held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 0, F.lit(True))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, learnt from the labels of four fifths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out("doc_id"))
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = learn(docs.where(~held_out("doc_id")), labels.where("toxic = 1"), prior)
    return score_texts(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score",
                                           (F.col("score") >= 0.5).cast("int").alias("predicted"))
