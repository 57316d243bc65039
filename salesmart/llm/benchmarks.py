"""Finding benchmark items inside training documents.

Every document is read through short windows, which fit between the changed
words of a near copy.  A window's SimHash is compared with those of all equally long windows of the
items.  Fingerprints are split into one block more than the bits that may
differ, so two within that radius agree in at least one block, and looking up
every block misses none.  What is found is then compared exactly: the item's
word shingles, weighted by how often they occur, with those of the item-sized
passage around the match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.text import TextBlock, map_text, shingles
from salesmart.sources.tables import read_table

WORDS = 5
RADIUS = 3
BLOCKS = RADIUS + 1
BLOCK_BITS = 64 // BLOCKS
MIN_SIMILARITY = 0.8
WINDOW_SIZES = (1, 2, 3, 4, 6, 8, 12)
ITEM_CHARS_AT_ONCE = 4_000_000
SLICE_BYTES = 1 << 18  # a word takes a hundred times its length while its windows are compared
MATCHES = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double"


def window_of(size: int) -> int:
    """Window for an item of ``size`` shingles: at most four fifths of it, so that one always lies inside.

    A passage within the similarity has an unchanged stretch of at least the largest window and its step.
    """
    return max(w for w in WINDOW_SIZES if w == 1 or 5 * w <= 4 * size)


def step_of(window: int) -> int:
    return max(1, window // 4)


def bit_sums(grams: np.ndarray) -> np.ndarray:
    """Running number of set bits for each of the 64 places."""
    sums = np.zeros((len(grams) + 1, 64), np.int32)
    bits = np.unpackbits(np.ascontiguousarray(grams, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    np.cumsum(bits, axis=0, dtype=np.int32, out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """SimHash of the windows at ``starts``: the majority of each bit over the window's shingles."""
    set_bits = 2 * (sums[starts + window] - sums[starts]) > window
    return np.packbits(set_bits, axis=1, bitorder="little").view("<u8").reshape(-1)


@dataclass(frozen=True)
class Index:
    """The item windows of one size, by the value of each fingerprint block."""

    window: int
    prints: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    order: np.ndarray
    cuts: np.ndarray

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number in ``prints``, item window) within the radius."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for b in range(BLOCKS):
            value = ((prints >> np.uint64(b * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)
            low = self.cuts[b][value]
            count = self.cuts[b][value + 1] - low
            hit = np.flatnonzero(count)
            count = count[hit]
            probe = np.repeat(hit, count)
            within = np.arange(len(probe)) - np.repeat(np.cumsum(count) - count, count)
            entry = self.order[b][np.repeat(low[hit], count) + within]
            close = np.bitwise_count(prints[probe] ^ self.prints[entry]) <= RADIUS
            found.append((probe[close], entry[close]))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def read_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of the texts and where each text's begin."""
    block = TextBlock(texts, lower=True)
    starts, ends, firsts = block.words()
    grams, rows = shingles(block.hash_spans(starts, ends), firsts, WORDS)
    return grams, np.searchsorted(rows, np.arange(block.rows + 1))


def index_items(grams: np.ndarray, firsts: np.ndarray) -> list[Index]:
    sums, by_window = bit_sums(grams), {}
    for item, (a, b) in enumerate(zip(firsts, firsts[1:])):
        if b > a:
            window = window_of(b - a)
            starts = np.arange(a, b - window + 1)
            by_window.setdefault(window, []).append((fingerprints(sums, starts, window), np.full(len(starts), item),
                                                     starts - a))
    indexes = []
    for window, parts in sorted(by_window.items()):
        prints, item, offset = (np.concatenate(x) for x in zip(*parts))
        values = [((prints >> np.uint64(b * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)) for b in range(BLOCKS)]
        order = np.array([np.argsort(v, kind="stable") for v in values])
        cuts = np.array([np.searchsorted(v[o], np.arange((1 << BLOCK_BITS) + 1)) for v, o in zip(values, order)])
        indexes.append(Index(window, prints, item, offset, order, cuts))
    return indexes


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard: shared occurrences of shingles over all of them."""
    values, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x = np.bincount(place[:len(a)], minlength=len(values))
    y = np.bincount(place[len(a):], minlength=len(values))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def _search(docs: DataFrame, items: list) -> DataFrame:
    texts = pa.array([r["text"] for r in items], pa.string())
    grams, firsts = read_shingles(texts)
    ids = np.array([r["item_id"] for r in items], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((ids, grams, firsts, index_items(grams, firsts)))

    def search(part: pa.RecordBatch) -> pa.RecordBatch:
        ids, item_grams, item_firsts, indexes = shared.value
        grams, firsts = read_shingles(part.column(1))
        doc_ids, rows = part.column(0).to_pylist(), []
        sums = bit_sums(grams)
        ends = np.repeat(firsts[1:], np.diff(firsts))
        begins = np.repeat(firsts[:-1], np.diff(firsts))
        tried = set()
        for index in indexes:
            at = np.arange(len(grams))
            at = at[((at - begins) % step_of(index.window) == 0) & (at + index.window <= ends)]
            probe, entry = index.near(fingerprints(sums, at, index.window))
            places = at[probe]
            passages = np.stack([np.maximum(begins[places], places - index.offset[entry]), index.item[entry]], axis=1)
            for start, item in np.unique(passages, axis=0).tolist():
                size = item_firsts[item + 1] - item_firsts[item]
                if (start, item) not in tried:
                    tried.add((start, item))
                    window = grams[start:min(ends[start], start + size)]
                    alike = weighted_similarity(window, item_grams[item_firsts[item]:item_firsts[item + 1]])
                    if alike >= MIN_SIMILARITY:
                        doc = int(np.searchsorted(firsts, start, side="right")) - 1
                        rows.append((doc_ids[doc], int(ids[item]), int(start - begins[start]), len(window) + WORDS - 1, alike))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
        columns = list(zip(*rows)) or [[]] * 5
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                               names=["doc_id", "item_id", "first_word", "n_words", "similarity"])

    return map_text(docs, "text", search, MATCHES, SLICE_BYTES)


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``docs`` that match an item of ``benchmark``: where they start and how similar they are.

    One row for each document and item, with the best passage.  Null, empty
    and blank texts match nothing on either side; an item without an id is
    left out.  The benchmark is broadcast in parts of bounded size, and each
    part is searched in all documents.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("bigint").alias("item_id"), "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(chars / ITEM_CHARS_AT_ONCE))
    found = None
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        matches = _search(docs, some)
        found = matches if found is None else found.union(matches)
    return found.groupBy("doc_id", "item_id").agg(
        F.max_by(F.struct("first_word", "n_words", "similarity"), F.struct("similarity", -F.col("first_word"))).alias("m")
    ).select("doc_id", "item_id", "m.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns as they are; those without an id stay."""
    found = find_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its place."""
    return find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
