"""Removing passages that an earlier document already has.

A byte goes if a string of ``LENGTH`` bytes over it also starts in a document with
a smaller id.  The strings are compared by column-wise construction of a suffix
order over many short texts at once: from the last column to the first, every
text gains one symbol, and its new place and common prefix follow from those of
the round before.

Whole documents would need as many rounds as the longest has bytes, with all
others waiting.  So only the surroundings of shared anchors are compared.  An
anchor is the least hash among the short strings within ``LENGTH`` bytes; equal
passages have equal anchors at equal places.  Their surroundings, aligned by the
anchor, are at most ``COLUMNS`` bytes long, which bounds the rounds.

Most surroundings are met once, or are equal in all documents that share their
anchor; their hashes settle those.  The texts of the rest are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.parcels import deal, unpack
from salesmart.llm.text import TextBlock, map_text, mix, send_package, signed, slices, stored
from salesmart.sources.tables import read_table

LENGTH = 50
ANCHOR = 16
PLACES = LENGTH - ANCHOR + 1  # anchors within a string, and strings around an anchor
COLUMNS = PLACES - 1 + LENGTH
OUTSIDE = 255  # no byte of UTF-8
AT_ONCE = 200_000  # pieces compared
DEALT_AT_ONCE = 1_000_000
PART_BYTES = 16 << 20  # text in a group of documents


def surroundings(texts: pa.Array) -> tuple[TextBlock, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that share an anchor: row, hash and place of the anchor, start and end of the run."""
    block = TextBlock(texts)
    n = len(block.data)
    none = np.zeros(0, np.int64)
    if n < LENGTH:
        return block, none, none.view(np.uint64), none, none, none
    hashes = block.hash_windows(ANCHOR)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= PLACES:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (PLACES - width)], least[PLACES - width:])
    # a run ends where the anchor changes or the text has no further string
    sizes = np.diff(block.bounds)
    first, last = block.bounds[:-1][sizes >= LENGTH], block.bounds[1:][sizes >= LENGTH] - LENGTH
    new = np.append(True, least[1:] != least[:-1])
    valid = np.zeros(len(least) + 1, np.int8)
    valid[first] += 1
    valid[last + 1] -= 1
    new[first] = True
    start = np.flatnonzero(new & (np.cumsum(valid[:-1], dtype=np.int8) > 0))
    row = np.searchsorted(block.bounds, start, side="right") - 1
    end = np.minimum(np.append(start[1:], n) - 1, block.bounds[row + 1] - LENGTH) + LENGTH
    anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return block, row, hashes[anchor], anchor, start, end


def compare(groups: np.ndarray, table: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each text, the strings around its anchor that a text of a smaller owner has too, as bits.

    ``table`` holds the texts of one anchor group each, aligned by the anchor.
    """
    n = len(groups)
    order = np.argsort(groups, kind="stable")
    common = np.full(n + 1, LENGTH, np.int64)  # with the text before it in order
    common[:n][np.append(True, groups[order][1:] != groups[order][:-1])] = 0
    found = np.zeros(n, np.int64)
    for column in range(COLUMNS - 1, -1, -1):
        symbol = table[order, column]
        place = np.argsort(groups[order] * 256 + symbol, kind="stable")
        moved, read = order[place], symbol[place]
        same = np.append(False, (groups[moved][1:] == groups[moved][:-1]) & (read[1:] == read[:-1]))[:n]
        at = np.flatnonzero(same)
        fresh = np.zeros(n + 1, np.int64)
        if len(at):
            between = np.column_stack([place[at - 1] + 1, place[at] + 1]).ravel()
            fresh[at] = np.minimum.reduceat(common, between)[::2] + 1
        fresh[:n][read == OUTSIDE] = 0
        order, common = moved, np.minimum(fresh, COLUMNS)
        if column < PLACES:
            runs = np.flatnonzero(common[:n] < LENGTH)
            first = np.minimum.reduceat(owner[order], runs)
            earlier = np.repeat(first, np.diff(np.append(runs, n))) < owner[order]
            found[order[earlier]] |= 1 << column
    return found


def joined_spans(of: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of the same ``of`` that touch or overlap as one.  Starts and ends must be in order within it."""
    new = np.append(True, (of[1:] != of[:-1]) | (start[1:] > end[:-1]))[:len(of)]
    return of[new], start[new], end[np.append(new[1:], True)[:len(of)]]


def settle(anchor: np.ndarray, key: np.ndarray, group: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which groups of documents have a piece that is earlier elsewhere, or one to compare with others of its anchor.

    A row says that ``low`` is the smallest id in ``group`` with the piece ``key``.  Returns groups, keys, and
    whether the whole piece is in an earlier document of another group.
    """
    order = np.argsort(anchor)
    again = anchor[order][1:] == anchor[order][:-1]
    order = order[(np.append(False, again) | np.append(again, False))[:len(order)]]
    order = order[np.lexsort((low[order], group[order], key[order], anchor[order]))]
    anchor, key, group, low = (x[order] for x in (anchor, key, group, low))
    if not len(order):
        return group, key, np.zeros(0, bool)
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])
    new_piece = new_anchor | np.append(True, key[1:] != key[:-1])
    pieces = np.flatnonzero(new_piece)
    lowest = np.minimum.reduceat(low, pieces)
    anchors = np.flatnonzero(new_anchor[pieces])
    differ = np.minimum.reduceat(lowest, anchors) < np.maximum.reduceat(lowest, anchors)
    piece = np.cumsum(new_piece) - 1
    earlier = low > lowest[piece]
    told = (new_piece | np.append(True, group[1:] != group[:-1])) & (earlier | differ[np.cumsum(new_anchor) - 1])
    return group[told], key[told], earlier[told]


def _settled(docs: DataFrame, buckets: int) -> DataFrame:
    """``(group, keys)``: what :func:`settle` finds for the pieces of ``docs`` (``id``, ``group``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []

        def dealt() -> pa.RecordBatch:
            anchor, key, group, low = map(np.concatenate, zip(*waiting))
            waiting.clear()
            # copies within a group come together, and only the first is sent
            order = np.argsort(anchor << np.uint64(24) | mix(key + group.view(np.uint64)) >> np.uint64(40))
            anchor, key, group, low = (x[order] for x in (anchor, key, group, low))
            at = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (group[1:] != group[:-1]))[:len(key)])
            low = np.minimum.reduceat(low, at) if len(at) else low
            bucket = (mix(anchor[at]) % np.uint64(buckets)).astype(np.int64)
            return pa.record_batch(deal(bucket, anchor[at], key[at], group[at], low), names=names)

        for batch in batches:
            for part in slices(batch, "text"):
                block, row, value, _, start, end = surroundings(part["text"])
                waiting.append((value >> np.uint64(24), block.hash_spans(start, end) >> np.uint64(8),
                                part["group"].to_numpy()[row], part["id"].to_numpy()[row]))
                if sum(len(w[0]) for w in waiting) >= DEALT_AT_ONCE:
                    yield dealt()
        if waiting:
            yield dealt()

    def found(part: pa.Table) -> pa.Table:
        group, key, earlier = settle(unpack(part["anchor"], ordered=True), *(
            unpack(part[c]).view(kind) for c, kind in (("key", np.uint64), ("group", np.int64), ("low", np.int64))))
        keys = key << np.uint64(1) | earlier
        order = np.argsort(keys)
        return pa.table(deal(group[order], keys[order]), names=["group", "keys"])

    names = ["bucket", "anchor", "key", "group", "low"]
    return (docs.mapInArrow(run, "bucket bigint, anchor binary, key binary, group binary, low binary")
            .groupBy("bucket").applyInArrow(found, "group bigint, keys binary"))


SPANS = "id bigint, version bigint, start bigint, end bigint"


def _pieces(docs: pa.Table, settled: pa.Table) -> pa.Table:
    """Spans of one group's documents that are in earlier ones, and the pieces to compare, which have an ``anchor``."""
    told = unpack(settled["keys"], ordered=True)
    earlier, differ = (np.sort(told[told & np.uint64(1) == x] >> np.uint64(1)) for x in (1, 0))
    blocks, columns, rows = [], [], 0
    for batch in docs.combine_chunks().to_batches():
        for part in slices(batch, "text"):
            block, row, value, anchor, start, end = surroundings(part["text"])
            columns.append((row + rows, block.hash_spans(start, end) >> np.uint64(8), value, anchor - start,
                            start - block.bounds[row], end - block.bounds[row], np.full(len(row), len(blocks)), start))
            blocks.append(block.data)
            rows += part.num_rows
    row, key, value, before, start, end, block, at = map(np.concatenate, zip(*columns))
    ids, versions = docs["id"].to_numpy(), docs["version"].to_numpy()
    order = np.argsort(key)
    runs = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1])[:len(key)])
    low = np.zeros(len(key), np.int64)
    if len(key):
        low[order] = np.repeat(np.minimum.reduceat(ids[row][order], runs), np.diff(np.append(runs, len(key))))
    gone = (ids[row] > low) | np.isin(key, earlier)
    open_ = np.flatnonzero(~gone & np.isin(key, differ))
    whole, first, last = joined_spans(row[gone], start[gone], end[gone])
    texts = [blocks[b][s:s + n].tobytes() for b, s, n in zip(block[open_], at[open_], (end - start)[open_])]
    rows = np.append(whole, row[open_])
    none = len(whole)
    return pa.table([ids[rows], versions[rows], np.append(first, start[open_]), np.append(last, end[open_]),
                     pa.concat_arrays([pa.nulls(none, pa.int64()), signed(value[open_])]),
                     pa.concat_arrays([pa.nulls(none, pa.int64()), pa.array(before[open_])]),
                     pa.concat_arrays([pa.nulls(none, pa.binary()), pa.array(texts, pa.binary())])],
                    names=["id", "version", "start", "end", "anchor", "before", "piece"])


def _earlier_strings(pieces: DataFrame) -> DataFrame:
    """The spans within ``pieces`` that :func:`compare` finds in earlier documents."""

    def judged(table: pa.Table) -> Iterator[pa.RecordBatch]:
        texts = table["piece"].to_pylist()
        first = PLACES - 1 - table["before"].to_numpy()  # the column of the piece's first string
        letters = np.full((len(texts), COLUMNS), OUTSIDE, np.uint8)
        for i, (text, shift) in enumerate(zip(texts, first)):
            letters[i, shift:shift + len(text)] = np.frombuffer(text, np.uint8)
        groups = np.unique(table["anchor"].to_numpy(), return_inverse=True)[1]
        bits = compare(groups, letters, table["id"].to_numpy())
        row, column = np.nonzero(bits[:, None] >> np.arange(PLACES) & 1)
        start = table["start"].to_numpy()[row] + column - first[row]
        row, start, end = joined_spans(row, start, start + LENGTH)
        found = table.select(["id", "version"]).take(pa.array(row))
        yield from found.append_column("start", pa.array(start)).append_column("end", pa.array(end)).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= AT_ONCE:
                table = pa.Table.from_batches(waiting).combine_chunks()
                # the last anchor's rows may go on in the next batch
                whole = int(np.searchsorted(table["anchor"].to_numpy(), table["anchor"][-1].as_py()))
                if whole:
                    yield from judged(table.slice(0, whole))
                waiting = table.slice(whole).to_batches()
        if waiting:
            yield from judged(pa.Table.from_batches(waiting).combine_chunks())

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, SPANS)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(id, version, spans)``: what each document (``id``, ``version``, ``text``) has of earlier ones."""
    spark = docs.sparkSession
    send_package(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, size // PART_BYTES)
    docs = docs.withColumn("group", F.pmod(F.hash("id", "version"), F.lit(parts)).cast("bigint"))
    settled = stored(_settled(docs.select("id", "group", "text"), parts), "settled")
    pieces = stored(docs.groupBy("group").cogroup(settled.groupBy("group")).applyInArrow(
        lambda texts, told: _pieces(texts, told), f"{SPANS}, anchor bigint, before bigint, piece binary"), "passages")
    compared = _earlier_strings(pieces.where("anchor is not null"))
    return (pieces.where("anchor is null").select("id", "version", "start", "end").union(compared)
            .groupBy("id", "version").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))


OUTPUT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every document: sizes and the SHA-256 of its remaining bytes.

    A null text is empty.  Rows with equal ids are not earlier than each other.
    A null id is earlier than all others.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(
        -1 << 63)).alias("id"), F.xxhash64("text").alias("version"), F.col("text").cast("string").alias("text"))
    found = repeated_spans(docs.select("id", "version", "text"))
    joined = docs.join(found, ["id", "version"], "left").select("doc_id", "text", "starts", "ends")

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        block = TextBlock(part["text"])
        edges = np.zeros(len(block.data) + 1, np.int64)
        for column, step in (("starts", 1), ("ends", -1)):
            counts = pc.fill_null(pc.list_value_length(part[column]), 0).to_numpy()
            np.add.at(edges, np.repeat(block.bounds[:-1], counts) + part[column].flatten().to_numpy(), step)
        gone = np.cumsum(edges)[:-1] > 0
        first = gone & ~np.append(False, gone[:-1])[:len(gone)]
        begins = block.bounds[:-1][np.diff(block.bounds) > 0]
        first[begins] = gone[begins]
        left = [hashlib.sha256(block.data[a:b][~gone[a:b]]).hexdigest() for a, b in zip(block.bounds, block.bounds[1:])]
        return pa.record_batch([part["doc_id"], pa.array(np.diff(block.bounds)), pa.array(block.per_row(gone)),
                                pa.array(block.per_row(first)), pa.array(left, pa.string())],
                               names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return map_text(joined, "text", cut, OUTPUT)


def document_remainders(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that earlier ones have."""
    return remove_repeats(read_table(spark, root, "documents"))
