"""Short codes for embedding vectors.

A vector's components become whole numbers and the vector is cut into equal
parts.  Each part position has a codebook learnt from all vectors, and a part is
stored as the number of its nearest entry.  All sums are exact, so the same
vectors give the same codebooks and codes on any cluster.

The nearest entry is found by the equal-average search: two parts of n
components whose sums differ by s lie at least s * s / n apart (squared), so
entries are sorted by their sum and compared outwards from the part's own sum
until that bound exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.text import send_package, stored
from salesmart.session import bounded_broadcast
from salesmart.sources.tables import read_table

SCALE = 1024
# Components beyond this size (1,024 before scaling) count as this size.
# Squared distances then stay exact in floating point for up to 2,048 components a part.
LARGEST = 1 << 20
VECTORS_AT_ONCE = 16_384
PARTS_AT_ONCE = 512
ENTRIES_AT_ONCE = 32


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, ties to the lower number, and its squared distance.

    Parts of similar sums are searched together; all go on until the bound holds for each.
    """
    order = np.argsort(entries.sum(axis=1), kind="stable")
    book, width = entries[order].astype(float), parts.shape[1]
    sums, norms = book.sum(axis=1), (book * book).sum(axis=1)
    found, errors = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    by_sum = np.argsort(parts.sum(axis=1), kind="stable")
    for start in range(0, len(parts), PARTS_AT_ONCE):
        rows = by_sum[start:start + PARTS_AT_ONCE]
        block = parts[rows].astype(float)
        total, norm = block.sum(axis=1), (block * block).sum(axis=1)
        best, number = np.full(len(rows), np.inf), np.full(len(rows), len(book))

        def compare(first: int, last: int) -> None:
            distances = norm[:, None] + norms[first:last] - 2 * (block @ book[first:last].T)
            near = distances.min(axis=1)
            lowest = np.where(distances == near[:, None], order[first:last], len(book)).min(axis=1)
            better = (near < best) | ((near == best) & (lowest < number))
            best[better], number[better] = near[better], lowest[better]

        def out_of_reach(gap: np.ndarray) -> bool:
            # the last factor outweighs the rounding of very large squares
            return bool(((gap > 0) & (gap * gap > best * width * (1 + 1e-12))).all())

        low = high = int(np.searchsorted(sums, total[len(rows) // 2]))
        up, down = high < len(book), low > 0
        while up or down:
            if up:
                compare(high, high + ENTRIES_AT_ONCE)
                high += ENTRIES_AT_ONCE
            if down:
                compare(max(0, low - ENTRIES_AT_ONCE), low)
                low = max(0, low - ENTRIES_AT_ONCE)
            up = up and high < len(book) and not out_of_reach(sums[high] - total)
            down = down and low > 0 and not out_of_reach(total - sums[low - 1])
        found[rows], errors[rows] = number, best
    return found, errors


def _matrix(column: pa.Array) -> np.ndarray:
    """Stored components as one row of whole numbers per vector."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(len(column), -1).astype(np.int64)


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables of about ``VECTORS_AT_ONCE`` rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= VECTORS_AT_ONCE:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if sum(b.num_rows for b in waiting):
        yield pa.Table.from_batches(waiting)


def whole_number_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vectors`` with ``floor(1024 * x)`` of each component as bytes in column ``vector``, kept in the shared folder.

    A row is left out if its vector is null, holds a null or non-finite
    component, or has another length than most vectors (ties: the longer).
    """
    sizes = vectors.where(F.size(vector) >= 0).groupBy(F.size(vector).alias("size")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    width, at = common["size"] if common else 0, vectors.columns.index(vector)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch.column(at)), width))
            values = pc.list_flatten(batch.column(at)).to_numpy(zero_copy_only=False)
            values = values.astype(float).reshape(batch.num_rows, width)
            whole = np.isfinite(values).all(axis=1)  # a null component arrives as not a number
            numbers = np.floor(values[whole] * SCALE).clip(-LARGEST, LARGEST).astype("<i4")
            columns = batch.filter(pa.array(whole)).columns
            columns[at] = pa.array([row.tobytes() for row in numbers], pa.binary())
            yield pa.record_batch(columns, names=batch.schema.names)

    fields = [T.StructField(f.name, T.BinaryType() if f.name == vector else f.dataType) for f in vectors.schema]
    send_package(vectors.sparkSession)
    return stored(vectors.mapInArrow(convert, T.StructType(fields)), "whole-number-vectors")


def learn_codebooks(numbers: DataFrame, order_by: str, vector: str = "embedding", parts: int = 4,
                    entries: int = 256, rounds: int = 4) -> list[np.ndarray]:
    """One array of entries per part position, learnt from all vectors of :func:`whole_number_vectors`.

    Codebooks start as the parts of the vectors that come first by ``order_by``
    (nulls last; ties by content).  Each round gives every part to its nearest
    entry and moves each entry to the floored mean of its parts; an entry
    without parts stays.  ``entries`` is at most 256; fewer vectors give smaller codebooks.
    """
    first = numbers.orderBy(F.col(order_by).asc_nulls_last(), vector).select(vector).limit(entries)
    seeds = pa.array([r[0] for r in first.collect()], pa.binary())
    if not len(seeds):
        return [np.zeros((0, 0), np.int64)] * parts
    if len(seeds[0].as_py()) % (4 * parts):
        raise ValueError(f"the vectors can't be cut into {parts} equal parts")
    books = np.split(_matrix(seeds), parts, axis=1)
    width = books[0].shape[1]
    fields = ["part int", "entry int", "n bigint", *(f"sum{i} bigint" for i in range(width))]
    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books: list[np.ndarray] = books) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((parts, len(books[0]), 1 + width), np.int64)
            for table in _together(batches):
                for total, part, book in zip(totals, np.split(_matrix(table.column(0)), parts, axis=1), books):
                    nearest, _ = nearest_entries(part, book)
                    order = np.argsort(nearest, kind="stable")
                    met, starts = np.unique(nearest[order], return_index=True)
                    total[met, 0] += np.diff(np.append(starts, len(nearest)))
                    total[met, 1:] += np.add.reduceat(part[order], starts)
            part, entry = np.nonzero(totals[:, :, 0])
            columns = [part.astype(np.int32), entry.astype(np.int32), *totals[part, entry].T]
            yield pa.record_batch([pa.array(c) for c in columns], names=[f.split()[0] for f in fields])

        moved = (numbers.select(vector).mapInArrow(sums, ", ".join(fields)).groupBy("part", "entry")
                 .agg(*(F.sum(f.split()[0]) for f in fields[2:])))
        books = [book.copy() for book in books]
        for part, entry, n, *total in moved.collect():  # at most parts x entries rows
            books[part][entry] = np.array(total) // n
    return books


def encode_vectors(numbers: DataFrame, books: list[np.ndarray], vector: str = "embedding") -> DataFrame:
    """``numbers`` with ``code`` and ``error`` in place of the vector.

    The code holds two hex digits per part (its entry's number), the error is
    the squared distance summed over the parts.  Columns that are called so
    already are replaced.
    """
    rest = numbers.drop("code", "error", vector)
    fields = [*rest.schema.fields, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _together(batches):
            searched = [nearest_entries(part, book) for part, book
                        in zip(np.split(_matrix(table.column(vector)), len(books), axis=1), books)]
            digits = np.stack([found for found, _ in searched], axis=1).astype(np.uint8)
            codes = pa.array([row.tobytes().hex() for row in digits], pa.string())
            columns = [*table.drop_columns([vector]).columns, codes, pa.array(sum(error for _, error in searched))]
            yield from pa.table(columns, names=[f.name for f in fields]).to_batches()

    return numbers.select(*rest.columns, vector).mapInArrow(encode, T.StructType(fields))


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal text with commas, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code and error of every embedding, and the error of all embeddings of its label.

    Embeddings without a finite vector are left out.  A sum of errors beyond 64 bits is null.
    """
    numbers = whole_number_vectors(read_table(spark, root, "embeddings").select("vec_id", "label", "embedding"))
    books = learn_codebooks(numbers, "vec_id")
    coded = stored(encode_vectors(numbers, books), "vector-codes")
    by_label = coded.groupBy("label").agg(F.try_sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return (coded.join(bounded_broadcast(by_label), F.col("label").eqNullSafe(F.col("of_label")), "left")
            .select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")))
