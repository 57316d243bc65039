"""Vectorised reading of text columns inside Arrow tasks.

A task sees its documents as one long byte buffer.  Words, lines and shingles
are spans of that buffer, and a span's 64-bit hash comes from prefix sums, so
the cost per document is a few numpy passes instead of a Python loop per word.

Words are the runs of ``[^\\x20\\x09-\\x0D]``.  Hashes are the same in every
process, so they can be shuffled, joined and stored.
"""

from __future__ import annotations

import contextlib
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import new_run_dir

SLICE_BYTES = (1 << 20) - 1
BATCH_ROWS = 1000

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEPS = np.array([(0xD6E8FEB86659FD93 * (2 * i + 1) ** 3 | 1) % (1 << 64) for i in range(64)], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all of its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class TextBlock:
    """The texts of some rows as one buffer; a null text is empty."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = raw[bounds[0]:bounds[-1]]
        if lower:
            self.data = LOWER[self.data]
        self.bounds = bounds - bounds[0]
        self.rows = len(column)
        self._sums: np.ndarray | None = None

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte spans [start, end); equal spans hash alike."""
        size = 1 << max(20, int(len(self.data)).bit_length())
        up, down = _powers(size)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * up[:len(self.data)], out=self._sums[1:])
        h = (self._sums[ends] - self._sums[starts]) * down[starts]
        return mix(h + (ends - starts).astype(np.uint64) * _BASE)

    def hash_windows(self, size: int) -> np.ndarray:
        """Hashes of all spans of ``size`` bytes, as :meth:`hash_spans` gives them."""
        n = max(0, len(self.data) - size + 1)
        self.hash_spans(np.zeros(0, np.int64), np.zeros(0, np.int64))
        down = _powers(1 << max(20, int(len(self.data)).bit_length()))[1]
        return mix((self._sums[size:size + n] - self._sums[:n]) * down[:n] + np.uint64(size) * _BASE)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and for each row the index of its first word (one more at the end)."""
        gap = SPACE[self.data]
        first = np.ones(len(gap) + 1, bool)
        first[1:] = np.append(gap[:-1], True) if len(gap) else True
        first[self.bounds] = True
        starts = np.flatnonzero(first[:-1] & ~gap)
        last = np.append(gap[1:], True) if len(gap) else gap
        inner = self.bounds[(self.bounds > 0) & (self.bounds <= len(gap))]
        last[inner - 1] = True
        ends = np.flatnonzero(last & ~gap) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all ``\\n``-split lines and the row of each."""
        breaks = np.flatnonzero(self.data == 10)
        row_of_break = np.searchsorted(self.bounds, breaks, side="right") - 1
        starts = np.concatenate([self.bounds[:-1], breaks + 1])
        rows = np.concatenate([np.arange(self.rows), row_of_break])
        order = np.lexsort((starts, rows))
        starts, rows = starts[order], rows[order]
        ends = np.append(starts[1:] - 1, 0)
        final = np.append(rows[1:] != rows[:-1], True) if len(rows) else np.zeros(0, bool)
        ends = np.where(final, self.bounds[1:][rows], ends[:len(rows)])
        return starts, ends, rows

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each row are flagged."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def combine(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive word hashes, row ends not regarded."""
    n = max(0, len(words) - size + 1)
    h = np.full(n, np.uint64(size))
    for i in range(size):
        h += words[i:i + n] * _STEPS[i]
    return mix(h)


def shingles(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word shingles of each row and their rows.

    A row with fewer than ``size`` words has its whole sequence as the only
    shingle; a row without words has none.
    """
    counts = np.diff(firsts)
    row = np.repeat(np.arange(len(counts)), counts)
    h = combine(words, size)
    whole = row[:len(h)] == row[size - 1:size - 1 + len(h)]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if not len(short):
        return h[whole], row[:len(h)][whole]
    s = counts[short].astype(np.uint64)
    for i in range(size - 1):
        has = counts[short] > i
        s[has] += words[firsts[short][has] + i] * _STEPS[i]
    values = np.concatenate([h[whole], mix(s)])
    rows = np.concatenate([row[:len(h)][whole], short])
    order = np.argsort(rows, kind="stable")
    return values[order], rows[order]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes``; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, start = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > max_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(size)
    if start < len(sizes):
        yield batch.slice(start)


@lru_cache(maxsize=8)
def _package_sent(application: str) -> None:
    package = Path(__file__).resolve().parents[1]
    target = Path(tempfile.mkdtemp(prefix="package-")) / f"{package.name}.zip"
    with zipfile.ZipFile(target, "w") as archive:
        for file in sorted(package.rglob("*.py")):
            archive.write(file, file.relative_to(package.parent))
    SparkSession.active().sparkContext.addPyFile(str(target))


def send_package(spark: SparkSession) -> None:
    """Let executors import this package, also those that join later; done once per application.

    Texts are large, so the session's Arrow batches are held to ``BATCH_ROWS`` rows.
    """
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, BATCH_ROWS)
    _package_sent(spark.sparkContext.applicationId)


def map_text(df: DataFrame, column: str, function: Callable[[pa.RecordBatch], pa.RecordBatch],
             schema: T.StructType | str, max_bytes: int = SLICE_BYTES) -> DataFrame:
    """Apply ``function`` to slices of about ``max_bytes`` of text; it returns rows of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column, max_bytes):
                out = function(part)
                if out.num_rows:
                    yield out

    send_package(df.sparkSession)
    return df.mapInArrow(run, schema)


@contextlib.contextmanager
def shuffle_files_deleted(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query run inside as soon as it ends."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage as a checkpoint does, but the rows are compressed and
    later steps read only the columns that they use.  The shuffle files of the
    run that wrote them are deleted at its end, not when memory is next cleared.
    """
    path = new_run_dir(df.sparkSession, purpose)
    with shuffle_files_deleted(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def count_keys(df: DataFrame, column: str, keys_of: Callable[[pa.RecordBatch], np.ndarray],
               at_once: int = 4_000_000) -> DataFrame:
    """``(key, n)``: how often ``keys_of`` gives each 64-bit key over all rows, summed in the tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pa.record_batch([signed(keys), pa.array(n, pa.int64())], names=["key", "n"])

        for batch in batches:
            for part in slices(batch, column):
                waiting.append(keys_of(part))
                if sum(map(len, waiting)) >= at_once:
                    yield counted()
        if waiting:
            yield counted()

    send_package(df.sparkSession)
    return df.mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as Spark's bigint."""
    return pa.array(values.view(np.int64))


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
