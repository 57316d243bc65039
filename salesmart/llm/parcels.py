"""Many numbers in one row: sorted keys and what belongs to them, as packed bytes.

A shuffle of single 64-bit keys moves much more than the keys hold.  Tasks
therefore send one row for each bucket, with all of its keys as differences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """64-bit values with their lowest bytes together, then the next and so on, without those that are zero for all."""
    planes = values.view(np.uint8).reshape(-1, 8)
    used = max(1, (int(np.bitwise_or.reduce(values)) % (1 << 64)).bit_length() + 7 >> 3)
    return bytes([used]) + planes[:, :used].T.tobytes()


def unpack(column: pa.ChunkedArray | pa.Array, ordered: bool = False) -> np.ndarray:
    """All values of a column of packed arrays; ``ordered`` ones were packed as differences."""
    parts = [np.zeros(0, np.uint64)]
    for packed in column:
        data = np.frombuffer(packed.as_buffer(), np.uint8)
        planes = data[1:].reshape(data[0], -1)
        values = np.zeros((planes.shape[1], 8), np.uint8)
        values[:, :data[0]] = planes.T
        values = values.view(np.uint64).ravel()
        parts.append(np.cumsum(values, dtype=np.uint64) if ordered else values)
    return np.concatenate(parts) if len(parts) != 2 else parts[1]


def deal(bucket: np.ndarray, keys: np.ndarray, *others: np.ndarray) -> list[pa.Array]:
    """One row for each bucket: its number, its keys and what belongs to them.  ``keys`` must be in order."""
    # short integers are sorted much faster
    order = np.argsort(bucket.astype(np.uint16) if bucket.max(initial=0) < 1 << 16 else bucket, kind="stable")
    bucket, keys = bucket[order], keys[order]
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)])
    spans = list(zip(cuts, np.append(cuts[1:], len(order))))
    return [pa.array(bucket[cuts]), pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
            *(pa.array([pack(x[a:b]) for a, b in spans], pa.binary()) for x in (x[order] for x in others))]
