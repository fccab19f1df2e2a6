"""Comparing hashes across tasks in sorted, compressed blocks instead of single rows.

A task cuts its sorted hashes into one block for each range of values; all blocks of a range
meet in one group. Steps between sorted hashes, ids and places are small numbers, so an
entry takes a few bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SCHEMA = "bucket long, n long, block binary"


def _transposed(column: np.ndarray) -> bytes:
    """The bytes of whole numbers, all first bytes first: small numbers compress well so."""
    return column.view(np.uint8).reshape(-1, 8).T.tobytes()


def block_of(hashes: np.ndarray, others: list[np.ndarray]) -> bytes:
    """Sorted 64-bit ``hashes`` and further columns of whole numbers."""
    columns = [np.diff(hashes, prepend=np.uint64(0)), *(other.astype(np.int64) for other in others)]
    return pa.compress(b"".join(map(_transposed, columns)), codec="zstd", asbytes=True)


def cut_in_blocks(hashes: np.ndarray, others: list[np.ndarray], buckets: int) -> list[pa.Array]:
    """Columns ``bucket``, ``n`` and ``block``, with one block for each range of the hashes."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    rows = []
    for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        rows.append((bucket[start], end - start, block_of(hashes[start:end], [other[start:end] for other in others])))
    return [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))]


def joined_blocks(table: pa.Table, width: int) -> list[np.ndarray]:
    """Sorted hashes and the other ``width`` - 1 columns of all blocks of a range."""
    parts = []
    for n, block in zip(table["n"].to_pylist(), table["block"]):
        plain = pa.decompress(block.as_buffer(), decompressed_size=8 * width * n, codec="zstd")
        columns = np.frombuffer(plain, dtype=np.uint8).reshape(width, 8, n).transpose(0, 2, 1)
        hashes, *others = np.ascontiguousarray(columns).view(np.int64)[..., 0]
        parts.append((np.cumsum(hashes.view(np.uint64)), *others))
    columns = [np.concatenate(column) for column in zip(*parts)]
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]


def extremes(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each of the sorted ``hashes`` begins, and for every row the smallest and the largest
    of the ``ids`` with its hash."""
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    times = np.diff(np.append(starts, len(ids)))
    return starts, *(np.repeat(end.reduceat(ids, starts), times) for end in (np.minimum, np.maximum))
