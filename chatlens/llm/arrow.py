"""Helpers for Arrow batches inside ``mapInArrow`` functions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most about ``max_bytes`` of text.

    A longer text gets a batch of its own, so memory follows the longest text
    and not the number of rows that Spark puts in a batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column as one array of UTF-8 bytes and the offsets of its rows (null: empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def runs(batches: Iterable[pa.RecordBatch], key: str, least: int = 1) -> Iterator[pa.Table]:
    """Consecutive rows with an equal key, one table per run, over batch borders.

    The input must be sorted by the key; one run at a time is held in memory.
    Runs of fewer than ``least`` rows are passed over.
    """
    held: list[pa.RecordBatch] = []
    held_key = None

    def closed() -> Iterator[pa.Table]:
        if held and sum(x.num_rows for x in held) >= least:
            yield pa.Table.from_batches(held)

    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1])
        lengths = np.diff(np.concatenate([starts, [len(values)]]))
        wanted = lengths >= least
        wanted[[0, -1]] = True  # may go on in the batches beside this one
        for start, length in zip(starts[wanted].tolist(), lengths[wanted].tolist()):
            if not held or values[start] != held_key:
                yield from closed()
                held = []
            held_key = values[start]
            held.append(batch.slice(start, length))
    yield from closed()
