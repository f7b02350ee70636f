"""Arrow batches inside tasks: bounded groups from sorted rows, and array columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that a task holds the results of few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows (but the last) that never cut a group.

    The rows must arrive sorted by ``key``; memory holds one table and one
    batch, or one group if that is larger.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if size >= rows:
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            last = held[-1].column(key)[-1].as_py()
            end = int(np.argmax(keys != last)) if keys[-1] != last else batch.num_rows
            held.append(batch.slice(0, end))
            size += end
            if end == batch.num_rows:
                continue
            yield pa.Table.from_batches(held)
            held, size, batch = [], 0, batch.slice(end)
        held.append(batch)
        size += batch.num_rows
    if size:
        yield pa.Table.from_batches(held)


def repeated(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows whose ``key`` occurs more than once; they must arrive sorted by it."""
    before, held = None, None  # the last key, and its row unless that has been passed on
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = numbers(batch, key)
        again = np.append(keys[0] == before, keys[1:] == keys[:-1])
        if held is not None and again[0]:
            yield held
        keep = again | np.append(again[1:], False)
        yield batch.filter(pa.array(keep))
        before, held = keys[-1], None if keep[-1] else batch.slice(batch.num_rows - 1)


def numbers(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """A column of numbers without nulls as a NumPy array."""
    return table.column(name).to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table.column(name).to_numpy()


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal neighbours."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1))
    return starts, np.append(starts[1:], len(keys))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
