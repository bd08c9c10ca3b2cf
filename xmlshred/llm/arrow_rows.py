"""Helpers for operators that run Python over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices of about ``SLICE_BYTES`` of
    the column ``text`` (at least a row each), so that what an operator builds
    for a slice stays small whatever the batch size."""
    for batch in batches:
        rows = batch.num_rows
        step = max(1, rows * SLICE_BYTES // max(1, batch.column(text).nbytes))
        for at in range(0, rows, step):
            yield batch.slice(at, step)


def texts(batch: pa.RecordBatch, text: str) -> list[str]:
    """The column ``text`` as Python strings, null as empty."""
    return [t or "" for t in batch.column(text).to_pylist()]
