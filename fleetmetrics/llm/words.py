"""Splitting whole batches of texts into words, column-wise.

Spark hands texts to Python tasks as Arrow batches. These helpers work on the batch's
flat character buffer, so a batch of a thousand documents costs a few array passes
instead of a Python loop over its words. All of them read a null text as the empty text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that an operator works on at once. Its arrays take several times as much, and the
#: workers of an executor share what its heap leaves free.
BATCH_BYTES = 4 << 20

_IDENTITY = np.arange(256, dtype=np.uint8)

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = _IDENTITY.copy()
LOWER[65:91] += 32

#: As LOWER, and turns every ASCII character but letters and digits into a space.
LOWER_ALPHANUMERIC = LOWER.copy()
LOWER_ALPHANUMERIC[[c for c in range(128) if not chr(LOWER[c]).isalnum()]] = 32


def texts(column: pa.Array) -> pa.LargeStringArray:
    """The column as text with 64-bit offsets; nulls become empty."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def give_back() -> None:
    """Return freed memory to the system, so that it doesn't stay with a worker that has no task."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):  # numpy and tokenizers use the system's
        pool.release_unused()


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, a longer text alone.

    What a task holds is then bounded by ``size`` or one document, however Spark batches rows.
    What the work on a batch has freed goes back to the system before the next one.
    """
    for batch in batches:
        for some in cut(batch, lengths(texts(batch.column(column))), size):
            yield some
            give_back()


def cut(batch: pa.RecordBatch, sizes: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose ``sizes`` sum to ``size`` at most; a larger row comes alone."""
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, end - start)
        start = end


def _offsets(column: pa.LargeStringArray) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]


def lengths(column: pa.LargeStringArray) -> np.ndarray:
    """UTF-8 bytes of each text."""
    return np.diff(_offsets(column)) if len(column) else np.zeros(0, np.int64)


def translate(column: pa.LargeStringArray, table: np.ndarray) -> pa.LargeStringArray:
    """Replace every byte by its entry in ``table``, which maps non-ASCII bytes to themselves."""
    data = column.buffers()[2]
    if data is None or not len(column):
        return column
    offsets = _offsets(column)
    mapped = table[np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]]
    return pa.LargeStringArray.from_buffers(
        len(column), pa.py_buffer(np.ascontiguousarray(offsets - offsets[0])), pa.py_buffer(mapped)
    )


def split(column: pa.LargeStringArray) -> tuple[np.ndarray, pa.LargeStringArray]:
    """Words between ASCII white space: where each text's words start (and the end), and all words."""
    parts = pc.ascii_split_whitespace(column)
    ends, words = parts.offsets.to_numpy(), parts.values
    keep = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(keep)])
    return before[ends], words.filter(pa.array(keep))


def distinct(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """For each word its position among the distinct words, and the distinct words."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``starts``; empty stretches give zero."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64 if values.dtype.kind in "iub" else float)])
    return total[starts[1:]] - total[starts[:-1]]
