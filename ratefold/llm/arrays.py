"""Numpy views of Arrow text columns: words, lines and their hashes.

The functions work on the UTF-8 bytes of many texts at once, without a Python
string per text or word. Words are runs of characters other than space and
the control characters 0x09 to 0x0D; all of these are single bytes in UTF-8,
so byte positions are enough to find them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

SLICE_BYTES = 2 << 20

_coefficients = np.empty(0, dtype=np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n+1 offsets of its texts; NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    ends = ends.astype(np.int64)
    if data is None or ends[-1] == ends[0]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def text_slices(batch: pa.RecordBatch, name: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of about ``limit`` text bytes, with the bytes and offsets of each.

    Working memory follows the limit, or the longest single text where that is longer.
    """
    data, offsets = text_bytes(batch.column(name))
    row, n = 0, batch.num_rows
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all bits (the SplitMix64 finaliser); a bijection."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def coefficients(n: int) -> np.ndarray:
    """At least n fixed random odd numbers, one for each position in a hashed segment."""
    global _coefficients
    if len(_coefficients) < n:
        size = max(1024, 1 << int(n - 1).bit_length())
        _coefficients = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    return _coefficients


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each segment; segments ascend and do not overlap.

    Multilinear hashing: each byte times a random number for its position,
    summed. Equal bytes give equal hashes in any batch and on any machine.
    """
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    first, last = int(starts[0]), int(ends.max())
    spans = np.diff(np.append(starts, max(last, int(starts[-1]))))
    position = np.arange(last - first) - np.repeat(starts - first, spans)
    values = coefficients(int(spans.max()) + 1)[position]
    values *= data[first:last].astype(np.uint64) + np.uint64(1)
    total = np.zeros(last - first + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    sums = total[ends - first] - total[starts - first]
    return mix(sums ^ mix((ends - starts).astype(np.uint64) + np.uint64(0x632BE59BD9B4E019)))


def words(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the n+1 offsets of each text's words in them.

    ``outside`` marks the bytes that belong to no word.
    """
    inside = ~outside[data]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edge] = inside[edge]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[edge - 1] = inside[edge - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    r"""Start and end of each ``\n``-ended line (without the ``\n``), and the offsets of each text's lines.

    A text of k line feeds has k+1 lines; an empty text has one empty line.
    """
    feeds = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]), kind="stable")
    before = np.searchsorted(feeds, offsets)
    bounds = before + np.arange(len(offsets))
    ends = np.empty(len(starts), dtype=np.int64)
    last = np.zeros(len(starts), dtype=bool)
    last[bounds[1:] - 1] = True
    ends[last] = offsets[1:]
    ends[~last] = feeds
    return starts, ends, bounds


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text of each item, from the n+1 offsets of the texts' items."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the items of each text."""
    running = np.zeros(len(values) + 1, dtype=np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=running[1:])
    return running[bounds[1:]] - running[bounds[:-1]]


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[starts[i] : starts[i] + lengths[i]]`` for every i."""
    shift = starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(lengths) else starts
    return values[np.arange(int(lengths.sum())) + np.repeat(shift, lengths)]
