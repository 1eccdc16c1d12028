"""Texts of an Arrow batch as flat NumPy arrays, and hashes of their parts.

Work on words and substrings runs over the UTF-8 bytes of many texts at once;
no Python object is made per text or word. All hashes here are polynomials
over the 64-bit integers, so the hash of any span follows from two entries of
one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes; a longer text is a
# slice of its own.
SLICE_BYTES = 2_000_000
U64 = np.uint64
# Multiplier of the polynomial: odd, and 5 modulo 8, which keeps its powers apart.
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def flat_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string column: text i is ``bytes[offsets[i]:offsets[i + 1]]``; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    all_bytes = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return all_bytes[ends[0]:ends[-1]], ends - ends[0]


def sliced(batch: pa.RecordBatch | pa.Table, text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """``batch`` in runs of rows with about ``most`` bytes of text each."""
    lengths = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False) if isinstance(
        batch, pa.RecordBatch) else pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy()
    part = (np.cumsum(lengths, dtype=np.int64) - lengths) // most
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(lengths)]):
        yield batch.slice(start, end - start)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


class Powers:
    """Powers of the multiplier and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            k = len(self.up)
            self.up = np.concatenate([self.up, self.up * U64(pow(BASE, k, 2**64))])
            self.down = np.concatenate([self.down, self.down * U64(pow(pow(BASE, -1, 2**64), k, 2**64))])
        return self.up, self.down


POWERS = Powers()


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums: entry i covers the first i bytes."""
    up, _ = POWERS.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every byte span, the same wherever the span stands."""
    _, down = POWERS.reach(len(sums))
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, text)`` of all words (runs without ASCII white space);
    ``text`` is the number of the text that holds the word."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * U64(BASE) + words[i:i + n]
    return mixed(total)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
