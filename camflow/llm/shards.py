"""Exchange of hashes between shards of documents.

To find what many documents share, every shard (the documents of one hash
value of the id) sends each distinct hash it holds once, packed into binary
columns by hash range. The task of a range sees which shards hold the same
hash, and answers the shards concerned. A phrase that a third of all documents
hold thus reaches its range once per shard, not once per document; and texts
are shuffled once, however often the shards are visited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camflow.llm.tables import shuffle_partitions

U64 = np.uint64
# Rows without an id count as last.
NO_ID = np.iinfo(np.int64).max


def sharded(docs: DataFrame, shards: int | None = None) -> DataFrame:
    """``shard, doc_id, text``, by default with three shards per shuffle partition
    of the session: one shard at a time is held in memory."""
    shards = shards or 3 * shuffle_partitions(docs.sparkSession)
    return docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"), "doc_id", "text")


def by_id(docs: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Rows in the order of their ids, and the ids."""
    ids = pc.fill_null(docs["doc_id"], int(NO_ID)).to_numpy()
    order = np.argsort(ids, kind="stable")
    return docs.take(pa.array(order)), ids[order]


def shard_of(docs: pa.Table) -> int:
    return docs["shard"][0].as_py()


def ranges_of(hashes: np.ndarray, ranges: int) -> Iterator[tuple[int, slice]]:
    """The parts of a sorted hash array that fall into each of ``ranges`` equal ranges."""
    edges = np.searchsorted(hashes, np.array([i * 2**64 // ranges for i in range(ranges)], np.uint64))
    for i, (start, end) in enumerate(zip(edges.tolist(), [*edges.tolist()[1:], len(hashes)])):
        if end > start:
            yield i, slice(start, end)


def group_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


def unpack(table: pa.Table, column: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(cell.as_buffer(), kind) if cell.is_valid else np.zeros(0, kind)
            for cell in table[column].combine_chunks()]


def planes(values: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones, which compresses well where high bytes are alike."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def from_planes(cell: pa.Scalar, kind: type) -> np.ndarray:
    """The numbers that ``planes`` wrote."""
    parts = np.frombuffer(cell.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(parts.T).reshape(-1).view(kind)


def pack_sorted(hashes: np.ndarray) -> bytes:
    """Sorted hashes as the planes of their differences."""
    return planes(np.diff(hashes, prepend=U64(0)))


def unpack_sorted(table: pa.Table, column: str) -> list[np.ndarray]:
    """The sorted hashes of each row that ``pack_sorted`` wrote."""
    return [np.cumsum(from_planes(cell, np.uint64), dtype=np.uint64) for cell in table[column].combine_chunks()]


def joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def contains(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which ``values`` are among ``sorted_values``."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values[np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)] == values


def table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array([r[i] for r in rows], field.type) for i, field in enumerate(schema)], schema=schema)
