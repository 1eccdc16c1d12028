"""Long byte strings that occur more than once anywhere in a corpus.

A string of ``length`` bytes repeats exactly if two suffixes of the corpus
share their first ``length`` bytes. Only suffixes that can have a partner are
indexed: each window of ``length`` bytes is tied to the least hash among the
shorter strings inside it, two equal windows are tied to the same one, and
windows tied to a string that occurs once are left out.

The remaining suffixes are dealt by the hash of their first ``length`` bytes,
which also gives their order: all that must stand together is suffixes that
share those bytes. Each task keeps a logarithmic family of suffix arrays. A new
batch (the suffixes of one shard of documents) is merge-scanned against every
level for matches, then becomes a level itself, and levels of similar size
are merged, so a suffix is moved only a logarithmic number of times.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from camflow.llm.shards import U64, contains, group_starts, joined, ranges_of, shard_of, sharded, table, unpack
from camflow.llm.tables import read_table, shuffle_partitions
from camflow.llm.text_arrays import POWERS, flat_texts, mixed, running_hash, sliced
from camflow.shipping import ship_package

LENGTH = 400
# Length of the strings that windows are tied to, as a share of the window.
ANCHOR_SHARE = 0.6
# Bytes of text per slice: about 100 bytes of arrays stand for each.
SLICE = 800_000

HASHES = pa.schema([("range", pa.int32()), ("shard", pa.int32()), ("hashes", pa.binary())])
ANSWER = pa.schema([("shard", pa.int32()), ("range", pa.int32()), ("anchors", pa.binary()), ("repeats", pa.binary())])
RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                    ("kept_sha256", pa.string()), ("kept", pa.binary())])


def sliding(values: np.ndarray, width: int, best: np.ufunc, worst: int) -> np.ndarray:
    """``best`` of every ``width`` consecutive values, from running bests in blocks of that width."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, worst, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:n], ahead[width - 1:width - 1 + n])


class Windows:
    """All windows of ``length`` bytes inside the texts of a slice, with their anchors."""

    def __init__(self, texts: pa.Table, length: int) -> None:
        self.data, self.offsets = flat_texts(texts["text"])
        self.length, short = length, max(1, int(length * ANCHOR_SHARE))
        self.sums = running_hash(self.data)
        n = len(self.data) - length + 1
        if n <= 0:
            self.starts = np.zeros(0, np.int64)
            self.anchors = self.anchor_places = np.zeros(0, np.uint64)
            return
        _, down = POWERS.reach(len(self.sums))
        strings = (self.sums[short:] - self.sums[:-short]) * down[:len(self.sums) - short]
        width = length - short + 1
        least = sliding(strings, width, np.minimum, 2**64 - 1)
        inside = np.zeros(n, bool)
        for a, b in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            inside[a:max(a, b - length + 1)] = True
        # A string is an anchor if it is the least of some window around it.
        around = np.zeros(len(strings) + width - 1, np.uint64)
        around[width - 1:width - 1 + n] = np.where(inside, least, 0)
        self.anchor_places = strings[(sliding(around, width, np.maximum, 0) == strings) & (strings > 0)]
        self.starts = np.flatnonzero(inside)
        self.anchors = least[self.starts]

    def keep(self, anchors: np.ndarray) -> None:
        """Keep the windows tied to one of the sorted ``anchors``."""
        kept = contains(anchors, self.anchors & ~U64(1))
        self.starts, self.anchors = self.starts[kept], self.anchors[kept]

    def hashes(self) -> np.ndarray:
        _, down = POWERS.reach(len(self.sums))
        return mixed((self.sums[self.starts + self.length] - self.sums[self.starts]) * down[self.starts]) & ~U64(1)


def distinct_marked(parts: list[np.ndarray]) -> np.ndarray:
    """Sorted distinct hashes (even numbers), plus one where a hash occurs more than once."""
    hashes = np.sort(joined(parts, np.uint64))
    first = group_starts(hashes)
    return hashes[first] | (np.diff(np.append(first, len(hashes))) > 1).astype(np.uint64)


def packed(docs: pa.Table, hashes: np.ndarray, ranges: int) -> pa.Table:
    return table(HASHES, [(i, shard_of(docs), hashes[part].tobytes()) for i, part in ranges_of(hashes, ranges)])


def send_anchors(docs: pa.Table, length: int, ranges: int) -> pa.Table:
    return packed(docs, distinct_marked([Windows(part, length).anchor_places & ~U64(1) for part in sliced(docs, most=SLICE)]), ranges)


def repeated_anchors(sent: pa.Table) -> pa.Table:
    """Tell every shard which of its anchors occur more than once."""
    parts = unpack(sent, "hashes", np.uint64)
    every = np.sort(joined(parts, np.uint64))
    plain = every & ~U64(1)
    first = group_starts(plain)
    last = np.append(first[1:], len(plain)) - 1
    repeated = plain[first][(last > first) | (every[last] & U64(1)).astype(bool)]
    return table(ANSWER, [(shard, i, part[contains(repeated, part)].tobytes(), None) for shard, i, part in zip(
        sent["shard"].to_pylist(), sent["range"].to_pylist(), (p & ~U64(1) for p in parts))])


def anchors_in(answers: pa.Table) -> np.ndarray:
    return np.sort(joined(unpack(answers, "anchors", np.uint64), np.uint64))


def shard_suffixes(docs: pa.Table, anchors: np.ndarray, length: int) -> np.ndarray:
    parts = []
    for part in sliced(docs, most=SLICE):
        windows = Windows(part, length)
        windows.keep(anchors)
        parts.append(windows.hashes())
    return distinct_marked(parts)


def send_suffixes(docs: pa.Table, answers: pa.Table, length: int, ranges: int) -> pa.Table:
    if not len(docs) or not len(answers):
        return table(HASHES, [])
    return packed(docs, shard_suffixes(docs, anchors_in(answers), length), ranges)


class SuffixArrays:
    """Logarithmic family of suffix arrays; ``repeated`` tells which suffixes have met an equal one."""

    def __init__(self, size: int) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated = np.zeros(size, bool)
        self.filled = 0

    def add(self, batch: np.ndarray) -> None:
        """Scan a sorted batch of distinct suffixes against all levels, then keep it."""
        numbers = np.arange(self.filled, self.filled + len(batch))
        self.filled += len(batch)
        for suffixes, owners in self.levels:
            at = np.minimum(np.searchsorted(suffixes, batch), len(suffixes) - 1)
            equal = suffixes[at] == batch
            self.repeated[numbers[equal]] = self.repeated[owners[at[equal]]] = True
        while self.levels and len(self.levels[-1][0]) <= 2 * len(batch):
            suffixes, owners = self.levels.pop()
            batch, numbers = np.concatenate([suffixes, batch]), np.concatenate([owners, numbers])
            order = np.argsort(batch, kind="stable")
            # One of several equal suffixes is enough to find later ones.
            order = order[group_starts(batch[order])]
            batch, numbers = batch[order], numbers[order]
        if len(batch):
            self.levels.append((batch, numbers))


def repeated_suffixes(sent: pa.Table) -> pa.Table:
    """Answer every shard with one bit per suffix it sent: whether it occurs more than once."""
    parts = unpack(sent, "hashes", np.uint64)
    index = SuffixArrays(sum(map(len, parts)))
    for part in parts:
        index.add(part & ~U64(1))
    rows, at = [], 0
    for shard, i, part in zip(sent["shard"].to_pylist(), sent["range"].to_pylist(), parts):
        bits = index.repeated[at:at + len(part)] | (part & U64(1)).astype(bool)
        rows.append((shard, i, None, np.packbits(bits).tobytes()))
        at += len(part)
    return table(ANSWER, rows)


def remove_repeats(docs: pa.Table, answers: pa.Table, length: int, ranges: int) -> pa.Table:
    """Remove all bytes under repeated windows."""
    if not len(docs):
        return table(RESULT, [])
    anchors, repeated = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    if len(answers):
        anchors = anchors_in(answers)
        suffixes = shard_suffixes(docs, anchors, length) & ~U64(1)
        bits = {i: cell.as_py() for i, cell in zip(answers["range"].to_pylist(), answers["repeats"].combine_chunks()) if cell.is_valid}
        repeated = joined([suffixes[part][np.unpackbits(np.frombuffer(bits[i], np.uint8), count=part.stop - part.start).astype(bool)]
                           for i, part in ranges_of(suffixes, ranges)], np.uint64)
    rows = []
    for part in sliced(docs, most=SLICE):
        windows = Windows(part, length)
        windows.keep(anchors)
        starts = windows.starts[contains(repeated, windows.hashes())]
        edges = np.zeros(len(windows.data) + 1, np.int32)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + length, -1)
        gone = np.cumsum(edges)[:-1] > 0
        for doc, a, b in zip(part["doc_id"].to_pylist(), windows.offsets[:-1].tolist(), windows.offsets[1:].tolist()):
            out = gone[a:b]
            kept = windows.data[a:b][~out].tobytes()
            spans = int(out[:1].sum() + (out[1:] & ~out[:-1]).sum())
            rows.append((doc, b - a, int(out.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
    return table(RESULT, rows)


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte of a ``length``-byte string that also starts anywhere else, in any document.

    All copies go, also the first. ``docs`` has ``doc_id, text``; texts are
    read as UTF-8 and strings never cross from one into the next. Returns one
    row per input row: ``doc_id, n_bytes, n_removed, n_spans`` (removed runs),
    ``kept_sha256, kept`` (remaining bytes). Null texts count as empty. Rows
    with equal or no ids are separate documents.
    """
    ship_package()
    ranges = shuffle_partitions(docs.sparkSession)
    texts = sharded(docs)
    hashes, answer = "range int, shard int, hashes binary", "shard int, range int, anchors binary, repeats binary"
    anchors = (
        texts.groupBy("shard").applyInArrow(lambda t: send_anchors(t, length, ranges), hashes)
        .groupBy("range").applyInArrow(repeated_anchors, answer)
    )
    repeats = (
        texts.groupBy("shard").cogroup(anchors.groupBy("shard")).applyInArrow(lambda t, a: send_suffixes(t, a, length, ranges), hashes)
        .groupBy("range").applyInArrow(repeated_suffixes, answer)
    )
    return texts.groupBy("shard").cogroup(anchors.unionAll(repeats).groupBy("shard")).applyInArrow(
        lambda t, a: remove_repeats(t, a, length, ranges),
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Byte counts and digests of the whole ``documents`` table after removal of repeated strings."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).drop("kept")
