"""Word phrases that repeat across documents, located by sharded automata.

A phrase of ``size`` words is a later copy if it also begins in a document
with a smaller id. First the hashes of all phrases are exchanged between
shards of documents, which finds the recurring ones and the first document of
each. That document contributes the recurring passages as text. Every shard
receives the passages that its documents may repeat, compiles them into an
Aho-Corasick automaton and streams its documents through it, so each
occurrence is located and compared word by word.

The automaton holds passages cut into pieces of ``(size + 1) // 2`` words: any
phrase inside a passage holds one whole piece, from which the match grows.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from camflow.llm.shards import U64, by_id, group_starts, joined, ranges_of, shard_of, sharded, table, unpack
from camflow.llm.tables import read_table, shuffle_partitions
from camflow.llm.text_arrays import flat_texts, running_hash, sliced, span_hashes, window_hashes, word_spans
from camflow.shipping import ship_package

PHRASE_WORDS = 13

SENT = pa.schema([("range", pa.int32()), ("shard", pa.int32()), ("hashes", pa.binary()), ("docs", pa.binary()), ("counts", pa.binary())])
OWNED = pa.schema([("shard", pa.int32()), ("hashes", pa.binary()), ("docs", pa.binary()), ("targets", pa.binary())])
PASSAGES = pa.schema([("shard", pa.int32()), ("owner", pa.int64()), ("passage", pa.binary())])
RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()), ("kept_text", pa.string())])


class Phrases:
    """Phrase hashes of a slice of texts; the lowest bit is left free for a mark."""

    def __init__(self, texts: pa.Table, size: int) -> None:
        self.data, offsets = flat_texts(texts["text"])
        self.starts, self.ends, text = word_spans(self.data, offsets)
        hashes = window_hashes(span_hashes(running_hash(self.data), self.starts, self.ends), size) & ~U64(1)
        # Phrases do not cross from one text into the next.
        self.word = np.flatnonzero(text[:len(hashes)] == text[size - 1:]) if len(hashes) else np.zeros(0, np.int64)
        self.hashes, self.text = hashes[self.word], text[self.word]


def send_phrases(docs: pa.Table, size: int, ranges: int) -> pa.Table:
    """Each distinct phrase of a shard with its first document, marked if others of the shard have it too."""
    texts, ids = by_id(docs)
    hashes, owners, at = [], [], 0
    for part in sliced(texts):
        phrases = Phrases(part, size)
        hashes.append(phrases.hashes)
        owners.append(ids[at + phrases.text])
        at += len(part)
    hashes, owners = joined(hashes, np.uint64), joined(owners, np.int64)
    order = np.argsort(hashes, kind="stable")
    hashes, owners = hashes[order], owners[order]
    first = group_starts(hashes)
    last = np.append(first[1:], len(hashes)) - 1
    hashes, owners = hashes[first] | (owners[last] != owners[first]).astype(np.uint64), owners[first]
    rows = []
    for i, part in ranges_of(hashes, ranges):
        order = np.argsort(owners[part], kind="stable")
        docs_here = owners[part][order]
        begins = group_starts(docs_here)
        rows.append((i, shard_of(docs), hashes[part][order].tobytes(), docs_here[begins].tobytes(),
                     np.diff(np.append(begins, len(order))).astype(np.int32).tobytes()))
    return table(SENT, rows)


def settle_owners(sent: pa.Table) -> pa.Table:
    """For one range of hashes: tell the first document's shard which shards repeat its phrases."""
    parts = unpack(sent, "hashes", np.uint64)
    marked = joined(parts, np.uint64)
    docs = joined([np.repeat(d, n) for d, n in zip(unpack(sent, "docs", np.int64), unpack(sent, "counts", np.int32))], np.int64)
    shards = np.repeat(sent["shard"].to_numpy(), [len(p) for p in parts]).astype(np.int32)
    # Within a hash the smallest document comes first.
    order = np.lexsort((docs, marked & ~U64(1)))
    marked, docs, shards = marked[order], docs[order], shards[order]
    hashes, shared = marked & ~U64(1), (marked & U64(1)).astype(bool)
    first = group_starts(hashes)
    sizes = np.diff(np.append(first, len(hashes)))
    owner_row = np.repeat(first, sizes)
    # A shard needs the passage if it has a document other than the owner with it.
    needs = (np.arange(len(hashes)) != owner_row) | shared
    hashes, owner, home, target = hashes[needs], docs[owner_row][needs], shards[owner_row][needs], shards[needs]
    order = np.argsort(home, kind="stable")
    begins = group_starts(home[order])
    return table(OWNED, [
        (int(home[rows[0]]), hashes[rows].tobytes(), owner[rows].tobytes(), target[rows].tobytes())
        for rows in np.split(order, begins[1:]) if len(rows)])


def cut_passages(docs: pa.Table, owned: pa.Table, size: int) -> pa.Table:
    """Runs of recurring phrases as text, from their first document to the shards that repeat them."""
    if not len(docs) or not len(owned):
        return table(PASSAGES, [])
    hashes, owners, targets = (joined(unpack(owned, c, k), k) for c, k in (("hashes", np.uint64), ("docs", np.int64), ("targets", np.int32)))
    order = np.argsort(hashes, kind="stable")
    hashes, owners, targets = hashes[order], owners[order], targets[order]
    texts, ids = by_id(docs)
    rows, at = [], 0
    for part in sliced(texts):
        phrases = Phrases(part, size)
        low, high = np.searchsorted(hashes, phrases.hashes), np.searchsorted(hashes, phrases.hashes, side="right")
        mine = np.flatnonzero(high > low)
        mine = mine[owners[low[mine]] == ids[at + phrases.text[mine]]]
        # A phrase that its document repeats is sent once.
        mine = np.sort(mine[np.unique(phrases.hashes[mine], return_index=True)[1]])
        at += len(part)
        n = (high - low)[mine]
        which = np.repeat(mine, n)
        to = targets[np.repeat(low[mine] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        order = np.lexsort((which, to))
        which, to = which[order], to[order]
        word, text = phrases.word[which], phrases.text[which]
        breaks = np.flatnonzero((np.diff(word) != 1) | (np.diff(to) != 0) | (np.diff(text) != 0)) + 1
        data = phrases.data.tobytes()
        for a, b in zip([0, *breaks.tolist()], [*breaks.tolist(), len(which)]):
            if b > a:
                rows.append((int(to[a]), int(ids[at - len(part) + text[a]]), data[phrases.starts[word[a]]:phrases.ends[word[b - 1] + size - 1]]))
    return table(PASSAGES, rows)


class PassageFinder:
    """Automaton over the pieces of passages. Words are byte strings read as Latin-1."""

    def __init__(self, passages: list[tuple[int, bytes]], size: int) -> None:
        self.size, self.step = size, (size + 1) // 2
        self.passages = [(owner, text.split()) for owner, text in passages]
        pieces: dict[bytes, list[tuple[int, int]]] = {}
        for number, (_, words) in enumerate(self.passages):
            for start in range(0, len(words) - self.step + 1, self.step):
                pieces.setdefault(b" ".join(words[start:start + self.step]), []).append((number, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(f" {piece.decode('latin-1')} ", places)
        if pieces:
            self.automaton.make_automaton()
        self.empty = not pieces

    def repeated(self, doc: int, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Word ranges of ``doc`` that repeat a passage of a document with a smaller id."""
        if self.empty or len(words) < self.size:
            return
        ends = None
        done: dict[tuple[int, int], int] = {}
        for last, places in self.automaton.iter(f" {b' '.join(words).decode('latin-1')} "):
            ends = ends or list(accumulate(len(w) + 1 for w in words))
            at = bisect_left(ends, last) + 1 - self.step
            for number, start in places:
                owner, passage = self.passages[number]
                if owner >= doc or done.get((number, at - start), 0) > at:
                    continue
                low, high = 0, self.step
                while at > low and start > low and words[at - low - 1] == passage[start - low - 1]:
                    low += 1
                while at + high < len(words) and start + high < len(passage) and words[at + high] == passage[start + high]:
                    high += 1
                done[number, at - start] = at + high
                if low + high >= self.size:
                    yield at - low, at + high


def remove_repeats(docs: pa.Table, passages: pa.Table, size: int) -> pa.Table:
    """Stream a shard's documents through the automaton of its passages."""
    if not len(docs):
        return table(RESULT, [])
    finder = PassageFinder(list(zip(passages["owner"].to_pylist(), passages["passage"].to_pylist())) if len(passages) else [], size)
    rows = []
    for doc, text in zip(docs["doc_id"].to_pylist(), docs["text"].combine_chunks().cast(pa.large_binary())):
        words = (text.as_py() or b"").split()
        keep = bytearray(b"\1") * len(words)
        for start, end in finder.repeated(doc if doc is not None else 2**63, words):
            keep[start:end] = bytes(end - start)
        kept = b" ".join([w for w, k in zip(words, keep) if k])
        rows.append((doc, len(words), keep.count(0), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace")))
    return table(RESULT, rows)


def remove_repeated_phrases(docs: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """Remove every word of a phrase of ``size`` words that also begins in a document with a smaller id.

    ``docs`` has ``doc_id, text``; words are runs without ASCII white space.
    Returns one row per input row: ``doc_id, n_words, n_removed, kept_sha256,
    kept_text`` (kept words joined by one space). Phrases are judged on the
    input. Null and empty texts have no words. Rows without an id count as
    later than all others; rows with the same id never remove each other's words.
    """
    ship_package()
    ranges = shuffle_partitions(docs.sparkSession)
    texts = sharded(docs)
    sent = texts.groupBy("shard").applyInArrow(
        lambda t: send_phrases(t, size, ranges), "range int, shard int, hashes binary, docs binary, counts binary")
    owned = sent.groupBy("range").applyInArrow(settle_owners, "shard int, hashes binary, docs binary, targets binary")
    passages = texts.groupBy("shard").cogroup(owned.groupBy("shard")).applyInArrow(
        lambda t, o: cut_passages(t, o, size), "shard int, owner bigint, passage binary")
    return texts.groupBy("shard").cogroup(passages.groupBy("shard")).applyInArrow(
        lambda t, p: remove_repeats(t, p, size), "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string")


def documents_without_repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and digests of the whole ``documents`` table after removal of repeated phrases."""
    return remove_repeated_phrases(read_table(spark, folder, "documents")).drop("kept_text")
