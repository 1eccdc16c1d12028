"""Find and collapse periodic runs of words: text that repeats itself in a row.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, at least ``MIN_REPEATS`` periods and ``MIN_WORDS`` words long, that no
neighbouring word extends.

Runs are enumerated on a harmonic grid: a run of period q always covers one of
the places 0, s, 2s, ... for a step s of about three periods, so all periods
together need about n log n places. At each place the longest common extension
(LCE) of the text and itself q words later, in both directions, gives the run.

LCEs come from a difference cover. Its positions, 3 of every 7, are chosen so
that any two places reach two covered ones after the same few words. Only the
covered suffixes are sorted; two places compare words up to the first covered
pair and read the rest from a range minimum over the sorted suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camflow.llm.text_arrays import sliced
from camflow.shipping import ship_package

MIN_REPEATS = 4
MIN_WORDS = 6

# Every difference modulo 7 occurs between two of these.
COVER_SIZE = 7
COVER = (0, 1, 3)
IN_COVER = np.isin(np.arange(COVER_SIZE), COVER)
# Words from places i and j (modulo 7) to the first pair of covered ones.
TO_COVER = np.array([[next(d for d in range(COVER_SIZE) if IN_COVER[(i + d) % COVER_SIZE] and IN_COVER[(j + d) % COVER_SIZE])
                      for j in range(COVER_SIZE)] for i in range(COVER_SIZE)])
# Places of the grid that are looked at together.
GRID_BLOCK = 1 << 20
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class Extensions:
    """Longest common extensions inside texts of numbered words.

    ``words`` are non-negative numbers of the words of many texts; ``ends``
    gives for every word where its text ends.
    """

    def __init__(self, words: np.ndarray, ends: np.ndarray) -> None:
        self.ends, n = ends, len(words)
        # Behind the last word and behind each text no comparison goes on.
        self.words = np.concatenate([words, np.full(COVER_SIZE, -1, words.dtype)])
        self.places = np.flatnonzero(IN_COVER[np.arange(n) % COVER_SIZE])
        self._sort()

    def _sort(self) -> None:
        """Order the covered suffixes of each text by prefix doubling and keep common lengths of neighbours."""
        places, ends = self.places, self.ends[self.places]
        # A place's index among the covered ones, to look up the rank of the one a multiple of 7 further on.
        index = np.full(len(self.words), -1, np.int64)
        index[places] = np.arange(len(places))
        rank = np.unique(ends, return_inverse=True)[1].astype(np.int64)
        for i in range(COVER_SIZE):
            at = places + i
            word = np.where(at < ends, self.words[np.minimum(at, len(self.words) - 1)], -1) + 1
            rank = np.unique(rank * (int(self.words.max(initial=0)) + 2) + word, return_inverse=True)[1]
        self.levels, step = [(COVER_SIZE, rank)], COVER_SIZE
        while len(rank) and rank.max() + 1 < len(rank):
            at = places + step
            next_rank = np.where(at < ends, rank[index[np.minimum(at, len(self.words) - 1)]], -1) + 1
            rank = np.unique(rank * (len(rank) + 1) + next_rank, return_inverse=True)[1]
            step *= 2
            self.levels.append((step, rank))
        self.rank = rank
        order = np.argsort(rank, kind="stable")
        self.minima = [self._common(places[order[:-1]], places[order[1:]], index)]
        # Texts are apart in the order, so a query spans at most one text.
        most = int(np.bincount(np.unique(ends, return_inverse=True)[1]).max(initial=0)) if len(places) else 0
        width = 1
        while 2 * width <= most:
            row = self.minima[-1]
            self.minima.append(np.minimum(row[:-width], row[width:]) if len(row) > width else row)
            width *= 2
        self.index = index
        del self.levels

    def _common(self, a: np.ndarray, b: np.ndarray, index: np.ndarray) -> np.ndarray:
        """Common length of covered suffixes, from equal ranks of falling lengths, then word by word."""
        length = np.zeros(len(a), np.int64)
        room = np.where(self.ends[a] == self.ends[b], self.ends[a] - np.maximum(a, b), 0)
        for step, rank in reversed(self.levels):
            fits = np.flatnonzero(length + step <= room)
            same = rank[index[a[fits] + length[fits]]] == rank[index[b[fits] + length[fits]]]
            length[fits[same]] += step
        return length + self._compare(a + length, b + length, np.minimum(room - length, COVER_SIZE))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, counted up to ``most``, which is at most 7."""
        length, going = np.zeros(len(a), np.int64), np.arange(len(a))
        for i in range(COVER_SIZE):
            going = going[most[going] > i]
            going = going[self.words[a[going] + i] == self.words[b[going] + i]]
            length[going] += 1
        return length

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from ``a[k]`` and ``b[k]`` on, where ``a[k] < b[k]`` lie in one text."""
        room = self.ends[a] - b
        ahead = TO_COVER[a % COVER_SIZE, b % COVER_SIZE]
        length = self._compare(a, b, np.minimum(ahead, room))
        on = np.flatnonzero((length == ahead) & (room > ahead))
        x, y = self.rank[self.index[a[on] + ahead[on]]], self.rank[self.index[b[on] + ahead[on]]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            here = level == k
            row = self.minima[k]
            length[on[here]] += np.minimum(row[low[here]], row[high[here] - (1 << k)])
        return length


def grid(lengths: np.ndarray, begins: np.ndarray, repeats: int, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of ``(place, period)`` that meet every run of texts of these lengths."""
    places, periods, held = [], [], 0
    for q in range(1, int(lengths.max(initial=0)) // repeats + 1):
        least = max(shortest, repeats * q)
        fits = lengths >= least
        lengths, begins = lengths[fits], begins[fits]
        # The places whose word equals the one a period later form a stretch of least - q or more.
        step = least - q
        each = (lengths - q - 1) // step + 1
        first = np.repeat(np.cumsum(each) - each, each)
        places.append(np.repeat(begins, each) + (np.arange(each.sum()) - first) * step)
        periods.append(np.full(len(places[-1]), q))
        held += len(places[-1])
        if held >= GRID_BLOCK:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, counts: np.ndarray, repeats: int = MIN_REPEATS,
              shortest: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, period)`` of all runs of texts laid end to end.

    ``words``: one number per word, ``counts``: words of each text. Sorted by
    start, then period; starts count from the first word of the first text.
    """
    text_ends = np.cumsum(counts)
    ends, begins = np.repeat(text_ends, counts), text_ends - counts
    found = []
    n = len(words)
    forward = backward = None
    for place, q in grid(counts, begins, repeats, shortest):
        # Most places differ from the word a period later and meet no run.
        same = words[place] == words[place + q]
        place, q = place[same], q[same]
        if not len(place):
            continue
        if forward is None:
            forward = Extensions(words, ends)
            backward = Extensions(words[::-1], n - np.repeat(begins, counts)[::-1])
        right = forward.common(place, place + q)
        # The same text read backwards, from the word before each place.
        inner = np.flatnonzero(place > ends[place] - counts[np.searchsorted(text_ends, place, side="right")])
        left = np.zeros(len(place), np.int64)
        left[inner] = backward.common(n - (place + q)[inner], n - place[inner])
        length = left + right + q
        run = length >= np.maximum(shortest, repeats * q)
        found.append(np.stack([place[run] - left[run], length[run], q[run]]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, length, period = np.concatenate(found, axis=1)
    # A run also shows at multiples of its period: the smallest counts.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapse(texts: pa.Array, repeats: int, shortest: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Word counts, runs and collapsed texts of a slice of texts."""
    # Bytes split at ASCII white space only.
    split = [(text.as_py() or b"").split() for text in texts.cast(pa.large_binary())]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    spelled = np.empty(counts.sum(), object)
    spelled[:] = list(chain.from_iterable(split))
    words = pd.factorize(spelled)[0]
    run_start, length, period = find_runs(words, counts, repeats, shortest)
    begins = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(split)), counts)[run_start]
    runs = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(split)))]), pa.int32()),
        pa.StructArray.from_arrays([pa.array(run_start - begins[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"]))
    # Every word of a run after its first period goes.
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, run_start + period, 1)
    np.add.at(change, run_start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    for i in np.unique(owner).tolist():
        split[i] = list(compress(split[i], kept[begins[i]:begins[i] + counts[i]].tolist()))
    collapsed = [b" ".join(text).decode() for text in split]
    return pa.array(counts), runs, pa.array(collapsed, pa.string())


def collapse_runs(docs: DataFrame, repeats: int = MIN_REPEATS, shortest: int = MIN_WORDS) -> DataFrame:
    """Find the periodic runs of every text and keep only the first period of each.

    ``docs`` has ``doc_id, text``; other columns are ignored, and repeated rows
    each get their row. Returns ``doc_id, n_words``, ``runs`` (``start, length,
    period`` in words, by start, then period) and ``collapsed`` (the kept words
    joined by one space). Null and empty texts have no words and no runs.
    Runs never cross texts. A task needs about 200 bytes of memory per word of
    its longest text.
    """
    ship_package()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch):
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *_collapse(part["text"], repeats, shortest)], ["doc_id", "n_words", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_words bigint, runs {RUNS}, collapsed string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per document: number of runs, its most repeated run, and digests of all runs and of the collapsed text.

    ``collapsed`` is the result of ``collapse_runs``. The most repeated run has
    the most periods; ties go to the smallest start, then period.
    """
    def more_repeated(best: Column, run: Column) -> Column:
        # Runs come by start, then period, so the first of equal ones stays.
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    best = F.aggregate("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), more_repeated)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return collapsed.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.*",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
