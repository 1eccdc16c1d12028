"""Test items found in training documents, with a bounded number of edits.

An item with at most ``k`` edits still holds one of ``k + 1`` pieces of the
item unchanged. One automaton finds all exact pieces of all items in a single
pass over a text; only around those hits does Myers' bit-parallel algorithm
compute the edit distance, with one integer as the whole column of the
distance table.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camflow.llm.tables import read_table
from camflow.shipping import ship_package

EDIT_RATE = 0.08
# Characters of test items in one automaton; more items take further passes.
BLOCK_CHARS = 4_000_000


def folded(text: str) -> str:
    """Lower case, runs of white space as one space."""
    return " ".join(text.lower().split())


def best_end(item: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``item`` and any part of ``text``, and the
    first end position where it is reached (Myers' algorithm)."""
    masks: dict[str, int] = {}
    for i, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, score = full, 0, len(item)
    best, end = score, 0
    for i, letter in enumerate(text, 1):
        match = masks.get(letter, 0)
        diagonal = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        if score < best:
            best, end = score, i
    return best, end


class ItemFinder:
    """Automaton over the pieces of ``(item_id, text)`` items."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float) -> None:
        self.items, pieces = [], {}
        for item_id, text in items:
            text = folded(text)
            if not text:
                continue
            budget = int(len(text) * edit_rate)
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((len(self.items), start))
            self.items.append((item_id, text, budget))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """``(item_id, start, end, edits)`` of items in a folded text; the
        start is where an unedited item would begin."""
        if not self.items or not text:
            return
        places: dict[int, set[int]] = {}
        for last, (length, found) in self.automaton.iter(text):
            for item, start in found:
                places.setdefault(item, set()).add(last + 1 - length - start)
        for item, starts in sorted(places.items()):
            item_id, wanted, budget = self.items[item]
            # An item whose first letters are missing begins before the text.
            checked = found_to = -2 * len(wanted)
            for start in sorted(starts):
                # One check covers all begins within the budget's reach; repeats of an item count apart.
                if start <= checked + budget or start < found_to:
                    continue
                checked = start
                low = max(0, start - budget)
                part = text[low:start + len(wanted) + 2 * budget]
                edits, end = (0, len(wanted) + start - low) if start >= 0 and text.startswith(wanted, start) else best_end(wanted, part)
                if edits <= budget:
                    found_to = low + end
                    yield item_id, max(0, found_to - len(wanted)), found_to, edits


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The test items in blocks of bounded size."""
    block, chars = [], 0
    for item_id, text in items.toLocalIterator():
        if block and chars + len(text) > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append((item_id, text))
        chars += len(text)
    yield block


def find_test_items(docs: DataFrame, items: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """Occurrences of ``items`` (``item_id, text``) in ``docs`` (``doc_id, text``).

    Returns ``doc_id, item_id, start, end, edits``: one row per occurrence
    within ``edit_rate`` edits per character. Case and white space do not
    count; positions refer to the text without them. Null or empty texts and
    items match nothing. Repeated documents and items are each reported.
    """
    ship_package()
    texts, found = docs.select("doc_id", "text"), None
    for block in item_blocks(items.where("text is not null").select("item_id", "text")):
        def run(batches: Iterator[pa.RecordBatch], block: list[tuple[int, str]] = block) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(block, edit_rate)
            for batch in batches:
                rows = [(doc, *hit) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                        for hit in finder.find(folded(text.as_py() or ""))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], pa.int64()) for i in range(5)], ["doc_id", "item_id", "start", "end", "edits"])

        hits = texts.mapInArrow(run, "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint")
        found = hits if found is None else found.unionAll(hits)
    return found


def drop_documents_with_test_items(docs: DataFrame, items: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """``docs`` without the documents that hold a test item; rows without an id stay."""
    leaked = find_test_items(docs, items, edit_rate).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def leaked_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` in every whole text of ``documents``."""
    return find_test_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
