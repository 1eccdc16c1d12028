"""Search for edited test items against plain dynamic programming, on made-up letters."""

from __future__ import annotations

import random

from camflow.llm.decontamination import ItemFinder, find_test_items


def least_edits(item, text):
    """Edits between ``item`` and the part of ``text`` nearest to it."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, other in enumerate(text, 1):
            last, row[j] = row[j], min(last + (letter != other), row[j] + 1, row[j - 1] + 1)
    return min(row)


def edited(rng, item, edits, at_start):
    letters = list(item)
    for _ in range(edits):
        i = 0 if at_start else rng.randrange(len(letters))
        kind = 0 if at_start else rng.randrange(3)
        if kind == 0:
            del letters[i]
        elif kind == 1:
            letters.insert(i, rng.choice("abcd"))
        else:
            letters[i] = rng.choice("abcd")
    return "".join(letters)


def test_finds_what_dynamic_programming_finds():
    rng = random.Random(8)
    word = lambda n: "".join(rng.choices("abcd", k=n))
    for _ in range(60):
        items = [(i, word(rng.randint(10, 60))) for i in range(4)]
        finder = ItemFinder(items, 0.1)
        for _ in range(12):
            item, edits = rng.choice(items)[1], rng.randint(0, 7)
            cut = edited(rng, item, min(edits, len(item) - 1), rng.random() < 0.3)
            text = rng.choice(["", word(20)]) + cut + rng.choice(["", word(20)])
            expected = {i for i, t in items if least_edits(t, text) <= len(t) // 10}
            assert {hit[0] for hit in finder.find(text)} == expected, (items, text)


def test_item_without_its_first_letters_at_the_start_of_a_text(spark):
    item = "which of these rivers does not flow into the northern sea or one of its bays by itself"
    docs = spark.createDataFrame([(1, item[2:]), (2, item[:-3]), (3, "long " * 40_000 + item[5:]), (4, item[20:]), (5, None), (5, "")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = find_test_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 7, 2), (2, 7, 3), (3, 7, 5)]
    assert find_test_items(docs.where("false"), items).count() == find_test_items(docs, items.where("false")).count() == 0
