"""Periodic runs against a word-by-word search, on small made-up texts and odd ones."""

from __future__ import annotations

import random
import re

import numpy as np

from camflow.llm.periodic_runs import collapse_runs, find_runs, run_digests


def slow_runs(words, repeats=4, shortest=6):
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(shortest, repeats * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up(rng, letters, most):
    words, size = [], rng.randint(0, most)
    while len(words) < size:
        unit = [rng.choice(letters) for _ in range(rng.randint(1, 9))]
        words += (unit * rng.randint(1, 7))[:rng.randint(1, 60)]
    return words


def test_runs_of_many_texts_equal_a_slow_search():
    rng = random.Random(5)
    for _ in range(150):
        texts = [made_up(rng, range(3), 80) for _ in range(rng.randint(1, 6))]
        found = find_runs(np.array(sum(texts, []), np.int64), np.array([len(t) for t in texts]))
        expected, begin = [], 0
        for text in texts:
            expected += [(begin + start, length, q) for start, length, q in slow_runs(text)]
            begin += len(text)
        assert list(zip(*(c.tolist() for c in found))) == expected


def test_only_the_first_period_stays(spark):
    rng = random.Random(6)
    texts = [" ".join(made_up(rng, ["a", "b", "é"], 60)) for _ in range(40)]
    texts += [None, "", " \n\t", "a a " * 8, "x " * 6, "x " * 5, "long text " * 30_000]
    # The last row repeats an id, and the table has a column named like a result.
    rows = [*enumerate(texts), (0, texts[0]), (None, "b b b b b b b")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, runs string")
    found = collapse_runs(docs).collect()
    assert len(found) == len(rows)
    for (doc, text), row in zip(sorted(rows, key=repr), sorted(found, key=lambda r: repr((r.doc_id, dict(rows).get(r.doc_id))))):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = slow_runs(words) if len(words) < 1000 else [(0, len(words), 2)]
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert (row.doc_id, row.n_words, [tuple(r) for r in row.runs]) == (doc, len(words), runs)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_most_repeated_run(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b c c c c c c d d d d d d"), (2, "no run")], "doc_id long, text string")
    first, second = run_digests(collapse_runs(docs)).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 8, 6, 1, 6000)
    assert (second.n_runs, second.start, second.exponent_milli) == (0, None, None)


def test_empty_table(spark):
    assert run_digests(collapse_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
