"""Removal of repeated text against brute force, on small made-up rows and with odd ones."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from camflow.llm.byte_dedup import remove_repeated_bytes
from camflow.llm.exact_dedup import DUPLICATE_DOCUMENTS_SQL, exact_duplicates
from camflow.llm.line_dedup import DOCUMENTS_WITHOUT_REPEATED_LINES_SQL, drop_repeated_lines
from camflow.llm.near_duplicates import near_duplicate_groups, parity_bits
from camflow.llm.phrase_dedup import remove_repeated_phrases

SCHEMA = "doc_id long, text string"
ODD = [(9000, None), (9001, ""), (9002, "a b"), (9003, "A  b\n"), (9004, "é " * 30), (9005, " \n\t ")]


def words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def made_up(seed, letters, n=80, longest=30):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(letters, k=rng.randint(0, longest)))) for i in rng.sample(range(1000), n)] + ODD


def test_phrases(spark):
    rows, size, first, expected = made_up(1, "ab"), 5, {}, {}
    for doc, text in sorted(rows):
        for i in range(len(words(text)) - size + 1):
            first.setdefault(tuple(words(text)[i:i + size]), doc)
    for doc, text in rows:
        w = words(text)
        gone = {i + k for i in range(len(w) - size + 1) if first[tuple(w[i:i + size])] < doc for k in range(size)}
        expected[doc] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    found = remove_repeated_phrases(spark.createDataFrame(rows, SCHEMA), size).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected


def test_byte_strings(spark):
    rows, size = made_up(2, "ab") + [(None, "ab" * 20)], 10
    texts = [(doc, (text or "").encode()) for doc, text in rows]
    counts = Counter(t[i:i + size] for _, t in texts for i in range(len(t) - size + 1))
    expected = []
    for doc, t in texts:
        gone = {i + k for i in range(len(t) - size + 1) if counts[t[i:i + size]] > 1 for k in range(size)}
        expected.append((doc, len(t), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(t) if i not in gone)))
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(
        spark.createDataFrame(rows, SCHEMA), size).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_near_duplicates(spark):
    rng = random.Random(3)
    bases, rows = [[rng.choice("abcdefgh") for _ in range(40)] for _ in range(6)], list(ODD)
    for doc in rng.sample(range(5000), 120):
        w = list(rng.choice(bases))
        for _ in range(rng.randint(0, 3)):
            w[rng.randrange(40)] = rng.choice("ABxyz")
        rows.append((doc, " ".join(w[:rng.choice((40, 40, 38, 3))])))
    sets, holders, parent = {}, defaultdict(list), {doc: doc for doc, _ in rows}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for doc, text in sorted(rows):
        w = [x.lower() if x.isascii() else x for x in words(text)]
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
        common = Counter(other for s in sets[doc] for other in holders[s])
        for other, n in common.items():
            if 100 * n >= 75 * (len(sets[doc]) + len(sets[other]) - n):
                a, b = sorted((root(doc), root(other)))
                parent[b] = a
        for s in sets[doc]:
            holders[s].append(doc)
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {doc: (len(s), root(doc)) for doc, s in sets.items()}


@pytest.mark.parametrize("job, sql", [
    (exact_duplicates, DUPLICATE_DOCUMENTS_SQL), (drop_repeated_lines, DOCUMENTS_WITHOUT_REPEATED_LINES_SQL)])
def test_against_sql(spark, sf_small, job, sql):
    path = f"{sf_small}/documents.parquet"
    with duckdb.connect() as db:
        db.execute(f"create view documents as select * from read_parquet('{path}')")
        result = db.execute(sql)
        columns = [c[0] for c in result.description]
        assert Counter(map(tuple, job(spark.read.parquet(path)).select(columns).collect())) == Counter(result.fetchall())


def test_short_lines_go_wherever_they_repeat(spark):
    # Made-up pages: a short footer between different lines, and marks that repeat alone or with a neighbour.
    rows = [(1, "one\nShare this\n}\n--\nend é"), (2, "two\nShare this\n\nthree\n}"), (3, "Share this\nfour\n7\n}\n--"), (4, "7\n}\nfive\né")]
    found = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in found} == {
        1: (rows[0][1], 0), 2: ("two\n\nthree\n}", 1), 3: ("four\n7", 3), 4: ("five\né", 2)}


def test_empty_tables_and_extra_columns(spark):
    empty = spark.createDataFrame([], SCHEMA + ", lines_removed int, digest string")
    for job in (exact_duplicates, drop_repeated_lines, near_duplicate_groups, remove_repeated_bytes, remove_repeated_phrases):
        assert job(empty).count() == 0
    clash = spark.createDataFrame([(1, "x" * 50, 7), (2, "x" * 50, 7), (None, None, 7)], SCHEMA + ", lines_removed int")
    assert sorted((r.doc_id or 0, r.text, r.lines_removed) for r in drop_repeated_lines(clash).collect()) == [
        (0, None, 0), (1, "x" * 50, 0), (2, "", 1)]


def test_parity_bits_never_exceed_the_differing_shingles():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 2**63, n).astype(np.uint64)) for n in (0, 3, 200, 900)]
    sets.append(np.unique(np.append(sets[2][:180], sets[3][:30])))
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bits = parity_bits(owners, np.concatenate(sets), len(sets))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets):
            assert sum(int(x).bit_count() for x in (bits[a] ^ bits[b]).view(np.uint64)) <= len(np.setxor1d(one, other))
