"""Mixing of sources: targets, rates and copies on small made-up tables."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from camflow.llm.mixing import OVERHEAD, mix_sources, repeat_documents, source_targets

SCHEMA = "doc_id long, source string, text string"


def shared_out(sizes, weights=(1, 2, 3), most=3):
    """Share all words by weight, again and again, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in order}
        above = {s for s in order if target[s] > most * sizes[s] * (1 + 1e-12)}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("seed", range(3))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 1, 50, 1000, 4000]) for s in ["", "B", "a", "é", "\U0001f600", "￿", "z", None]}
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(shared_out(sizes))


def made_up(n=3000):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "a", "a", "b", "c", None]), "word " * int(rng.lognormvariate(3.5, 1))) for i in range(n)]
    return rows + [(n, "tiny", "one two"), (n + 1, "silent", None), (n + 2, "silent", " \n"), (n + 3, "a", "long " * 5000)]


def test_mix_reaches_its_targets_with_tilted_rates(spark):
    rows = made_up()
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in mix) == [r[0] for r in rows]
    sources = defaultdict(list)
    for r in mix:
        assert r.size == len((rows[r.doc_id][2] or "").split()) and 0 <= r.copies <= 3 and abs(r.copies - r.rate) < 1.5
        sources[r.source].append(r)
    for source, found in sources.items():
        target = found[0].target
        assert sum(r.size for r in found) == found[0].source_size
        assert sum(r.size * r.rate for r in found) == pytest.approx(target, rel=1e-5)
        # Whole copies miss the target by less than one document.
        assert abs(sum(r.size * r.copies for r in found) - target) <= max(r.size for r in found)
        # One multiplier explains the rates of a source.
        tilts = [math.log(r.rate) * (r.size + OVERHEAD) / r.size for r in found if r.size >= 20 and r.rate < 3]
        assert not tilts or max(tilts) - min(tilts) < 1e-5
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(again, key=lambda r: r.doc_id) == sorted(mix, key=lambda r: r.doc_id)


def test_repeated_documents(spark):
    docs = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z"), (None, "w")], "doc_id long, text string")
    mix = spark.createDataFrame([(1, 0), (2, 3), (3, 1), (None, 1)], "doc_id long, copies long")
    assert sorted(r.text for r in repeat_documents(docs, mix).collect()) == ["y", "y", "y", "z"]


def test_odd_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, None, None), (1, "a", "x y"), (1, "a", "x y")]
    docs = spark.createDataFrame([(*r, 5.0, 1) for r in rows], SCHEMA + ", target double, key int")
    assert sorted((r.size, r.copies) for r in mix_sources(docs).collect()) == [(0, 1), (2, 1), (2, 1)]
