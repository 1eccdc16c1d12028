"""Conversation repairs against a shortest-path search. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

import numpy as np
import pytest

from camflow.llm.conversation_repair import GRAMMAR_SYMBOLS, Grammar, conversation_digests, repair_conversations

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def slow_repair(turns):
    """Cheapest ``(cost, audit)`` of ``(role initial, fault)`` turns; faults: 0 none, 1 truncated, 2 and 3 must go."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, state = heapq.heappop(heap)
        if i == len(turns) and state in ("", "a"):
            return cost, audit
        if (i, state) in seen:
            continue
        seen.add((i, state))
        heapq.heappush(heap, (cost + 3, audit + "I", i, NEXT[state]))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state))
            if fault < 2:
                heapq.heappush(heap, (cost + 3 + 3 * fault, audit + "R", i + 1, NEXT[state]))
                if role == NEXT[state] or (role == "s" and state == ""):
                    heapq.heappush(heap, (cost + 3 * fault, audit + "K", i + 1, role))


def symbols(turns):
    return np.array([2 if fault > 1 else "suao".index(role) * 4 + fault for role, fault in turns], np.int64)


def test_cheapest_repairs_equal_a_shortest_path():
    rng = random.Random(3)
    texts = [[(rng.choice("suaaauo"), rng.choice([0, 0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(0, 14))] for _ in range(1500)]
    # Longer than one grammar covers, and regular enough to compress well.
    texts.append([("s", 0)] + [("u", 0), ("a", 0), ("a", 1)] * (GRAMMAR_SYMBOLS // 2))
    assert Grammar().repairs([symbols(t) for t in texts]) == [slow_repair(t) for t in texts]


def expected(turns):
    convs, out = defaultdict(list), {}
    for conv, turn, role, text in turns:
        convs[conv].append((turn, role, text))
    for conv, rows in convs.items():
        rows.sort(key=lambda r: (r[0] is not None, r[0]))
        seen, found = set(), []
        for turn, role, text in rows:
            said = (text or "").rstrip(" \t\n\x0b\f\r")
            found.append(((role or "?")[0], 2 if not said else 3 if (role, text) in seen else int(said[-1] not in ".!?")))
            seen.add((role, text))
        faults = [f for _, f in found]
        numbers = {r[0] for r in rows} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(found, found[1:]))
        cost, audit = slow_repair(found)
        state, repaired, left = "", [], iter(rows)
        for edit in audit:
            row = None if edit == "I" else next(left)
            if edit != "D":
                state = row[1][0] if edit == "K" else NEXT[state]
                repaired.append((edit, row[1] if edit == "K" else NAMES[state], "" if edit == "I" else row[2]))
        out[conv] = (gaps, faults.count(2), faults.count(3), faults.count(1), illegal, cost, audit), repaired
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_conversations(spark, seed):
    rng, turns = random.Random(seed), []
    for conv in [None, *range(60)]:
        # One conversation is far longer than the others and spreads over several sorted parts.
        numbers = rng.sample(range(900), 700) if conv == 7 else [None, *sorted(rng.sample(range(12), rng.randint(0, 8)))]
        turns += [(conv, n, rng.choice(["system", "user", "assistant", "assistant", "tool", None]),
                   rng.choice([f"Said {rng.randint(0, 9)}.", "Cut", "Why?", " \n", "", None])) for n in numbers]
    rows = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, place int")
    report, repaired = repair_conversations(rows)
    want = expected(turns)
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == {c: w for c, (w, _) in want.items()}
    got = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: r.position):
        got[r.conv_id].append((r.edit, r.role, r.text))
    assert dict(got) == {c: r for c, (_, r) in want.items() if r}
    assert {r.conv_id for r in conversation_digests(repaired).collect()} == set(got)


def test_empty_table(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
