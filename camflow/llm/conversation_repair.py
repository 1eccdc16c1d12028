"""Repair the structure of conversations at the least cost.

A conversation should consist of an optional system turn and then of user and
assistant turns in alternation, ending with the assistant. Turns can be
missing, blank, repeated or cut short. The cheapest repair keeps, reroles,
deletes and inserts turns; its *audit* has one letter per edit: ``K``, ``R``,
``D``, ``I``. Among equally cheap repairs the audit first in ASCII order counts.

Every turn is reduced to one symbol (role and fault). What a sequence of
symbols does to the state of the repaired conversation is a min-plus matrix:
the least cost, and its audit, from each state to each other. Symbol sequences
are compressed to a grammar by Re-Pair, which replaces the most frequent pair of
neighbours by a new symbol until none occurs twice. Each rule's matrix is the
product of its two parts' and is worked out once for all conversations. Audits
are ropes (pairs of shorter ropes), so rules share their text.

Turns are sorted by ranges, so a conversation of any length spreads over many
tasks. Only its symbols and its audit, a letter per turn, come together in a row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camflow.llm.tables import shuffle_partitions, stored
from camflow.shipping import ship_package

WHITE = " \t\n\x0b\f\r"
SENTENCE_ENDS = ".!?"
REROLE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3

# Symbols: role (system, user, assistant, other) times fault (none, truncated, blank, duplicate).
ROLES, FAULTS = "sua", ("none", "truncated", "blank", "duplicate")
SYMBOLS = "abcdefghijklmnop"

# States of the repaired conversation: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
COMPLETE = (START, ASSISTANT)

# One grammar covers about this many turns; longer conversations are read in pieces.
GRAMMAR_SYMBOLS = 1 << 14
ROPE_LEAF = 64


def rope(a, b):
    """The text of ``a`` and then ``b``: a string while short, else a pair."""
    return a + b if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= ROPE_LEAF else (a, b)


def rope_before(a, b) -> bool:
    """Whether rope ``a`` comes before ``b``; neither is the beginning of the other."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, str) and isinstance(y, str):
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x < y
            if x[n:]:
                left.append(x[n:])
            if y[n:]:
                right.append(y[n:])
            continue
        for stack, part in ((left, x), (right, y)):
            stack.extend((part,) if isinstance(part, str) else (part[1], part[0]))
    return bool(right)


def rope_text(a) -> str:
    parts, stack = [], [a]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            stack.extend((part[1], part[0]))
    return "".join(parts)


def cheaper(a, b):
    """The better of two ``(cost, audit)`` entries; None is impossible."""
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return a if a[0] < b[0] else b
    return a if rope_before(a[1], b[1]) else b


def product(left: list, right: list) -> list:
    """Min-plus product; ``left`` may be one row of a matrix or all of it."""
    out = []
    for row in left:
        new = [None] * len(STATES)
        for middle, entry in enumerate(row):
            if entry is None:
                continue
            for end, step in enumerate(right[middle]):
                if step is not None and (new[end] is None or entry[0] + step[0] <= new[end][0]):
                    new[end] = cheaper((entry[0] + step[0], rope(entry[1], step[1])), new[end])
        out.append(new)
    return out


def _insertions() -> list:
    """Up to two insertions reach every state that insertions can reach."""
    out = [[None] * len(STATES) for _ in STATES]
    for state in STATES:
        at = state
        for n in range(3):
            out[state][at] = out[state][at] or (n * INSERT, "I" * n)
            at = NEXT[at]
    return out


INSERTIONS = _insertions()


def _turn_matrix(symbol: int) -> list:
    """Insertions before one turn and the edit of the turn itself."""
    role, fault = divmod(symbol, len(FAULTS))
    edits = [[None] * len(STATES) for _ in STATES]
    for state in STATES:
        edits[state][state] = (DELETE, "D")
        if fault < 2:
            cut = CUT_SHORT * fault
            edits[state][NEXT[state]] = (REROLE + cut, "R")
            kept = SYSTEM if role == 0 and state == START else NEXT[state] if NEXT[state] == role + 1 and role else None
            if kept is not None:
                edits[state][kept] = cheaper((cut, "K"), edits[state][kept])
    return product(INSERTIONS, edits)


class Grammar:
    """Re-Pair rules and their matrices, shared by all sequences of a task."""

    def __init__(self) -> None:
        self.matrices = [_turn_matrix(s) for s in range(len(SYMBOLS))]
        self.rules: dict[tuple[int, int], int] = {}

    def _rule(self, left: int, right: int) -> int:
        if (left, right) not in self.rules:
            self.rules[left, right] = len(self.matrices)
            self.matrices.append(product(self.matrices[left], self.matrices[right]))
        return self.rules[left, right]

    def compress(self, text: np.ndarray) -> np.ndarray:
        """Replace frequent neighbours until no pair occurs twice; -1 stands between sequences."""
        while len(text) > 1:
            size = len(self.matrices)
            pairs = np.where((text[:-1] >= 0) & (text[1:] >= 0), text[:-1] * size + text[1:], -1)
            values, counts = np.unique(pairs[pairs >= 0], return_counts=True)
            if not len(values) or counts.max() < 2:
                break
            pair = values[counts.argmax()]
            at = np.flatnonzero(pairs == pair)
            if pair // size == pair % size:
                # In a row of equal symbols every other pair counts.
                first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
                begin = np.repeat(at[first], np.diff(np.append(first, len(at))))
                at = at[(at - begin) % 2 == 0]
            text = text.copy()
            text[at] = self._rule(int(pair // size), int(pair % size))
            text = np.delete(text, at + 1)
        return text

    def repairs(self, sequences: list[np.ndarray]) -> list[tuple[int, str]]:
        """Least cost and audit of each symbol sequence."""
        pieces, owners = [], []
        for number, sequence in enumerate(sequences):
            for i in range(0, len(sequence), GRAMMAR_SYMBOLS):
                pieces.append(sequence[i:i + GRAMMAR_SYMBOLS])
                owners.append(number)
        rows = [[[(0, ""), None, None, None]] for _ in sequences]
        begin, held = 0, 0
        for end, piece in enumerate([*pieces, None]):
            if piece is None or held + len(piece) > GRAMMAR_SYMBOLS:
                block = [x for p in pieces[begin:end] for x in (p, [-1])]
                owner = begin
                for symbol in self.compress(np.concatenate(block)).tolist() if block else ():
                    if symbol < 0:
                        owner += 1
                    else:
                        rows[owners[owner]] = product(rows[owners[owner]], self.matrices[symbol])
                begin, held = end, 0
            held += 0 if piece is None else len(piece)
        found = []
        for row in rows:
            done = product(row, INSERTIONS)[0]
            best = cheaper(done[COMPLETE[0]], done[COMPLETE[1]])
            found.append((best[0], rope_text(best[1])))
        return found


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Store the turns with ``place``, which rises within each conversation by turn, null first.

    ``turns`` has ``conv_id, turn, role, text``. Rows of one turn are ordered by
    a hash of role and text. Equal rows may fall into different tasks.
    """
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "__hash", "__spread")]
    return stored(
        turns.select("conv_id", "turn", "role", "text")
        .withColumn("__hash", F.xxhash64("role", "text")).withColumn("__spread", F.rand(1))
        .repartitionByRange(shuffle_partitions(turns.sparkSession), *order).sortWithinPartitions(*order)
        .select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("place")),
        "conversations/turns")


def turn_symbols(ordered: DataFrame) -> DataFrame:
    """``conv_id, place, symbol`` of every turn: its role and its first fault.

    Blank: no character but ASCII white space; duplicate: role and text seen
    earlier in the conversation; truncated: the last such character ends no
    sentence.
    """
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    blank, cut = F.coalesce(end == "", F.lit(True)), ~F.coalesce(end.isin(*SENTENCE_ENDS), F.lit(False))
    role = F.substring("role", 1, 1)
    code = F.coalesce(*[F.when(role == r, F.lit(i)) for i, r in enumerate(ROLES)], F.lit(len(ROLES)))
    first = (
        ordered.where(~blank).groupBy("conv_id", "role", F.sha2("text", 256))
        .agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    )
    rows = ordered.select("conv_id", "place", code.alias("role"), blank.alias("blank"), cut.alias("cut")).join(first, "place", "left")
    fault = F.when(F.col("blank"), 2).when(F.col("first").isNull(), 3).when(F.col("cut"), 1).otherwise(0)
    return rows.select("conv_id", "place", F.substring(F.lit(SYMBOLS), F.col("role") * len(FAULTS) + fault + 1, F.lit(1)).alias("symbol"))


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grammar = Grammar()
    for batch in batches:
        known: dict[bytes, tuple] = {}
        texts = [b"".join(s["symbols"].encode() for s in parts) for parts in batch["parts"].to_pylist()]
        distinct = list(dict.fromkeys(texts))
        codes = [np.frombuffer(t, np.uint8).astype(np.int64) - ord(SYMBOLS[0]) for t in distinct]
        # What must be deleted is one symbol to the grammar, whatever its role and fault.
        for text, code, repair in zip(distinct, codes, grammar.repairs([np.where(c % 4 >= 2, 2, c) for c in codes])):
            role, fault = code // len(FAULTS), np.bincount(code % len(FAULTS), minlength=len(FAULTS)).tolist()
            fine = np.isin(role[:-1] * 4 + role[1:], (1, 6, 9))
            known[text] = (*fault[1:], int((~fine).sum()), *repair)
        columns = list(zip(*(known[t] for t in texts))) or [()] * 6
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["parts"], *[pa.array(c, pa.int64()) for c in columns[:5]], pa.array(columns[5], pa.string())],
            ["conv_id", "parts", "truncated", "blank", "duplicate", "illegal", "cost", "audit"])


def repair_plans(ordered: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation of ``ordered_turns``.

    Returns ``conv_id``, the number of ``blank, duplicate, truncated`` turns (the
    first fault of each), ``illegal`` neighbours (anything but system-user,
    user-assistant, assistant-user), ``cost``, ``audit`` and ``parts``, the
    symbols of the conversation's turns with the place of their first.
    """
    ship_package()
    id_type = ordered.schema["conv_id"].dataType.simpleString()
    parts_type = "array<struct<begin:bigint,symbols:string>>"
    # A sorted part holds consecutive places, so its turns are known by the first.
    parts = (
        turn_symbols(ordered).groupBy("conv_id", F.shiftright("place", 33).alias("part"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "symbol"))).alias("turns"))
        .select("conv_id", F.struct(F.col("turns")[0]["place"].alias("begin"), F.array_join("turns.symbol", "").alias("symbols")).alias("part"))
    )
    return parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts")).mapInArrow(
        _repair_batches,
        f"conv_id {id_type}, parts {parts_type}, truncated bigint, blank bigint, duplicate bigint, illegal bigint, cost bigint, audit string")


def _edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit, with the place of its turn and the role it should have."""
    for batch in batches:
        for conv, parts, audit in zip(batch["conv_id"], batch["parts"].to_pylist(), batch["audit"].to_pylist()):
            letters = np.frombuffer(audit.encode(), np.uint8)
            given, stays = letters != ord("I"), letters != ord("D")
            places = np.zeros(len(letters), np.int64)
            places[given] = np.concatenate([part["begin"] + np.arange(len(part["symbols"])) for part in parts])
            symbols = "".join(part["symbols"] for part in parts)
            opening = np.flatnonzero(stays)[:1]
            after_system = bool(len(opening) and letters[opening[0]] == ord("K")
                                and SYMBOLS.index(symbols[given[:opening[0]].sum()]) < len(FAULTS))
            turn = np.cumsum(stays) - 1 - after_system
            roles = np.where(turn % 2 == 0, "user", "assistant")
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(conv, len(letters)), pa.array(np.arange(len(letters))), pa.array(places, mask=~given),
                 pa.array(list(audit), pa.string()), pa.array(roles.tolist(), pa.string())],
                ["conv_id", "position", "place", "edit", "new_role"])


def repaired_turns(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, position, edit, role, text``.

    ``position`` rises within a conversation; inserted turns have an empty text.
    """
    ship_package()
    id_type = ordered.schema["conv_id"].dataType.simpleString()
    edits = plans.select("conv_id", "parts", "audit").mapInArrow(
        _edit_batches, f"conv_id {id_type}, position bigint, place bigint, edit string, new_role string")
    # Turns are found by their place alone, which no two of them share.
    kept = edits.where("edit in ('K', 'R')").join(ordered.select("place", "role", "text"), "place").select(
        "conv_id", "position", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"), "text")
    return kept.unionByName(edits.where("edit = 'I'").select("conv_id", "position", "edit", F.col("new_role").alias("role"), F.lit("").alias("text")))


def turn_gaps(turns: DataFrame) -> DataFrame:
    """``conv_id, gaps``: turn numbers missing between the first and the last; null turns do not count."""
    return turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = digest = None
    for batch in batches:
        done = []
        for conv, role, text in zip(batch["conv_id"].to_pylist(), batch["role"].to_pylist(), batch["text"].to_pylist()):
            line = f"{role}:{text}".encode()
            if digest is None or conv != now:
                if digest is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = conv, hashlib.sha256(line)
            else:
                digest.update(b"\n" + line)
        yield _digests(batch["conv_id"].type, done)
        last = batch["conv_id"].type
    if digest is not None:
        yield _digests(last, [(now, digest.hexdigest())])


def _digests(id_type: pa.DataType, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], id_type), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "repaired_sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, its turns written ``role:text`` and joined by line breaks.

    Turns are read in order, one batch at a time; a conversation is never held whole.
    """
    ship_package()
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return (
        repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "role", "text")
        .mapInArrow(_digest_batches, f"conv_id {id_type}, repaired_sha256 string")
    )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations of ``turns`` (``conv_id, turn, role, text``; other columns are ignored).

    Returns a report (``conv_id, gaps, blank, duplicate, truncated, illegal,
    cost, audit``, one row per conversation) and the repaired turns (see
    ``repaired_turns``). Rows without ``conv_id`` form one conversation. A role is
    known by its first letter; others, and null ones, must be changed. Null and
    blank texts are deleted, and so are later copies of a turn. Empty tables give
    empty results.
    """
    ordered = ordered_turns(turns)
    plans = stored(repair_plans(ordered), "conversations/plans")
    gaps = turn_gaps(ordered).withColumnRenamed("conv_id", "__conv")
    report = plans.join(gaps, plans["conv_id"].eqNullSafe(gaps["__conv"]))
    return report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), repaired_turns(ordered, plans)
