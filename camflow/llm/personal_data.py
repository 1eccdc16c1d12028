"""Personal data in text: fixed patterns, and a semi-Markov model for the rest.

Email addresses, IP addresses, card and phone numbers that follow strict
patterns are always reported. Around digits and at-signs a semi-Markov
conditional random field looks for more: it scores whole candidate segments,
such as the number of digits or the balance of letters in all of them, and a
dynamic program over entities of bounded length chooses boundaries and kinds
together. It adds secrets, and numbers written in other ways.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from camflow.llm.personal_data_examples import EXAMPLES
from camflow.llm.tables import read_table
from camflow.shipping import ship_package

KINDS = ("email", "ip", "card", "phone", "secret")
PATTERN_KINDS = KINDS[:4]
Span = tuple[str, int, int]

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# The look-behind only spares retries inside a run of digits that has failed.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        # Nothing before this sign can belong to a later match.
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Matches of the strict patterns, by kind and then position."""
    found = [("email", *span) for span in email_spans(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text)
              if m.end() - m.start() >= 13 and 13 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return found


# The model reads tokens: runs of letters and digits, and single other marks.
TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
LONGEST_ENTITY = 14  # tokens
AROUND = 6  # tokens read before and after a digit or at-sign
SCORED_AT_ONCE = 400  # first tokens of the segments whose features are held at a time
SECRET_NAMES = frozenset({"token", "key", "password", "passwd", "secret", "pwd", "apikey"})


def segment_features(text: str, tokens: list[tuple[int, int]], first: int, last: int) -> list[float]:
    """Features of the whole span of tokens ``first`` to ``last``."""
    start, end = tokens[first][0], tokens[last][1]
    span = text[start:end]
    digits = digits_of(span)
    letters = sum(c.isalpha() for c in span)
    spaces = span.count(" ") + span.count("\n")
    before = text[max(0, start - 24):start].rstrip(" \"'")
    name = re.search(r"([a-z]+)\s*[=:]$", before.lower())
    parts = span.split(".")
    whole = span[0].isalnum() and span[-1].isalnum()
    random_like = len(span) >= 16 and spaces == 0 and span.isalnum() and len(digits) >= 3 and letters >= 3
    return [
        1.0,
        float(first == last),
        float(span.count("@") == 1 and spaces == 0 and "." in span.partition("@")[2] and span[0] != "@" and whole),
        float(len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) <= 3 and int(p) < 256 for p in parts)),
        float(13 <= len(digits) <= 19 and not letters and whole and set(span) <= set("0123456789 -") and passes_luhn(digits)),
        float(9 <= len(digits) <= 15 and not letters and span[0] == "+" and span[-1].isdigit()),
        float(len(digits) == 10 and not letters and bool(re.fullmatch(r"\(?\d{3}\)?[ -]\d{3}[ -]\d{4}", span))),
        float(random_like),
        float(random_like and name is not None and name[1] in SECRET_NAMES),
        float(start > 0 and text[start - 1] in "+.@-_%" or end < len(text) - 1 and text[end] in "@-_%." and text[end + 1].isalnum()),
        float(not whole),
        math.log1p(last - first),
        float(letters > 0 and len(digits) == 0),
        float(spaces > 0),
    ]


FEATURES = 14


class EntityModel:
    """Semi-Markov conditional random field. Segments outside entities are single tokens with score 0."""

    def __init__(self) -> None:
        self.weights = np.zeros((FEATURES, len(KINDS)))

    def segments(self, text: str, tokens: list[tuple[int, int]], begins: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``first, last`` and features of the candidate segments that start in
        the first ``begins`` tokens (default: all); each has a digit or an at-sign."""
        marked = np.cumsum([0] + [any("0" <= c <= "9" or c == "@" for c in text[a:b]) for a, b in tokens])
        pairs = [(i, j) for i in range(len(tokens) if begins is None else begins) for j in range(i, min(len(tokens), i + LONGEST_ENTITY))
                 if marked[j + 1] > marked[i] and tokens[j][1] - tokens[i][0] <= 200]
        rows = [segment_features(text, tokens, i, j) for i, j in pairs]
        first, last = np.array(pairs, int).reshape(-1, 2).T
        return first, last, np.array(rows).reshape(-1, FEATURES)

    def decode(self, text: str, tokens: list[tuple[int, int]]) -> list[Span]:
        """The best segmentation's entities."""
        ending: dict[int, list[tuple[int, float, int]]] = {}
        for start in range(0, len(tokens), SCORED_AT_ONCE):
            # Segments may reach past the tokens they start in, so none is lost between two parts.
            part = tokens[start:start + SCORED_AT_ONCE + LONGEST_ENTITY - 1]
            first, last, features = self.segments(text, part, min(SCORED_AT_ONCE, len(part)))
            scores = features @ self.weights
            kinds = scores.argmax(1) if len(scores) else np.zeros(0, int)
            for i, j, kind, row in zip(first.tolist(), last.tolist(), kinds.tolist(), scores):
                if row[kind] > 0:
                    ending.setdefault(start + j, []).append((start + i, float(row[kind]), kind))
        best, step = [0.0], []
        for j in range(len(tokens)):
            top, choice = best[j], None
            for i, score, kind in ending.get(j, ()):
                if best[i] + score > top:
                    top, choice = best[i] + score, (i, kind)
            best.append(top)
            step.append(choice)
        found, j = [], len(tokens)
        while j:
            if step[j - 1] is None:
                j -= 1
            else:
                i, kind = step[j - 1]
                found.append((KINDS[kind], tokens[i][0], tokens[j - 1][1]))
                j = i
        return found[::-1]

    def gradient(self, n: int, first: np.ndarray, last: np.ndarray, features: np.ndarray, truth: dict[tuple[int, int], int]) -> np.ndarray:
        """Gradient of the log likelihood of one line's true segmentation."""
        scores = features @ self.weights
        totals = np.logaddexp.reduce(scores, 1)
        before, after = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        before[0] = after[n] = 0
        by_last, by_first = [[] for _ in range(n)], [[] for _ in range(n)]
        for k, (i, j) in enumerate(zip(first, last)):
            by_last[j].append(k)
            by_first[i].append(k)
        for j in range(n):
            before[j + 1] = np.logaddexp.reduce([before[j], *(before[first[k]] + totals[k] for k in by_last[j])])
        for i in reversed(range(n)):
            after[i] = np.logaddexp.reduce([after[i + 1], *(after[last[k] + 1] + totals[k] for k in by_first[i])])
        expected = np.exp(before[first][:, None] + scores + after[last + 1][:, None] - before[n])
        actual = np.zeros_like(expected)
        for k, pair in enumerate(zip(first.tolist(), last.tolist())):
            if pair in truth:
                actual[k, truth[pair]] = 1
        return features.T @ (actual - expected)


def labelled_line(example: str) -> tuple[str, list[Span]]:
    text, spans = "", []
    for part in re.split(r"(\[\[.*?\]\])", example):
        if part.startswith("[["):
            kind, _, inner = part[2:-2].partition("|")
            spans.append((kind, len(text), len(text) + len(inner)))
            part = inner
        text += part
    return text, spans


@cache
def entity_model() -> EntityModel:
    """The model, trained on the labelled lines (once per process, under a second)."""
    model, lines = EntityModel(), []
    for text, spans in map(labelled_line, EXAMPLES):
        tokens = [m.span() for m in TOKEN.finditer(text)]
        begins, ends = {a: i for i, (a, _) in enumerate(tokens)}, {b: i for i, (_, b) in enumerate(tokens)}
        truth = {(begins[a], ends[b]): KINDS.index(kind) for kind, a, b in spans}
        lines.append((len(tokens), *model.segments(text, tokens), truth))
    for step in range(150):
        slope = sum(model.gradient(*line) for line in lines) - 0.02 * model.weights
        model.weights += 0.3 / (1 + step / 50) * slope / len(lines) ** 0.5
    return model


SIGNS = re.compile(r"[0-9@]")


def regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Tokens around digits and at-signs; a stretch ends where more than ``AROUND`` tokens have none."""
    at, end = SIGNS.search(text), 0
    while at:
        # Entities are at most LONGEST_ENTITY tokens; white-space-free text before the sign is bounded too.
        start = max(end, at.start() - 200)
        tokens = [m.span() for m in TOKEN.finditer(text, start, at.start())][-AROUND:]
        start, quiet, tokens = (tokens[0][0] if tokens else at.start()), 0, []
        for token in TOKEN.finditer(text, start):
            quiet = 0 if SIGNS.search(token[0]) else quiet + 1
            tokens.append(token.span())
            end = token.end()
            if quiet > AROUND and token.start() > at.start():
                break
        yield tokens
        at = SIGNS.search(text, max(end, at.end()))


def added_spans(text: str, known: list[Span], model: EntityModel) -> list[Span]:
    """Spans that the ``model`` finds outside the ``known`` ones."""
    starts, ends, added = [], [], []
    for _, a, b in sorted(known, key=lambda s: s[1]):
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or ends[before - 1] <= start

    for tokens in regions(text):
        if any(free(*t) and SIGNS.search(text, *t) for t in tokens):
            added += [s for s in model.decode(text, tokens) if free(*s[1:])]
    return added


def joined(spans: list[Span]) -> str:
    """``kind:start:end`` of all spans, by kind as listed and then position."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text of ``docs`` (``doc_id, text``).

    One row per input row: ``doc_id``; ``n_email, n_ip, n_card, n_phone``, the
    matches of the strict patterns; ``base_sha256`` of their joined spans;
    ``spans``, these with the model's additions; ``n_added``. Positions count
    characters from 0, ends exclusive. Null texts count as empty.
    """
    ship_package()
    # Trained here and sent along: workers need not have this package.
    model = entity_model()

    def row(text: str) -> tuple:
        if not SIGNS.search(text):
            return 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0
        base = pattern_spans(text)
        more = added_spans(text, base, model)
        counts = [sum(s[0] == kind for s in base) for kind in PATTERN_KINDS]
        return *counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(base + more), len(more)

    types = [pa.int64()] * 4 + [pa.string(), pa.string(), pa.int64()]
    names = ["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_added"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row(text.as_py() or "") for text in batch["text"]]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string, n_added bigint")


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return find_personal_data(read_table(spark, folder, "documents"))
