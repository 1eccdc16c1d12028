"""Parse the label text stored by the legacy frames table.

Two forms occur:

- debug text, ``[`` then label blocks joined by ``, `` then ``]``; each block is
  ``key: value`` lines such as ``mid: "/m/0k4j"``, ``description: "Car"``,
  ``score: 0.95``. Non-ASCII bytes of a description are octal escapes of
  its UTF-8 bytes (``\\303\\237``), quotes and backslashes are escaped;
- JSON, ``[{"description":"Car","score":0.95}]``.

Both are parsed with built-in expressions. ``[]`` is valid in both forms and
is reported as JSON.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from camflow.schemas import SCORED_LABELS

TEXT_FORM = r"^\[(?:[a-z_]+: [^\n]*\n)+(?:, (?:[a-z_]+: [^\n]*\n)+)*\]\z"
DESCRIPTION_LINE = r'(?m)^description: "((?:[^"\\]|\\.)*)"$'
SCORE_LINE = r"(?m)^score: ([-+0-9.eE]+)$"
ESCAPE_TOKEN = r"\\[0-7]{3}|\\.|[^\\]+"

# Single-character escapes of the debug text and the characters they stand for.
SIMPLE_ESCAPES = {"n": "\n", "r": "\r", "t": "\t", '"': '"', "'": "'", "\\": "\\"}


def _token_bytes(tok: Column) -> Column:
    octal = F.unhex(F.lpad(F.conv(F.substring(tok, 2, 3), 8, 16), 2, "0"))
    escaped = F.substring(tok, 2, 1)
    simple = F.coalesce(
        *[F.when(escaped == F.lit(k), F.lit(v)) for k, v in SIMPLE_ESCAPES.items()],
        escaped,
    )
    return (
        F.when(tok.rlike(r"^\\[0-7]{3}$"), octal)
        .when(F.substring(tok, 1, 1) == F.lit("\\"), F.encode(simple, "UTF-8"))
        .otherwise(F.encode(tok, "UTF-8"))
    )


def unescape_text(value: Column) -> Column:
    """Undo the debug text escapes; octal runs are decoded as UTF-8."""
    tokens = F.regexp_extract_all(value, F.lit(ESCAPE_TOKEN), F.lit(0))
    raw = F.aggregate(
        F.transform(tokens, _token_bytes),
        F.lit(b"").cast("binary"),
        lambda acc, b: F.concat(acc, b),
    )
    decoded = F.make_valid_utf8(raw.cast("string"))
    return F.when(value.contains("\\"), decoded).otherwise(value)


def _text_labels(text: Column) -> Column:
    body = F.substring(text, F.lit(2), F.length(text) - F.lit(2))
    blocks = F.split(body, "\n, ")
    parsed = F.transform(
        blocks,
        lambda b: F.struct(
            F.when(b.rlike(DESCRIPTION_LINE),
                   unescape_text(F.regexp_extract(b, DESCRIPTION_LINE, 1))).alias("description"),
            F.regexp_extract(b, SCORE_LINE, 1).try_cast("float").alias("score"),
            b.rlike(SCORE_LINE).alias("has_score"),
        ),
    )
    complete = F.forall(parsed, lambda p: p["description"].isNotNull() & p["has_score"])
    labels = F.transform(
        parsed,
        lambda p: F.struct(p["description"].alias("description"), p["score"].alias("score")),
    )
    return F.when(text.rlike(TEXT_FORM) & complete, labels)


def _json_labels(text: Column) -> Column:
    arr = F.from_json(text, SCORED_LABELS)
    ok = (
        text.startswith("[")
        & arr.isNotNull()
        & F.forall(arr, lambda l: l.isNotNull() & l["description"].isNotNull())
    )
    return F.when(ok, arr)


def parse_legacy_labels(text: Column) -> Column:
    """Struct ``(labels_format, label_annotations)`` of stored label text.

    ``labels_format`` is ``json``, ``text`` or ``invalid``, NULL for NULL text;
    ``label_annotations`` is NULL unless the text parses.
    """
    as_json = _json_labels(text)
    as_text = _text_labels(text)
    fmt = (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(as_json.isNotNull(), F.lit("json"))
        .when(as_text.isNotNull(), F.lit("text"))
        .otherwise(F.lit("invalid"))
    )
    return F.struct(fmt.alias("labels_format"),
                    F.coalesce(as_json, as_text).cast(SCORED_LABELS).alias("label_annotations"))
