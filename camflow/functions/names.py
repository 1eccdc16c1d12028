"""Archive object names of frames, built and parsed with built-in expressions.

A frame is stored as ``{root}/{prefix}out-{stamp}-bytes-{size}-rand-{suffix}.jpg``
where ``stamp`` is the UTC event time with a Sunday-based week number, ``size``
the payload length and ``suffix`` eight letters or digits. The suffix keeps
frames taken in the same second with the same size apart. It is derived from
the message id, so a retried write of the same message reuses its name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from camflow.functions.times import name_stamp

DEFAULT_ROOT = "gs://frames-archive-example"
DEFAULT_PREFIX = "temp/df/"

# Characters of the name suffix: ASCII letters, lower then upper case, then digits.
SUFFIX_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
SUFFIX_LENGTH = 8


def name_suffix(message_id: Column) -> Column:
    """Eight characters from the SHA-256 of the message id.

    Character i is ``SUFFIX_ALPHABET[int(hex[4i:4i+4], 16) % 62]``.
    """
    digest = F.sha2(message_id, 256)
    alphabet = F.lit(SUFFIX_ALPHABET)
    chars = []
    for i in range(SUFFIX_LENGTH):
        group = F.conv(F.substring(digest, 4 * i + 1, 4), 16, 10).cast("int")
        chars.append(F.substring(alphabet, group % F.lit(len(SUFFIX_ALPHABET)) + F.lit(1), F.lit(1)))
    return F.concat(*chars)


def blob_name(stamp: Column, n_bytes: Column, suffix: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Object name under the archive root."""
    return F.concat(
        F.lit(f"{prefix}out-"),
        stamp,
        F.lit("-bytes-"),
        n_bytes.cast("string"),
        F.lit("-rand-"),
        suffix,
        F.lit(".jpg"),
    )


def frame_path(blob: Column, root: str = DEFAULT_ROOT) -> Column:
    """Full archive path of an object name."""
    return F.concat(F.lit(root.rstrip("/") + "/"), blob)


def frame_blob_name(message_id: Column, event_timestamp: Column, n_bytes: Column,
                    prefix: str = DEFAULT_PREFIX) -> Column:
    """Object name of a frame from its id, UTC event time and payload size."""
    return blob_name(name_stamp(event_timestamp), n_bytes, name_suffix(message_id), prefix)


def _name_regex(root: str, prefix: str) -> str:
    base = root.rstrip("/") + "/" + prefix
    # \Q...\E quotes the root and prefix literally (an "\E" inside would end it).
    quoted = "\\Q" + base.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return (
        "^" + quoted + r"out-(\d{4}-\d{2}-\d{2})_(\d{2})-(\d{2})-(\d{2})-(\d{2})"
        r"-bytes-(\d+)-rand-([a-zA-Z0-9]{8})\.jpg\z"
    )


def parse_frame_name(path: Column, root: str = DEFAULT_ROOT, prefix: str = DEFAULT_PREFIX) -> Column:
    """Struct ``(event_timestamp, name_bytes, week)`` parsed from a frame path.

    NULL unless the path is exactly a frame name under ``root`` and ``prefix``
    whose date and time are real. ``event_timestamp`` is whole seconds; the week
    field is returned as written and not checked against the date. A size that
    does not fit a bigint makes the name unparsable.
    """
    rx = _name_regex(root, prefix)
    matches = path.rlike(rx)
    text_time = F.concat(
        F.regexp_extract(path, rx, 1),
        F.lit("T"),
        F.regexp_extract(path, rx, 2),
        F.lit(":"),
        F.regexp_extract(path, rx, 3),
        F.lit(":"),
        F.regexp_extract(path, rx, 4),
    )
    ts = F.try_to_timestamp(text_time, F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    size = F.regexp_extract(path, rx, 6).try_cast("bigint")
    parsed = F.struct(
        ts.alias("event_timestamp"),
        size.alias("name_bytes"),
        F.regexp_extract(path, rx, 5).alias("week"),
    )
    return F.when(matches & ts.isNotNull() & size.isNotNull(), parsed)
