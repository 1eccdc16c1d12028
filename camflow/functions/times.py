"""Event-time parsing and formatting, all as built-in Column expressions.

The producer stamps each message with an ``event_timestamp`` attribute in RFC
3339 form. Some producers send epoch milliseconds instead. Anything else,
including surrounding white space, is rejected rather than guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, an optional fraction of 1 to 6 digits, then Z or an
# offset. Java regex; \z anchors at the very end (``$`` would also accept a
# trailing line break).
RFC3339_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"
EPOCH_MILLIS_PATTERN = r"^[0-9]{1,19}\z"
RFC3339_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# Largest epoch millisecond value that is still a valid timestamp
# (9999-12-31T23:59:59.999Z).
MAX_EPOCH_MILLIS = 253402300799999

WIRE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
NAME_SECONDS_FORMAT = "yyyy-MM-dd_HH-mm-ss"


def parse_event_time(text: Column) -> Column:
    """Instant named by an event-time attribute, or NULL when it is not valid.

    Valid values are RFC 3339 with at most six fraction digits naming a real
    date and time, or 1 to 19 ASCII digits read as epoch milliseconds.
    """
    millis = text.try_cast("bigint")
    return (
        F.when(text.rlike(RFC3339_PATTERN), F.try_to_timestamp(text, F.lit(RFC3339_FORMAT)))
        .when(
            text.rlike(EPOCH_MILLIS_PATTERN) & (millis <= F.lit(MAX_EPOCH_MILLIS)),
            F.timestamp_millis(millis),
        )
    )


def sunday_week(ts: Column) -> Column:
    """Week of the year counted from the first Sunday (00 to 53), as ``%U``.

    Days before the year's first Sunday are week 0.
    """
    return F.floor((F.dayofyear(ts) + F.lit(7) - F.dayofweek(ts)) / F.lit(7)).cast("int")


def name_stamp(ts: Column) -> Column:
    """``YYYY-MM-DD_HH-MM-SS-WW`` of a UTC instant, WW the Sunday-based week."""
    return F.concat(
        F.date_format(ts, NAME_SECONDS_FORMAT),
        F.lit("-"),
        F.lpad(sunday_week(ts).cast("string"), 2, "0"),
    )


def wire_time(ts: Column) -> Column:
    """RFC 3339 text with six fraction digits and ``Z``, as producers send it."""
    return F.date_format(ts, WIRE_FORMAT)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as double, at microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def hour_start(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.date_trunc("hour", ts)
