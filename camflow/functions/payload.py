"""Payload checks on encoded frame bytes (never decoded)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

START_MARKER = bytes.fromhex("ffd8")
END_MARKER = bytes.fromhex("ffd9")
OVERSIZE_BYTES = 16384


def payload_length(payload: Column) -> Column:
    """Size of the payload in bytes."""
    return F.octet_length(payload).cast("bigint")


def has_start_marker(payload: Column) -> Column:
    """First two bytes are FF D8."""
    return F.hex(F.substring(payload, 1, 2)) == F.lit(START_MARKER.hex().upper())


def has_end_marker(payload: Column) -> Column:
    """Last two bytes are FF D9."""
    n = F.octet_length(payload)
    tail = F.when(n >= 2, F.substring(payload, n - 1, 2))
    return F.coalesce(F.hex(tail) == F.lit(END_MARKER.hex().upper()), F.lit(False))


def payload_sha256(payload: Column) -> Column:
    """Lowercase hex SHA-256 of the bytes."""
    return F.sha2(payload, 256)
