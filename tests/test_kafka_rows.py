"""Kafka-shaped rows map onto the message-log schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from camflow.operators.validate import validate_messages
from camflow.sources.kafka import messages_from_kafka_rows

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
    "timestampType int, headers array<struct<key:string,value:binary>>"
)


def test_kafka_rows_become_messages(spark):
    ts = dt.datetime(2025, 3, 4, 10, 0, 1, tzinfo=dt.timezone.utc)
    # Records made up for the test: one keyed with headers, one without key or headers.
    rows = [
        (b"42", b"\xff\xd8ab\xff\xd9", "frames", 3, 17, ts, 0,
         [("event_timestamp", b"2025-03-04T10:00:00.000000Z"), ("camera_id", b"cam-a01")]),
        (None, b"", "frames", 0, 5, ts, 0, None),
    ]
    msgs = messages_from_kafka_rows(spark.createDataFrame(rows, KAFKA_SCHEMA))
    got = {r["message_id"]: r for r in validate_messages(msgs).collect()}
    assert set(got) == {"42", "frames:0:5"}
    assert got["42"]["camera_id"] == "cam-a01" and got["42"]["n_bytes"] == 6
    assert got["42"]["event_timestamp"].astimezone(dt.timezone.utc) == dt.datetime(2025, 3, 4, 10, tzinfo=dt.timezone.utc)
    assert got["frames:0:5"]["reject_reason"] == "missing_time" and got["frames:0:5"]["camera_id"] == "default"
    assert msgs.schema.simpleString() == (
        "struct<message_id:string,payload:binary,attributes:map<string,string>,publish_time:timestamp>"
    )
    assert msgs.where(F.col("message_id") == "42").select("publish_time").first()[0] is not None
