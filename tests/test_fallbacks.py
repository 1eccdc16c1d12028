"""Joins give the same rows whether or not a side is broadcast."""

from __future__ import annotations
from camflow.operators.redeliveries import first_deliveries
from camflow.sources import read_cameras, read_label_responses, read_messages
from tests import compare


def test_first_deliveries_without_broadcast(spark, data_root):
    for name in ("sf0.01", "odd"):
        m = read_messages(spark, f"{data_root}/{name}")
        cols = ["message_id", "deliveries", "publish_time", "attributes", "payload"]
        small = first_deliveries(m)
        big = first_deliveries(m, max_broadcast_rows=0)
        assert compare.spark_rows(small, cols) == compare.spark_rows(big, cols)
        assert small.count() == m.select("message_id").distinct().count()
