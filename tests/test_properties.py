"""Property tests over generated messages and payloads."""

from __future__ import annotations

import datetime as dt
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st

from camflow.operators.validate import validate_messages
from camflow.schemas import FRAME_MESSAGES

# Attribute values made up for the test, valid and invalid.
times = st.one_of(
    st.none(),
    st.sampled_from(["2025-03-04T10:00:00Z", "2025-03-04T10:00:00.123+01:00", "1741082400000",
                     "junk", "", " 2025-03-04T10:00:00Z", "2025-02-30T10:00:00Z"]),
    st.text(max_size=12),
)
cameras = st.one_of(st.none(), st.sampled_from(["cam-a01", " cam-a01", "CAM-A01", ""]))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), times, cameras, st.binary(max_size=40)), min_size=1, max_size=40))
def test_validation_keeps_every_row(spark, rows):
    ts = dt.datetime(2025, 3, 4, 12, tzinfo=dt.timezone.utc)
    data = []
    for mid, t, cam, payload in rows:
        attrs = {}
        if t is not None:
            attrs["event_timestamp"] = t
        if cam is not None:
            attrs["camera_id"] = cam
        data.append((str(mid), payload, attrs, ts))
    out = validate_messages(spark.createDataFrame(data, FRAME_MESSAGES)).collect()
    assert len(out) == len(rows)
    for r in out:
        assert (r["event_timestamp"] is None) == (r["reject_reason"] is not None)
