"""Hand-written cases for times, names, flags, classes and samples."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from camflow.functions import (
    best_class,
    frame_blob_name,
    labels_json,
    name_stamp,
    name_suffix,
    parse_event_time,
    parse_frame_name,
    target_flag,
    wire_time,
)
from camflow.functions.names import SUFFIX_ALPHABET
from camflow.schemas import SCORED_LABELS

UTC = dt.timezone.utc

# Label lists, times and names below are made up for the test.
LABEL_CASES = [
    # (labels, is_car, frame_class)
    ([("Car", 0.95)], True, "Car"),
    ([("Truck", 0.91)], True, "Truck"),
    ([("Car", 0.90)], False, None),
    ([("Car", 0.90000004)], True, "Car"),
    ([("car", 0.99)], False, None),
    ([("Sports car", 0.99)], False, None),
    ([("Boat", 0.99)], False, "Boat"),
    ([("Car", 0.50), ("Road", 0.99)], False, None),
    ([("Car", 0.95), ("Truck", 0.20)], True, "Car"),
    ([("Truck", 0.95), ("Car", 0.95)], True, "Car"),
    ([("Car", 0.95), ("Car", 0.92)], True, "Car"),
    ([], False, None),
    ([("Car", None)], False, None),
    (None, None, None),
]


def _labels_df(spark, rows):
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("labels", SCORED_LABELS)])
    data = [(i, None if r is None else [{"description": d, "score": s} for d, s in r]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def test_flag_and_class_cases(spark):
    df = _labels_df(spark, [c[0] for c in LABEL_CASES])
    out = df.select(
        "i",
        target_flag(F.col("labels")).alias("is_car"),
        best_class(F.col("labels"))["description"].alias("cls"),
    ).orderBy("i").collect()
    for row, (labels, is_car, cls) in zip(out, LABEL_CASES):
        assert row["is_car"] == is_car, labels
        assert row["cls"] == cls, labels


def test_threshold_at_score_is_not_a_detection(spark):
    df = _labels_df(spark, [[("Car", 0.5)]])
    assert df.select(target_flag(F.col("labels"), threshold=0.5)).first()[0] is False


def test_labels_json_keeps_order_and_null_scores(spark):
    df = _labels_df(spark, [[("Car", 0.5), ("Tree", None)], None])
    rows = df.orderBy("i").select(labels_json(F.col("labels"))).collect()
    assert rows[0][0] == '[{"description":"Car","score":0.5},{"description":"Tree","score":null}]'
    assert rows[1][0] is None


TIME_CASES = [
    ("2023-01-01T00:00:00.000000Z", "2023-01-01_00-00-00-01"),
    ("2023-12-31T23:59:59.999999Z", "2023-12-31_23-59-59-53"),
    ("2024-01-06T23:59:59Z", "2024-01-06_23-59-59-00"),
    ("2024-01-07T01:00:00+01:00", "2024-01-07_00-00-00-01"),
    ("2024-02-29T12:00:00.5Z", "2024-02-29_12-00-00-08"),
    ("1704585600000", "2024-01-07_00-00-00-01"),
    ("junk", None),
    ("", None),
    (" 2024-01-07T00:00:00Z", None),
    ("2024-01-07T00:00:00Z ", None),
    ("2024-01-07T00:00:00Z\n", None),
    ("2025-02-30T10:00:00Z", None),
    ("2024-01-07 00:00:00", None),
    ("2024-01-07T00:00:00.1234567Z", None),
    ("1.74e12", None),
    ("99999999999999999999", None),
]


@pytest.mark.parametrize("text,stamp", TIME_CASES)
def test_event_time_and_name_stamp(spark, text, stamp):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(name_stamp(parse_event_time(F.col("s")))).first()[0]
    assert got == stamp


def test_stamp_matches_strftime_week_for_every_day_of_two_years(spark):
    days = spark.range(0, 731).select(
        F.timestamp_seconds(F.lit(1704067200) + F.col("id") * 86400 + 3723).alias("ts")
    )
    got = {r[0]: r[1] for r in days.select("ts", name_stamp(F.col("ts"))).collect()}
    for ts, stamp in got.items():
        assert stamp == ts.astimezone(UTC).strftime("%Y-%m-%d_%H-%M-%S-%U")


def test_wire_time_round_trips(spark):
    df = spark.createDataFrame([("2025-03-04T10:00:00.000001Z",)], "s string")
    assert df.select(wire_time(parse_event_time(F.col("s")))).first()[0] == "2025-03-04T10:00:00.000001Z"


def test_suffix_rule_and_collision_case(spark):
    ids = ["1", "2", "2000000000000003"]
    df = spark.createDataFrame([(i,) for i in ids], "m string")
    got = dict(df.select("m", name_suffix(F.col("m"))).collect())
    for i in ids:
        h = hashlib.sha256(i.encode()).hexdigest()
        want = "".join(SUFFIX_ALPHABET[int(h[4 * k: 4 * k + 4], 16) % 62] for k in range(8))
        assert got[i] == want
    # Same second and size, different ids: different names.
    ts = dt.datetime(2025, 3, 4, 10, 0, 0, tzinfo=UTC)
    df2 = spark.createDataFrame([("a", ts, 10), ("b", ts, 10)], "m string, ts timestamp, n long")
    names = [r[0] for r in df2.select(frame_blob_name(F.col("m"), F.col("ts"), F.col("n"))).collect()]
    assert len(set(names)) == 2


def test_parse_frame_name(spark):
    good = "gs://frames-archive-example/temp/df/out-2025-02-07_22-08-27-05-bytes-99-rand-yxxXfEci.jpg"
    bad = [
        "gs://frames-archive-example/temp/df/out-2025-02-07_22-08-27-05-bytes-x-rand-yxxXfEci.jpg",
        "gs://frames-archive-example/temp/df/out-2025-02-30_22-08-27-05-bytes-99-rand-yxxXfEci.jpg",
        "gs://frames-archive-example/temp/df/out-2025-02-07_22-08-27-05-bytes-99-rand-yxxXfEci1.jpg",
        "gs://frames-archive-example/temp/df/_staging/p00-000000.bin",
        "gs://other/temp/df/out-2025-02-07_22-08-27-05-bytes-99-rand-yxxXfEci.jpg",
    ]
    df = spark.createDataFrame([(p,) for p in [good] + bad], "p string")
    rows = df.select("p", parse_frame_name(F.col("p")).alias("n")).collect()
    parsed = {r["p"]: r["n"] for r in rows}
    assert parsed[good]["name_bytes"] == 99
    assert parsed[good]["event_timestamp"].astimezone(UTC) == dt.datetime(2025, 2, 7, 22, 8, 27, tzinfo=UTC)
    for b in bad:
        assert parsed[b] is None, b
