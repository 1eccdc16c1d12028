"""Archive writes, legacy label parsing and in-place merges."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
import os

from pyspark.sql import functions as F

from camflow.functions.legacy_labels import parse_legacy_labels
from camflow.operators.responses import latest_label_response
from camflow.schemas import FRAME_MESSAGES
from camflow.sources.tables import read_archive_files, read_messages


def test_legacy_label_forms(spark):
    # Stored label texts made up for the test, including broken ones.
    text = ('[mid: "/m/01"\ndescription: "Car"\nscore: 0.95\ntopicality: 0.95\n, '
            'mid: "/m/02"\ndescription: "Stra\\303\\237enbahn"\nscore: 0.5\ntopicality: 0.5\n, '
            'mid: "/m/03"\ndescription: "say \\"hi\\""\nscore: 0.25\ntopicality: 0.25\n]')
    cases = [
        (text, "text", [("Car", 0.95), ("Straßenbahn", 0.5), ('say "hi"', 0.25)]),
        ('[{"description":"Car","score":0.95}]', "json", [("Car", 0.95)]),
        ("[]", "json", []),
        ("garbage", "invalid", None),
        ('[mid: "/m/01"\nscore: 0.95\n]', "invalid", None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, t string")
    rows = df.select("i", parse_legacy_labels(F.col("t")).alias("p")).orderBy("i").collect()
    for row, (_, fmt, labels) in zip(rows, cases):
        assert row["p"]["labels_format"] == fmt
        got = row["p"]["label_annotations"]
        if labels is None:
            assert got is None
        else:
            assert [(l["description"], round(l["score"], 6)) for l in got] == [(d, s) for d, s in labels]


def _table(spark, rows):
    return spark.createDataFrame(
        [(k, dt.datetime(2025, 3, d, 12, tzinfo=dt.timezone.utc), v, dt.date(2025, 3, d)) for k, d, v in rows],
        "key string, event_timestamp timestamp, value string, event_date date",
    )


def test_tasks_list_an_archive_as_the_file_source_does(spark, scratch):
    files = {"a/1.jpg": b"one", "a/b/2.jpg": b"two", "3.jpg": b"", "4.png": b"x", ".5.jpg": b"x", "_c/6.jpg": b"x", "_d=1/7.jpg": b"7"}
    for name, data in files.items():
        (Path(scratch) / name).parent.mkdir(parents=True, exist_ok=True)
        (Path(scratch) / name).write_bytes(data)
    source = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.jpg").load(scratch)
    want = sorted(source.collect())
    assert len(want) == 3
    for folder in (scratch, f"file://{scratch}"):
        listed = read_archive_files(spark, folder, "*.jpg", None)
        assert sorted(listed.collect()) == want
        assert "binaryFile" not in listed._jdf.queryExecution().executedPlan().toString()
        assert {r["path"] for r in read_archive_files(spark, folder, "*.jpg", "gs://root").collect()} == {
            "gs://root/a/1.jpg", "gs://root/a/b/2.jpg", "gs://root/_d=1/7.jpg"}


def test_frames_window_reads_one_camera_and_range(spark, sf_small, scratch):
    from pyspark.sql import functions as F

    from camflow.operators.frames import frame_records
    from camflow.sinks.tables import append_partitioned
    from camflow.sources import read_frames_window, read_label_responses

    records = frame_records(read_messages(spark, sf_small), read_label_responses(spark, sf_small))
    table = f"{scratch}/frames"
    append_partitioned(records, table)
    got = read_frames_window(spark, table, "cam-a18", "2025-03-09T00:00:00Z", "2025-03-10T00:00:00Z")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "(event_date" in plan and "<= 2025-03-09" in plan
    want = records.where(
        (F.col("camera_id") == "cam-a18")
        & (F.col("event_timestamp") >= F.lit("2025-03-09 00:00:00").cast("timestamp"))
        & (F.col("event_timestamp") < F.lit("2025-03-10 00:00:00").cast("timestamp"))
    )
    n = want.count()
    assert n > 0
    assert sorted(r["message_id"] for r in got.collect()) == sorted(r["message_id"] for r in want.collect())
