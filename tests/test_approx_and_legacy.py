"""Jobs without exact SQL: approximate sketches, legacy parsing, laws, plans."""

from __future__ import annotations

import json
import math
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import camflow.plans as plans
from camflow.functions.labels import target_flag
from camflow.operators.validate import valid_frames, with_event_time
from camflow.schemas import SCORED_LABELS
from camflow.sources import read_frame_records, read_messages


def test_approx_distinct_within_five_percent(spark, sf_small):
    approx = {(r["camera_id"], r["event_date"]): r["approx_frames"]
              for r in plans.approx_distinct_frames_per_camera(spark, sf_small).collect()}
    rows = with_event_time(read_messages(spark, sf_small)).where(F.col("event_timestamp").isNotNull())
    exact = {(r["camera_id"], r["d"]): r["n"] for r in rows.groupBy(
        "camera_id", F.to_date("event_timestamp").alias("d")).agg(F.countDistinct("message_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def _check_ranks(values, n, q, got):
    values = sorted(values)
    exact_rank = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    assert ranks, (q, got)
    assert min(abs(r - exact_rank) for r in ranks) <= max(0.01 * n, 1), (q, got, exact_rank)


def test_quantiles_within_one_percent_rank(spark, sf_small):
    frames = valid_frames(read_messages(spark, sf_small))
    lateness = {}
    for r in frames.select("camera_id", ((F.unix_micros("publish_time") - F.unix_micros("event_timestamp"))
                                         / 1e6).alias("l")).collect():
        lateness.setdefault(r["camera_id"], []).append(r["l"])
    for r in plans.lateness_quantiles(spark, sf_small).collect():
        vals = lateness[r["camera_id"]]
        assert r["n_frames"] == len(vals)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            _check_ranks(vals, len(vals), q, r[col])
    sizes = {}
    distinct = read_messages(spark, sf_small).dropDuplicates(["message_id"]).select(
        F.when(F.map_contains_key("attributes", "camera_id"), F.col("attributes")["camera_id"])
        .otherwise("default").alias("c"), F.octet_length("payload").alias("s"))
    for r in distinct.collect():
        sizes.setdefault(r["c"], []).append(r["s"])
    for r in plans.payload_size_quantiles(spark, sf_small).collect():
        vals = sizes[r["camera_id"]]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            _check_ranks(vals, len(vals), q, r[col])


_BLOCK = re.compile(r'description: "((?:[^"\\]|\\.)*)"\nscore: ([-+0-9.eE]+)\n')


def _py_parse(text):
    """Independent parser of the stored label text, for the cross-check."""
    if text is None:
        return None, None
    try:
        arr = json.loads(text)
        if isinstance(arr, list) and all(isinstance(x, dict) and x.get("description") is not None for x in arr):
            return "json", [(x["description"], x.get("score")) for x in arr]
    except ValueError:
        pass
    if text.startswith("[mid:") and text.endswith("\n]"):
        blocks = text[1:-1].split("\n, ")
        out = []
        for b in blocks:
            m = _BLOCK.search(b + ("" if b.endswith("\n") else "\n"))
            if not m:
                return "invalid", None
            raw = m.group(1).encode("latin-1", "backslashreplace").decode("unicode_escape").encode("latin-1")
            out.append((raw.decode("utf-8"), float(m.group(2))))
        return "text", out
    return "invalid", None


def _f32(x):
    return None if x is None else float(np.float32(x))


def test_legacy_parse_matches_python_parser(spark, data_root):
    for d in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        converted = plans.backfill_legacy_records(spark, d)
        records = read_frame_records(spark, d).collect()
        texts = {}
        for r in records:
            texts.setdefault(r["frame_path"], set()).add(r["labels"])
        for r in converted.collect():
            options = texts[r["frame_path"]]
            chosen = max((t for t in options if t is not None), default=None, key=lambda t: t)
            if len(options - {None}) > 1:
                continue
            fmt, labels = _py_parse(chosen)
            assert r["labels_format"] == fmt, chosen
            got = None if r["label_annotations"] is None else [
                (l["description"], _f32(l["score"])) for l in r["label_annotations"]]
            want = None if labels is None else [(dsc, _f32(s)) for dsc, s in labels]
            assert got == want, chosen


scores = st.lists(st.tuples(st.sampled_from(["Car", "Truck", "car", "Boat"]),
                            st.one_of(st.none(), st.floats(0.5, 0.9900000095367432, width=32))), max_size=5)


@settings(max_examples=25, deadline=None)
@given(st.lists(scores, min_size=1, max_size=8), st.floats(0.5, 0.95), st.floats(0.0, 0.3))
def test_raising_threshold_never_adds_a_detection(spark, lists, low, step):
    df = spark.createDataFrame(
        [(i, [{"description": d, "score": s} for d, s in l]) for i, l in enumerate(lists)],
        f"i int, labels {SCORED_LABELS.simpleString()}",
    )
    a = {r[0]: r[1] for r in df.select("i", target_flag(F.col("labels"), threshold=low)).collect()}
    b = {r[0]: r[1] for r in df.select("i", target_flag(F.col("labels"), threshold=low + step)).collect()}
    assert len(a) == len(lists)
    assert all(a[i] or not b[i] for i in a)


def test_threshold_sweep_law(spark, sf_small):
    rows = sorted(plans.threshold_sweep(spark, sf_small).collect(), key=lambda r: r["threshold"])
    assert [r["threshold"] for r in rows] == [0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95]
    flagged = [r["n_flagged"] for r in rows]
    assert flagged == sorted(flagged, reverse=True)
    assert len({r["n_frames"] for r in rows}) == 1


NO_PAYLOAD_JOBS = [
    "capture_sessions", "camera_outages", "running_frame_rate", "detection_counts_hourly", "frame_classify",
    "label_vocabulary", "threshold_sweep", "arrival_lateness_report", "out_of_order_arrivals",
    "detection_episodes", "approx_distinct_frames_per_camera", "message_rejects_report", "unknown_camera_ids",
    "lateness_quantiles", "camera_status", "labeling_latency_report", "label_score_drift", "top_cameras_by_detections",
    "sliding_detection_rate", "hourly_traffic_profile", "detection_counts_daily_rollup", "detection_counts_by_site",
    "late_data_count_corrections", "label_cooccurrence", "label_score_histogram", "latest_label_response",
]


def test_reports_never_read_payloads(spark, sf_small):
    for job in NO_PAYLOAD_JOBS:
        plan = getattr(plans, job)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        for scan in re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*frame_messages", plan):
            assert "payload" not in scan, job
