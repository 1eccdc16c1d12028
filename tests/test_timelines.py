"""Per-camera timeline jobs against brute-force Python on hand-built frames.

Tiny buckets (one second) force every bucket-edge path; the results must
equal one ordered pass per camera, and must not depend on the bucket size.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from camflow.operators import timelines
from camflow.schemas import SCORED_LABELS

T0 = dt.datetime(2025, 3, 4, 10, 0, 0, tzinfo=dt.timezone.utc)


def _frames(spark, rows):
    data = [
        (m, c, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=p), car,
         [{"description": "Car", "score": sc}] if car else [])
        for m, c, s, p, car, sc in rows
    ]
    return spark.createDataFrame(
        data,
        f"message_id string, camera_id string, event_timestamp timestamp, publish_time timestamp, "
        f"is_car boolean, label_annotations {SCORED_LABELS.simpleString()}",
    )


def _random_rows(seed=7, n=400):
    """Frames made up for the test: bursts, ties, gaps and a NULL camera."""
    rnd = random.Random(seed)
    rows = []
    t = defaultdict(float)
    for i in range(n):
        cam = rnd.choice(["cam-a", "cam-b", "cam-b", "cam-b", None])
        t[cam] += rnd.choice([0, 0, 0.5, 3, 8, 11, 59, 61, 120, 1000])
        pub = t[cam] + rnd.choice([0.1, 0.2, -5, 700, 3600])
        rows.append((f"m{i:04d}", cam, t[cam], pub, rnd.random() < 0.6, round(rnd.uniform(0.9, 1.0), 3)))
    return rows


def _utc(ts):
    """Spark returns naive local times; make them aware UTC."""
    return ts.astimezone(dt.timezone.utc)


def _key(e):
    return (e[0] or "", e[1], e[2])


def _ordered(rows):
    by = defaultdict(list)
    for r in rows:
        by[r[1]].append(r)
    for v in by.values():
        v.sort(key=lambda r: (r[2], r[0]))
    return by


@pytest.mark.parametrize("bucket", [1, 3600])
def test_running_rate_example_and_random(spark, bucket):
    rows = [("a", "c", 0, 0, False, 0.0), ("b", "c", 0.5, 0, False, 0.0),
            ("c", "c", 1, 0, False, 0.0), ("d", "c", 2, 0, False, 0.0),
            ("x", "z", 5, 0, False, 0.0), ("y", "z", 5, 0, False, 0.0)]
    out = {r["message_id"]: r for r in timelines.running_frame_rate(_frames(spark, rows), bucket).collect()}
    assert [out[m]["rate"] for m in "abcd"] == [None, 4.0, 3.0, 2.0]
    assert out["b"]["caption"] == "FPS: 4.000000"
    assert out["x"]["rate"] is None and out["y"]["rate"] is None
    rnd = _random_rows()
    got = {r["message_id"]: (r["frames_so_far"], r["rate"])
           for r in timelines.running_frame_rate(_frames(spark, rnd), bucket).collect()}
    for cam, frames in _ordered(rnd).items():
        first = frames[0][2]
        for i, r in enumerate(frames, start=1):
            el = r[2] - first
            assert got[r[0]][0] == i
            assert got[r[0]][1] == (pytest.approx(i / el) if el else None)


@pytest.mark.parametrize("bucket", [1, 3600])
def test_sessions_outages_episodes_match_brute_force(spark, bucket):
    rnd = _random_rows()
    df = _frames(spark, rnd)
    sessions = {(r["camera_id"], _utc(r["session_start"])): (r["n_frames"], _utc(r["session_end"]))
                for r in timelines.capture_sessions(df, 60.0, bucket).collect()}
    outages = {(r["camera_id"], _utc(r["gap_start"]), _utc(r["gap_end"]))
               for r in timelines.camera_outages(df, 900.0, bucket).collect()}
    episodes = sorted(((r["camera_id"], _utc(r["episode_start"]), r["n_frames"])
                       for r in timelines.detection_episodes(df, 10.0, bucket_seconds=bucket).collect()),
                      key=_key)
    want_s, want_o, want_e = {}, set(), []
    for cam, frames in _ordered(rnd).items():
        start, prev, n = None, None, 0
        run = None
        for r in frames:
            if prev is None or r[2] - prev[2] > 60:
                if start is not None:
                    want_s[(cam, T0 + dt.timedelta(seconds=start))] = (n, T0 + dt.timedelta(seconds=prev[2]))
                start, n = r[2], 0
            n += 1
            if prev is not None and r[2] - prev[2] > 900:
                want_o.add((cam, T0 + dt.timedelta(seconds=prev[2]), T0 + dt.timedelta(seconds=r[2])))
            if r[4] and (run is None or not prev[4] or r[2] - prev[2] > 10):
                if run:
                    want_e.append(run)
                run = [cam, T0 + dt.timedelta(seconds=r[2]), 0]
            if r[4]:
                run[2] += 1
            elif run:
                want_e.append(run)
                run = None
            prev = r
        want_s[(cam, T0 + dt.timedelta(seconds=start))] = (n, T0 + dt.timedelta(seconds=prev[2]))
        if run:
            want_e.append(run)
    assert sessions == want_s
    assert outages == want_o
    assert episodes == sorted((tuple(e) for e in want_e), key=_key)


@pytest.mark.parametrize("bucket", [1, 3600])
def test_out_of_order_matches_brute_force(spark, bucket):
    rnd = _random_rows()
    got = {r["camera_id"]: (r["n_frames"], r["n_out_of_order"], r["max_reorder_s"])
           for r in timelines.out_of_order_arrivals(_frames(spark, rnd), bucket).collect()}
    for cam, frames in _ordered(rnd).items():
        late = []
        for a in frames:
            seen = [b[2] for b in frames if b[3] < a[3] and b[2] > a[2]]
            if seen:
                late.append(max(seen) - a[2])
        n, k, mx = got[cam]
        assert (n, k) == (len(frames), len(late))
        assert mx == (pytest.approx(max(late)) if late else None)


def test_hot_camera_is_spread_over_buckets(spark):
    rows = [(f"m{i}", "hot", i * 30.0, i * 30.0, False, 0.0) for i in range(500)]
    df = timelines.running_frame_rate(_frames(spark, rows), 600)
    assert df.agg(F.max("frames_so_far")).first()[0] == 500


def test_frames_are_not_shuffled_again_for_bucket_summaries(spark):
    frames = spark.range(10).selectExpr("cast(id as string) message_id", "cast(null as string) camera_id",
                                        "timestamp_seconds(id) event_timestamp")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        plan = timelines.running_frame_rate(frames)._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    # The null-safe form of a join compares coalesced keys, which no earlier partitioning fits.
    assert "REPARTITION_BY_COL" in plan and "hashpartitioning(coalesce" not in plan
