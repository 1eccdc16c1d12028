"""Legacy-table jobs recomputed in Python from their verified building blocks.

``backfill_legacy_records`` is checked against an independent parser and
``reprocess_archive`` against SQL; the jobs built on them are recomputed here
from those outputs, row by row.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import numpy as np
import pytest

import camflow.plans as plans


def _utc_date(ts):
    """Spark returns naive local times; the date is taken in UTC."""
    return ts.astimezone(dt.timezone.utc).date()


def _f32(x):
    return None if x is None else float(np.float32(x))


def _labels(items):
    if items is None:
        return None
    return tuple((d, _f32(s)) for d, s in items)


def _parsed(text):
    return None if text is None else _labels((x["description"], x["score"]) for x in json.loads(text))


@pytest.fixture(scope="module")
def converted(spark, data_root):
    return {d: plans.backfill_legacy_records(spark, f"{data_root}/{d}").collect() for d in ("sf0.01", "odd")}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_legacy_flag_audit(spark, data_root, converted, name):
    want = set()
    for r in converted[name]:
        if r["is_car_stored"] is not None and r["is_car"] is not None and r["is_car_stored"] != r["is_car"]:
            scores = [l["score"] for l in r["label_annotations"]
                      if l["description"] in ("Car", "Truck") and l["score"] is not None]
            want.add((r["frame_path"], r["is_car_stored"], r["is_car"], _f32(max(scores)) if scores else None))
    got = {(r["frame_path"], r["is_car_stored"], r["is_car"], _f32(r["max_target_score"]))
           for r in plans.legacy_flag_audit(spark, f"{data_root}/{name}").collect()}
    assert got == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_upsert_reprocessed_records(spark, data_root, converted, name):
    d = f"{data_root}/{name}"
    source = {r["frame_path"]: r for r in plans.reprocess_archive(spark, d).collect()}
    want = {}
    for r in converted[name]:
        want[r["frame_path"]] = (r["event_timestamp"], r["is_car"],
                                 _labels(None if r["label_annotations"] is None else
                                         [(l["description"], l["score"]) for l in r["label_annotations"]]),
                                 "legacy")
    for path, r in source.items():
        want[path] = (r["event_timestamp"], r["is_car"], _parsed(r["labels"]), "reprocessed")
    got = {}
    for r in plans.upsert_reprocessed_records(spark, d).collect():
        assert r["frame_path"] not in got
        got[r["frame_path"]] = (r["event_timestamp"], r["is_car"], _parsed(r["labels"]), r["origin"])
    assert got == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_detection_history_union(spark, data_root, converted, name):
    d = f"{data_root}/{name}"
    want = Counter()
    for r in converted[name]:
        if r["label_annotations"] is None:
            continue
        shown = {l["description"] for l in r["label_annotations"]
                 if l["description"] in ("Car", "Truck", "Boat") and l["score"] is not None
                 and float(l["score"]) > 0.9}
        for c in shown:
            want[(_utc_date(r["event_timestamp"]), c, "legacy")] += 1
    for r in plans.detection_counts_hourly(spark, d).collect():
        want[(_utc_date(r["window_start"]), r["description"], "live")] += r["n_frames"]
    got = {(r["event_date"], r["description"], r["source"]): r["n_frames"]
           for r in plans.detection_history_union(spark, d).collect()}
    assert got == dict(want)
