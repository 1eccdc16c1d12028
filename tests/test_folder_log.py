"""Streaming jobs read a message log that is a folder of part files."""

from __future__ import annotations

import shutil

import pytest

import camflow.plans as plans


@pytest.fixture(scope="module")
def folder_tables(spark, sf_small, tmp_path_factory) -> str:
    """The small tables with the message log split into three part files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.read.parquet(f"{sf_small}/frame_messages.parquet").repartition(3).write.parquet(f"{folder}/frame_messages.parquet")
    shutil.copy(f"{sf_small}/label_responses.parquet", folder)
    return folder


@pytest.mark.parametrize("job, columns", [
    (plans.ingest_frames_stream, ["message_id", "frame_path", "is_car"]),
    (plans.camera_frame_rate_stream, ["camera_id", "n_frames", "first_event"]),
    (plans.stream_ingest_health, ["camera_id", "publish_hour", "n_rows", "n_late"]),
    (plans.running_frame_rate_stream, ["message_id", "camera_id", "frames_so_far", "rate"]),
])
def test_same_rows_from_a_folder(spark, sf_small, folder_tables, job, columns):
    from_file, from_folder = (sorted(map(repr, job(spark, d).select(columns).collect())) for d in (sf_small, folder_tables))
    assert from_file and from_file == from_folder
