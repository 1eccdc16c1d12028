"""Readers: the message log (batch and stream), responses, archive, registry."""

from camflow.sources.kafka import messages_from_kafka_rows, stream_messages_from_kafka
from camflow.sources.tables import (
    read_archive_files,
    read_archive_objects,
    read_camera_images,
    read_cameras,
    read_frame_records,
    read_frames_window,
    read_label_responses,
    read_messages,
    read_table,
    stream_messages,
    table_path,
)

__all__ = [
    "messages_from_kafka_rows",
    "stream_messages_from_kafka",
    "read_archive_files",
    "read_archive_objects",
    "read_camera_images",
    "read_cameras",
    "read_frame_records",
    "read_frames_window",
    "read_label_responses",
    "read_messages",
    "read_table",
    "stream_messages",
    "table_path",
]
