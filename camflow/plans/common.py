"""Shared setup of the named jobs: UTC session, table readers, output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camflow import sources
from camflow.operators.frames import labeled_frames, labeled_messages
from camflow.operators.validate import valid_frames, with_event_time
from camflow.session import run_dir, use_utc


class Tables:
    """Readers of the tables in one tables directory, for one session."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        use_utc(spark)
        self.spark = spark
        self.dir = tables_dir

    def messages(self) -> DataFrame:
        return sources.read_messages(self.spark, self.dir)

    def responses(self) -> DataFrame:
        return sources.read_label_responses(self.spark, self.dir)

    def archive(self) -> DataFrame:
        return sources.read_archive_objects(self.spark, self.dir)

    def legacy(self) -> DataFrame:
        return sources.read_frame_records(self.spark, self.dir)

    def cameras(self) -> DataFrame:
        return sources.read_cameras(self.spark, self.dir)

    def images(self) -> DataFrame:
        return sources.read_camera_images(self.spark, self.dir)

    def frames(self, with_bytes: bool = False) -> DataFrame:
        """Distinct message ids with a valid event time (sizes on request)."""
        return valid_frames(self.messages(), with_bytes)

    def valid_rows(self) -> DataFrame:
        """Delivered rows with a valid event time, copies kept (narrow columns)."""
        rows = with_event_time(self.messages()).where(F.col("event_timestamp").isNotNull())
        return rows.select("message_id", "camera_id", "event_timestamp", "publish_time")

    def labeled(self, with_bytes: bool = False) -> DataFrame:
        """Distinct valid frames with a chosen labeling call and ``is_car``."""
        return labeled_frames(self.messages(), self.responses(), with_bytes=with_bytes)

    def labeled_lists(self) -> DataFrame:
        """Chosen lists of distinct message ids present in the log."""
        return labeled_messages(self.messages(), self.responses())

    def out(self, job: str) -> str:
        """A fresh output folder for one run of ``job``."""
        return run_dir(self.spark, job)
