"""Named jobs that write: ingestion, archive, legacy conversion, merges, streams.

Each function takes ``(spark, tables_dir)``, writes its outputs into a fresh
folder under the session's checkpoint root, and returns what it stored, read
back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camflow.functions.labels import labels_json
from camflow.functions.times import wire_time
from camflow.operators import archive as archive_ops
from camflow.operators.annotate import annotate_frames, stand_in_labeler, whole_images_only
from camflow.operators.frames import frame_records
from camflow.operators.ingest import IngestSettings, IngestTargets, ingest_batch, reingest_rejects
from camflow.operators.legacy import backfill_legacy_records as convert_legacy
from camflow.operators.legacy import legacy_flag_audit as audit_legacy
from camflow.operators.log_quality import dedupe_redeliveries as dedupe
from camflow.operators.merge import update_rows_by_key, upsert_by_key
from camflow.operators.redeliveries import first_deliveries
from camflow.operators.rewrites import read_live
from camflow.operators.validate import with_event_time
from camflow.plans.common import Tables
from camflow.plans.reports import unlabeled_frames_list
from camflow.schemas import RECORD_COLUMNS
from camflow.sinks.tables import append_messages, append_partitioned
from camflow.sources.tables import messages_location, read_frames_window, stream_location
from camflow.streaming.jobs import (
    read_running_frame_rate,
    start_detection_counts_stream,
    start_frame_rate_stream,
    start_ingest_health_stream,
    start_ingest_stream,
    start_running_frame_rate_stream,
)
from camflow.streaming.labeling import start_label_stream, start_response_stream

log = logging.getLogger(__name__)

# Stored-frame lookup: camera and event-time range [start, end).
LOOKUP_CAMERA = "cam-a07"
LOOKUP_START = "2025-03-09T00:00:00Z"
LOOKUP_END = "2025-03-10T00:00:00Z"


def ingest_frames_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every frame and append one record per valid row to the table."""
    t = Tables(spark, tables_dir)
    base = t.out("ingest_frames_batch")
    out = IngestTargets(f"{base}/frames", f"{base}/archive", f"{base}/rejects", f"{base}/samples")
    ingest_batch(t.messages(), t.responses(), out, IngestSettings())
    return spark.read.parquet(out.table_dir).select(*RECORD_COLUMNS)


def ingest_frames_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log into the archive and the frames table, restart-safe."""
    t = Tables(spark, tables_dir)
    base = t.out("ingest_frames_stream")
    out = IngestTargets(f"{base}/frames", f"{base}/archive", f"{base}/rejects")
    q = start_ingest_stream(spark, messages_location(tables_dir), t.responses(), out, f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(out.table_dir).select(*RECORD_COLUMNS)


def label_frames_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive and label every frame of the log inside one stream, with the stand-in labeler."""
    base = Tables(spark, tables_dir).out("label_frames_stream")
    out = IngestTargets(f"{base}/frames", f"{base}/archive", f"{base}/rejects")
    start_label_stream(spark, messages_location(tables_dir), whole_images_only(stand_in_labeler), out,
                       f"{base}/checkpoint").awaitTermination()
    return read_live(spark, out.table_dir).select(*RECORD_COLUMNS)


def apply_label_responses_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all frames without labels, then fill these in from the stream of responses."""
    t = Tables(spark, tables_dir)
    base = t.out("apply_label_responses_stream")
    out = IngestTargets(f"{base}/frames", f"{base}/archive", f"{base}/rejects")
    ingest_batch(t.messages(), t.responses().where(F.lit(False)), out)
    start_response_stream(spark, stream_location(tables_dir, "label_responses"), out.table_dir, f"{base}/checkpoint").awaitTermination()
    return read_live(spark, out.table_dir).select(*RECORD_COLUMNS)


def reingest_rejected_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the log, then its rejects dated by publish time; returns the rows won back."""
    t = Tables(spark, tables_dir)
    base = t.out("reingest_rejected_frames")
    out = IngestTargets(f"{base}/frames", f"{base}/archive", f"{base}/rejects")
    ingest_batch(t.messages(), t.responses(), out)
    reingest_rejects(spark, t.responses(), out)
    return read_live(spark, out.table_dir).where("reject_reason is not null").select(*RECORD_COLUMNS, "reject_reason")


def pack_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the archive's whole, distinct frames into a dated table; the rest goes to a quarantine."""
    t = Tables(spark, tables_dir)
    base = t.out("pack_archive")
    archive_ops.pack_archive(t.archive(), f"{base}/packed", f"{base}/quarantine", f"{base}/copies")
    return spark.read.parquet(f"{base}/packed").select("path", "event_timestamp", "event_date", "n_copies", "n_bytes", "content")


def frames_table_time_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored frames of one camera in one event-time range.

    The records are written to a table partitioned by event date and read
    back with a filter on the partition column, so only the touched dates are
    read.
    """
    t = Tables(spark, tables_dir)
    table = f"{t.out('frames_table_time_window')}/frames"
    append_partitioned(frame_records(t.messages(), t.responses()), table)
    window = read_frames_window(spark, table, LOOKUP_CAMERA, LOOKUP_START, LOOKUP_END)
    return window.select("message_id", "camera_id", "event_timestamp", "frame_path", "n_bytes", "is_car", "labels")


def annotate_frames_stub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every distinct frame of the log with the stand-in labeler.

    The first delivery of each message is labelled, once; payloads are not
    shuffled to find it.
    """
    t = Tables(spark, tables_dir)
    frames = first_deliveries(t.messages()).select("message_id", "payload")
    labelled = annotate_frames(frames, stand_in_labeler)
    return labelled.select(
        "message_id", F.octet_length("payload").cast("bigint").alias("n_bytes"), "label_annotations", "is_car"
    )


def dedupe_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the log with one row per message id and its delivery count."""
    t = Tables(spark, tables_dir)
    path = f"{t.out('dedupe_redeliveries')}/log"
    dedupe(t.messages()).write.parquet(path)
    return spark.read.parquet(path)


def publish_archive_to_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish archived frames into a message-log folder (created if absent).

    Returns the published messages read back from the log, with the archive
    path each one came from.
    """
    t = Tables(spark, tables_dir)
    log_dir = f"{t.out('publish_archive_to_log')}/log"
    msgs = archive_ops.archive_messages(t.archive())
    append_messages(msgs.withColumn("publish_time", F.current_timestamp()), log_dir)
    sources = archive_ops.archive_messages(t.archive().select("path", F.lit(b"").alias("content"))).select(
        "message_id", "source_path"
    )
    return spark.read.parquet(log_dir).join(sources, "message_id").select(
        "source_path", "message_id", "payload", "attributes"
    )


def frame_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the valid frames of the log to a new log, stamped in wire form.

    Returns the published messages read back as the log stores them.
    """
    t = Tables(spark, tables_dir)
    log_dir = f"{t.out('frame_publish')}/log"
    frames = with_event_time(first_deliveries(t.messages())).where(F.col("event_timestamp").isNotNull())
    msgs = frames.select(
        "message_id",
        "payload",
        F.create_map(
            F.lit("event_timestamp"), wire_time(F.col("event_timestamp")),
            F.lit("camera_id"), F.col("camera_id"),
        ).alias("attributes"),
        "publish_time",
    )
    append_messages(msgs, log_dir)
    return spark.read.parquet(log_dir)


def unlabeled_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the frames still lacking a usable response, for relabeling."""
    t = Tables(spark, tables_dir)
    path = f"{t.out('unlabeled_frames')}/to_relabel"
    unlabeled_frames_list(t).write.parquet(path)
    return spark.read.parquet(path)


def upsert_relabeled_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relabel frames without a usable response and merge them into the table.

    The frames table is written first; the relabeled rows then update it in
    place by message id, rewriting only the event dates they touch.
    """
    t = Tables(spark, tables_dir)
    base = t.out("upsert_relabeled_frames")
    table = f"{base}/frames"
    append_partitioned(frame_records(t.messages(), t.responses()), table)
    todo = unlabeled_frames_list(t).select("message_id")
    payloads = first_deliveries(t.messages()).select("message_id", "payload").join(todo, "message_id", "left_semi")
    relabeled = annotate_frames(payloads, stand_in_labeler)
    updates = relabeled.select(
        "message_id", "labels", "is_car", F.lit(None).cast("string").alias("label_error")
    )
    update_rows_by_key(spark, table, updates, "message_id")
    return spark.read.parquet(table).select(*RECORD_COLUMNS)


def reprocess_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relabel archived frames from their bytes; time and size from the name.

    Only ``.jpg`` frame names are kept; the number of skipped objects is
    logged.
    """
    t = Tables(spark, tables_dir)
    objects = t.archive().where(F.col("path").endswith(".jpg"))
    out = archive_ops.reprocess_archive(objects, stand_in_labeler)
    path = f"{t.out('reprocess_archive')}/records"
    out.write.parquet(path)
    names = archive_ops.parsed_objects(t.archive().select("path"))
    skipped = names.where(~F.col("path").endswith(".jpg") | F.col("name").isNull()).count()
    log.info("reprocess_archive skipped %d objects", skipped)
    return spark.read.parquet(path)


def archive_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive size per frame date from object names."""
    return archive_ops.archive_inventory(Tables(spark, tables_dir).archive())


def archive_name_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive objects with naming, size or duplication problems."""
    return archive_ops.archive_name_audit(Tables(spark, tables_dir).archive())


def reconcile_archive_and_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy frames table and the archive checked against each other."""
    t = Tables(spark, tables_dir)
    return archive_ops.reconcile_archive_and_records(t.legacy(), t.archive())


def backfill_legacy_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the legacy table; write it partitioned by event date."""
    t = Tables(spark, tables_dir)
    path = f"{t.out('backfill_legacy_records')}/records"
    converted = convert_legacy(t.legacy())
    append_partitioned(converted.withColumn("event_date", F.to_date("event_timestamp")), path)
    return spark.read.parquet(path).drop("event_date")


def legacy_flag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy frames whose stored flag disagrees with the current rule."""
    return audit_legacy(convert_legacy(Tables(spark, tables_dir).legacy()))


def upsert_reprocessed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge relabeled archive frames into the converted legacy table by path.

    The converted table is stored first, then merged with the relabeled rows
    (staged once, so a repeated merge sees the same source and changes
    nothing).
    """
    t = Tables(spark, tables_dir)
    table = f"{t.out('upsert_reprocessed_records')}/records"
    legacy = convert_legacy(t.legacy()).select(
        "frame_path",
        "event_timestamp",
        "is_car",
        labels_json(F.col("label_annotations")).alias("labels"),
        F.lit("legacy").alias("origin"),
        F.to_date("event_timestamp").alias("event_date"),
    )
    append_partitioned(legacy, table)
    objects = t.archive().where(F.col("path").endswith(".jpg"))
    source = (
        archive_ops.reprocess_archive(objects, stand_in_labeler)
        .select("frame_path", "event_timestamp", "is_car", "labels")
        .withColumn("origin", F.lit("reprocessed"))
        .withColumn("event_date", F.to_date("event_timestamp"))
    )
    staged = f"{t.out('upsert_reprocessed_records')}/source"
    source.write.parquet(staged)
    upsert_by_key(spark, table, spark.read.parquet(staged), "frame_path")
    return spark.read.parquet(table).select("frame_path", "event_timestamp", "is_car", "labels", "origin")


def camera_frame_rate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-camera frame rate kept by a checkpointed stream over the log."""
    base = Tables(spark, tables_dir).out("camera_frame_rate_stream")
    sink = f"{base}/rates"
    q = start_frame_rate_stream(spark, messages_location(tables_dir), sink, f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(sink).select("camera_id", "n_frames", "first_event", "last_event", "rate")


def stream_ingest_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, rejects and late rows per camera and publish hour, streamed."""
    base = Tables(spark, tables_dir).out("stream_ingest_health")
    sink = f"{base}/health"
    q = start_ingest_health_stream(spark, messages_location(tables_dir), sink, f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(sink).select("camera_id", "publish_hour", "n_rows", "n_rejected", "n_late")


def detection_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly class counts kept by a stream over the log; late frames correct them."""
    t = Tables(spark, tables_dir)
    base = t.out("detection_counts_stream")
    sink = f"{base}/counts"
    q = start_detection_counts_stream(spark, messages_location(tables_dir), t.responses(), sink, f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(sink).select("window_start", "camera_id", "description", "n_frames")


def running_frame_rate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running frame rate and caption per frame, kept by a checkpointed stream."""
    base = Tables(spark, tables_dir).out("running_frame_rate_stream")
    sink = f"{base}/rates"
    q = start_running_frame_rate_stream(spark, messages_location(tables_dir), sink, f"{base}/checkpoint")
    q.awaitTermination()
    return read_running_frame_rate(spark, sink)
