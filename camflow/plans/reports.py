"""Named report jobs over the message log, responses and camera registry.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; nothing
is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camflow.functions.labels import DEFAULT_TARGETS
from camflow.functions.names import frame_blob_name, frame_path
from camflow.operators import detections, images, label_stats, log_quality, timelines
from camflow.operators.frames import attach_recorded_labels
from camflow.operators.legacy import backfill_legacy_records
from camflow.operators import responses as responses_ops
from camflow.operators.responses import latest_label_response as choose_responses
from camflow.operators.validate import validate_messages as validate
from camflow.plans.common import Tables

# Thresholds of the flag sweep: 0.50, 0.55, ..., 0.95.
SWEEP_THRESHOLDS = tuple(round(0.50 + 0.05 * i, 2) for i in range(10))
# Publish-time cut-off of the late-data correction report.
CORRECTION_CUTOFF = "2025-03-20T00:00:00Z"


def validate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row with its event time and camera, or a reject reason."""
    return validate(Tables(spark, tables_dir).messages())


def message_rejects_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per camera and reason."""
    return log_quality.message_rejects_report(validate(Tables(spark, tables_dir).messages()))


def latest_label_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labeling call that counts for each message, with call counts."""
    return choose_responses(Tables(spark, tables_dir).responses()).drop("last_error_message", "chosen_requested_at",
                                                                       "last_failed_at", "last_failed_request_id")


def unlabeled_frames_list(t: Tables) -> DataFrame:
    """Valid frames with no chosen call, with their call counts."""
    summary = choose_responses(t.responses())
    frames = t.frames().select("message_id", "camera_id", "event_timestamp")
    return (
        frames.join(summary, "message_id", "left")
        .where(F.col("chosen_request_id").isNull())
        .select(
            "message_id",
            "camera_id",
            "event_timestamp",
            F.coalesce(F.col("n_calls"), F.lit(0)).cast("bigint").alias("n_calls"),
            "last_error_code",
        )
    )


def camera_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera and day: frames, bytes, time range, labelled and flagged."""
    t = Tables(spark, tables_dir)
    frames = attach_recorded_labels(t.frames(with_bytes=True), choose_responses(t.responses()))
    return log_quality.camera_daily_summary(frames)


def camera_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every registered camera as of the last publish time."""
    t = Tables(spark, tables_dir)
    return log_quality.camera_status(t.frames(), t.messages(), t.cameras())


def capture_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture sessions per camera, split at silences over a minute."""
    return timelines.capture_sessions(Tables(spark, tables_dir).valid_rows())


def camera_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences over 15 minutes between a camera's frames."""
    return timelines.camera_outages(Tables(spark, tables_dir).valid_rows())


def running_frame_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running frame rate and caption at each frame, per camera."""
    return timelines.running_frame_rate(Tables(spark, tables_dir).valid_rows())


def camera_hourly_frame_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames per second of each camera and hour."""
    return timelines.camera_hourly_frame_rate(Tables(spark, tables_dir).frames())


def out_of_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera, frames published after a frame taken later than them."""
    return timelines.out_of_order_arrivals(Tables(spark, tables_dir).valid_rows())


def detection_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of flagged frames per camera, a rough count of passing traffic."""
    return timelines.detection_episodes(Tables(spark, tables_dir).labeled())


def approx_distinct_frames_per_camera(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct frames per camera and day."""
    return log_quality.approx_distinct_frames_per_camera(Tables(spark, tables_dir).messages())


def payload_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate frame-size percentiles per camera."""
    return log_quality.payload_size_quantiles(Tables(spark, tables_dir).messages())


def lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate arrival-delay percentiles per camera."""
    return log_quality.lateness_quantiles(Tables(spark, tables_dir).frames())


def arrival_lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and ahead-stamped frames and the worst delay per camera."""
    return log_quality.arrival_lateness_report(Tables(spark, tables_dir).frames())


def payload_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames whose bytes look broken."""
    return log_quality.payload_anomalies(Tables(spark, tables_dir).messages())


def republished_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames sent more than once under different message ids."""
    return log_quality.republished_payloads(Tables(spark, tables_dir).messages())


def unknown_camera_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera ids in the log missing from the registry, with near matches."""
    t = Tables(spark, tables_dir)
    return log_quality.unknown_camera_ids(t.messages(), t.cameras())


def frame_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best class among car, truck and boat for each labelled frame."""
    return detections.frame_classify(Tables(spark, tables_dir).labeled())


def detection_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames showing a car, truck or boat per camera, class and hour."""
    return detections.detection_counts_hourly(Tables(spark, tables_dir).labeled())


def detection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames showing each class per camera and tumbling one-hour window."""
    return detections.detection_counts_windowed(Tables(spark, tables_dir).labeled(), "1 hour")


def detection_counts_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily class counts with per-camera and per-day subtotals."""
    return detections.detection_counts_daily_rollup(Tables(spark, tables_dir).labeled())


def detection_counts_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily class counts per registered site."""
    t = Tables(spark, tables_dir)
    return detections.detection_counts_by_site(t.labeled(), t.cameras())


def detection_history_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily class counts across the legacy table and the live log."""
    t = Tables(spark, tables_dir)
    legacy = backfill_legacy_records(t.legacy()).where(F.col("label_annotations").isNotNull())
    return detections.detection_history_union(legacy, t.labeled())


def sliding_detection_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of flagged frames per camera in sliding hourly windows."""
    return detections.sliding_detection_rate(Tables(spark, tables_dir).labeled())


def hourly_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged frames per hour of day for each camera."""
    return detections.hourly_traffic_profile(Tables(spark, tables_dir).labeled())


def unusual_traffic_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with far more or fewer flagged frames than usual at that time of day."""
    return detections.unusual_traffic_hours(Tables(spark, tables_dir).labeled())


def top_cameras_by_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three cameras with the most flagged frames per day."""
    return detections.top_cameras_by_detections(Tables(spark, tables_dir).labeled(), 3)


def late_data_count_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly class counts changed by frames published after the cut-off."""
    return detections.late_data_count_corrections(Tables(spark, tables_dir).labeled(), CORRECTION_CUTOFF)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames the car-or-truck flag marks at thresholds 0.50 to 0.95."""
    return detections.threshold_sweep(Tables(spark, tables_dir).labeled_lists(), SWEEP_THRESHOLDS,
                                      DEFAULT_TARGETS)


def review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable 1% sample of flagged frames for human review, with their paths."""
    frames = detections.review_sample(Tables(spark, tables_dir).labeled(with_bytes=True))
    blob = frame_blob_name(F.col("message_id"), F.col("event_timestamp"), F.col("n_bytes"))
    return frames.select("message_id", "camera_id", "event_timestamp", frame_path(blob).alias("frame_path"))


def label_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label descriptions returned, how often and how confidently."""
    return label_stats.label_vocabulary(Tables(spark, tables_dir).labeled_lists())


def label_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score distribution per description in bins of 0.05."""
    return label_stats.label_score_histogram(Tables(spark, tables_dir).labeled_lists(), 20)


def label_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of descriptions appearing in the same frame."""
    return label_stats.label_cooccurrence(Tables(spark, tables_dir).labeled_lists())


def label_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed labeling calls per error code and day."""
    return label_stats.label_error_summary(Tables(spark, tables_dir).responses())


def label_score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly mean score per camera and description against the week before."""
    return label_stats.label_score_drift(Tables(spark, tables_dir).labeled())



def labeling_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from publishing a frame to its counted labeling call, per camera and day."""
    t = Tables(spark, tables_dir)
    return responses_ops.labeling_latency_report(t.frames(), choose_responses(t.responses()))


def drop_repeated_pictures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each picture a camera took, once, however often it was sent."""
    return images.drop_repeated_pictures(Tables(spark, tables_dir).images())


def learn_image_labeler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of every camera image by a model learned from reviewed ones."""
    return images.learn_image_labeler(Tables(spark, tables_dir).images())


def count_passing_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cars, trucks and boats passing each camera per hour."""
    return images.count_passing_vehicles(Tables(spark, tables_dir).images())
