"""Named jobs, one function per job, each taking ``(spark, tables_dir)``."""

from camflow.plans.jobs import (
    annotate_frames_stub,
    apply_label_responses_stream,
    archive_inventory,
    archive_name_audit,
    backfill_legacy_records,
    camera_frame_rate_stream,
    dedupe_redeliveries,
    detection_counts_stream,
    frame_publish,
    frames_table_time_window,
    ingest_frames_batch,
    ingest_frames_stream,
    label_frames_stream,
    legacy_flag_audit,
    pack_archive,
    publish_archive_to_log,
    reconcile_archive_and_records,
    reingest_rejected_frames,
    reprocess_archive,
    running_frame_rate_stream,
    stream_ingest_health,
    unlabeled_frames,
    upsert_relabeled_frames,
    upsert_reprocessed_records,
)
from camflow.plans.reports import (
    approx_distinct_frames_per_camera,
    arrival_lateness_report,
    camera_daily_summary,
    camera_hourly_frame_rate,
    camera_outages,
    camera_status,
    capture_sessions,
    count_passing_vehicles,
    detection_counts,
    detection_counts_by_site,
    detection_counts_daily_rollup,
    detection_counts_hourly,
    detection_episodes,
    detection_history_union,
    drop_repeated_pictures,
    frame_classify,
    hourly_traffic_profile,
    label_cooccurrence,
    label_error_summary,
    label_score_drift,
    label_score_histogram,
    label_vocabulary,
    labeling_latency_report,
    late_data_count_corrections,
    latest_label_response,
    lateness_quantiles,
    learn_image_labeler,
    message_rejects_report,
    out_of_order_arrivals,
    payload_anomalies,
    payload_size_quantiles,
    republished_payloads,
    review_sample,
    running_frame_rate,
    sliding_detection_rate,
    threshold_sweep,
    top_cameras_by_detections,
    unknown_camera_ids,
    unusual_traffic_hours,
    validate_messages,
)

__all__ = [name for name in dir() if not name.startswith("_")]
