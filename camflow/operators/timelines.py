"""Per-camera timeline jobs: running rates, sessions, gaps, episodes, reorders.

These need each camera's frames in event-time order. A window partitioned
by camera alone would put a busy camera (one can send a large share of all
frames) into a single task. Instead every camera's timeline is cut into time
buckets (ten minutes by default, a parameter). Windows run per (camera,
bucket), in parallel,
and a small per-bucket summary (one row per camera and bucket, no frames)
carries what crosses a bucket edge: the previous frame, the frame count so
far, the latest session start, the greatest event time published so far.
The results equal one ordered pass over each whole camera.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from camflow.functions.labels import DEFAULT_TARGETS, max_target_score
from camflow.functions.times import hour_start, seconds_between

# Bucket length: a hot camera's bucket is what one task sorts. Ten minutes
# keeps that bounded while the per-bucket summary stays small
# (144 rows per camera and day).
BUCKET_SECONDS = 600
KEY = "camera_id"
# The camera id inside a struct: never NULL itself, so that frames without an id
# join as one camera by plain equality, which needs no further shuffle.
CAMERA = "__camera"


def time_bucket(ts: Column, bucket_seconds: int = BUCKET_SECONDS) -> Column:
    """Index of the fixed-length bucket holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal (a camera id may be NULL)."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])


def in_buckets(rows: DataFrame, ts: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``bucket``, turn the camera id into ``CAMERA``, and hash-partition the rows by both.

    The windows, per-bucket summaries and joins below reuse this partitioning.
    ``camera_id()`` gives the id back. It is not kept beside ``CAMERA``: summaries do
    not read it, and would then read and shuffle the rows once more without it.
    """
    b = rows.withColumn("bucket", time_bucket(F.col(ts), bucket_seconds)).withColumn(CAMERA, F.struct(KEY))
    return b.drop(KEY).repartition(CAMERA, "bucket")


def camera_id() -> Column:
    """The camera id of rows that ``in_buckets`` gave."""
    return F.col(CAMERA)[KEY].alias(KEY)


def previous_in_order(df: DataFrame, value: Column | str, order: Sequence[str], out: str,
                      key: str = CAMERA, bucket: str = "bucket") -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in ``order``.

    NULL for the key's first row. Works across bucket edges through the
    per-bucket last value.
    """
    # When the value is the leading order column, a bucket's last value is its
    # maximum: a hash aggregation instead of a sort of every row.
    leading = isinstance(value, str) and value == order[0]
    value = F.col(value) if isinstance(value, str) else value
    w = Window.partitionBy(key, bucket).orderBy(*order)
    base = df.withColumn("__v", value)
    local = base.withColumn("__rn", F.row_number().over(w)).withColumn("__lag", F.lag("__v").over(w))
    last_value = F.max("__v") if leading else F.max_by("__v", F.struct(*order))
    last = (
        base.groupBy(key, bucket)
        .agg(last_value.alias("__last"))
        .withColumn("__prev_bucket", F.lag("__last").over(Window.partitionBy(key).orderBy(bucket)))
        .drop("__last")
    )
    joined = local.join(last, [key, bucket], "left")
    return joined.withColumn(
        out, F.when(F.col("__rn") == 1, F.col("__prev_bucket")).otherwise(F.col("__lag"))
    ).drop("__v", "__rn", "__lag", "__prev_bucket")


def latest_marker(df: DataFrame, marker: Column | str, order: Sequence[str], out: str,
                  key: str = CAMERA, bucket: str = "bucket") -> DataFrame:
    """Add ``out``: the greatest non-null ``marker`` at or before each row.

    Markers must grow with ``order`` (for example a start key built from the
    order columns), so the greatest one is the latest one.
    """
    marker = F.col(marker) if isinstance(marker, str) else marker
    w = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    base = df.withColumn("__m", marker)
    local = base.withColumn("__local", F.max("__m").over(w))
    carry = (
        base.groupBy(key, bucket)
        .agg(F.max("__m").alias("__bucket_max"))
        .withColumn(
            "__carry",
            F.max("__bucket_max").over(
                Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("__bucket_max")
    )
    joined = local.join(carry, [key, bucket], "left")
    return joined.withColumn(out, F.coalesce("__local", "__carry")).drop("__m", "__local", "__carry")


def _bucketed(frames: DataFrame, ts: str, bucket_seconds: int) -> DataFrame:
    """Distinct frames, partitioned by ``in_buckets``.

    ``frames`` may still hold copies of a message (identical rows), which fall
    in the same camera and bucket: deduplicating inside this partitioning
    costs no extra shuffle.
    """
    return in_buckets(frames, ts, bucket_seconds).distinct()


def running_frame_rate(frames: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Running frame rate of each frame within its camera.

    ``frames``: ``message_id, camera_id, event_timestamp`` (copies of a
    message allowed). Frames are ordered by event time, then message id;
    ``frames_so_far`` is the position from 1 and ``rate`` is that count over
    the seconds since the camera's first frame, NULL while no time has
    passed. ``caption`` is ``FPS: `` and the rate with exactly six decimals.
    """
    f = _bucketed(frames.select("message_id", KEY, "event_timestamp"), "event_timestamp", bucket_seconds)
    return rates_in_buckets(f, bucket_totals(f.withColumn(KEY, camera_id())))


def bucket_totals(frames: DataFrame) -> DataFrame:
    """Frames and first event time per camera and bucket: ``n_frames, first_event``."""
    return frames.groupBy(KEY, "bucket").agg(F.count(F.lit(1)).alias("n_frames"), F.min("event_timestamp").alias("first_event"))


def rates_in_buckets(frames: DataFrame, totals: DataFrame) -> DataFrame:
    """Running rates of distinct ``frames`` (as ``in_buckets`` gives them).

    ``totals`` has a row for every bucket of the cameras, also those whose frames
    are not asked for: the frames of a bucket and these totals are all it takes.
    """
    order = ["event_timestamp", "message_id"]
    local = frames.withColumn("__pos", F.row_number().over(Window.partitionBy(CAMERA, "bucket").orderBy(*order)))
    earlier = Window.partitionBy(KEY).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = totals.select(
        F.struct(KEY).alias(CAMERA),
        "bucket",
        F.coalesce(F.sum("n_frames").over(earlier), F.lit(0)).alias("__before"),
        F.min("first_event").over(Window.partitionBy(KEY)).alias("__camera_first"),
    )
    joined = local.join(per_bucket, [CAMERA, "bucket"], "left")
    elapsed = seconds_between(F.col("__camera_first"), F.col("event_timestamp"))
    frames_so_far = (F.col("__pos") + F.col("__before")).cast("bigint")
    rate = F.when(elapsed != 0, frames_so_far / elapsed)
    return joined.select(
        "message_id",
        camera_id(),
        "event_timestamp",
        frames_so_far.alias("frames_so_far"),
        rate.alias("rate"),
    ).withColumn("caption", rate_caption(F.col("rate")))


def camera_hourly_frame_rate(frames: DataFrame) -> DataFrame:
    """Frames per second of each camera and UTC hour, from the hour's first to its last frame.

    ``frames``: distinct frames. Columns: ``camera_id, hour_start, n_frames,
    first_event, last_event, rate``; the rate is NULL while no time has passed.
    Silent hours have no row.
    """
    hours = frames.groupBy(KEY, hour_start(F.col("event_timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_frames"), F.min("event_timestamp").alias("first_event"), F.max("event_timestamp").alias("last_event"))
    elapsed = seconds_between(F.col("first_event"), F.col("last_event"))
    return hours.withColumn("rate", F.when(elapsed != 0, F.col("n_frames") / elapsed))


def rate_caption(rate: Column) -> Column:
    """``FPS: `` followed by the rate rounded to exactly six decimals."""
    return F.when(rate.isNotNull(), F.concat(F.lit("FPS: "), rate.cast("decimal(38,6)").cast("string")))


def capture_sessions(frames: DataFrame, gap_seconds: float = 60.0,
                     bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Split each camera's frames into sessions at silences over ``gap_seconds``.

    One row per session: ``camera_id, session_start, session_end, n_frames,
    duration_s``. Frames at equal times stay together.
    """
    order = ["event_timestamp", "message_id"]
    f = _bucketed(frames.select("message_id", KEY, "event_timestamp"), "event_timestamp", bucket_seconds)
    with_prev = previous_in_order(f, "event_timestamp", order, "__prev")
    starts = with_prev.withColumn(
        "__start",
        F.when(
            F.col("__prev").isNull()
            | (seconds_between(F.col("__prev"), F.col("event_timestamp")) > F.lit(float(gap_seconds))),
            F.col("event_timestamp"),
        ),
    )
    tagged = latest_marker(starts, "__start", order, "session_start")
    return (
        tagged.groupBy(camera_id(), "session_start")
        .agg(F.max("event_timestamp").alias("session_end"), F.count(F.lit(1)).alias("n_frames"))
        .withColumn("duration_s", seconds_between(F.col("session_start"), F.col("session_end")))
        .select(KEY, "session_start", "session_end", "n_frames", "duration_s")
    )


def camera_outages(frames: DataFrame, gap_seconds: float = 900.0,
                   bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Silences longer than ``gap_seconds`` between a camera's frames.

    One row per pair of consecutive distinct event times further apart:
    ``camera_id, gap_start, gap_end, gap_minutes``.
    """
    order = ["event_timestamp", "message_id"]
    f = _bucketed(frames.select("message_id", KEY, "event_timestamp"), "event_timestamp", bucket_seconds)
    with_prev = previous_in_order(f, "event_timestamp", order, "gap_start")
    gap = seconds_between(F.col("gap_start"), F.col("event_timestamp"))
    return with_prev.where(F.col("gap_start").isNotNull() & (gap > F.lit(float(gap_seconds)))).select(
        camera_id(),
        "gap_start",
        F.col("event_timestamp").alias("gap_end"),
        (gap / F.lit(60.0)).alias("gap_minutes"),
    )


def detection_episodes(frames: DataFrame, max_gap_seconds: float = 10.0,
                       targets: Sequence[str] = DEFAULT_TARGETS,
                       bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Merge runs of consecutive flagged frames of a camera into episodes.

    ``frames``: ``message_id, camera_id, event_timestamp, is_car,
    label_annotations``. In (event time, message id) order, an episode is a
    maximal run of frames all flagged, each at most ``max_gap_seconds`` after
    the previous frame. One row per episode: ``camera_id, episode_start,
    episode_end, n_frames, max_score`` (best target score in the episode).
    """
    order = ["event_timestamp", "message_id"]
    f = _bucketed(
        frames.select(
            "message_id",
            KEY,
            "event_timestamp",
            F.coalesce(F.col("is_car"), F.lit(False)).alias("is_car"),
            max_target_score(F.col("label_annotations"), targets).alias("__score"),
        ),
        "event_timestamp",
        bucket_seconds,
    )
    with_prev = previous_in_order(f, F.struct("event_timestamp", "is_car"), order, "__prev")
    prev = F.col("__prev")
    start = F.col("is_car") & (
        prev.isNull()
        | ~prev["is_car"]
        | (seconds_between(prev["event_timestamp"], F.col("event_timestamp")) > F.lit(float(max_gap_seconds)))
    )
    marked = with_prev.withColumn("__start", F.when(start, F.struct(*order)))
    tagged = latest_marker(marked, "__start", order, "__episode")
    return (
        tagged.where(F.col("is_car"))
        .groupBy(camera_id(), "__episode")
        .agg(
            F.min("event_timestamp").alias("episode_start"),
            F.max("event_timestamp").alias("episode_end"),
            F.count(F.lit(1)).alias("n_frames"),
            F.max("__score").alias("max_score"),
        )
        .select(KEY, "episode_start", "episode_end", "n_frames", "max_score")
    )


def out_of_order_arrivals(frames: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per camera, frames published after a frame taken later than them.

    ``frames``: ``message_id, camera_id, event_timestamp, publish_time``. A
    frame is out of order when an earlier-published frame of its camera has a
    later event time. One row per camera: ``n_frames, n_out_of_order,
    max_reorder_s``.
    """
    f = _bucketed(
        frames.select("message_id", KEY, "event_timestamp", "publish_time"), "publish_time", bucket_seconds
    ).withColumn("__pub", F.unix_micros("publish_time"))
    w = Window.partitionBy(CAMERA, "bucket").orderBy("__pub").rangeBetween(Window.unboundedPreceding, -1)
    local = f.withColumn("__local_max", F.max("event_timestamp").over(w))
    carry = (
        f.groupBy(CAMERA, "bucket")
        .agg(F.max("event_timestamp").alias("__bucket_max"))
        .withColumn(
            "__carry",
            F.max("__bucket_max").over(
                Window.partitionBy(CAMERA).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("__bucket_max")
    )
    joined = local.join(carry, [CAMERA, "bucket"], "left")
    seen_max = F.greatest(F.col("__local_max"), F.col("__carry"))
    late_by = F.when(seen_max > F.col("event_timestamp"),
                     seconds_between(F.col("event_timestamp"), seen_max))
    return joined.groupBy(camera_id()).agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.count(late_by).alias("n_out_of_order"),
        F.max(late_by).alias("max_reorder_s"),
    )
