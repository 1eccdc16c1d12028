"""Statistics of what the labeling service returns.

Descriptions are kept exactly as returned (case, white space and Unicode), so
``Car`` and ``car`` are different entries. Work is done per frame first (each
list has at most a handful of labels), then aggregated with map-side
combining, so common descriptions never gather in one task and no distinct
count needs an expand step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camflow.operators.responses import succeeded


def label_vocabulary(lists: DataFrame) -> DataFrame:
    """Per description: frames holding it, occurrences, mean and max score.

    ``lists``: ``message_id, label_annotations`` (one chosen list per frame).
    """
    per_frame = lists.select(
        F.explode(F.col("label_annotations")).alias("l"), "message_id"
    ).groupBy("message_id", F.col("l.description").alias("description")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(F.col("l.score").cast("double")).alias("__sum"),
        F.count(F.col("l.score")).alias("__scored"),
        F.max(F.col("l.score")).alias("__max"),
    )
    return per_frame.groupBy("description").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.sum("__n").cast("bigint").alias("n_labels"),
        (F.sum("__sum") / F.sum("__scored")).cast("double").alias("mean_score"),
        F.max("__max").alias("max_score"),
    )


def label_score_histogram(lists: DataFrame, bins_per_unit: int = 20) -> DataFrame:
    """Labels per description and score bin of width ``1 / bins_per_unit``."""
    labels = lists.select(F.explode(F.col("label_annotations")).alias("l")).where(F.col("l.score").isNotNull())
    bin_index = F.floor(F.col("l.score").cast("double") * F.lit(bins_per_unit))
    return labels.groupBy(
        F.col("l.description").alias("description"),
        (bin_index / F.lit(float(bins_per_unit))).alias("bin_start"),
    ).agg(F.count(F.lit(1)).alias("n_labels"))


def label_cooccurrence(lists: DataFrame) -> DataFrame:
    """Frames in which two descriptions appear together, per pair (a < b).

    Pairs are formed inside one frame's list, which the service bounds to a
    few labels, so a frame yields at most a few dozen pairs.
    """
    distinct = lists.select(
        F.array_sort(F.array_distinct(F.transform("label_annotations", lambda l: l["description"]))).alias("d")
    ).select(F.filter("d", lambda x: x.isNotNull()).alias("d"))
    n = F.size("d")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: F.transform(
                F.slice("d", i + F.lit(1), F.greatest(n - i, F.lit(0))),
                lambda b: F.struct(F.element_at("d", i).alias("a"), b.alias("b")),
            ),
        )
    )
    return (
        distinct.where(n >= 2)
        .select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.a").alias("description_a"), F.col("p.b").alias("description_b"))
        .agg(F.count(F.lit(1)).alias("n_frames"))
    )


def label_error_summary(responses: DataFrame) -> DataFrame:
    """Failed calls per error code and UTC day, with recoveries.

    A failed call is recovered when its message has a successful call
    requested later. Distinct messages are counted by a first aggregation per
    (code, day, message), so the second one is a plain sum.
    """
    latest_success = (
        responses.where(succeeded())
        .groupBy("message_id")
        .agg(F.max("requested_at").alias("__last_ok"))
    )
    failed = responses.where(F.col("error").isNotNull()).select(
        "message_id", "requested_at", F.col("error.code").alias("error_code")
    )
    marked = failed.join(latest_success, "message_id", "left").withColumn(
        "__recovered", F.coalesce(F.col("__last_ok") > F.col("requested_at"), F.lit(False))
    )
    per_message = marked.groupBy(
        "error_code", F.to_date("requested_at").alias("day"), "message_id"
    ).agg(F.count(F.lit(1)).alias("__calls"), F.max("__recovered").alias("__recovered"))
    return per_message.groupBy("error_code", "day").agg(
        F.sum("__calls").cast("bigint").alias("n_calls"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("__recovered"), F.lit(1))).alias("n_recovered"),
    )


def label_score_drift(frames: DataFrame) -> DataFrame:
    """Weekly mean score per camera and description against the week before.

    Weeks start on Monday (UTC). The previous week is matched by date, so a
    missing week gives NULL rather than an older one.
    """
    labels = frames.select(
        "camera_id",
        F.date_trunc("week", "event_timestamp").cast("date").alias("week_start"),
        F.explode("label_annotations").alias("l"),
    ).where(F.col("l.score").isNotNull())
    weekly = labels.groupBy("camera_id", F.col("l.description").alias("description"), "week_start").agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.avg(F.col("l.score").cast("double")).alias("mean_score"),
    )
    prev = weekly.select(
        F.col("camera_id").alias("__c"),
        F.col("description").alias("__d"),
        F.date_add("week_start", 7).alias("__w"),
        F.col("mean_score").alias("prev_mean_score"),
    )
    cond = (
        weekly["camera_id"].eqNullSafe(prev["__c"])
        & (weekly["description"].eqNullSafe(prev["__d"]))
        & (weekly["week_start"] == prev["__w"])
    )
    return (
        weekly.join(prev, cond, "left")
        .select(
            "camera_id",
            "description",
            "week_start",
            "n_labels",
            "mean_score",
            "prev_mean_score",
            (F.col("mean_score") - F.col("prev_mean_score")).alias("delta"),
        )
    )
