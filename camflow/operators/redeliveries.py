"""Keep one delivery per message without moving payloads across the network.

A redelivered message appears again as an identical row. Deduplicating with
a shuffle on the message id would move every payload. Instead each delivery
is identified by its position in the log (file and row index, both kept by
the Parquet source), and a narrow aggregation finds, for redelivered ids
only, the first position and the number of deliveries. That table is joined
back to the log: broadcast when its row count is within a bound (then the
log is filtered where it is read), otherwise by a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camflow.operators.dimensions import broadcast_if_small

# Redelivered ids broadcast at most (about 40 bytes each).
MAX_BROADCAST_REDELIVERIES = 2_000_000


def _position() -> F.Column:
    return F.struct(
        F.xxhash64(F.col("_metadata.file_path")).alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def redelivered(messages: DataFrame) -> DataFrame:
    """Per redelivered message id: ``deliveries`` and the ``first`` position.

    ``messages`` must be read straight from the Parquet log.
    """
    return (
        messages.select("message_id", _position().alias("pos"))
        .groupBy("message_id")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min("pos").alias("first"))
        .where(F.col("deliveries") > 1)
    )


def first_deliveries(messages: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_REDELIVERIES) -> DataFrame:
    """The log with one row per message id (its first delivery) and ``deliveries``."""
    dups = broadcast_if_small(
        redelivered(messages).select(
            F.col("message_id").alias("__id"), F.col("deliveries").alias("__n"), F.col("first").alias("__first")
        ),
        max_broadcast_rows,
    )
    tagged = messages.withColumn("__pos", _position())
    joined = tagged.join(dups, tagged["message_id"] == dups["__id"], "left")
    return (
        joined.where(F.col("__first").isNull() | (F.col("__pos") == F.col("__first")))
        .withColumn("deliveries", F.coalesce(F.col("__n"), F.lit(1)).cast("bigint"))
        .drop("__pos", "__id", "__n", "__first")
    )
