"""Table writers: appends, partition rewrites and the message log.

Tables are Parquet folders partitioned by a date column, so readers filtering
on the date read only the partitions they need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def append_partitioned(df: DataFrame, table_dir: str, partition_cols: Sequence[str] = ("event_date",)) -> None:
    """Append rows to a table partitioned by ``partition_cols``."""
    df.write.mode("append").partitionBy(*partition_cols).parquet(table_dir)


def overwrite_partitions(df: DataFrame, table_dir: str,
                         partition_cols: Sequence[str] = ("event_date",)) -> None:
    """Replace exactly the partitions present in ``df``; others are untouched.

    Rewriting the same partitions with the same rows is a no-op in effect, which
    makes replays safe. ``df`` must not be read from ``table_dir`` itself
    unless its lineage was cut first.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(table_dir)
    )


def overwrite_table(df: DataFrame, table_dir: str, partition_cols: Sequence[str] = ("event_date",)) -> None:
    """Replace a whole table with ``df`` (lineage must not read the table)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_cols)
        .parquet(table_dir)
    )


def append_messages(messages: DataFrame, log_dir: str) -> None:
    """Append messages to a message-log folder, creating it on first use."""
    messages.select("message_id", "payload", "attributes", "publish_time").write.mode("append").parquet(log_dir)


def write_table(df: DataFrame, path: str) -> None:
    """Write a small report or list as a new Parquet folder."""
    df.write.mode("errorifexists").parquet(path)
