"""Merge the many small files that streamed ingestion leaves into few per date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camflow.operators.rewrites import REWRITE, part_name, read_live, rewrite_parts

# Size of a data file after compaction, at least (dates smaller than this get one file).
FILE_BYTES = 128 * 1024 * 1024


def live_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Data files that hold current rows: ``event_date, batch_key, path, bytes, n_rows``."""
    return (
        read_live(spark, table_dir)
        .select("event_date", "batch_key", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"))
        .groupBy("event_date", "batch_key", "path", "bytes")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def files_per_date(spark: SparkSession, table_dir: str) -> DataFrame:
    """Files and their size by ``event_date``: ``files, bytes``."""
    return live_files(spark, table_dir).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").cast("bigint").alias("bytes"))


def compact_frames(spark: SparkSession, table_dir: str, file_bytes: int = FILE_BYTES) -> int:
    """Rewrite the dates that have more files than their size needs; returns how many.

    Afterwards a date has at most one file per started ``file_bytes``, with its
    rows sorted by camera and time. Rows stay as they are. An interrupted run has
    no effect, and dates that a rewrite left in one part are not touched again.
    Ingestion may go on meanwhile and afterwards.
    """
    dates = (
        live_files(spark, table_dir).groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.sort_array(F.collect_set("batch_key")).alias("keys"))
        .where((F.col("files") > F.ceil(F.col("bytes") / file_bytes)) & ((F.size("keys") > 1) | ~F.col("keys")[0].startswith(REWRITE)))
        .withColumn("wanted", F.greatest(F.lit(1), F.floor(F.col("bytes") / file_bytes)).cast("int"))
    )
    # A row per date with the keys of its parts, which Spark lists as folders anyway.
    chosen = dates.select("event_date", "keys", "wanted").collect()
    if not chosen:
        return 0
    parts = [(row["event_date"], key) for row in chosen for key in row["keys"]]
    wanted = F.create_map(*[F.lit(x) for row in chosen for x in (row["event_date"], row["wanted"])])
    rows = read_live(spark, table_dir).where(part_name().isin([f"{date}/{key}" for date, key in parts]))
    # All rows of one date and file number meet in one task, which writes them to one file.
    number = F.pmod(F.xxhash64("message_id"), F.element_at(wanted, F.col("event_date")))
    merged = (
        rows.withColumn("__file", number).repartition(sum(row["wanted"] for row in chosen), "event_date", "__file")
        .sortWithinPartitions("event_date", "camera_id", "event_timestamp").drop("__file")
    )
    rewrite_parts(spark, table_dir, merged, parts)
    return len(chosen)
