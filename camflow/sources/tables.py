"""Explicit-schema readers for the frame tables.

Each table is a Parquet file or folder named after the table inside a tables
directory (``{tables_dir}/{name}.parquet``). The message log can also be read
as a stream: new Parquet files dropped into the log folder become new
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from camflow import schemas
from camflow.functions.names import DEFAULT_ROOT
from camflow.sources.disk_files import read_disk_files
from camflow.storage import on_disk


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log: ``message_id, payload, attributes, publish_time``."""
    return read_table(spark, tables_dir, "frame_messages")


def read_label_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded labeling calls, one row per call."""
    return read_table(spark, tables_dir, "label_responses")


def read_archive_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive as a listing with contents (the ``binaryFile`` shape)."""
    return read_table(spark, tables_dir, "archive_objects")


def read_frame_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy frames table."""
    return read_table(spark, tables_dir, "frame_records")


def read_cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The camera registry."""
    return read_table(spark, tables_dir, "cameras")


def read_camera_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable pictures, some of them reviewed by a person."""
    return read_table(spark, tables_dir, "camera_images")


def read_archive_files(spark: SparkSession, archive_dir: str, glob: str = "*.jpg",
                       logical_root: str | None = DEFAULT_ROOT) -> DataFrame:
    """List an archive folder recursively, with the columns of the ``binaryFile`` source.

    Only names matching ``glob`` are kept. When ``logical_root`` is given, the
    physical folder prefix of each path is replaced by it, so paths read back
    compare with the names the frames table stores. Empty files are skipped.

    On a mounted disk the tasks list the folder, so that an archive of millions of
    objects does not fill the driver; elsewhere Spark's source does.
    """
    if on_disk(archive_dir):
        return read_disk_files(spark, archive_dir, glob, logical_root)
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(archive_dir)
    )
    if logical_root is not None:
        base = archive_dir.rstrip("/")
        df = df.withColumn(
            "path",
            F.when(
                F.col("path").startswith(base + "/"),
                F.concat(F.lit(logical_root.rstrip("/")), F.substring(F.col("path"), len(base) + 1, 1 << 30)),
            ).otherwise(F.col("path")),
        )
    return df.select("path", "modificationTime", "length", "content")


# With scan files of about 128 MB, a micro-batch reads up to some 60 GB.
DEFAULT_FILES_PER_TRIGGER = 500


def stream_location(tables_dir: str, name: str) -> str:
    """Where to stream a table of a tables folder from.

    A table is one file or a folder of part files. A stream can read a single
    file only through a pattern, and a pattern finds a folder as well.
    """
    return f"{tables_dir}/{name}.parque[t]"


def messages_location(tables_dir: str) -> str:
    """Where to stream the message log of a tables folder from."""
    return stream_location(tables_dir, "frame_messages")


def stream_files(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream; new files become new micro-batches.

    ``file_glob`` restricts the files picked up (``pathGlobFilter``);
    ``max_files_per_trigger`` bounds each micro-batch, so a long backlog is worked
    off in several.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.option("maxFilesPerTrigger", int(max_files_per_trigger or DEFAULT_FILES_PER_TRIGGER)).parquet(folder)


def stream_messages(spark: SparkSession, log_dir: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the message log folder as a stream with the declared schema."""
    return stream_files(spark, log_dir, schemas.FRAME_MESSAGES, file_glob, max_files_per_trigger)


def read_frames_window(spark: SparkSession, table_dir: str, camera_id: str, start: str, end: str) -> DataFrame:
    """Stored frame records of one camera with event time in ``[start, end)``.

    The frames table is partitioned by ``event_date``; the date bounds are
    derived from the range (the end is exclusive) so only the touched date
    partitions are listed and read.
    """
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    last_instant = F.timestamp_micros(F.unix_micros(hi) - F.lit(1))
    stored = spark.read.parquet(table_dir)
    return stored.where(
        (F.col("event_date") >= F.to_date(lo))
        & (F.col("event_date") <= F.to_date(last_instant))
        & (F.col("camera_id") == F.lit(camera_id))
        & (F.col("event_timestamp") >= lo)
        & (F.col("event_timestamp") < hi)
    )
