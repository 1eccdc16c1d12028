"""Reading the document tables and keeping intermediate results.

Operators that read an intermediate result more than once write it to the
shared folder named by ``spark.checkpoint.dir``: any executor can read it
again, so a lost executor costs no recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from camflow.session import run_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it read back.

    The shuffle files behind it are deleted at once: the written table
    replaces them.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of parts the session deals shuffled data into."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
