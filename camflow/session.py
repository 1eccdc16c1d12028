"""Session settings the jobs rely on.

All frame times are UTC, and date, hour and name formatting in Spark follow
the session time zone, so every job pins it to UTC. Jobs that write side
outputs place them under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (dates, hours and names depend on it)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Where it is unset, a local session (one machine, so any folder is shared)
    gets a temporary folder; on a cluster this raises: side outputs and
    lineage cuts must land on storage that every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "before running jobs that write side outputs"
            )
        root = tempfile.mkdtemp(prefix="camflow-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/camflow/{job}/{uuid.uuid4().hex}"
