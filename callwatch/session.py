"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Event times are read and formatted in UTC; labels, days and hours follow."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job-written tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a fresh folder of its own, since on a cluster a machine-local
    folder would not survive the loss of the machine.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR_CONF} to a shared folder before running callwatch jobs on a cluster")
    path = tempfile.mkdtemp(prefix="callwatch-")
    spark.conf.set(CHECKPOINT_DIR_CONF, path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of job ``name``."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
