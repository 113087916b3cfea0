"""Session settings the jobs rely on, and where they keep intermediate data.

All jobs compute calendar days in UTC, so the session time zone is pinned.
Intermediate results that must survive the loss of an executor are written
under the checkpoint folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so that dates of instants are UTC dates."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Taken from the running context or from ``spark.checkpoint.dir``. Only a
    local-mode session, whose executors share the driver's disk, may fall back
    to a fresh temporary folder; a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="repoflux-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/repoflux/{label}-{uuid.uuid4().hex[:12]}"


def prepare(spark: SparkSession) -> None:
    """Apply the settings every job needs: UTC and a checkpoint folder."""
    use_utc(spark)
    checkpoint_root(spark)


@contextmanager
def python_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within this block, hand at most ``rows`` rows at once to a Python task."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
