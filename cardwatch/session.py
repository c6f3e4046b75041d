"""Session settings and shared folders used by the jobs."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Stored timestamps are instants; UTC makes literals such as report bounds
    and the display of ``timestamp`` columns independent of the host zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Tables that cut lineage, stream checkpoints and job outputs live below
    it, so that they survive the loss of any executor. When the session has
    no such folder (a local session), one is created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="cardwatch-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/cardwatch/{purpose}/{uuid.uuid4().hex}"


STATE_PARTITIONS = "spark.cardwatch.statePartitions"


@contextmanager
def state_partitions(spark: SparkSession):
    """Start streaming queries with the state partitions that ``STATE_PARTITIONS`` sets.

    A streaming query keeps the partition count of its first start for the
    life of its checkpoint, so it is a setting of its own beside
    ``spark.sql.shuffle.partitions``. Unset, it is the cluster's core count.
    """
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, spark.conf.get(STATE_PARTITIONS, str(spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, old)
