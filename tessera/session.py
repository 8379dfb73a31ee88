"""Session settings shared by every job.

Jobs never read the clock or pick machine-local folders on a cluster: scratch
tables and stream checkpoints go under the shared folder named by the
``spark.checkpoint.dir`` setting.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """All times in the data are UTC; make date truncation and parsing agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the ``spark.checkpoint.dir`` setting, else from the folder set
    on the context with ``setCheckpointDir``. When neither is set and the
    session runs in local mode (tests, laptops), a fresh temporary folder is
    set on the context; on a cluster an unset folder is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        root = tempfile.mkdtemp(prefix="tessera-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tessera/{name}-{uuid.uuid4().hex}"


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """Let each task of a file listing take many folders. By default Spark starts
    a task for each one, up to 10,000, which takes far longer than the listing."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
