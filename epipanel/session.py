"""Session helpers: a local session for tests and tools, and the shared workspace.

Jobs write their tables under the folder that the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors, so written
tables and checkpoints survive the loss of an executor.  Each run takes a
fresh sub-folder, so no run ever deletes or overwrites another's output.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "epipanel") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster the setting must name shared storage.  Only a local-mode
    session without the setting gets a private folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="epipanel-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder name for one run of ``job`` in the shared workspace; Spark's writers create it."""
    root = checkpoint_root(spark)
    return f"{root}/epipanel/{job}/{uuid.uuid4().hex}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries run inside remove their shuffle files as they end, for jobs of many steps that write each step's table.

    Otherwise the files of all steps stay until the driver happens to collect garbage.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def small_files_packed(spark: SparkSession) -> AbstractContextManager[None]:
    """Scans run inside read up to about a thousand small files in a task, for feeds with a file per municipality or request.

    Otherwise Spark puts 32 in a task, and each of the many tasks also writes a file of its own.
    """
    return _setting(spark, "spark.sql.files.openCostInBytes", str(128 << 10))
