"""Session helpers: shared work folders and recommended settings."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_scopes: list[list[str]] = []

#: Settings the jobs are tuned for; a cluster launcher may pass them at start.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by spark.checkpoint.dir.

    Jobs that persist stages, models or stores write below it, so every
    executor sees the files and they outlive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for the job's stage files"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, kind: str) -> str:
    """A new, unique folder path below the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/taxilens/{kind}/{uuid.uuid4().hex}"
    for scope in _scopes[-1:]:
        scope.append(path)
    return path


@contextmanager
def stages_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the work folders that jobs make inside this block when it ends, also after an error.

    Results are read from such folders, so save them inside the block.  Stores, models and reports
    stay only where the job was given a path for them.  Not for use from several threads at once.
    """
    _scopes.append([])
    try:
        yield
    finally:
        for path in _scopes.pop():
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
