"""Session helpers: shared work folders and recommended settings."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Settings for a large cluster: adaptive execution re-plans joins and
# partition counts at run time, splits skewed join partitions and keeps
# shuffle partitions near the advisory size.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, checkpoints and job output.

    It is the folder the cluster names in ``spark.checkpoint.dir``, or the one
    the session was given with ``setCheckpointDir``. Where both are unset, as in
    tests, a folder beside the warehouse is taken, which executors share too.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named and not sc.getCheckpointDir():
        sc.setCheckpointDir(named)
    root = named or sc.getCheckpointDir()
    if not root:
        root = posixpath.join(spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), "_tabspark_checkpoints")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`shared_root`."""
    return posixpath.join(shared_root(spark), "tabspark", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below :func:`shared_root` for one run's scratch data."""
    return shared_path(spark, *parts, uuid.uuid4().hex)
