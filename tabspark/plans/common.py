"""Helpers shared by the jobs: input fingerprints and output locations."""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tabspark.session import shared_path, shared_root


def output_path(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Output folder of ``job`` for the inputs in ``tables_dir``, which holds one version per run."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return shared_path(spark, job, digest)


def new_version(path: str) -> str:
    """A new folder below ``path``; names sort by the time they were made."""
    return f"{path}/{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to the new folder ``path``, each partition value by few tasks."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once, to a new version folder below ``path``, and return the written table.

    Each run has a folder of its own, named by its start, so the last one is
    the job's current output and results returned earlier stay readable.
    """
    version = new_version(path)
    write_table(df, version, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(version).select(df.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by checkpointing it to the shared checkpoint folder.

    Used for intermediate tables that several later steps read (model fits,
    iterative rounds): each gets files of its own that no rerun overwrites.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
