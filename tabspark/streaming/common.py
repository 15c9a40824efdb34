"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_arrivals(spark: SparkSession, source_dir: str, schema: StructType,
                  max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``source_dir`` with a declared schema.

    Spark takes only one of the two limits, so that of files goes first.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(source_dir)


def start(writer, checkpoint: str, available_now: bool = True,
          interval: str = "1 minute") -> StreamingQuery:
    """Start ``writer`` with its checkpoint; ``availableNow`` drains what has arrived."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish and surface any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of the table at ``path``.

    Only that partition is replaced, so a micro-batch replayed after a failure
    rewrites its own rows instead of adding them twice.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def replace_versions(batch: DataFrame, path: str, batch_id: int, keys: list[str], version: str) -> DataFrame:
    """Keep the newest version of every key in the table at ``path`` and return what this micro-batch changes.

    A row of ``batch`` counts if it is its key's newest and newer than those of all earlier batches. It comes
    back with ``sign`` 1, and the version that it replaces with ``sign`` -1. Each batch
    appends its counted rows, so the table is the stream's state. A replayed batch
    reads only those before it and rewrites its own.
    """
    spark, columns = batch.sparkSession, batch.columns
    rows = batch.withColumn("_stored", F.lit(False))
    try:
        stored = spark.read.schema(f"{', '.join(f'`{n}` {t}' for n, t in batch.dtypes)}, batch_id long").parquet(path)
        rows = rows.unionByName(stored.where(F.col("batch_id") < batch_id).drop("batch_id").withColumn("_stored", F.lit(True)))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":    # the first batch makes the table
            raise
    newest_first = Window.partitionBy(*keys).orderBy(F.desc(version), F.desc("_stored"))
    whole = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    replaced = F.first(F.when(F.col("_stored"), F.struct(*columns)), ignorenulls=True).over(whole)
    counted = rows.select("*", F.row_number().over(newest_first).alias("_rank"), replaced.alias("_replaced")).where("_rank = 1 and not _stored")
    write_batch_partition(counted.select(*columns, "_replaced", F.lit(batch_id).alias("batch_id")), path, batch_id)
    written = spark.read.schema(counted.select(*columns, "_replaced").schema.add("batch_id", "long")).parquet(path).where(F.col("batch_id") == batch_id)
    return written.select(*columns, F.lit(1).alias("sign")).unionByName(
        written.where("_replaced is not null").select("_replaced.*", F.lit(-1).alias("sign")))
