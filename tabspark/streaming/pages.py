"""Streaming squad-table extraction from stored pages as they arrive.

Pages are parsed in ``mapInPandas`` tasks. Every micro-batch is parsed once,
then written twice: the extracted table rows to ``<out_dir>/tables`` and the
same rows in squad-list form (team, players_listed, year) to
``<out_dir>/squad_lists``. Each write replaces only that micro-batch's own
partition, so a batch replayed after a failure never adds its pages twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.plans.pages.queries import as_squad_rows
from tabspark.sources.html_tables import extract_tables
from tabspark.sources.tables import SCHEMAS
from tabspark.streaming.common import read_arrivals, start, write_batch_partition

TABLE_COLUMNS = ["page_id", "year", "table_idx", "heading", "n_rows"]


def extract_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                   available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start extraction over page files arriving in ``source_dir``."""
    pages = read_arrivals(spark, source_dir, SCHEMAS["squad_pages"], max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            tag = F.lit(batch_id)
            write_batch_partition(rows.withColumn("batch_id", tag), f"{out_dir}/tables", batch_id)
            write_batch_partition(as_squad_rows(rows).withColumn("batch_id", tag),
                                  f"{out_dir}/squad_lists", batch_id)
        finally:
            rows.unpersist()

    writer = extract_tables(pages).writeStream.outputMode("append").foreachBatch(sink)
    return [start(writer, f"{checkpoint_dir}/pages", available_now)]


def extracted(spark: SparkSession, out_dir: str) -> DataFrame:
    """The extracted table rows written so far."""
    return spark.read.parquet(f"{out_dir}/tables").select(*TABLE_COLUMNS)


def extracted_squad_lists(spark: SparkSession, out_dir: str) -> DataFrame:
    """The extracted rows in squad-list form: team, players_listed, year."""
    return spark.read.parquet(f"{out_dir}/squad_lists").select("team", "players_listed", "year")
