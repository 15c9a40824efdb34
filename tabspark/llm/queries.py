"""The corpus jobs: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm import credentials, decontaminate, exact_dedup, fill_middle, licenses, line_dedup, mixing, packing, personal_data, simhash, toxicity, url_filter, whitening
from tabspark.llm.common import read_table


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def credential_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, weak ones only beside the parts that complete them."""
    return credentials.find_credentials(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources at their target weights takes from every document."""
    found = mixing.document_copies(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def exact_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document: half of the ids are the snapshot, the others a new batch."""
    docs = read_table(spark, tables_dir, "documents")
    return exact_dedup.exact_groups(docs, F.crc32(F.col("doc_id").cast("string")) % 2 == 0)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(~toxicity.held_out()))
    return toxicity.score_texts(docs, model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as token ids, packed into rows of 4,096."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), length=4096)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, exactly or with up to a fifth of the words edited."""
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a crawl keeps every page, by its url."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"))


def fill_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle training text, by digest, with the text rebuilt from it."""
    found = fill_middle.fill_middle(read_table(spark, tables_dir, "documents"))
    output, form = F.col("output"), F.col("form")
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(output, 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(output, form), 256).alias("restored_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 leading whitened coordinates of every embedding. ``deviation`` is NULL where it exceeds 64 bits."""
    found = whitening.whiten(read_table(spark, tables_dir, "embeddings"), components=16)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the long lines that five or more documents hold, by digest."""
    found = line_dedup.drop_shared_lines(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
