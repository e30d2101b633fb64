"""Schemas and readers for the corpus tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from coinweir.sources.tables import read_table

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, ignoring extra columns and widening narrower numeric types."""
    return read_table(spark, data_dir, name, TABLE_SCHEMAS[name])


def read_balanced_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents`` for compute-heavy work, repartitioning across all cores only if the table is small."""
    docs = read_corpus_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        docs.rdd.getNumPartitions() <= num_cores and len(docs.inputFiles()) < num_cores
    )
    return docs.repartition(num_cores) if is_small else docs
