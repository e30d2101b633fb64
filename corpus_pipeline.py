"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the directory of the corpus tables.
All but the last return a subset of the input rows with all columns unchanged. Null text is treated as
empty, text is never truncated, and empty input yields empty output. The two filters treat duplicate rows
and rows with null IDs like any others, and each deduplication stage keeps exactly one row per group.
"""

from pyspark.sql import DataFrame, SparkSession

from coinweir.llm.digest_index import DigestIndex
from coinweir.llm.quality import QualityRanker
from coinweir.llm.queries import build_packing_plan, read_training_labels
from coinweir.llm.simhash import drop_near_duplicates
from coinweir.llm.tables import read_corpus_table, read_balanced_documents
from coinweir.llm.toxicity import ToxicityScanner
from coinweir.workspace import new_scratch_path, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled corpus and drop documents with a toxicity probability above 0.5."""
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    labels = read_training_labels(spark, sf_dir, "toxic")
    return ToxicityScanner.fit(training_docs, labels).drop_toxic(docs)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rank documents by quality and drop the bottom fraction expected to be low quality."""
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    labels = read_training_labels(spark, sf_dir, "quality")
    return QualityRanker.fit(training_docs, labels).drop_poor(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest ID."""
    return DigestIndex(spark, new_scratch_path(spark, "digest-index")).drop_copies(
        docs, "documents"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by SimHash (3-word shingles, Hamming distance <= 2) and keep the smallest ID per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or each chunk of an oversized one, a position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_poor),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_balanced_documents(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
