"""Queries that run each corpus operator on its full table with production settings.

Classifiers and models are trained on fixed folds of ``doc_id``. ``held_out`` flags the rows excluded from training.
"""

import zlib
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweir.llm import packing, quality, simhash, toxicity, urls
from coinweir.llm.bpe import BytePairTokenizer, resolve_tokenizer_path
from coinweir.llm.columns import in_fold
from coinweir.llm.digest_index import DigestIndex
from coinweir.llm.language import LanguageIdentifier
from coinweir.llm.lattice import read_pieces
from coinweir.llm.neighbours import VectorIndex
from coinweir.llm.ngram_model import NgramModel
from coinweir.llm.tables import read_corpus_table, read_balanced_documents
from coinweir.llm.tasks import as_lists, flatten_lists, map_arrays
from coinweir.workspace import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
LANGUAGE_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 4096
END_ID = 1
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _serialize_ids(lists: pa.ListArray) -> list[memoryview]:
    """Serialize each list of token ids as little-endian 32-bit integers."""
    ids, bounds = flatten_lists(lists)
    packed = ids.to_numpy().astype("<i4", copy=False)
    return [packed[start:stop].data for start, stop in pairwise(bounds.tolist())]


def _compute_digests(round_trips: pa.StructArray) -> pa.StructArray:
    ids, decoded = round_trips.flatten()
    digests = {
        "n_tokens": ids.value_lengths().cast(pa.int64()),
        "ids_sha256": [sha256(packed).hexdigest() for packed in _serialize_ids(ids)],
        "decoded_sha256": [sha256(text.as_buffer()).hexdigest() for text in decoded],
    }
    return pa.record_batch(digests).to_struct_array()


def _compute_checksums(lists: pa.ListArray) -> pa.ListArray:
    items, bounds = flatten_lists(lists)
    pieces = pa.RecordBatch.from_struct_array(items)
    checksums = pa.array(map(zlib.crc32, _serialize_ids(pieces["ids"])), pa.int64())
    return as_lists(
        pieces.drop_columns("ids")
        .append_column("ids_crc32", checksums)
        .to_struct_array(),
        bounds,
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read ``label_column`` from the ``labels`` table as ``label``, excluding the 20% of documents held out."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~in_fold(5, 0)).select(
        "doc_id", F.col(label_column).alias("label")
    )


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_columns: Column | str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", predicted, *extra_columns
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, returning each piece's position and token id CRC-32. Null text counts as empty."""
    tokenizer = BytePairTokenizer(
        docs.sparkSession, resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    )
    pieces = packing.split_into_pieces(tokenizer.encode(), SEQUENCE_LENGTH, END_ID)
    checksummed_pieces = map_arrays(
        _compute_checksums,
        f"array<struct<{packing.PIECE_FIELDS}, ids_crc32: bigint>>",
        pieces,
    )
    return packing.pack_pieces(
        docs.select("doc_id", F.inline(checksummed_pieces)), SEQUENCE_LENGTH
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer = BytePairTokenizer(
        spark, resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    )
    schema = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"
    digests = map_arrays(_compute_digests, schema, tokenizer.round_trip()).alias(
        "digests"
    )
    return (
        read_balanced_documents(spark, data_dir)
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_balanced_documents(spark, data_dir).select("doc_id", "text")
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the corpus threshold."""
    docs = read_balanced_documents(spark, data_dir).select("doc_id", "text")
    ranker = quality.QualityRanker.fit(
        docs, read_training_labels(spark, data_dir, "quality")
    )
    return _select_predictions(
        ranker.score(docs), quality.SCORE_AT_THRESHOLD, "strength"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under n-gram and unigram models trained on 90% of the corpus."""
    docs = read_balanced_documents(spark, data_dir).select(
        "doc_id", "text", in_fold(10, 0).alias("held_out")
    )
    model = NgramModel.fit(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.tokens.total).cast("bigint").alias("train_tokens")
    scored = model.tokens.score(model.score(docs))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    docs = read_balanced_documents(spark, data_dir).withColumn(
        "held_out", in_fold(4, 2)
    )
    pieces = read_pieces(resolve_tokenizer_path(LANGUAGE_VOCABULARY, tokenizer_dir))
    identifier = LanguageIdentifier.fit(docs.filter("NOT held_out"), pieces)
    return identifier.identify(docs.select("doc_id", "held_out", "text")).drop("text")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_step: int = 20, top_k: int = 20
) -> DataFrame:
    """Find the ``top_k`` neighbours by inner product for each embedding whose id is a multiple of ``query_step``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).nearest(
        vectors.filter(F.col("vec_id") % query_step == 0), top_k
    )


def exact_duplicates(
    spark: SparkSession,
    data_dir: str,
    index_folder: str | None = None,
    batch: str = "documents",
) -> DataFrame:
    """Map each document to the canonical one with identical text. Pass ``index_folder`` to include earlier batches."""
    index = DigestIndex(spark, index_folder or new_scratch_path(spark, "digest-index"))
    return index.add(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), batch
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.apply_url_rules(pages, urls.create_rule_table(spark, URL_RULES)).drop(
        "url"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of significant toxic passages."""
    docs = read_balanced_documents(spark, data_dir).select("doc_id", "text")
    scanner = toxicity.ToxicityScanner.fit(
        docs, read_training_labels(spark, data_dir, "toxic")
    )
    return _select_predictions(
        scanner.score(docs),
        toxicity.THRESHOLD,
        F.array_size("passages").alias("n_passages"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each document, or of each piece if the document was split."""
    return build_packing_plan(read_balanced_documents(spark, data_dir), tokenizer_dir)
