"""Queries that run each operator with production settings, given a session and a corpus directory.

The directory holds the Parquet datasets ``documents``, ``labels``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, xxhash64

from remitlake.llm.columns import count_words, text_or_empty
from remitlake.llm.language import identify_languages, train_languages
from remitlake.llm.mixing import assign_cyclic_weights, plan_copies
from remitlake.llm.near_duplicates import find_near_duplicates
from remitlake.llm.neighbours import build_index, search, tune_probes
from remitlake.llm.packing import tokenize_into_pieces, assign_sequences
from remitlake.llm.quality_model import classify_quality
from remitlake.llm.quality_rules import evaluate_documents
from remitlake.llm.scoring import score_documents
from remitlake.llm.sharding import assign_shards
from remitlake.llm.shingles import SimilarityConfig
from remitlake.llm.warc import (
    page_id_of_record,
    read_archives,
    resolve_revisits,
    write_archives,
)
from remitlake.sources.scratch import materialize, temporary_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
SHARDS = 40
ROW_OVERHEAD_BYTES = 16

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), traced AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM traced
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet dataset from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and return each page's record metadata."""
    archive_dir = temporary_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    digests_df = read_archives(archive_dir).select(
        page_id_of_record().alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    payload_cols = ("payload_bytes", "payload_digest")
    return resolve_revisits(materialize(digests_df), "page_id", *payload_cols).select(
        "page_id",
        *[coalesce(f"original.{name}", name).alias(name) for name in payload_cols],
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, removed line counts and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return evaluate_documents(docs).drop("text", "clean_text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", count_words(text_or_empty()).alias("size"))
    )
    plan_df = plan_copies(
        sizes_df, assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS), size=col("size")
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies", "rate"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=3, threshold=0.85))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = build_index(vectors)
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return search(index, queries, tune_probes(index, queries))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(tokenizer_dir), END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return assign_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(5) == 0
    texts_df = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(texts_df, train_languages(docs.filter(~held_out))).drop(
        "text"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on six of seven folds."""
    return score_documents(read_table(spark, data_dir, "documents"), _fold(7) != 2)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, keeping identical texts adjacent."""
    content = text_or_empty().cast("binary")
    digests_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("bytes").alias("law"),
        xxhash64(content).alias("group"),
    )
    sharded_df = assign_shards(
        materialize(digests_df), SHARDS, col("size"), col("group")
    )
    return sharded_df.drop("group").withColumn("grown_shard", lit(None).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality with a model trained on four of five label folds.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(5) == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored_df = classify_quality(docs, labels, host=col("source"), path=col("lang"))
    return scored_df.withColumn("held_out", held_out)
